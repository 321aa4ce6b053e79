"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size: a whole part that every
document gets, and a fraction that decides about one more copy.  Fractions are
rounded in pairs.  Of two documents with words left to decide, words move from
one to the other until one of the two takes its extra copy in full or not at
all; the direction is random with the odds that keep every document's expected
copies.  The moved words always balance, so a source's total is kept exactly
until a single document is left, and the mix misses a target by less than that
one document.

Pairs meet in a reduction tree: rows are dealt to small groups by a hash, each
group passes on one undecided document, and groups merge until each source has
one.  A group holds about ``FAN`` documents, however large its source.
Everything is Spark expressions; random numbers are hashes of ids and the
seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.runtime import checkpointed

#: Undecided documents that meet in one group of the reduction tree; enough small ones to settle a large one.
FAN = 1024
#: ASCII whitespace, which separates words.
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII whitespace; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"[{SPACES}]+"))).otherwise(0).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeat: int = 3) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, capped.

    ``sizes`` has (source, source_size) and ``weights`` has (source, weight),
    one row each per source.  No target exceeds ``max_repeat`` times its
    source's size; what is cut off goes to the other sources by weight.
    Sources without a positive weight get nothing.
    """
    # Sources reach their cap in the order of cap per weight.  With the
    # first k of them capped, the others get some level times their weight;
    # that level is highest at the right k.
    cap = F.col("source_size") * F.lit(max_repeat)
    known = sizes.join(
        weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    order = Window.orderBy((cap / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    return (
        known.withColumn("_level", (F.sum("source_size").over(every) - capped) / F.nullif(rest, F.lit(0.0)))
        .withColumn("_level", F.max("_level").over(every))
        .select(
            "source",
            "source_size",
            F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), F.lit(0.0))).cast("double").alias("target"),
        )
    )


def _uniform(*of: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``of``."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _settle(held: Column, item: Column, seed: int) -> Column:
    """Move words between two undecided documents until one is decided.

    ``held`` and ``item`` are structs (size, id, words), ``words`` being what
    of ``size`` the mix takes.  Returns (held, full): who stays undecided and
    the id of the decided one if it takes its whole size, else NULL.
    """
    fill = F.least(held["size"] - held["words"], item["words"])
    drain = F.least(held["words"], item["size"] - item["words"])
    up = _uniform(F.lit(seed), held["id"], item["id"]) * (fill + drain) < drain
    held_decided = F.when(up, held["size"] - held["words"] <= item["words"]).otherwise(
        held["words"] <= item["size"] - item["words"]
    )
    moved = F.when(up, fill).otherwise(-drain)
    stays = F.when(
        held_decided, F.struct(item["size"].alias("size"), item["id"].alias("id"), (item["words"] - moved).alias("words"))
    ).otherwise(F.struct(held["size"].alias("size"), held["id"].alias("id"), (held["words"] + moved).alias("words")))
    decided = F.when(held_decided, held["id"]).otherwise(item["id"])
    return F.struct(stays.alias("held"), F.when(up == held_decided, decided).alias("full"))


def _round_group(items: Column, seed: int) -> Column:
    """(held, taken) of one group: the document left undecided and the ids taken in full."""

    def step(state: Column, item: Column) -> Column:
        result = _settle(state["held"], item, seed)
        # One-element arrays hold the pair's result while both fields are read.
        return F.transform(
            F.array(result),
            lambda r: F.struct(
                r["held"].alias("held"),
                F.when(r["full"].isNull(), state["taken"])
                .otherwise(F.concat(state["taken"], F.array(r["full"])))
                .alias("taken"),
            ),
        )[0]

    none = F.slice(F.transform(items, lambda i: i["id"]), 1, 0)
    start = F.struct(items[0].alias("held"), none.alias("taken"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items), F.lit(1))), start, step)


def round_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """(source, doc_id) of the documents that take their extra copy.

    ``items`` has (source, doc_id, size, words): ``words`` of the ``size``
    words are expected in the mix, ``0 < words < size``.
    """
    counts = checkpointed(items.groupBy(F.col("source").alias("_source")).agg(F.floor(F.count(F.lit(1)) / FAN).alias("_last")))
    most = counts.agg(F.max("_last")).first()[0] or 0
    levels = 1
    while most:
        most, levels = most // FAN, levels + 1
    rest = items.join(counts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_last") + 1).alias("_group"),
        F.struct(F.col("size").cast("double").alias("size"), F.col("doc_id").alias("id"), "words").alias("_item"),
    )
    taken = []
    for _ in range(levels):
        # Large documents come first, so that small ones are left to settle the total.
        settled = checkpointed(
            rest.groupBy("source", "_group")
            .agg(F.sort_array(F.collect_list("_item"), asc=False).alias("_items"))
            .select("source", "_group", _round_group(F.col("_items"), seed).alias("_state"))
        )
        taken.append(settled.select("source", F.explode("_state.taken").alias("doc_id")))
        rest = settled.select(
            "source", F.floor(F.col("_group") / FAN).alias("_group"), F.col("_state.held").alias("_item")
        )
    last = _uniform(F.lit(seed), F.col("_item.id")) * F.col("_item.size") < F.col("_item.words")
    out = rest.where(last).select("source", F.col("_item.id").alias("doc_id"))
    for part in taken:
        out = out.unionByName(part)
    return out


def mix_copies(docs: DataFrame, weights: DataFrame, max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``docs`` has (doc_id, text, source) and ``weights`` (source, weight); the
    mix holds about as many words as ``docs``.  ``size`` counts words, 0 for a
    NULL text.  Documents without words are taken as often as the whole part
    of their source's rate says.  NULL is a source like any other.  Rows that
    repeat a doc_id within a source are decided together; rows without a
    doc_id get the whole part only.  Other columns are ignored.
    """
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(source_targets(sizes, weights, max_repeat)).withColumnRenamed("source", "_source")
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(max_repeat)), F.lit(0.0))
    rated = rated.withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.floor(rate))
    items = (
        rated.where((F.col("size") > 0) & (F.col("_part") > 0) & F.col("doc_id").isNotNull())
        .groupBy("source", "doc_id")
        .agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("_part")).alias("words"))
    )
    more = round_copies(items, seed).select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.lit(1).alias("_more")
    )
    return rated.join(
        more, (F.col("doc_id") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("_whole") + F.coalesce("_more", F.lit(0))).cast("int").alias("copies"),
    )


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources in code point order, NULL last, weigh 1, 2, ... ``cycle``, 1, 2, ..."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with or without a doc_id."""
    copies = (
        mix_copies(docs, weights, max_repeat, seed)
        .where("copies > 0")
        .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & F.col("_row.source").eqNullSafe(F.col("_source"))
    return rows.join(copies, same).select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
