"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed hashes five words of a text and ignores the words between them, so a
replaced word at an ignored place doesn't hide a passage.  Equal seed hashes
of a benchmark item and a document are hits.  Around each hit the 13-word
windows that hold it are compared word by word, and a document is contaminated
if a window agrees in at least 80%, that is in 11 words.

The mask below needs no second one: whichever two of 13 words are replaced, it
fits somewhere in the window without touching them.  (Hits come from all
places of a text, so no such window is missed.)

Documents are never shuffled as a whole.  A table of the benchmark's hashes drops
nearly all places that can't match; what is left is joined exactly.  The table
holds about 130,000 hashes, and a larger benchmark takes a pass over the documents
for each of so many.  Everything is Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that a seed hashes.
MASK = (0, 1, 3, 6, 7)
#: Words of a compared window, and how many of them have to agree.
WINDOW, SIMILARITY = 13, 0.8
#: Slots of the table per benchmark hash, slots marked for each, and hashes of one pass over the documents.
SLOTS_PER_HASH, PROBES, PASS_HASHES = 16, 2, 1 << 17


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _once(expression: Column) -> Column:
    """``expression``, computed once per row.

    Spark repeats a plain column's expression wherever the column is read,
    also within loops over arrays.  It does not look through ``stack``.
    """
    return F.stack(F.lit(1), expression)


def _seed(of: Column, at: Column) -> Column:
    return F.xxhash64(*[of[at + i] for i in MASK])


def _places(of: Column) -> Column:
    """Start of every seed in a word array."""
    last = F.size(of) - (MASK[-1] + 1)
    return F.when(F.size(of) >= WINDOW, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _around(of: Column, at: Column) -> Column:
    """The words of all windows that hold the seed at ``at``; NULL outside the text."""
    before = WINDOW - (MASK[-1] + 1)
    return F.transform(F.sequence(at - before, at + WINDOW - 1), lambda i: F.get(of, i))


def _slot_table(hashes: DataFrame) -> bytes:
    """A byte per slot, 1 where a hash of ``hashes`` (seed) has one of its ``PROBES`` slots."""
    table = bytearray(2 << (hashes.count() * SLOTS_PER_HASH).bit_length())
    slots = F.explode(F.array(*[_slot(F.col("seed"), i, len(table)) for i in range(PROBES)]))
    for row in hashes.select(slots.alias("slot")).distinct().toLocalIterator():
        table[row.slot] = 1
    return bytes(table)


def _slot(seed: Column, i: int, slots: int) -> Column:
    """The i-th slot of a hash."""
    return F.shiftrightunsigned(seed, 13 * i).bitwiseAND(F.lit(slots - 1)).cast("int")


def _hits(texts: DataFrame, seeds: DataFrame, number: int, passes: int) -> DataFrame:
    """(doc_id, at, seed, ours): places that may hold one of this pass's share of ``seeds``."""
    ours = F.col("_words")

    def due(seed: Column) -> Column:
        return F.pmod(seed, F.lit(passes)) == number

    table = _slot_table(seeds.where(due(F.col("seed"))))

    def may_match(at: Column) -> Column:
        seed = _seed(ours, at)
        tests = [F.substring(F.lit(table), _slot(seed, i, len(table)) + 1, F.lit(1)) == F.lit(b"\x01") for i in range(PROBES)]
        return reduce(lambda a, b: a & b, tests if passes == 1 else [*tests, due(seed)])

    def hit(at: Column) -> Column:
        return F.struct(at.alias("at"), _seed(ours, at).alias("seed"), _around(ours, at).alias("ours"))

    return (
        texts.select("doc_id", _once(F.transform(F.filter(_places(ours), may_match), hit)).alias("_hits"))
        .select("doc_id", F.explode("_hits").alias("_hit"))
        .select("doc_id", "_hit.*")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, agreeing, first_word): documents that hold text of a benchmark item.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text).  There is one
    row for each document and item with a common window: the most words that
    agree in one, and where in the document the first such hit is.  Texts of
    fewer than 13 words, NULL included, have no window and never match.
    Repeated rows count once; rows without a doc_id are ignored.  An empty
    benchmark matches nothing.  Other columns are ignored.
    """
    item = F.col("_words")
    known = (
        benchmark.select("item_id", _once(words(F.col("text"))).alias("_words"))
        .select("item_id", "_words", F.explode(_places(item)).alias("_at"))
        .select("item_id", _seed(item, F.col("_at")).alias("seed"), _around(item, F.col("_at")).alias("_theirs"))
        .distinct()
    )
    seeds = known.select("seed").distinct()
    passes = seeds.count() // PASS_HASHES + 1
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _once(words(F.col("text"))).alias("_words"))
    hits = reduce(DataFrame.union, [_hits(texts, seeds, i, passes) for i in range(passes)])
    same = F.zip_with("ours", "_theirs", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    first_window = F.sequence(F.lit(1), F.lit(WINDOW - MASK[-1]))
    agreeing = F.array_max(
        F.transform(
            first_window, lambda i: F.aggregate(F.slice("_same", i, F.lit(WINDOW)), F.lit(0), lambda n, x: n + x)
        )
    )
    return (
        hits.join(known, "seed")
        .select("doc_id", "item_id", "at", same.alias("_same"))
        .select("doc_id", "item_id", "at", agreeing.alias("agreeing"))
        .where(F.col("agreeing") >= SIMILARITY * WINDOW)
        .groupBy("doc_id", "item_id")
        .agg(F.max("agreeing").alias("agreeing"), F.min("at").alias("first_word"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text (see ``contaminated``).

    Every row is judged by its own text, also if it has no doc_id or shares it.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = contaminated(docs.select(row.alias("doc_id"), "text"), benchmark).select("doc_id.*").distinct()
    found = found.select(F.col("id").alias("_found_id"), F.col("text").alias("_found_text"))
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_found_id")) & (F.xxhash64("_row.text") == F.col("_found_text"))
    return rows.join(found, same, "left_anti").select("_row.*")
