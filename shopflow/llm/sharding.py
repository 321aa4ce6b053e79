"""Shards that all match the corpus mixture, by proportional interleaving.

The rows of each source are shuffled with a seed and ranked.  A row's
fractional rank, (rank + 0.5) / rows of its source, spreads every source
evenly over 0 to 1.  Sorting all rows by it interleaves the sources in
proportion, so equal cuts of that order have the same mixture up to a row per
source, and sizes at most one row apart.

No source and no shard is ever sorted in one task: rows are dealt to small
buckets in sort order, counted, and ranked within their bucket; the counts of
the buckets before give the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are sorted together, on average.
BUCKET_ROWS = 20_000


def _ranked(df: DataFrame, key: str, bucket: str, order: list[str], rank: str) -> DataFrame:
    """``df`` with the 0-based rank of each row within ``key``.

    ``bucket`` numbers pieces of each key in sort order.  Rows are counted by
    (key, bucket) first, which reads no more than those columns need.
    """
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(key, bucket).count()
    starts = counts.select(
        key,
        bucket,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
        F.sum("count").over(Window.partitionBy(key)).alias("_of"),
    )
    within = Window.partitionBy(key, bucket).orderBy(*order)
    return df.join(starts, [key, bucket]).withColumn(rank, F.col("_start") + F.row_number().over(within) - 1)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, ...) with ``shard`` and ``slot``.

    ``shard`` runs from 0 to ``n_shards`` - 1 and ``slot`` is the row's place
    in it, from 0 without gaps.  NULL is a source like any other.  Rows are
    shuffled by all that they hold, so they need no doc_id, and only equal rows
    can swap places on a rerun.  Repeated rows each get a place of their own.  An empty input gives no rows.
    Columns named ``shard`` or ``slot`` in ``docs`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.count()
    buckets = total // BUCKET_ROWS + 1
    rows = docs.select(
        F.struct(*names).alias("_row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), *names).alias("_dealt"),
    ).withColumn("_bucket", F.floor((F.col("_dealt") / float(2**64) + 0.5) * buckets))
    placed = (
        _ranked(rows, "_source", "_bucket", ["_dealt"], "_rank")
        .withColumn("_place", (F.col("_rank") + 0.5) / F.col("_of"))
        .select("_row", "_source", "_dealt", "_place")
        .withColumn("_all", F.lit(0))
        .withColumn("_bucket", F.floor(F.col("_place") * buckets))
    )
    return (
        _ranked(placed, "_all", "_bucket", ["_place", "_source", "_dealt"], "_at")
        .withColumn("_shard", F.expr(f"_at * {n_shards} DIV {max(total, 1)}"))
        .select(
            "_row.*",
            F.col("_shard").cast("int").alias("shard"),
            F.expr(f"_at - (_shard * {total} + {n_shards - 1}) DIV {n_shards}").alias("slot"),
        )
    )
