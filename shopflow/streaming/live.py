"""Live metrics kept current while messages stream in.

Each query aggregates the decoded, cleaned events with Spark's streaming
state (kept in the checkpoint) and writes, every micro-batch, only the keys
that changed.  ``latest_by_key`` reads the newest row of every key back.  Every
``SETTLE_EVERY`` batches the newest rows are stored as one table and the places
of older batches are used again, so a result takes up room for its keys, not
for its history, and reading it never goes through all past batches.  A retried
batch replaces its own rows.  Rankings are made when they are read.

No watermark is set: late events count on their own day or hour, with no
time limit, so state grows with the number of keys (days, hours, brands,
products, sessions), never with the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.timeparse import event_date
from shopflow.operators import metrics
from shopflow.sources.messages import Topic, read_stream
from shopflow.sources.stored import StoredTable
from shopflow.streaming.ingest import _trigger, ingest_stream


#: Micro-batches between two times that the newest rows are stored as one table.
SETTLE_EVERY = 16


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def _latest(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key, with the number of its batch."""
    # Rows of a batch that is being replaced are settled, so they may be missing.
    rows = spark.read.option("ignoreMissingFiles", True).parquet(f"{sink_path}/recent").drop("place")
    settled = StoredTable(spark, f"{sink_path}/settled")
    if settled.is_stored():
        rows = settled.read().unionByName(rows)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch").alias("_v")
    return rows.groupBy(*keys).agg(newest).where(F.col("_v").isNotNull()).select(*keys, "_v.*")


def _start(
    frame: DataFrame, keys: list[str], sink_path: str, checkpoint: str, trigger: dict[str, object] | None
) -> StreamingQuery:
    """Keep the rows of ``frame``, one for each of ``keys``, current under ``sink_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % SETTLE_EVERY == 0:
            StoredTable(spark, f"{sink_path}/settled").replace(_latest(spark, sink_path, keys), str(batch_id), empty_old=False)
        # A place is used again once its batch has been settled for a while.
        place = f"{sink_path}/recent/place={batch_id % (2 * SETTLE_EVERY)}"
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(place)

    writer = frame.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def latest_by_key(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """The current row of every key of a live result; without keys, its only row."""
    return _latest(spark, sink_path, keys).drop("batch")


def start_event_kpis(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    events = ingest_stream(spark, topic)
    return _start(metrics.event_kpis(events), [], sink_path, checkpoint, trigger)


def start_daily_event_kpis(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    events = ingest_stream(spark, topic).where(F.col("event_time").isNotNull())
    daily = events.groupBy(event_date(F.col("event_time")).alias("event_date")).agg(
        F.count_if(_is_type(metrics.VIEW)).alias("views"),
        F.count_if(_is_type(metrics.CART)).alias("carts"),
        F.count_if(_is_type(metrics.PURCHASE)).alias("purchases"),
    )
    return _start(daily, ["event_date"], sink_path, checkpoint, trigger)


def start_hourly_event_counts(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    events = ingest_stream(spark, topic).where(F.col("event_time").isNotNull())
    hourly = (
        events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "event_count",
        )
    )
    return _start(hourly, ["window_start", "event_type"], sink_path, checkpoint, trigger)


def start_session_activity(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    events = ingest_stream(spark, topic).where(F.col("user_session").isNotNull())
    activity = events.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_time").alias("last_event_time"),
        (F.count_if(_is_type(metrics.PURCHASE)) > 0).alias("has_purchase_event"),
    )
    return _start(activity, ["user_session"], sink_path, checkpoint, trigger)


def start_partition_progress(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    progress = read_stream(spark, topic).groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.max("broker_time").alias("latest_broker_time"),
    )
    return _start(progress, ["topic", "msg_partition"], sink_path, checkpoint, trigger)


def start_purchase_counts(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Purchases per raw brand and product, for both rankings."""
    keys = ["brand", "product_id"]
    counts = metrics.count_by(ingest_stream(spark, topic), keys, metrics.PURCHASE, "purchase_count")
    return _start(counts, keys, sink_path, checkpoint, trigger)


def top_brands(spark: SparkSession, sink_path: str, k: int = metrics.TOP_K) -> DataFrame:
    """The most purchased brands of ``start_purchase_counts`` at this moment."""
    counts = latest_by_key(spark, sink_path, ["brand", "product_id"]).groupBy("brand").agg(F.sum("purchase_count").alias("purchase_count"))
    return metrics.rank_brands(counts, "purchase_count", k)


def top_products(spark: SparkSession, sink_path: str, k: int = metrics.TOP_K) -> DataFrame:
    """The most purchased products of ``start_purchase_counts`` at this moment."""
    return metrics.rank_products(latest_by_key(spark, sink_path, ["brand", "product_id"]), "purchase_count", k)


def start_carts(spark, topic: Topic, sink_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """When each user last put each product in the cart, and last bought or removed it.

    Both times only ever grow, so messages may come late, repeated and in any order.
    """
    keys = ["user_id", "product_id"]
    events = ingest_stream(spark, topic).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    )
    closes = F.col("event_type").isin(metrics.PURCHASE, "remove_from_cart")
    carts = (
        events.where(closes | _is_type(metrics.CART))
        .groupBy(*keys)
        .agg(F.max(F.when(closes, F.col("event_time"))).alias("closed_at"), F.max(F.when(~closes, F.col("event_time"))).alias("carted_at"))
    )
    return _start(carts, keys, sink_path, checkpoint, trigger)


def open_carts(spark: SparkSession, sink_path: str) -> DataFrame:
    """(user_id, product_id, carted_at): products that are in a cart at this moment.

    A product leaves the cart when its user buys or removes it, in whatever
    session, at the same time as it was put there or later.
    """
    still_open = F.col("closed_at").isNull() | (F.col("closed_at") < F.col("carted_at"))
    return latest_by_key(spark, sink_path, ["user_id", "product_id"]).where(F.col("carted_at").isNotNull() & still_open).select(
        "user_id", "product_id", "carted_at"
    )
