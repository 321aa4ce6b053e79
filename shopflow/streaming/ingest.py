"""Streaming ingest: topic -> decode -> clean -> events table.

The query reads the topic from its earliest offsets, decodes every message
against the fixed schema, applies the cleaning rule and appends the events.
Offsets are recorded in the checkpoint, and the file sink commits each
micro-batch through its own log, so a retried or restarted batch never
appends twice.  Keep the sink and its checkpoint together: a new checkpoint
on an old table would replay the topic into it.  Late events are kept with
no time limit, so no watermark is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.timeparse import event_date
from shopflow.operators.decode import decode_with_flag
from shopflow.operators.cleaning import keep_condition
from shopflow.schema import EVENT_COLUMNS
from shopflow.sources.messages import Topic, read_stream

DEAD_LETTER_COLUMNS = ["msg_partition", "msg_offset", "broker_time", "msg_value"]


def _trigger(writer, trigger: dict[str, object] | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def ingest_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Decoded, cleaned events of the topic, as a streaming DataFrame."""
    decoded = decode_with_flag(read_stream(spark, topic), keep=[])
    return decoded.where(keep_condition()).select(*EVENT_COLUMNS)


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    by_date: bool = False,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Start appending the topic's cleaned events to the table at ``table_path``.

    With ``by_date`` the table is divided by UTC event date (events without
    a time get their own division), so later jobs can read single days.
    """
    events = ingest_stream(spark, topic)
    if by_date:
        events = events.withColumn("event_date", event_date(F.col("event_time")))
    writer = events.writeStream.format("parquet").option("path", table_path)
    if by_date:
        writer = writer.partitionBy("event_date")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger).start()


def start_ingest_with_dead_letters(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    dead_letter_path: str,
    checkpoint: str,
    audit_path: str | None = None,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Ingest as ``start_ingest`` and divert undecodable messages to a dead-letter table.

    With ``audit_path``, what became of the messages is counted by broker date
    as each batch is written (see ``check_audit``).

    Each micro-batch writes its events and its dead letters into folders
    named by the batch id, replacing them if the batch is retried, so every
    message lands exactly once.  Read both tables with ``read_batches``.
    """
    decoded = decode_with_flag(read_stream(spark, topic), keep=DEAD_LETTER_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            events = batch.where(keep_condition()).select(*EVENT_COLUMNS)
            dead = batch.where(~F.col("is_object")).select(*DEAD_LETTER_COLUMNS)
            events.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
            dead.write.mode("overwrite").parquet(f"{dead_letter_path}/batch={batch_id}")
            if audit_path:
                _fates(batch).write.mode("overwrite").parquet(f"{audit_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _fates(decoded: DataFrame) -> DataFrame:
    """Messages per broker date that are malformed, rejected by the cleaning rule, or stored."""
    sound, kept = F.col("is_object"), F.coalesce(keep_condition(), F.lit(False))
    return decoded.groupBy(event_date(F.col("broker_time")).alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~sound).alias("malformed"),
        F.count_if(sound & ~kept).alias("rejected"),
        F.count_if(sound & kept).alias("stored"),
        F.count_if(sound & kept & F.col("event_time").isNull()).alias("stored_without_time"),
    )


def check_audit(audit: DataFrame, events: DataFrame) -> DataFrame:
    """The audit's counts per broker date, once the stored events agree with them.

    Raises RuntimeError if ``events``, the table as it is stored, does not
    hold as many rows as the audit says were stored.
    """
    counts = [c for c in audit.columns if c != "broker_date"]
    daily = audit.groupBy("broker_date").agg(*[F.sum(c).alias(c) for c in counts])
    said, found = daily.agg(F.coalesce(F.sum("stored"), F.lit(0))).first()[0], events.count()
    if said != found:
        raise RuntimeError(f"{said} events were written but {found} are stored")
    return daily


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
