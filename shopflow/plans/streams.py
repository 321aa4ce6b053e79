"""Streaming jobs run to completion over a table folder's message table.

The message table is read as a file stream (one micro-batch per file, or as
limited by the topic options) with an available-now trigger; each job
writes its sink and checkpoint in a fresh folder under the session's
checkpoint folder and returns what the sink holds once every message has
been processed.  Against a live broker, pass a Kafka ``Topic`` and a
processing-time trigger to the ``shopflow.streaming`` functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.runtime import new_work_dir
from shopflow.schema import MESSAGES_TABLE
from shopflow.sources.messages import Topic
from shopflow.streaming import ingest, live


def message_topic(tables_dir: str) -> Topic:
    """The message table as a topic.

    The path is written as a one-name glob (``{event_messages.parquet}``): a
    file stream source accepts a single file only through a glob.
    """
    return Topic(kind="folder", path=f"{tables_dir.rstrip('/')}/{{{MESSAGES_TABLE}.parquet}}")


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every message into a fresh events table and return the table."""
    work = new_work_dir(spark, "stream-ingest")
    query = ingest.start_ingest(spark, message_topic(tables_dir), f"{work}/events", f"{work}/checkpoint")
    ingest.run_until_done(query)
    return spark.read.parquet(f"{work}/events")


def stream_events_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into an events table divided by event date and return the table."""
    work = new_work_dir(spark, "stream-by-date")
    query = ingest.start_ingest(
        spark, message_topic(tables_dir), f"{work}/events", f"{work}/checkpoint", by_date=True
    )
    ingest.run_until_done(query)
    return spark.read.parquet(f"{work}/events")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with a dead-letter table and return the dead letters."""
    work = new_work_dir(spark, "stream-quarantine")
    query = ingest.start_ingest_with_dead_letters(
        spark, message_topic(tables_dir), f"{work}/events", f"{work}/dead-letters", f"{work}/checkpoint"
    )
    ingest.run_until_done(query)
    return ingest.read_batches(spark, f"{work}/dead-letters")


def _run_live(spark: SparkSession, tables_dir: str, name: str, start) -> str:
    work = new_work_dir(spark, name)
    query = start(spark, message_topic(tables_dir), f"{work}/sink", f"{work}/checkpoint")
    ingest.run_until_done(query)
    return f"{work}/sink"


def live_event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.latest_by_key(spark, _run_live(spark, tables_dir, "live-kpis", live.start_event_kpis), [])


def live_top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.top_brands(spark, _run_live(spark, tables_dir, "live-top-brands", live.start_purchase_counts))


def live_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.top_products(spark, _run_live(spark, tables_dir, "live-top-products", live.start_purchase_counts))


def live_open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.open_carts(spark, _run_live(spark, tables_dir, "live-carts", live.start_carts))


def live_daily_event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _run_live(spark, tables_dir, "live-daily-kpis", live.start_daily_event_kpis)
    return live.latest_by_key(spark, sink, ["event_date"])


def live_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _run_live(spark, tables_dir, "live-hourly", live.start_hourly_event_counts)
    return live.latest_by_key(spark, sink, ["window_start", "event_type"]).select(
        "window_start", "window_end", "event_type", "event_count"
    )


def live_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _run_live(spark, tables_dir, "live-sessions", live.start_session_activity)
    return live.latest_by_key(spark, sink, ["user_session"])


def live_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = _run_live(spark, tables_dir, "live-partitions", live.start_partition_progress)
    return live.latest_by_key(spark, sink, ["topic", "msg_partition"])


def daily_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every message with an audit, compare it with the stored events and return it."""
    work = new_work_dir(spark, "audited-ingest")
    paths = f"{work}/events", f"{work}/dead-letters", f"{work}/checkpoint", f"{work}/audit"
    ingest.run_until_done(ingest.start_ingest_with_dead_letters(spark, message_topic(tables_dir), *paths))
    return ingest.check_audit(ingest.read_batches(spark, paths[3]), ingest.read_batches(spark, paths[0]))
