"""The full refresh: ingest, rebuild the summary, compute every figure.

One run ingests every message available on the topic into the events table
(exactly once, through the ingest checkpoint), replaces the stored session
summary with one built from the events table, and computes all dashboard
figures from that same state.  The events table is listed once, when its
DataFrame is created, so the summary and every figure see the same files
even if another ingest commits meanwhile.  A second run with no new messages
appends nothing and returns the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import metrics, sessions
from shopflow.runtime import new_work_dir
from shopflow.sources.messages import Topic
from shopflow.sources.stored import StoredTable
from shopflow.streaming import ingest
from shopflow.plans.streams import message_topic


def refresh(spark: SparkSession, topic: Topic, events_path: str, checkpoint: str, summary_path: str) -> DataFrame:
    """Run one refresh against an events table and its ingest checkpoint."""
    ingest.run_until_done(ingest.start_ingest(spark, topic, events_path, checkpoint))
    events = spark.read.parquet(events_path)
    summary = StoredTable(spark, summary_path).replace(sessions.session_summary(events))
    return metrics.dashboard_figures(events, summary)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh of a fresh events table from the table folder's messages."""
    work = new_work_dir(spark, "full-refresh")
    return refresh(spark, message_topic(tables_dir), f"{work}/events", f"{work}/checkpoint", f"{work}/summary")
