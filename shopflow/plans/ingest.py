"""Jobs over broker messages (``event_messages``) and CSV exports (``event_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cleaning, decode, publish, quality
from shopflow.runtime import new_work_dir
from shopflow.schema import EVENT_COLUMNS
from shopflow.sources import csv_export, messages
from shopflow.sources.sinks import append_table, read_back, write_and_read
from shopflow.sources.tables import read_csv_lines, read_messages, read_shop_events


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_messages(read_messages(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.malformed_messages(read_messages(spark, tables_dir))


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.replayed_messages(read_messages(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.topic_offset_ranges(read_messages(spark, tables_dir))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrival_lag_stats(read_messages(spark, tables_dir))


def late_event_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_share_by_day(read_messages(spark, tables_dir))


def repeated_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_event_rows(read_shop_events(spark, tables_dir))


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events encoded as messages and decoded back; equal to the input."""
    return publish.round_trip(read_shop_events(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_export.csv_scan(read_csv_lines(spark, tables_dir))


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed export lines, written to a quarantine table and read back."""
    bad = csv_export.csv_bad_lines(read_csv_lines(spark, tables_dir))
    return write_and_read(bad, new_work_dir(spark, "quarantine-lines"))


def load_exports(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Parse export lines, append the cleaned events, quarantine bad lines."""
    scan = csv_export.csv_scan(lines).select(*EVENT_COLUMNS)
    append_table(cleaning.clean_events(scan), events_path)
    append_table(csv_export.csv_bad_lines(lines), quarantine_path)


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-load the exports into a fresh events table; return the appended rows."""
    work = new_work_dir(spark, "csv-ingest")
    events_path, quarantine_path = f"{work}/events", f"{work}/quarantine"
    load_exports(read_csv_lines(spark, tables_dir), events_path, quarantine_path)
    return read_back(spark, events_path)


def publish_exports(lines: DataFrame, topic: messages.Topic) -> None:
    """Send every exported event row as one message."""
    messages.send(publish.export_messages(lines), topic, ["file_name", "line_no"])


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all export rows to a fresh message folder; return what was sent."""
    topic = messages.Topic(kind="folder", path=new_work_dir(spark, "published"))
    publish_exports(read_csv_lines(spark, tables_dir), topic)
    return spark.read.parquet(topic.path).select("file_name", "line_no", "value")


def capped_publish(spark: SparkSession, tables_dir: str, file_name: str | None = None, n: int = publish.DEFAULT_CAP) -> DataFrame:
    """Publish the first ``n`` data rows of one export file (by default the first file by name)."""
    lines = read_csv_lines(spark, tables_dir)
    name = F.lit(file_name) if file_name else lines.agg(F.min("file_name")).scalar()
    kept = publish.first_rows(csv_export.csv_scan(lines), name, n).select("file_name", "line_no")
    msgs = publish.export_messages(lines).join(kept, ["file_name", "line_no"], "left_semi")
    topic = messages.Topic(kind="folder", path=new_work_dir(spark, "published-capped"))
    messages.send(msgs, topic, ["file_name", "line_no"])
    return spark.read.parquet(topic.path).select("file_name", "line_no", "value")
