"""Data-quality reports: repeats, replays, offset coverage and arrival lag.

None of these remove anything: events have no id, so two equal rows may be
two real events, and the reports only show where repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.timeparse import event_date
from shopflow.operators.decode import decode_messages
from shopflow.schema import EVENT_COLUMNS

LATE_SECONDS = 3600


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with its identical rows counted in ``copies``."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        counted = rows.group_by(EVENT_COLUMNS, use_threads=False).aggregate([([], "count_all")])
        named = counted.select([*EVENT_COLUMNS, "count_all"]).rename_columns([*EVENT_COLUMNS, "copies"])
        yield from named.combine_chunks().to_batches()


def repeated_event_rows(events: DataFrame) -> DataFrame:
    """Groups of two or more identical rows over all nine columns, with their size.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.

    Hardly any rows repeat, so counting them where they are read would keep
    nearly all of them in memory.  They are dealt out by their values first,
    and only copies within one batch are counted before, so that a row with
    very many copies doesn't burden the task that gets it.
    """
    rows = events.select(*EVENT_COLUMNS)
    schema = T.StructType([*rows.schema.fields, T.StructField("copies", T.LongType())])
    return (
        rows.mapInArrow(_combined, schema)
        .repartition(*EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Message values found at two or more (topic, partition, offset) positions.

    Positions are made distinct first, so copies of one record count once.
    """
    positions = (
        messages.where(F.col("msg_value").isNotNull())
        .groupBy("msg_value", "topic", "msg_partition", "msg_offset")
        .agg(F.min("broker_time").alias("_first"), F.max("broker_time").alias("_last"))
    )
    return (
        positions.groupBy("msg_value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_first").alias("first_broker_time"),
            F.max("_last").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )


def topic_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct messages and missing offsets."""
    return (
        messages.groupBy("topic", "msg_partition")
        .agg(
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.count_distinct("msg_offset").alias("message_count"),
        )
        .withColumn(
            "missing_offsets",
            F.col("max_offset") - F.col("min_offset") + 1 - F.col("message_count"),
        )
    )


def arrival_lag_stats(messages: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per partition: how long after their event time messages reached the broker."""
    decoded = decode_messages(messages, keep=["msg_partition", "broker_time"])
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        decoded.where(F.col("event_time").isNotNull())
        .select("msg_partition", lag.alias("lag"))
        .groupBy("msg_partition")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > late_seconds).alias("late_count"),
        )
    )


def late_event_share_by_day(messages: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC event date: messages, those reaching the broker late, and the late share.

    Shows how far back each day's figures keep changing after the day ends.
    """
    decoded = decode_messages(messages, keep=["broker_time"])
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        decoded.where(F.col("event_time").isNotNull())
        .groupBy(event_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.count_if(lag > late_seconds).alias("late_count"),
        )
        .withColumn("late_share", F.col("late_count") / F.col("message_count"))
    )


# Reference queries for DuckDB over the raw tables.
REPEATED_EVENT_ROWS_SQL = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session, CAST(count(*) AS BIGINT) AS copies
FROM shop_events GROUP BY ALL HAVING count(*) >= 2
"""

REPLAYED_MESSAGES_SQL = """
WITH positions AS (
  SELECT msg_value, topic, msg_partition, msg_offset,
         min(broker_time) AS f, max(broker_time) AS l
  FROM event_messages WHERE msg_value IS NOT NULL GROUP BY ALL)
SELECT msg_value, CAST(count(*) AS BIGINT) AS copies,
       timezone('UTC', min(f)) AS first_broker_time, timezone('UTC', max(l)) AS last_broker_time
FROM positions GROUP BY msg_value HAVING count(*) >= 2
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       CAST(count(DISTINCT msg_offset) AS BIGINT) AS message_count,
       CAST(max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS BIGINT)
         AS missing_offsets
FROM event_messages GROUP BY topic, msg_partition
"""

# Encoding and decoding loses nothing: the round trip equals the stored events.
JSON_ROUND_TRIP_SQL = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM shop_events
"""
