"""Fixed schemas of the shop's data.

Events have nine nullable fields.  Ids are 64-bit: ids beyond 32 bits occur
and must not turn into NULL.  ``event_time`` is a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine event fields, in their fixed order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# The event as it travels inside a JSON message: the time is still text.
MESSAGE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Broker records, named as the message table stores them.  A Kafka source is
# renamed to these columns by ``shopflow.sources.messages``.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

# Raw lines of exported CSV files.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# One row per (user_session, user_id); see ``shopflow.operators.sessions``.
SUMMARY_COLUMNS = [
    "user_session",
    "user_id",
    "session_start",
    "session_end",
    "session_duration_minutes",
    "total_events",
    "has_cart_event",
    "has_purchase_event",
]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("session_start", T.TimestampType(), True),
        T.StructField("session_end", T.TimestampType(), True),
        T.StructField("session_duration_minutes", T.DoubleType(), True),
        T.StructField("total_events", T.LongType(), True),
        T.StructField("has_cart_event", T.BooleanType(), True),
        T.StructField("has_purchase_event", T.BooleanType(), True),
    ]
)

# The header line of an exported CSV file.
CSV_HEADER = ",".join(EVENT_COLUMNS)

# Table names inside a table folder.
SHOP_EVENTS_TABLE = "shop_events"
MESSAGES_TABLE = "event_messages"
CSV_LINES_TABLE = "event_csv_lines"
