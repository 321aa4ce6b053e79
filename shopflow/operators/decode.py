"""Decoding broker messages into events.

Every message value is decoded against the fixed nine-field schema (see
``shopflow.functions.json_codec`` for the rules); each value is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json_codec import decode_event_frame, value_text
from shopflow.operators.cleaning import clean_events
from shopflow.schema import EVENT_COLUMNS


def decode_with_flag(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message columns ``keep`` plus the nine decoded fields and ``is_object``."""
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    return decode_event_frame(messages, value_text(F.col("msg_value")), keep)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message, replays included, with the nine typed fields.

    A value that is not one JSON object gives nine NULLs; nothing is cleaned.
    """
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    return decode_with_flag(messages, keep).select(*keep, *EVENT_COLUMNS)


def ingest_events(messages: DataFrame) -> DataFrame:
    """Decoded and cleaned events: what the ingest job appends to the events table."""
    return clean_events(decode_messages(messages, keep=[])).select(*EVENT_COLUMNS)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object (dead-letter candidates).

    Truncated, empty, NULL, ``null``, arrays and scalars are listed; each
    replayed copy is listed on its own.  Values and broker times are copied
    unchanged.
    """
    flagged = decode_with_flag(messages, keep=["msg_partition", "msg_offset", "broker_time", "msg_value"])
    return flagged.where(~F.col("is_object")).select(
        "msg_partition", "msg_offset", "broker_time", "msg_value"
    )
