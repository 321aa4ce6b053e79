"""Encoding events as JSON messages.

A published message has exactly the nine event keys.  NULL becomes JSON
null (never a NaN token), ids are JSON integers, the price a JSON number and
everything else a JSON string.  Exported rows keep their time text as
written, so the consumer parses it exactly as the CSV reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json_codec import (
    ROUND_TRIP_OPTIONS,
    decode_event_frame,
    encode_event,
    nan_price_as_token,
    value_text,
)
from shopflow.schema import EVENT_COLUMNS
from shopflow.sources.csv_export import csv_cells, typed_cells

DEFAULT_CAP = 100_000


def export_messages(lines: DataFrame) -> DataFrame:
    """One (file_name, line_no, value) message per data line of the exports.

    Typed fields come from the CSV parse; ``event_time`` keeps the cell text.
    """
    rows = typed_cells(csv_cells(lines), keep_time_text=True)
    value = encode_event([F.col(c) for c in EVENT_COLUMNS]).cast("binary")
    return rows.select("file_name", "line_no", value.alias("value"))


def first_rows(scan: DataFrame, file_name: str | Column, n: int = DEFAULT_CAP) -> DataFrame:
    """Rows of one file whose line number is among its ``n`` smallest.

    Only line numbers travel to find the cut-off (a top-n of one column); the
    rows themselves stay distributed and are filtered against it.
    """
    name = file_name if isinstance(file_name, Column) else F.lit(file_name)
    of_file = scan.where(F.col("file_name") == name)
    cutoff = of_file.select("line_no").orderBy("line_no").limit(n).agg(F.max("line_no").alias("cut"))
    return of_file.where(F.col("line_no") <= cutoff.scalar())


def round_trip(events: DataFrame) -> DataFrame:
    """Encode events as JSON messages and decode them again.

    Times are written in UTC with all six fraction digits and a NaN price as
    the bare ``NaN`` token, so decoding gives back every value exactly.
    """
    text = nan_price_as_token(encode_event([F.col(c) for c in EVENT_COLUMNS], ROUND_TRIP_OPTIONS))
    value = text.cast("binary")
    return decode_event_frame(events, value_text(value), []).select(*EVENT_COLUMNS)
