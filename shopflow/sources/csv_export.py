"""Exported CSV event files: line numbering, parsing and quarantine.

An export file starts with the header line of the nine event fields; every
other line is one event.  Lines are parsed with Spark's regular-expression
functions, so malformed lines can be told apart from good ones instead of
being silently repaired or dropped.

Cell rules: cells are split on commas; a cell wrapped in double quotes may
hold commas and writes a quote as ``""``.  A trailing carriage return is not
part of the line.  Cells are not trimmed.  NA-like cells become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.timeparse import parse_event_time
from shopflow.schema import CSV_HEADER, EVENT_COLUMNS

# Cell texts read as missing, the defaults of the pandas CSV reader that wrote
# and read these exports upstream.
NA_CELLS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# One cell: quoted (quotes doubled inside) or unquoted (no comma, not starting
# with a quote).  Possessive loops keep the matcher from recursing on long cells.
_CELL = r'"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?'
GOOD_LINE = "^" + ",".join(f"(?:{_CELL})" for _ in EVENT_COLUMNS) + r"\z"
# Finds the cells of a good line in order; the look-behind lets empty cells match.
CELL_FINDER = f"(?<=^|,)({_CELL})"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def line_kind(line: Column) -> Column:
    """``blank``, ``header``, ``data`` or ``bad`` for a raw line."""
    text = strip_carriage_return(line)
    return (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(text == F.lit(CSV_HEADER), F.lit("header"))
        .when(text.rlike(GOOD_LINE), F.lit("data"))
        .otherwise(F.lit("bad"))
    )


def _cell_value(cell: Column) -> Column:
    unquoted = F.when(
        cell.startswith('"'),
        F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"'),
    ).otherwise(cell)
    return F.when(unquoted.isin(NA_CELLS), F.lit(None).cast("string")).otherwise(unquoted)


def _to_bigint(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def csv_cells(lines: DataFrame) -> DataFrame:
    """Data lines with their nine cell texts (unquoted, NA-like cells NULL)."""
    text = strip_carriage_return(F.col("line"))
    data = lines.where(line_kind(F.col("line")) == F.lit("data"))
    cells = F.transform(F.regexp_extract_all(text, F.lit(CELL_FINDER), 1), _cell_value)
    return data.select("file_name", "line_no", cells.alias("_cells")).select(
        "file_name",
        "line_no",
        *[F.get(F.col("_cells"), i).alias(name) for i, name in enumerate(EVENT_COLUMNS)],
    )


def typed_cells(cells: DataFrame, keep_time_text: bool = False) -> DataFrame:
    """Convert cell texts to event types; optionally keep the time as text."""
    time = F.col("event_time") if keep_time_text else parse_event_time(F.col("event_time"))
    return cells.select(
        "file_name",
        "line_no",
        time.alias("event_time"),
        "event_type",
        _to_bigint(F.col("product_id")).alias("product_id"),
        "category_id",
        "category_code",
        "brand",
        _to_double(F.col("price")).alias("price"),
        _to_bigint(F.col("user_id")).alias("user_id"),
        "user_session",
    )


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed event rows of the data lines, keyed by file and line number."""
    return typed_cells(csv_cells(lines))


def csv_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, a header, nor a nine-cell data line."""
    return lines.where(line_kind(F.col("line")) == F.lit("bad")).select("file_name", "line_no", "line")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV files as (file_name, line_no, line) rows.

    Files are split across tasks by Spark's text source.  Line numbers are
    derived without collecting anything: each split counts its lines, a
    small table of splits per file gives each split its offset (a running
    sum in file order), and rows add their position within the split.
    Row ids come from a file scan, which re-reads a split in the same order
    when a task is retried, so both uses of ``raw`` see the same ids.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed event rows of exported CSV files at ``path`` (a file, folder or glob)."""
    return csv_scan(read_export_lines(spark, path))
