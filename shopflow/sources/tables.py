"""Reading the stored tables of a table folder.

A table folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory).  Reads are lazy; Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import (
    CSV_LINES_TABLE,
    EVENT_COLUMNS,
    MESSAGES_TABLE,
    SHOP_EVENTS_TABLE,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events as landed, before cleaning, with the nine fields."""
    return read_table(spark, tables_dir, SHOP_EVENTS_TABLE).select(*EVENT_COLUMNS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of the event topic."""
    return read_table(spark, tables_dir, MESSAGES_TABLE)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of exported CSV files."""
    return read_table(spark, tables_dir, CSV_LINES_TABLE)
