"""Relational database tables over JDBC.

Appending is at-least-once: a retried or repeated append writes its rows
again, and nothing is deduplicated (events have no id).  Reads are split
over several connections by ranges of a numeric column.  Connection
settings (URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append every row to ``table``; the first append creates it."""
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url=url, table=table, properties=properties)
    )


def read_split(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str,
    lower: int,
    upper: int,
    partitions: int,
) -> DataFrame:
    """Read ``table`` with ``partitions`` connections, each taking a range of ``column``."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )
