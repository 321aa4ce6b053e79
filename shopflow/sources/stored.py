"""Stored tables that are replaced, merged into and thinned out in place.

``StoredTable`` keeps one live copy of a table and replaces it in one step.  A
new copy is written into the slot that is not in use; a one-row commit then
makes it the live one, and the old slot is emptied.  A job that fails before
the commit changes nothing, and readers see either the old copy or the new one.
Jobs that still read the old copy when it is emptied fail and have to be run
again.  Commits may name the batch that was merged, so that a repeated batch is
recognised.  One writer at a time is assumed.

``DatedEvents`` keeps events in a folder for each date, so that days are dropped
without reading or writing the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.timeparse import event_date
from shopflow.runtime import checkpointed
from shopflow.schema import EVENT_COLUMNS, EVENT_SCHEMA

COMMIT_SCHEMA = "version bigint, slot string, batch string"
SLOTS = ("a", "b")


def _found(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StoredTable:
    """One table under ``path``, which is a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> DataFrame:
        return _found(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)

    def _live(self) -> tuple[int, str | None]:
        """Version and slot of the live copy; version 0 if nothing was stored yet."""
        version, slot = self._commits().agg(F.max("version"), F.max_by("slot", "version")).first()
        return version or 0, slot

    def _slot(self, name: str) -> str:
        return f"{self.path}/slot-{name}"

    def has_batch(self, batch: str) -> bool:
        """Whether a commit has recorded this batch."""
        return not self._commits().where(F.col("batch") == batch).isEmpty()

    def read(self) -> DataFrame:
        version, slot = self._live()
        if not version:
            raise ValueError(f"no table is stored at {self.path}")
        return self.spark.read.parquet(self._slot(slot))

    def is_stored(self) -> bool:
        return self._live()[0] > 0

    def replace(self, df: DataFrame, batch: str | None = None, empty_old: bool = True) -> DataFrame:
        """Store ``df``, which may read the live copy, instead of it; return what is stored.

        ``batch`` names the batch that ``df`` has taken in.  Without
        ``empty_old`` the old copy stays until the next replacement, for jobs
        that still read it.
        """
        version, old = self._live()
        new = SLOTS[1] if old == SLOTS[0] else SLOTS[0]
        df.write.mode("overwrite").parquet(self._slot(new))
        # A single row makes a single file, which appears whole or not at all.
        commit = self.spark.createDataFrame([(version + 1, new, batch)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        if old and empty_old:
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(self._slot(old))
        return self.read()


class DatedEvents:
    """Events under ``path`` in a folder for each UTC date; events without a time have their own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def append(self, events: DataFrame) -> None:
        dated = events.select(*EVENT_COLUMNS, event_date(F.col("event_time")).alias("event_date"))
        # Without a shuffle by date, as one date may hold most of the events.
        dated.write.mode("append").partitionBy("event_date").parquet(self.path)

    def read(self) -> DataFrame:
        schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
        return _found(self.spark, self.path, schema).select(*EVENT_COLUMNS, "event_date")

    def expire(self, before: dt.datetime) -> list[dt.date]:
        """Remove events from before a UTC time; return the dates that changed.

        Later dates and events without a time are neither read nor written.
        Each date is replaced on its own, so an interrupted run is completed
        by the next one.
        """
        cut = F.lit(before.replace(tzinfo=dt.timezone.utc))
        old = F.col("event_date") <= F.lit(before.date())
        expired = self.read().where(old & (F.col("event_time") < cut))
        dates = sorted(row.event_date for row in expired.select("event_date").distinct().collect())
        for date in dates:
            kept = self.read().where((F.col("event_date") == F.lit(date)) & (F.col("event_time") >= cut))
            # What stays of a date is read before its folder is replaced.
            kept = checkpointed(kept.select(*EVENT_COLUMNS))
            kept.write.mode("overwrite").parquet(f"{self.path}/event_date={date.isoformat()}")
        return dates
