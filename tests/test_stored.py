"""Tables that are replaced, merged into and thinned out in place."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import cleaning, sessions
from shopflow.plans import reports, upkeep
from shopflow.sources.stored import DatedEvents, StoredTable
from shopflow.sources.tables import read_shop_events
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def _stored_rows(spark, table):
    """Rows of all copies that are on disk."""
    return spark.read.parquet(*glob.glob(f"{table.path}/slot-*")).count()


def test_one_copy_is_live_and_none_is_left_behind(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    for n in (5, 3, 4):
        assert _rows(table.replace(spark.range(n))) == _rows(spark.range(n))
        assert _stored_rows(spark, table) == n
    # A table may be made from itself.
    table.replace(table.read().withColumn("id", F.col("id") + 1), "shift")
    assert _rows(table.read()) == _rows(spark.range(1, 5))
    assert table.has_batch("shift") and not table.has_batch("other")
    # A failed replacement leaves the live copy as it was.
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")))
    assert _rows(table.read()) == _rows(spark.range(1, 5))


def test_summary_runs_leave_one_stored_table(spark):
    folder = data_dir("sf0.001")
    first = _rows(reports.session_summary(spark, folder))
    second = reports.session_summary(spark, folder)
    assert _rows(second) == first == _rows(reports.summary(spark, folder))
    slots = glob.glob(os.path.dirname(os.path.dirname(second.inputFiles()[0].removeprefix("file:"))) + "/slot-*")
    assert spark.read.parquet(*slots).count() == len(first)


def test_batches_merge_once_and_in_any_number(spark, tmp_path):
    events = cleaning.clean_events(read_shop_events(spark, data_dir("odd")))
    parts = [events.where(F.pmod(F.xxhash64("event_time", "user_id"), F.lit(4)) == i) for i in range(4)]
    table = StoredTable(spark, str(tmp_path / "summary"))
    table.replace(sessions.session_summary(parts[0]), "0")
    for i in (1, 2, 2, 0, 3, 1):
        upkeep.merge_events(table, parts[i], str(i))
    assert _rows(table.read()) == _rows(sessions.session_summary(events))


def test_expiry_touches_old_dates_only(spark, tmp_path):
    events = cleaning.clean_events(read_shop_events(spark, data_dir("odd")))
    stored, table = DatedEvents(spark, str(tmp_path / "events")), StoredTable(spark, str(tmp_path / "summary"))
    stored.append(events)
    cut = dt.datetime(2026, 5, 16, 9, 30)
    later = events.where(F.col("event_time").isNull() | (F.col("event_time") >= F.lit(cut.replace(tzinfo=dt.timezone.utc))))

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{stored.path}/*/*.parquet")}

    before = files()
    for _ in range(2):
        got = upkeep.expire_events(stored, table, cut)
        assert _rows(got) == _rows(sessions.session_summary(later))
        assert _rows(stored.read().drop("event_date")) == _rows(later)
        after = files()
        assert all(after[p] == t for p, t in before.items() if p.split("event_date=")[1] > "2026-05-17")
    assert stored.expire(cut) == [] and files() == after
