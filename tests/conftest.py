"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shopflow.runtime import build_session
from shopflow.schema import EVENT_SCHEMA


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="shopflow-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shopflow-test-")},
    )
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


def ts(text: str | None) -> dt.datetime | None:
    """A naive UTC datetime from ``HH:MM:SS`` on 2019-10-01, or a full ISO text."""
    if text is None:
        return None
    if len(text) <= 8:
        text = "2019-10-01 " + text
    return dt.datetime.fromisoformat(text)


def events_frame(spark, rows):
    """Events from tuples in schema order."""
    return spark.createDataFrame(rows, EVENT_SCHEMA)


# Cleaned events covering the session and metric edge cases: a purchase
# exactly five minutes in, a capitalised event type, a session with two
# users, NULL times, NULL users, NULL event types and NULL sessions.
SESSION_ROWS = [
    ("s1", 1, "00:00:00", "view", "acme", 10),
    ("s1", 1, "00:00:30", "cart", "acme", 10),
    ("s1", 1, "00:05:00", "purchase", "acme", 10),
    ("s2", 2, "00:06:00", "view", "acme", 10),
    ("s2", 2, "00:06:30", "Purchase", "acme", 10),
    ("s3", 3, "00:10:00", "view", "foo-bar", 20),
    ("s3", 3, "00:11:00", "view", "foo-bar", 20),
    ("s3", 4, "00:40:00", "purchase", "foo-bar", None),
    ("s4", 5, None, "view", "acme", 11),
    ("s5", None, "01:00:00", "view", "acme", 11),
    ("s5", None, "01:15:00", "remove_from_cart", "acme", 11),
    ("s6", 6, "02:00:00", None, "acme", 10),
    ("s6", 6, "02:30:00", None, "acme", 10),
    (None, 7, "03:00:00", "purchase", "ACME", 10),
    (None, 7, "03:01:00", "purchase", "acme", 10),
]


@pytest.fixture(scope="session")
def session_events(spark):
    rows = [
        (ts(t), et, pid, "1", "home.lamp", brand, 9.5, uid, sess)
        for sess, uid, t, et, brand, pid in SESSION_ROWS
    ]
    return events_frame(spark, rows)
