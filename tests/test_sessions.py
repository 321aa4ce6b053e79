import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import sessions
from shopflow.schema import SUMMARY_COLUMNS
from tests.conftest import events_frame, ts


def test_session_summary_two_grains(session_events):
    rows = {(r.user_session, r.user_id): r for r in sessions.session_summary(session_events).collect()}
    expected = {
        ("s1", 1): (5.0, 3, True, True),
        ("s2", 2): (0.5, 2, False, False),
        ("s3", 3): (1.0, 3, False, True),
        ("s3", 4): (0.0, 3, False, True),
        ("s4", 5): (None, 1, False, False),
        ("s5", None): (15.0, 2, False, False),
        ("s6", 6): (30.0, 2, False, False),
    }
    assert set(rows) == set(expected)
    for key, (minutes, total, cart, purchase) in expected.items():
        r = rows[key]
        assert r.session_duration_minutes == (None if minutes is None else pytest.approx(minutes))
        assert (r.total_events, r.has_cart_event, r.has_purchase_event) == (total, cart, purchase)
    assert list(sessions.session_summary(session_events).columns) == SUMMARY_COLUMNS


def test_newest_first_and_latest(session_events):
    summary = sessions.session_summary(session_events)
    order = [(r.user_session, r.user_id) for r in sessions.sessions_newest_first(summary).collect()]
    assert order == [("s4", 5), ("s6", 6), ("s5", None), ("s3", 4), ("s3", 3), ("s2", 2), ("s1", 1)]
    assert [(r.user_session, r.user_id) for r in sessions.latest_sessions(summary).collect()] == order[:5]


def test_shared_sessions(session_events):
    rows = [tuple(r) for r in sessions.shared_sessions(session_events).collect()]
    assert rows == [("s3", 2, 3)]


def test_event_order_numbers_each_session(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(400):
        sess = rng.choice(["hot", "hot", "hot", "a", "b", None])
        t = None if rng.random() < 0.1 else base + dt.timedelta(seconds=rng.randint(0, 20000))
        rows.append((t, "view", i % 7, "1", "c", "b", 1.0, 1, sess))
    rows += rows[:30]
    df = events_frame(spark, rows)
    out = sessions.event_order(df, bucket_seconds=60, null_spread=4).collect()
    assert len(out) == len(rows)
    by_session = {}
    for r in out:
        by_session.setdefault(r.user_session, []).append((r.event_order, r.event_time))
    for items in by_session.values():
        items.sort()
        assert [o for o, _ in items] == list(range(1, len(items) + 1))
        times = [t for _, t in items]
        known = [t for t in times if t is not None]
        assert known == sorted(known)
        assert times[len(known):] == [None] * (len(times) - len(known))


def _gap_sessions_brute(rows, gap=dt.timedelta(minutes=30)):
    per_user = {}
    for r in rows:
        if r[7] is not None and r[0] is not None:
            per_user.setdefault(r[7], []).append(r[0])
    out = set()
    for user, times in per_user.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev >= gap:
                out.add((user, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        out.add((user, start, prev, count))
    return out


def test_gap_sessions_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 5, 1)
    rows = []
    for _ in range(600):
        user = rng.choice([1, 2, 3, None])
        step = rng.choice([0, 60, 29 * 60, 30 * 60, 31 * 60, 7200])
        rows.append((base + dt.timedelta(seconds=rng.randint(0, 40) * step // 10 + rng.randint(0, 3)), "view", 1, "1", "c", "b", 1.0, user, "s"))
    rows.append((None, "view", 1, "1", "c", "b", 1.0, 1, "s"))
    rows += rows[:20]
    got = {tuple(r) for r in sessions.gap_sessions(events_frame(spark, rows)).collect()}
    assert got == _gap_sessions_brute(rows)


def test_merge_equals_rebuild(spark, session_events):
    old = session_events.where(F.col("event_time").isNull() | (F.col("event_time") < F.lit(ts("00:30:00"))))
    new = session_events.subtract(old)
    stored = sessions.session_summary(old)
    merged = sessions.merge_session_summary(stored, new)
    full = sessions.session_summary(session_events)
    assert sorted(merged.collect(), key=repr) == sorted(full.collect(), key=repr)
