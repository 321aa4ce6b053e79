import math
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import sketches
from shopflow.plans import reports
from tests.conftest import data_dir, events_frame


def test_approx_distinct_within_bounds(spark):
    events = reports.cleaned(spark, data_dir("odd"))
    approx = {r.event_date: r.approx_users for r in sketches.approx_daily_users(events).collect()}
    exact = {
        r.d: r.n
        for r in events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("d"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n and approx[d] >= 1


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(11)
    values = [rng.choice([0, 0, 0, rng.randint(0, 10**12)]) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = sketches.exact_percentiles_micros(df, "v", (0.5, 0.9, 0.99, 1.0), digit_bits=8)
    known = sorted(v for v in values if v is not None)
    want = [known[math.ceil(q * len(known)) - 1] for q in (0.5, 0.9, 0.99, 1.0)]
    assert got == want
    empty = spark.createDataFrame([(None,)], "v bigint")
    assert sketches.exact_percentiles_micros(empty, "v") == [None, None, None]


def test_approx_percentiles_rank_error(spark):
    summary = reports.summary(spark, data_dir("sf0.01"))
    durations = sorted(r[0] for r in summary.select("session_duration_minutes").collect() if r[0] is not None)
    row = sketches.approx_duration_percentiles(summary).first()
    for q, v in zip((0.5, 0.9, 0.99), row):
        share = sum(1 for d in durations if d <= v) / len(durations)
        assert v in durations and abs(share - q) <= 0.01 or v == durations[math.ceil(q * len(durations)) - 1]


def test_top_products_are_found_within_bounds(spark):
    rng = random.Random(2)
    items = [n for n in range(1, 60) for _ in range(10 * n)] + [rng.randint(100, 50_000) for _ in range(20_000)]
    rng.shuffle(items)
    rows = [(None, "purchase", i, "1", "c", "b", 1.0, 1, "s") for i in items] + [(None, "view", 77, "1", "c", "b", 1.0, 1, "s")] * 900
    events = events_frame(spark, rows).repartition(7)
    got = {r.product_id: r.est_purchases for r in sketches.approx_top_products(events).collect()}
    n = len(items)
    for item in set(items) | set(got):
        true = items.count(item) if item < 100 or item in got else 0
        assert item in got or true < 0.01 * n
        assert item not in got or (true >= 0.005 * n and abs(got[item] - true) <= 0.005 * n)
    assert len(got) > 10
    assert sketches.approx_top_products(events.limit(0)).collect() == []


def test_sample_sessions_is_whole_and_repeatable(spark):
    events = reports.cleaned(spark, data_dir("sf0.01"))
    a = sketches.sample_sessions(events, 0.05, seed=1)
    b = sketches.sample_sessions(events, 0.05, seed=1)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    sampled = {r.user_session for r in a.select("user_session").distinct().collect()}
    total = events.where(F.col("user_session").isNotNull()).select("user_session").distinct().count()
    assert abs(len(sampled) - 0.05 * total) <= 4 * math.sqrt(0.05 * 0.95 * total) + 1
    whole = events.where(F.col("user_session").isin(list(sampled))).count()
    assert a.count() == whole
