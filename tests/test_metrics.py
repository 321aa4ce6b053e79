import pytest
from pyspark.sql import functions as F

from shopflow.functions.text import title_case
from shopflow.operators import metrics, sessions
from shopflow.schema import EVENT_SCHEMA, SUMMARY_SCHEMA


def test_event_and_session_kpis(session_events):
    assert tuple(metrics.event_kpis(session_events).first()) == (6, 1, 4)
    summary = sessions.session_summary(session_events)
    k = metrics.session_kpis(summary).first()
    assert k.total_sessions == 7
    assert k.avg_duration == pytest.approx(8.583333, abs=1e-6)
    assert k.conversion_rate == pytest.approx(42.857143, abs=1e-6)
    hist = [tuple(r) for r in metrics.duration_distribution(summary).collect()]
    assert hist == [("0-1 Mins", 2), ("1-5 Mins", 1), ("5-15 Mins", 1), ("15-30 Mins", 1), ("30+ Mins", 2)]


def test_rankings_group_raw_brands(session_events):
    assert [tuple(r) for r in metrics.top_brands(session_events).collect()] == [
        ("Acme", 2),
        ("Acme", 1),
        ("Foo-Bar", 1),
    ]
    assert [tuple(r) for r in metrics.top_products(session_events).collect()] == [
        ("acme - 10", 2),
        ("ACME - 10", 1),
        (None, 1),
    ]


def test_empty_input(spark):
    events = spark.createDataFrame([], EVENT_SCHEMA)
    summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    assert tuple(metrics.event_kpis(events).first()) == (0, 0, 0)
    assert tuple(metrics.session_kpis(summary).first()) == (None, 0, 0.0)
    assert metrics.top_brands(events).count() == 0
    assert metrics.duration_distribution(summary).count() == 0


def test_title_case_examples(spark):
    cases = {
        "foo-bar": "Foo-Bar",
        "a.b c": "A.B C",
        "x_y": "X_Y",
        "o'neil": "O'Neil",
        "ABC def": "Abc Def",
        "3m": "3m",
        "élan-vital": "Élan-Vital",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.t for r in df.select("b", title_case(F.col("b")).alias("t")).collect()}
    assert got == cases
    twice = df.select(title_case(title_case(F.col("b"))).alias("t"), title_case(F.col("b")).alias("u"))
    assert all(r.t == r.u for r in twice.collect())


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.999, 1.0, 4.99, 5.0, 15.0, 29.9, 30.0, None]], "d double")
    got = [r.b for r in df.select(metrics.duration_bucket(F.col("d")).alias("b")).collect()]
    assert got == ["0-1 Mins", "0-1 Mins", "1-5 Mins", "1-5 Mins", "5-15 Mins", "15-30 Mins", "15-30 Mins", "30+ Mins", "30+ Mins"]


def test_dashboard_figures_equal_separate_queries(spark):
    from shopflow.plans import reports
    from tests.conftest import data_dir

    events = reports.cleaned(spark, data_dir("odd"))
    summary = sessions.session_summary(events)
    got = sorted((r.metric, r.label, round(r.value, 9) if r.value is not None else None) for r in metrics.dashboard_figures(events, summary).collect())
    k = metrics.event_kpis(events).first()
    s = metrics.session_kpis(summary).first()
    want = [("views", None, k.views), ("carts", None, k.carts), ("purchases", None, k.purchases),
            ("avg_duration", None, s.avg_duration), ("total_sessions", None, s.total_sessions),
            ("conversion_rate", None, s.conversion_rate)]
    want += [("top_brand", r.brand, r.purchase_count) for r in metrics.top_brands(events).collect()]
    want += [("top_product", r.product_label, r.purchase_count) for r in metrics.top_products(events).collect()]
    want += [("duration_bucket", r.duration_bucket, r.session_count) for r in metrics.duration_distribution(summary).collect()]
    assert got == sorted((m, l, round(float(v), 9) if v is not None else None) for m, l, v in want)
    plan = metrics.dashboard_figures(events, summary)
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_title_case_keeps_letters_that_would_grow(spark):
    names = ["\u00dfab", "a\u0130B", "\u0130stanbul", "\ufb01ne"]
    df = spark.createDataFrame([(n,) for n in names], "b string").select("b", title_case(F.col("b")).alias("t"))
    rows = df.select("b", "t", title_case(F.col("t")).alias("again")).collect()
    assert {r.b: r.t for r in rows} == dict(zip(names, ["\u00dfab", "A\u0130b", "\u0130stanbul", "\ufb01ne"], strict=True))
    assert all(r.t == r.again for r in rows)
