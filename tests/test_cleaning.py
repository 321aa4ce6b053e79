from pyspark.sql import functions as F

from shopflow.operators.cleaning import clean_events, rejected_events
from shopflow.schema import EVENT_COLUMNS
from tests.conftest import events_frame, ts


def _row(code, brand):
    return (ts("00:00:00"), "view", 10, "1", code, brand, 9.5, 1, "s1")


def test_cleaning_rule_and_reasons(spark):
    # Made-up rows with dirty category codes and brands.
    cases = [
        ("home.lamp", "acme", None),
        ("home.lamp", '"NaN"', "brand_marker"),
        ('"NaN"', "acme", "category_code_marker"),
        ("home.lamp", None, "brand_null"),
        (None, None, "category_code_null"),
        ("home.lamp", "NaN", None),
        ("home.lamp", ' "NaN" ', "brand_marker"),
        ("home.lamp", "", None),
        ("home.lamp", " acme ", None),
        ("home.lamp", '\t"NaN"', None),
        ('  "NaN"', None, "category_code_marker"),
    ]
    df = events_frame(spark, [_row(c, b) for c, b, _ in cases])
    kept = sorted((r.category_code, r.brand) for r in clean_events(df).collect())
    assert kept == sorted((c, b) for c, b, reason in cases if reason is None)
    reasons = sorted((r.category_code or "", r.brand or "", r.reject_reason) for r in rejected_events(df).collect())
    assert reasons == sorted((c or "", b or "", reason) for c, b, reason in cases if reason is not None)


def test_cleaning_laws(spark):
    rows = [_row("a", b) for b in ["x", '"NaN"', None, "x", "x"]]
    df = events_frame(spark, rows)
    once = clean_events(df)
    assert sorted(once.collect()) == sorted(clean_events(once).collect())
    back = clean_events(df).unionByName(rejected_events(df).select(*EVENT_COLUMNS))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert clean_events(df).where(F.col("brand") == "x").count() == 3
