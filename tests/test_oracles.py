"""Each query against its DuckDB reference query, as multisets."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from shopflow.operators import baskets, behaviour, cleaning, metrics, prices, quality, sessions, sketches, steps, trends
from shopflow.plans import ingest, reports
from tests.conftest import data_dir

CASES = [
    ("clean_events", reports.clean_events, cleaning.CLEAN_EVENTS_SQL),
    ("session_summary", reports.summary, sessions.SESSION_SUMMARY_SQL),
    ("session_bounds", reports.session_bounds, sessions.SESSION_BOUNDS_SQL),
    ("session_totals", reports.session_totals, sessions.SESSION_TOTALS_SQL),
    ("shared_sessions", reports.shared_sessions, sessions.SHARED_SESSIONS_SQL),
    ("gap_sessions", reports.gap_sessions, sessions.GAP_SESSIONS_SQL),
    ("latest_sessions", reports.latest_sessions, sessions.LATEST_SESSIONS_SQL),
    ("event_kpis", reports.event_kpis, metrics.EVENT_KPIS_SQL),
    ("session_kpis", reports.session_kpis, metrics.SESSION_KPIS_SQL),
    ("top_brands", reports.top_brands, metrics.TOP_BRANDS_SQL),
    ("top_products", reports.top_products, metrics.TOP_PRODUCTS_SQL),
    ("top_five_viewed_products", reports.top_five_viewed_products, metrics.TOP_FIVE_VIEWED_PRODUCTS_SQL),
    ("duration_distribution", reports.duration_distribution, metrics.DURATION_DISTRIBUTION_SQL),
    ("title_case_brands", reports.title_case_brands, metrics.TITLE_CASE_BRANDS_SQL),
    ("purchases_by_product", reports.purchases_by_product, metrics.PURCHASES_BY_PRODUCT_SQL),
    ("event_counts_by_type", reports.event_counts_by_type, behaviour.EVENT_COUNTS_BY_TYPE_SQL),
    ("daily_event_kpis", reports.daily_event_kpis, behaviour.DAILY_EVENT_KPIS_SQL),
    ("hourly_traffic_profile", reports.hourly_traffic_profile, behaviour.HOURLY_TRAFFIC_PROFILE_SQL),
    ("session_funnel", reports.session_funnel, behaviour.SESSION_FUNNEL_SQL),
    ("brand_funnel_by_day", reports.brand_funnel_by_day, steps.BRAND_FUNNEL_BY_DAY_SQL),
    ("bought_together", reports.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    ("price_history", reports.price_history, prices.PRICE_HISTORY_SQL),
    ("session_price_mix", reports.session_price_mix, prices.PRICE_BANDS_BEFORE_PURCHASE_SQL),
    ("cohort_retention", reports.cohort_retention, trends.COHORT_RETENTION_SQL),
    ("traffic_baseline", reports.traffic_baseline, trends.TRAFFIC_BASELINE_SQL),
    ("cart_abandonment", reports.cart_abandonment, behaviour.CART_ABANDONMENT_SQL),
    ("bounce_sessions", reports.bounce_sessions, behaviour.BOUNCE_SESSIONS_SQL),
    ("brand_conversion", reports.brand_conversion, behaviour.BRAND_CONVERSION_SQL),
    ("category_purchases_rollup", reports.category_purchases_rollup, behaviour.CATEGORY_PURCHASES_ROLLUP_SQL),
    ("top_products_per_category", reports.top_products_per_category, behaviour.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("daily_top_brands", reports.daily_top_brands, behaviour.DAILY_TOP_BRANDS_SQL),
    ("user_activity", reports.user_activity, behaviour.USER_ACTIVITY_SQL),
    ("repeat_purchasers", reports.repeat_purchasers, behaviour.REPEAT_PURCHASERS_SQL),
    ("daily_session_kpis", reports.daily_session_kpis, behaviour.DAILY_SESSION_KPIS_SQL),
    ("brand_revenue", reports.brand_revenue, behaviour.BRAND_REVENUE_SQL),
    ("category_price_stats", reports.category_price_stats, behaviour.CATEGORY_PRICE_STATS_SQL),
    ("time_to_purchase", reports.time_to_purchase, behaviour.TIME_TO_PURCHASE_SQL),
    ("event_transitions", reports.event_transitions, behaviour.EVENT_TRANSITIONS_SQL),
    ("duration_percentiles", reports.duration_percentiles, sketches.DURATION_PERCENTILES_SQL),
    ("repeated_event_rows", ingest.repeated_event_rows, quality.REPEATED_EVENT_ROWS_SQL),
    ("replayed_messages", ingest.replayed_messages, quality.REPLAYED_MESSAGES_SQL),
    ("topic_offset_ranges", ingest.topic_offset_ranges, quality.TOPIC_OFFSET_RANGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["shop_events", "event_messages", "event_csv_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert _rows(df.collect()) == _rows(cur.fetchall())
