"""Dashboard figures: event counts, session KPIs, rankings and the histogram.

Event types are matched exactly (case-sensitive, untrimmed).  Rankings group
by the raw brand text, so ``acme`` and ``ACME`` are two rows that may share a
title-cased label.  Ties are broken on the raw keys so results are stable.
Top-k lists are planned as ``TakeOrderedAndProject``: each partition keeps
its own k best and only k rows per partition reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import title_case
from shopflow.operators.cleaning import CLEAN_EVENTS_CTE
from shopflow.operators.sessions import SESSION_SUMMARY_CTE

VIEW, CART, PURCHASE = "view", "cart", "purchase"
TOP_K = 10

# Session duration buckets: label and exclusive upper bound in minutes; the
# last bucket is open and also takes unknown durations.
DURATION_BUCKETS = [
    ("0-1 Mins", 1.0),
    ("1-5 Mins", 5.0),
    ("5-15 Mins", 15.0),
    ("15-30 Mins", 30.0),
    ("30+ Mins", None),
]
BUCKET_LABELS = [label for label, _ in DURATION_BUCKETS]


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def event_kpis(events: DataFrame) -> DataFrame:
    """One row of view, cart and purchase counts; zeros on empty input."""
    return events.agg(
        F.count_if(_is_type(VIEW)).alias("views"),
        F.count_if(_is_type(CART)).alias("carts"),
        F.count_if(_is_type(PURCHASE)).alias("purchases"),
    )


def session_kpis(summary: DataFrame) -> DataFrame:
    """Mean duration, summary row count and purchase conversion in percent.

    A session shared by two users counts twice, as it has two rows.  The
    conversion rate is 0.0 on an empty summary and the mean is NULL.
    """
    return summary.agg(
        F.avg("session_duration_minutes").alias("avg_duration"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("has_purchase_event")) * F.lit(100.0), F.count(F.lit(1))),
            F.lit(0.0),
        ).alias("conversion_rate"),
    )


def count_by(events: DataFrame, keys: list[str], event_type: str, count_name: str) -> DataFrame:
    """Rows of one exact event type counted per raw key."""
    return events.where(_is_type(event_type)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def purchases_by_brand(events: DataFrame) -> DataFrame:
    return count_by(events, ["brand"], PURCHASE, "purchase_count")


def purchases_by_product(events: DataFrame) -> DataFrame:
    return count_by(events, ["brand", "product_id"], PURCHASE, "purchase_count")


def top_brands(events: DataFrame, event_type: str = PURCHASE, k: int = TOP_K) -> DataFrame:
    """The k brands with the most events of a type, labelled in title case."""
    count_name = f"{event_type}_count"
    return rank_brands(count_by(events, ["brand"], event_type, count_name), count_name, k)


def rank_brands(counts: DataFrame, count_name: str, k: int = TOP_K) -> DataFrame:
    """Top k of per-brand counts, ties by raw brand, labelled in title case."""
    top = counts.orderBy(F.col(count_name).desc(), F.col("brand").asc_nulls_last()).limit(k)
    return top.select(title_case(F.col("brand")).alias("brand"), F.col(count_name))


def product_label(brand: Column, product_id: Column) -> Column:
    """``<brand> - <id>``; NULL when the id is NULL."""
    return F.concat(brand, F.lit(" - "), product_id.cast("string"))


def top_products(events: DataFrame, event_type: str = PURCHASE, k: int = TOP_K) -> DataFrame:
    """The k (brand, product) pairs with the most events of a type."""
    count_name = f"{event_type}_count"
    return rank_products(count_by(events, ["brand", "product_id"], event_type, count_name), count_name, k)


def rank_products(counts: DataFrame, count_name: str, k: int = TOP_K) -> DataFrame:
    """Top k of per-(brand, product) counts, labelled ``<brand> - <id>``."""
    top = counts.orderBy(
        F.col(count_name).desc(),
        F.col("brand").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
    ).limit(k)
    return top.select(
        product_label(F.col("brand"), F.col("product_id")).alias("product_label"), F.col(count_name)
    )


def duration_bucket(minutes: Column) -> Column:
    """The bucket label of a duration; NULL durations fall in the open bucket."""
    expr = None
    for label, upper in DURATION_BUCKETS:
        if upper is None:
            return expr.otherwise(F.lit(label))
        cond = minutes < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def session_duration_buckets(summary: DataFrame) -> DataFrame:
    return summary.select(
        "user_session",
        "user_id",
        "session_duration_minutes",
        duration_bucket(F.col("session_duration_minutes")).alias("duration_bucket"),
    )


def duration_distribution(summary: DataFrame) -> DataFrame:
    """Summary rows per duration bucket, in bucket order; empty buckets omitted."""
    labels = F.array(*[F.lit(x) for x in BUCKET_LABELS])
    return (
        summary.groupBy(duration_bucket(F.col("session_duration_minutes")).alias("duration_bucket"))
        .agg(F.count(F.lit(1)).alias("session_count"))
        .orderBy(F.array_position(labels, F.col("duration_bucket")))
    )


def title_case_brands(events: DataFrame) -> DataFrame:
    """Every distinct raw brand beside its display label."""
    return events.select("brand").distinct().select("brand", title_case(F.col("brand")).alias("brand_title"))


def dashboard_figures(events: DataFrame, summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every dashboard figure as one long (metric, label, value) table.

    The events are scanned once: one aggregate per (event type, brand,
    product) feeds the event counts and both rankings.  The branches read it
    with conditional sums rather than filters, so the aggregate stays one
    shared exchange.  All figures derive from the same ``events`` DataFrame,
    whose file listing is fixed when it is created, and are returned as one
    DataFrame, so one action computes them from one state of the data.
    """
    typed = events.groupBy("event_type", "brand", "product_id").agg(F.count(F.lit(1)).alias("n"))

    def of_type(name: str) -> Column:
        return F.when(F.col("event_type") == F.lit(name), F.col("n")).otherwise(F.lit(0))

    purchases = of_type(PURCHASE)
    brands = typed.groupBy("brand").agg(F.sum(purchases).alias("purchase_count")).where(F.col("purchase_count") > 0)
    products = (
        typed.groupBy("brand", "product_id")
        .agg(F.sum(purchases).alias("purchase_count"))
        .where(F.col("purchase_count") > 0)
    )
    counts = typed.agg(
        *[F.coalesce(F.sum(of_type(t)), F.lit(0)).cast("double").alias(t) for t in (VIEW, CART, PURCHASE)]
    ).select(F.expr(f"stack(3, 'views', {VIEW}, 'carts', {CART}, 'purchases', {PURCHASE}) AS (metric, value)"))
    skpis = session_kpis(summary).select(
        F.expr(
            "stack(3, 'avg_duration', avg_duration, 'total_sessions', CAST(total_sessions AS DOUBLE), "
            "'conversion_rate', conversion_rate) AS (metric, value)"
        )
    )
    null_label = F.lit(None).cast("string").alias("label")
    parts = [
        counts.select("metric", null_label, "value"),
        skpis.select("metric", null_label, "value"),
        rank_brands(brands, "purchase_count", k).select(
            F.lit("top_brand").alias("metric"), F.col("brand").alias("label"), F.col("purchase_count").cast("double").alias("value")
        ),
        rank_products(products, "purchase_count", k).select(
            F.lit("top_product"), F.col("product_label"), F.col("purchase_count").cast("double")
        ),
        duration_distribution(summary).select(
            F.lit("duration_bucket"), F.col("duration_bucket"), F.col("session_count").cast("double")
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


# Reference queries for DuckDB over ``shop_events``.
_TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all({col}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
    "lambda x: CASE WHEN regexp_matches(x, '^[\\p{{L}}\\p{{N}}]') "
    "THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')"
)


def title_case_sql(col: str) -> str:
    """The title-case rule as a DuckDB expression."""
    return _TITLE_CASE_SQL.format(col=col)


EVENT_KPIS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT CAST(count_if(event_type = 'view') AS BIGINT) AS views,
       CAST(count_if(event_type = 'cart') AS BIGINT) AS carts,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
FROM clean_events
"""

SESSION_KPIS_SQL = f"""
WITH {SESSION_SUMMARY_CTE}
SELECT avg(session_duration_minutes) AS avg_duration,
       CAST(count(*) AS BIGINT) AS total_sessions,
       coalesce(100.0::DOUBLE * count_if(has_purchase_event) / nullif(count(*), 0), 0.0)
         AS conversion_rate
FROM session_summary
"""

PURCHASES_BY_BRAND_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT brand, CAST(count(*) AS BIGINT) AS purchase_count
FROM clean_events WHERE event_type = 'purchase' GROUP BY brand
"""

PURCHASES_BY_PRODUCT_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT brand, product_id, CAST(count(*) AS BIGINT) AS purchase_count
FROM clean_events WHERE event_type = 'purchase' GROUP BY brand, product_id
"""


def top_brands_sql(event_type: str = PURCHASE, k: int = TOP_K) -> str:
    return f"""
WITH {CLEAN_EVENTS_CTE},
counts AS (SELECT brand, count(*) AS n FROM clean_events
           WHERE event_type = '{event_type}' GROUP BY brand)
SELECT {title_case_sql('brand')} AS brand, CAST(n AS BIGINT) AS {event_type}_count
FROM counts ORDER BY n DESC, counts.brand ASC LIMIT {k}
"""


def top_products_sql(event_type: str = PURCHASE, k: int = TOP_K) -> str:
    return f"""
WITH {CLEAN_EVENTS_CTE},
counts AS (SELECT brand, product_id, count(*) AS n FROM clean_events
           WHERE event_type = '{event_type}' GROUP BY brand, product_id)
SELECT brand || ' - ' || CAST(product_id AS VARCHAR) AS product_label,
       CAST(n AS BIGINT) AS {event_type}_count
FROM counts ORDER BY n DESC, brand ASC, product_id ASC NULLS LAST LIMIT {k}
"""


TOP_BRANDS_SQL = top_brands_sql()
TOP_THREE_PURCHASED_BRANDS_SQL = top_brands_sql(k=3)
TOP_PRODUCTS_SQL = top_products_sql()
TOP_FIVE_VIEWED_PRODUCTS_SQL = top_products_sql(VIEW, 5)

_BUCKET_CASE_SQL = """CASE WHEN session_duration_minutes < 1 THEN '0-1 Mins'
            WHEN session_duration_minutes < 5 THEN '1-5 Mins'
            WHEN session_duration_minutes < 15 THEN '5-15 Mins'
            WHEN session_duration_minutes < 30 THEN '15-30 Mins'
            ELSE '30+ Mins' END"""

DURATION_DISTRIBUTION_SQL = f"""
WITH {SESSION_SUMMARY_CTE}
SELECT {_BUCKET_CASE_SQL} AS duration_bucket, CAST(count(*) AS BIGINT) AS session_count
FROM session_summary GROUP BY 1
ORDER BY list_position(['0-1 Mins', '1-5 Mins', '5-15 Mins', '15-30 Mins', '30+ Mins'], duration_bucket)
"""

SESSION_DURATION_BUCKETS_SQL = f"""
WITH {SESSION_SUMMARY_CTE}
SELECT user_session, user_id, session_duration_minutes, {_BUCKET_CASE_SQL} AS duration_bucket
FROM session_summary
"""

TITLE_CASE_BRANDS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT brand, {title_case_sql('brand')} AS brand_title
FROM (SELECT DISTINCT brand FROM clean_events)
"""
