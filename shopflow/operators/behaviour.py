"""Shopper behaviour: daily and hourly traffic, funnels, conversion, rollups.

All inputs are cleaned events.  Event types match exactly.  Where a key can
be hot (the lost-session id, crawler users), events are first reduced by a
partial aggregate on a finer key before anything is shuffled on the coarse
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timeparse import event_date, hour_of_day, minutes_between
from shopflow.operators.cleaning import CLEAN_EVENTS_CTE
from shopflow.operators.metrics import CART, PURCHASE, VIEW
from shopflow.operators.sessions import SESSION_SUMMARY_CTE, session_totals
from shopflow.operators.steps import steps_in_order


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def _type_counts() -> list[Column]:
    return [
        F.count_if(_is_type(VIEW)).alias("views"),
        F.count_if(_is_type(CART)).alias("carts"),
        F.count_if(_is_type(PURCHASE)).alias("purchases"),
    ]


def _percent(part: Column, whole: Column) -> Column:
    """100 x part / whole; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole)


def event_counts_by_type(events: DataFrame) -> DataFrame:
    """Rows per raw event type (NULL is a group; case and spaces distinguish)."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def daily_event_kpis(events: DataFrame) -> DataFrame:
    """View, cart and purchase counts per UTC event date; late rows count on their date."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(event_date(F.col("event_time")).alias("event_date"))
        .agg(*_type_counts())
    )


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Rows per UTC hour of day and raw event type, all days together."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(hour_of_day(F.col("event_time")).alias("hour_of_day"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching view, cart and purchase, and those passing them in order.

    A session passes in order when it has a view at t1, a cart at t2 >= t1 and
    a purchase at t3 >= t2.
    """
    names = ["sessions", "with_view", "with_cart", "with_purchase", "ordered_funnel"]
    per_session = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(*_type_counts())
    reached = per_session.agg(F.count(F.lit(1)), *[F.count_if(F.col(c) > 0) for c in ("views", "carts", "purchases")], F.lit(0))
    in_order = steps_in_order(events, ["user_session"]).agg(*[F.lit(0)] * 4, F.count_if(F.size("times") == 3))
    return reached.toDF(*names).union(in_order.toDF(*names)).agg(*[F.sum(n).alias(n) for n in names])


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Sessions that carted, those that never purchased, and the share in percent."""
    totals = session_totals(events)
    abandoned = F.col("has_cart_event") & ~F.col("has_purchase_event")
    return totals.agg(
        F.count_if(F.col("has_cart_event")).alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned_sessions"),
    ).select(
        "cart_sessions",
        "abandoned_sessions",
        F.coalesce(_percent(F.col("abandoned_sessions"), F.col("cart_sessions")), F.lit(0.0)).alias(
            "abandonment_rate"
        ),
    )


def bounce_sessions(events: DataFrame) -> DataFrame:
    """Sessions, single-event sessions and their share in percent."""
    totals = session_totals(events)
    return totals.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("total_events") == 1).alias("bounces"),
    ).select(
        "sessions",
        "bounces",
        F.coalesce(_percent(F.col("bounces"), F.col("sessions")), F.lit(0.0)).alias("bounce_rate"),
    )


def session_size_histogram(events: DataFrame) -> DataFrame:
    """Sessions per number of events."""
    return (
        session_totals(events)
        .groupBy("total_events")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def brand_conversion(events: DataFrame) -> DataFrame:
    """Per raw brand: views, carts, purchases and purchases per view in percent."""
    return events.groupBy("brand").agg(*_type_counts()).withColumn(
        "purchase_rate", _percent(F.col("purchases"), F.col("views"))
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """Per product id, whatever its brands: views, carts, purchases and rate."""
    return (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*_type_counts())
        .withColumn("purchase_rate", _percent(F.col("purchases"), F.col("views")))
    )


def category_purchases_rollup(events: DataFrame) -> DataFrame:
    """Purchases per category code, subtotals per top-level category and a total.

    Events are reduced to one row per code first; the rollup expands that
    small result, not the events.
    """
    per_code = (
        events.where(_is_type(PURCHASE))
        .groupBy(
            F.substring_index(F.col("category_code"), ".", 1).alias("top_level"),
            "category_code",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_code.rollup("top_level", "category_code").agg(
        F.sum("n").cast("bigint").alias("purchase_count")
    )


def top_products_per_category(events: DataFrame, k: int = 3) -> DataFrame:
    """The k most purchased products of each raw category code.

    The rank filter on ``row_number`` lets Spark insert a per-partition group
    limit before the shuffle, so only k rows per code and partition move.
    """
    counts = (
        events.where(_is_type(PURCHASE))
        .groupBy("category_code", "product_id")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    rank = Window.partitionBy("category_code").orderBy(
        F.col("purchase_count").desc(), F.col("product_id").asc_nulls_last()
    )
    return (
        counts.withColumn("rank_in_category", F.row_number().over(rank))
        .where(F.col("rank_in_category") <= k)
        .select("category_code", "rank_in_category", "product_id", "purchase_count")
    )


def daily_top_brands(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most purchased raw brands of each UTC date, ties by brand."""
    counts = (
        events.where(_is_type(PURCHASE) & F.col("event_time").isNotNull())
        .groupBy(event_date(F.col("event_time")).alias("event_date"), "brand")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    rank = Window.partitionBy("event_date").orderBy(
        F.col("purchase_count").desc(), F.col("brand").asc_nulls_last()
    )
    return (
        counts.withColumn("rank_in_day", F.row_number().over(rank))
        .where(F.col("rank_in_day") <= k)
        .select("event_date", "rank_in_day", "brand", "purchase_count")
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: distinct sessions, events, purchases, first and last seen.

    Reduced to (user, session) first, so a crawler's events never meet in
    one task before the partial aggregate.
    """
    pairs = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is_type(PURCHASE)).alias("p"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return pairs.groupBy("user_id").agg(
        F.count("user_session").alias("session_count"),
        F.sum("n").cast("bigint").alias("event_count"),
        F.sum("p").cast("bigint").alias("purchase_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def repeat_purchasers(events: DataFrame) -> DataFrame:
    """Users with purchases in at least two distinct sessions."""
    pairs = (
        events.where(
            F.col("user_id").isNotNull() & F.col("user_session").isNotNull() & _is_type(PURCHASE)
        )
        .groupBy("user_id", "user_session")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_sessions"),
            F.sum("n").cast("bigint").alias("purchase_count"),
        )
        .where(F.col("purchase_sessions") >= 2)
    )


def daily_session_kpis(summary: DataFrame) -> DataFrame:
    """Session summary figures per UTC date of session start."""
    return (
        summary.where(F.col("session_start").isNotNull())
        .groupBy(event_date(F.col("session_start")).alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.avg("session_duration_minutes").alias("avg_duration"),
            _percent(F.count_if(F.col("has_purchase_event")), F.count(F.lit(1))).alias("conversion_rate"),
        )
    )


def brand_revenue(events: DataFrame) -> DataFrame:
    """Per raw brand: purchases and the sum of their prices (NaN propagates)."""
    return (
        events.where(_is_type(PURCHASE))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("price").alias("revenue"))
    )


def category_price_stats(events: DataFrame) -> DataFrame:
    """Views per raw category code with min, max and mean of known prices."""
    known = F.when(~F.isnan("price"), F.col("price"))
    return (
        events.where(_is_type(VIEW))
        .groupBy("category_code")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min(known).alias("min_price"),
            F.max(known).alias("max_price"),
            F.avg(known).alias("avg_price"),
        )
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Minutes from a session's first cart to its first purchase at or after it."""
    cart, purchase = F.col("times")[0], F.col("times")[1]
    return steps_in_order(events, ["user_session"], (CART, PURCHASE)).where(F.size("times") == 2).select(
        "user_session",
        cart.alias("first_cart_time"),
        purchase.alias("first_purchase_time"),
        minutes_between(cart, purchase).alias("minutes_to_purchase"),
    )


def event_transitions(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """How often one raw event type directly follows another within a session.

    Rows are ordered by time, then type (NULL last).  A window over a whole
    session would put the lost-session id in one task, so transitions are
    found in two parts: inside (session, minute) buckets with a window, and
    across buckets by pairing each bucket's last type with the next bucket's
    first type, over the small table of one row per bucket.
    """
    bucket_us = bucket_seconds * 1_000_000
    rows = events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_session",
        "event_time",
        "event_type",
        F.floor(F.unix_micros("event_time") / bucket_us).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("user_session", "_bucket").orderBy(
        F.col("event_time").asc(), F.col("event_type").asc_nulls_last()
    )
    ordered = rows.withColumn("_prev", F.lag("event_type").over(in_bucket)).withColumn(
        "_pos", F.row_number().over(in_bucket)
    )
    inner = ordered.where(F.col("_pos") > 1).select(
        F.col("_prev").alias("from_type"), F.col("event_type").alias("to_type")
    )
    # Order key of a row: time, then non-NULL types before NULL, then type.
    key = F.struct(F.col("event_time"), F.col("event_type").isNull(), F.col("event_type"))
    ends = rows.groupBy("user_session", "_bucket").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    across_w = Window.partitionBy("user_session").orderBy("_bucket")
    across = (
        ends.withColumn("_prev_last", F.lag(F.col("_last")).over(across_w))
        .where(F.col("_prev_last").isNotNull())
        .select(
            F.col("_prev_last.event_type").alias("from_type"),
            F.col("_first.event_type").alias("to_type"),
        )
    )
    return (
        inner.unionByName(across)
        .groupBy("from_type", "to_type")
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )


# Reference queries for DuckDB over ``shop_events``.
EVENT_COUNTS_BY_TYPE_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count FROM clean_events GROUP BY event_type
"""

_TYPE_COUNTS_SQL = """CAST(sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS views,
       CAST(sum(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS BIGINT) AS carts,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases"""

DAILY_EVENT_KPIS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT CAST(event_time AS DATE) AS event_date, {_TYPE_COUNTS_SQL}
FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, event_type,
       CAST(count(*) AS BIGINT) AS event_count
FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SESSION_FUNNEL_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
s AS (
  SELECT user_session,
         bool_or(coalesce(event_type = 'view', false)) AS v,
         bool_or(coalesce(event_type = 'cart', false)) AS c,
         bool_or(coalesce(event_type = 'purchase', false)) AS p,
         min(event_time) FILTER (WHERE event_type = 'view') AS first_view,
         max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase
  FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session),
c AS (
  SELECT e.user_session, min(e.event_time) AS cart_after_view
  FROM clean_events e JOIN s ON e.user_session = s.user_session
  WHERE e.event_type = 'cart' AND e.event_time >= s.first_view
  GROUP BY e.user_session)
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN v THEN 1 ELSE 0 END) AS BIGINT) AS with_view,
       CAST(sum(CASE WHEN c THEN 1 ELSE 0 END) AS BIGINT) AS with_cart,
       CAST(sum(CASE WHEN p THEN 1 ELSE 0 END) AS BIGINT) AS with_purchase,
       CAST(sum(CASE WHEN last_purchase >= cart_after_view THEN 1 ELSE 0 END) AS BIGINT)
         AS ordered_funnel
FROM s LEFT JOIN c ON s.user_session = c.user_session
"""

_SESSION_TOTALS_CTE = f"""{CLEAN_EVENTS_CTE},
totals AS (
  SELECT user_session, count(*) AS total_events,
         sum(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) > 0 AS has_cart_event,
         sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) > 0 AS has_purchase_event
  FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session)"""

CART_ABANDONMENT_SQL = f"""
WITH {_SESSION_TOTALS_CTE}
SELECT CAST(sum(CASE WHEN has_cart_event THEN 1 ELSE 0 END) AS BIGINT) AS cart_sessions,
       CAST(sum(CASE WHEN has_cart_event AND NOT has_purchase_event THEN 1 ELSE 0 END) AS BIGINT)
         AS abandoned_sessions,
       coalesce(100.0::DOUBLE * sum(CASE WHEN has_cart_event AND NOT has_purchase_event THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN has_cart_event THEN 1 ELSE 0 END), 0), 0.0) AS abandonment_rate
FROM totals
"""

BOUNCE_SESSIONS_SQL = f"""
WITH {_SESSION_TOTALS_CTE}
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(coalesce(sum(CASE WHEN total_events = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS bounces,
       coalesce(100.0::DOUBLE * sum(CASE WHEN total_events = 1 THEN 1 ELSE 0 END)
         / nullif(count(*), 0), 0.0) AS bounce_rate
FROM totals
"""

SESSION_SIZE_HISTOGRAM_SQL = f"""
WITH {_SESSION_TOTALS_CTE}
SELECT CAST(total_events AS BIGINT) AS total_events, CAST(count(*) AS BIGINT) AS session_count
FROM totals GROUP BY 1
"""

BRAND_CONVERSION_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT brand, {_TYPE_COUNTS_SQL},
       100.0::DOUBLE * sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END), 0) AS purchase_rate
FROM clean_events GROUP BY brand
"""

PRODUCT_CONVERSION_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT product_id, {_TYPE_COUNTS_SQL},
       100.0::DOUBLE * sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END), 0) AS purchase_rate
FROM clean_events WHERE product_id IS NOT NULL GROUP BY product_id
"""

CATEGORY_PURCHASES_ROLLUP_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT split_part(category_code, '.', 1) AS top_level, category_code,
       CAST(count(*) AS BIGINT) AS purchase_count
FROM clean_events WHERE event_type = 'purchase'
GROUP BY ROLLUP (split_part(category_code, '.', 1), category_code)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
counts AS (SELECT category_code, product_id, count(*) AS n FROM clean_events
           WHERE event_type = 'purchase' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_code
                                        ORDER BY n DESC, product_id ASC NULLS LAST) AS r FROM counts)
SELECT category_code, CAST(r AS INTEGER) AS rank_in_category, product_id,
       CAST(n AS BIGINT) AS purchase_count
FROM ranked WHERE r <= 3
"""

DAILY_TOP_BRANDS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
counts AS (SELECT CAST(event_time AS DATE) AS event_date, brand, count(*) AS n FROM clean_events
           WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n DESC, brand ASC) AS r
           FROM counts)
SELECT event_date, CAST(r AS INTEGER) AS rank_in_day, brand, CAST(n AS BIGINT) AS purchase_count
FROM ranked WHERE r <= 10
"""

USER_ACTIVITY_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_id, CAST(count(DISTINCT user_session) AS BIGINT) AS session_count,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchase_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPEAT_PURCHASERS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_id, CAST(count(DISTINCT user_session) AS BIGINT) AS purchase_sessions,
       CAST(count(*) AS BIGINT) AS purchase_count
FROM clean_events
WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_type = 'purchase'
GROUP BY user_id HAVING count(DISTINCT user_session) >= 2
"""

DAILY_SESSION_KPIS_SQL = f"""
WITH {SESSION_SUMMARY_CTE}
SELECT CAST(session_start AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS total_sessions,
       avg(session_duration_minutes) AS avg_duration,
       100.0::DOUBLE * sum(CASE WHEN has_purchase_event THEN 1 ELSE 0 END) / count(*) AS conversion_rate
FROM session_summary WHERE session_start IS NOT NULL GROUP BY 1
"""

BRAND_REVENUE_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT brand, CAST(count(*) AS BIGINT) AS purchase_count,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE sum(price) END AS revenue
FROM clean_events WHERE event_type = 'purchase' GROUP BY brand
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT category_code, CAST(count(*) AS BIGINT) AS views,
       min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
       max(price) FILTER (WHERE NOT isnan(price)) AS max_price,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
FROM clean_events WHERE event_type = 'view' GROUP BY category_code
"""

TIME_TO_PURCHASE_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
timed AS (SELECT * FROM clean_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_session, min(event_time) AS first_cart_time FROM timed
      WHERE event_type = 'cart' GROUP BY 1),
p AS (SELECT c.user_session, c.first_cart_time, min(t.event_time) AS first_purchase_time
      FROM c JOIN timed t ON t.user_session = c.user_session
      WHERE t.event_type = 'purchase' AND t.event_time >= c.first_cart_time GROUP BY 1, 2)
SELECT user_session, first_cart_time, first_purchase_time,
       CAST(epoch_us(first_purchase_time) - epoch_us(first_cart_time) AS DOUBLE) / 60000000
         AS minutes_to_purchase
FROM p
"""

EVENT_TRANSITIONS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
ordered AS (
  SELECT event_type,
         lag(event_type) OVER w AS from_type,
         row_number() OVER w AS pos
  FROM clean_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_session ORDER BY event_time, event_type ASC NULLS LAST))
SELECT from_type, event_type AS to_type, CAST(count(*) AS BIGINT) AS transition_count
FROM ordered WHERE pos > 1 GROUP BY 1, 2
"""
