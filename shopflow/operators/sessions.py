"""Session summaries built from cleaned events.

A session is the id supplied with each event (``user_session``); it is not
inferred from gaps (``gap_sessions`` does that separately).  The summary has
one row per (session, user): the time bounds belong to that user within the
session, while the event count and the cart and purchase flags describe the
whole session across all its users.  A session shared by two users therefore
yields two rows carrying equal totals.

Scale: one id (the lost-session text ``"NaN"``) can hold a tenth of all
rows.  Events are first reduced to one row per (session, user) with a
partial aggregate before any shuffle, so the hot id shrinks to one row per
user before session-wide totals are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timeparse import minutes_between
from shopflow.operators.cleaning import CLEAN_EVENTS_CTE
from shopflow.runtime import checkpointed
from shopflow.schema import EVENT_COLUMNS, SUMMARY_COLUMNS

CART = "cart"
PURCHASE = "purchase"


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def session_pairs(events: DataFrame) -> DataFrame:
    """One row per (user_session, user_id) with bounds and partial counts.

    NULL sessions are left out; a NULL user is a group of its own.
    """
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("pair_events"),
            F.count_if(_is_type(CART)).alias("pair_carts"),
            F.count_if(_is_type(PURCHASE)).alias("pair_purchases"),
        )
    )


def session_bounds(events: DataFrame) -> DataFrame:
    """Earliest and latest known event time per (session, user)."""
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"))
    )


def _totals_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("user_session").agg(
        F.sum("pair_events").alias("total_events"),
        (F.sum("pair_carts") > 0).alias("has_cart_event"),
        (F.sum("pair_purchases") > 0).alias("has_purchase_event"),
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Per session over all its users: event count and cart / purchase flags.

    Flags are never NULL: a session whose event types are all NULL has both
    flags false.  The flags are independent of each other.
    """
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            (F.count_if(_is_type(CART)) > 0).alias("has_cart_event"),
            (F.count_if(_is_type(PURCHASE)) > 0).alias("has_purchase_event"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    """The session summary of cleaned events, one row per (session, user).

    Events are scanned once: the per-pair rows (bounds and partial counts)
    are written to the checkpoint folder, a table far smaller than the
    events, and read twice from there, once for the session totals (their
    sums) and once to join the totals back on the session id.  The totals are
    stored as well: Spark splits a hot session's partition only if both
    sides of the join are plain tables.
    """
    pairs = checkpointed(session_pairs(events))
    totals = checkpointed(_totals_from_pairs(pairs))
    return (
        pairs.select("user_session", "user_id", "session_start", "session_end")
        .join(totals, "user_session", "inner")
        .select(
            "user_session",
            "user_id",
            "session_start",
            "session_end",
            minutes_between(F.col("session_start"), F.col("session_end")).alias(
                "session_duration_minutes"
            ),
            F.col("total_events").cast("bigint").alias("total_events"),
            "has_cart_event",
            "has_purchase_event",
        )
    )


def newest_first_order() -> list[Column]:
    """Newest session first; NULL starts lead; ties by session id, then user."""
    return [
        F.col("session_start").desc_nulls_first(),
        F.col("user_session").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
    ]


def sessions_newest_first(summary: DataFrame) -> DataFrame:
    """The whole summary ordered newest session first (a range-partitioned sort)."""
    return summary.orderBy(*newest_first_order())


def latest_sessions(summary: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the newest-first order (a top-k, not a full sort)."""
    return summary.orderBy(*newest_first_order()).limit(n)


def shared_sessions(events: DataFrame) -> DataFrame:
    """Session ids used by two or more distinct users (NULL counts as a user)."""
    pairs = session_pairs(events)
    return (
        pairs.groupBy("user_session")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.sum("pair_events").cast("bigint").alias("total_events"),
        )
        .where(F.col("user_count") >= 2)
    )


def event_order(events: DataFrame, bucket_seconds: int = 60, null_spread: int = 256) -> DataFrame:
    """Number each session's events 1..n by time; NULL times come last.

    A plain ``row_number`` window over the session would put a hot session
    (the lost-session id holds a tenth of all rows) into one task.  Instead
    rows are numbered inside (session, time bucket) groups and each bucket
    gets its offset from a small window over the bucket counts.  The hot
    session spreads over its minutes; rows without a time, whose mutual
    order is open, are spread by a hash of the row.  Every step is
    deterministic, so retried tasks reproduce the same numbers.
    """
    bucket_us = bucket_seconds * 1_000_000
    keyed = events.select(
        *EVENT_COLUMNS,
        F.coalesce(
            F.floor(F.unix_micros("event_time") / bucket_us), F.lit(2**62).cast("bigint")
        ).alias("_bucket"),
        F.when(
            F.col("event_time").isNull(), F.pmod(F.xxhash64(*EVENT_COLUMNS), F.lit(null_spread))
        )
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("_spread"),
    )
    counts = keyed.groupBy("user_session", "_bucket", "_spread").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (
        Window.partitionBy("user_session")
        .orderBy("_bucket", "_spread")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        F.col("user_session").alias("_session"),
        F.col("_bucket").alias("_b"),
        F.col("_spread").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    joined = keyed.join(
        offsets,
        F.col("user_session").eqNullSafe(F.col("_session"))
        & (F.col("_bucket") == F.col("_b"))
        & (F.col("_spread") == F.col("_s")),
        "inner",
    )
    within = Window.partitionBy("user_session", "_bucket", "_spread").orderBy(
        F.col("event_time").asc_nulls_last()
    )
    return joined.select(
        *EVENT_COLUMNS,
        (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("event_order"),
    )


GAP_MINUTES = 30


def gap_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessionise each user's events by inactivity.

    A new session starts at a user's first event and at every event at least
    ``gap_minutes`` after the previous one.  The supplied session id is
    ignored.

    Events are cut into buckets as wide as the gap.  Inside one bucket two
    consecutive events are always closer than the gap, so only the first
    event of a bucket can open a session, and it does exactly when the
    user's last event before it lies at least a gap earlier.  All of
    this needs only per-(user, bucket) minima, maxima and counts, a partial
    aggregate that shrinks even a crawler's millions of events to one row
    per bucket before anything is shuffled.  The remaining window runs over
    a user's buckets, bounded by the time span, not by the event count.
    """
    gap_us = gap_minutes * 60_000_000
    timed = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    buckets = (
        timed.select("user_id", F.unix_micros("event_time").alias("_us"))
        .groupBy("user_id", F.floor(F.col("_us") / gap_us).alias("_bucket"))
        .agg(
            F.min("_us").alias("_first_us"),
            F.max("_us").alias("_last_us"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    prev_last = F.lag("_last_us").over(Window.partitionBy("user_id").orderBy("_bucket"))
    flagged = buckets.withColumn("_opens", prev_last.isNull() | (F.col("_first_us") - prev_last >= gap_us))
    running = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    labelled = flagged.withColumn(
        "_session_first_us", F.max(F.when(F.col("_opens"), F.col("_first_us"))).over(running)
    )
    return (
        labelled.groupBy("user_id", "_session_first_us")
        .agg(F.max("_last_us").alias("_end_us"), F.sum("_n").alias("event_count"))
        .select(
            "user_id",
            F.timestamp_micros("_session_first_us").alias("session_start"),
            F.timestamp_micros("_end_us").alias("session_end"),
            F.col("event_count").cast("bigint").alias("event_count"),
        )
    )


def _stored_totals(summary: DataFrame) -> DataFrame:
    """Each session's totals, which are equal in all of its summary rows."""
    names = ["total_events", "has_cart_event", "has_purchase_event"]
    return summary.groupBy("user_session").agg(*[F.max(n).alias(n) for n in names])


def merge_session_summary(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """The stored summary after merging in newly arrived events.

    A summary row combines with the summary of later events: bounds widen,
    counts add up and flags stay set.  So only the new events are read, and of
    the stored rows only those of sessions that the new events touch change,
    which includes rows of a session's other users.  The same events must not
    be merged twice.
    """
    batch = checkpointed(session_summary(new_events).select(*SUMMARY_COLUMNS))
    added = checkpointed(_stored_totals(batch))
    touched = stored.join(added, "user_session", "left_semi")
    totals = checkpointed(
        added.unionByName(_stored_totals(touched))
        .groupBy("user_session")
        .agg(
            F.sum("total_events").alias("total_events"),
            F.max("has_cart_event").alias("has_cart_event"),
            F.max("has_purchase_event").alias("has_purchase_event"),
        )
    )
    bounds = ["user_session", "user_id", "session_start", "session_end"]
    changed = (
        touched.select(*bounds)
        .unionByName(batch.select(*bounds))
        .groupBy("user_session", "user_id")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"))
        .join(totals, "user_session")
        .withColumn("session_duration_minutes", minutes_between(F.col("session_start"), F.col("session_end")))
    )
    kept = stored.join(added, "user_session", "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(changed.select(*SUMMARY_COLUMNS))


# Reference queries for DuckDB over ``shop_events``.  The summary is written
# as the two-grain join (bounds per session and user, totals per session) so
# that it checks the one-scan form independently.
SESSION_BOUNDS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_session, user_id, min(event_time) AS session_start, max(event_time) AS session_end
FROM clean_events WHERE user_session IS NOT NULL
GROUP BY user_session, user_id
"""

SESSION_TOTALS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_session, CAST(count(*) AS BIGINT) AS total_events,
       sum(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) > 0 AS has_cart_event,
       sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) > 0 AS has_purchase_event
FROM clean_events WHERE user_session IS NOT NULL
GROUP BY user_session
"""

SESSION_SUMMARY_CTE = f"""{CLEAN_EVENTS_CTE},
bounds AS (
  SELECT user_session, user_id, min(event_time) AS session_start, max(event_time) AS session_end
  FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session, user_id),
totals AS (
  SELECT user_session, CAST(count(*) AS BIGINT) AS total_events,
         sum(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) > 0 AS has_cart_event,
         sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) > 0 AS has_purchase_event
  FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session),
session_summary AS (
  SELECT b.user_session, b.user_id, b.session_start, b.session_end,
         CAST(epoch_us(b.session_end) - epoch_us(b.session_start) AS DOUBLE) / 60000000
           AS session_duration_minutes,
         t.total_events, t.has_cart_event, t.has_purchase_event
  FROM bounds b JOIN totals t ON b.user_session = t.user_session)"""

SESSION_SUMMARY_SQL = f"WITH {SESSION_SUMMARY_CTE}\nSELECT * FROM session_summary"

SESSIONS_NEWEST_FIRST_SQL = (
    f"WITH {SESSION_SUMMARY_CTE}\nSELECT * FROM session_summary "
    "ORDER BY session_start DESC NULLS FIRST, user_session ASC, user_id ASC NULLS LAST"
)

LATEST_SESSIONS_SQL = SESSIONS_NEWEST_FIRST_SQL + " LIMIT 5"

SHARED_SESSIONS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_session,
       CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS user_count,
       CAST(count(*) AS BIGINT) AS total_events
FROM clean_events WHERE user_session IS NOT NULL
GROUP BY user_session
HAVING count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) >= 2
"""

GAP_SESSIONS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
timed AS (
  SELECT user_id, event_time,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev_time
  FROM clean_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
marked AS (
  SELECT user_id, event_time,
         sum(CASE WHEN prev_time IS NULL OR event_time - prev_time >= INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM timed)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS event_count
FROM marked GROUP BY user_id, session_no
"""

