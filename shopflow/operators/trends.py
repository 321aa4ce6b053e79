"""How the shop develops: users who come back, and hours that differ from the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timeparse import event_date
from shopflow.operators.cleaning import CLEAN_EVENTS_CTE

#: Days whose same hour tells the usual traffic.
BASELINE_DAYS = 7
_MICROS_PER_HOUR = 3_600_000_000


def cohort_retention(events: DataFrame) -> DataFrame:
    """Share of the users first seen in a week who are active in each later week.

    Weeks begin on Monday, 00:00 UTC.  A user's events shrink to one row per
    week before anything is put in order, so very busy users cost no more
    than others.  Events without a user or a time are left out.
    """
    monday = F.next_day(F.date_sub(event_date(F.col("event_time")), 7), "Mon")
    active = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", monday.alias("_week"))
        .distinct()
        .withColumn("cohort_week", F.min("_week").over(Window.partitionBy("user_id")))
    )
    weeks_later = F.floor(F.datediff("_week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", weeks_later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_week",
        "weeks_later",
        "cohort_users",
        "active_users",
        (F.lit(100.0) * F.col("active_users") / F.col("cohort_users")).alias("retention_rate"),
    )


def traffic_baseline(events: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Events of every hour beside the median of the same hour on the ``days`` days before.

    Hours without events count as 0, also among those days; hours before the
    first event don't count.  An hour is left out if it has no events and the
    usual number is 0 or unknown.

    Every hour with events passes its count on to the days that it is a
    baseline for.  So an event with a date far off adds a few rows, not all
    the hours up to it.
    """
    hour = F.floor(F.unix_micros("event_time") / _MICROS_PER_HOUR)
    counts = events.where(F.col("event_time").isNotNull()).groupBy(hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    span = counts.agg(F.min("_hour").alias("_from"), F.max("_hour").alias("_to"))
    passed_on = counts.join(F.broadcast(span)).select(
        "_n", "_from", "_to", "_hour", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_later")
    )
    hours = (
        passed_on.where(F.col("_hour") + 24 * F.col("_later") <= F.col("_to"))
        .groupBy((F.col("_hour") + 24 * F.col("_later")).alias("_hour"), "_from")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_later") == 0, F.col("_n"))), F.lit(0).cast("bigint")).alias("event_count"),
            F.collect_list(F.when(F.col("_later") > 0, F.col("_n"))).alias("_busy"),
        )
    )
    known = F.least(F.lit(days), F.floor((F.col("_hour") - F.col("_from")) / 24)).cast("int")
    idle = F.array_repeat(F.lit(0).cast("bigint"), known - F.size("_busy"))
    ordered = hours.select("_hour", "event_count", F.sort_array(F.concat("_busy", idle)).alias("_all"))
    size = F.size("_all")
    middle = (F.get("_all", F.floor((size - 1) / 2).cast("int")) + F.get("_all", F.floor(size / 2).cast("int"))) / 2.0
    return ordered.select(
        F.timestamp_micros(F.col("_hour") * _MICROS_PER_HOUR).alias("hour_start"),
        "event_count",
        F.when(size > 0, middle).alias("usual_count"),
    ).where((F.col("event_count") > 0) | (F.col("usual_count") > 0))


COHORT_RETENTION_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM clean_events
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) // 7 AS INTEGER) AS weeks_later, s.cohort_users,
       count(*) AS active_users, 100.0 * count(*) / s.cohort_users AS retention_rate
FROM a JOIN f ON a.user_id = f.user_id JOIN s ON s.cohort_week = f.cohort_week
GROUP BY 1, 2, 3
"""

TRAFFIC_BASELINE_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
n AS (SELECT date_trunc('hour', event_time) AS h, count(*) AS n FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(h) FROM n), (SELECT max(h) FROM n), INTERVAL 1 HOUR)) AS h),
c AS (SELECT g.h, coalesce(n.n, 0) AS n FROM g LEFT JOIN n ON g.h = n.h),
r AS (SELECT c.h AS hour_start, c.n AS event_count, median(b.n) AS usual_count
      FROM c CROSS JOIN range(1, 8) d(k) LEFT JOIN c b ON b.h = c.h - to_days(CAST(d.k AS INTEGER))
      GROUP BY 1, 2)
SELECT * FROM r WHERE event_count > 0 OR usual_count > 0
"""
