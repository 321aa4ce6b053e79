"""Steps that shoppers take in order, such as view, cart and purchase.

A group of events (say, a session) passes its steps in order if it has the
first one at some time, the second at or after it, and so on.  Sorting a whole
group for that would put the lost-session id, a tenth of all events, into one
task.  Instead every minute of a group is summarised on its own: for each step
that it may start with, how far that minute gets and when.  Such summaries
combine in time order, and there is at most one per minute and group, however
many events a minute holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timeparse import event_date
from shopflow.operators.cleaning import CLEAN_EVENTS_CTE

#: A view, a cart and a purchase.
FUNNEL = ("view", "cart", "purchase")


def _passes(codes: Column, first: int, n: int) -> Column:
    """Codes of the steps from ``first`` on that follow each other in one minute."""

    def step(done: Column, number: Column) -> Column:
        after = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(-(2**63)).cast("bigint"))
        found = F.array_min(F.filter(codes, lambda c: (F.pmod(c, F.lit(n)) == number) & (c > after)))
        return F.when(F.size(done) == number - first, F.concat(done, F.array_compact(F.array(found)))).otherwise(done)

    return F.aggregate(F.array(*[F.lit(i) for i in range(first, n)]), F.array().cast("array<bigint>"), step)


def steps_in_order(events: DataFrame, keys: list[str], types: tuple[str, ...] = FUNNEL) -> DataFrame:
    """(keys, times): when each group of ``keys`` first took each step, in order.

    ``times`` has one entry for every step reached: the first event of the
    first type, then the first of the second type at or after it, and so on.
    Types match exactly.  Rows without a time or with a NULL key are left out,
    as are groups that never take the first step.  Repeated rows change nothing.
    """
    n = len(types)
    # Time and step in one number: ordered by time, and at equal times by step.
    number = F.array_position(F.array(*[F.lit(t) for t in types]), F.col("event_type")) - 1
    steps = events.where(F.col("event_type").isin(*types) & F.col("event_time").isNotNull())
    for key in keys:
        steps = steps.where(F.col(key).isNotNull())
    minutes = (
        steps.select(*keys, F.date_trunc("minute", "event_time").alias("_minute"), (F.unix_micros("event_time") * n + number).alias("_code"))
        .groupBy(*keys, "_minute")
        .agg(F.collect_set("_code").alias("_codes"))
        .select(*keys, F.struct("_minute", F.array(*[_passes(F.col("_codes"), i, n) for i in range(n)]).alias("from")).alias("_part"))
    )
    none = F.array().cast("array<bigint>")
    done = F.aggregate(
        F.sort_array(F.collect_list("_part")),
        none,
        # A minute goes on with the step that the minutes before have left open.
        lambda done, part: F.concat(done, F.coalesce(F.get(part["from"], F.size(done)), none)),
    )
    times = F.expr(f"transform(_done, c -> timestamp_micros((c - pmod(c, {n})) DIV {n}))")
    return minutes.groupBy(*keys).agg(done.alias("_done")).where(F.size("_done") > 0).select(*keys, times.alias("times"))


def brand_funnel_by_day(events: DataFrame) -> DataFrame:
    """Sessions per brand that view, then cart, then purchase it, on the date of the first view.

    Only a brand's own events count for it, and its products may differ
    between the steps.  Brands are told apart by their raw text.
    """
    reached = F.size("times")
    return (
        steps_in_order(events, ["user_session", "brand"])
        .groupBy(event_date(F.col("times")[0]).alias("event_date"), "brand")
        .agg(
            F.count(F.lit(1)).alias("viewed_sessions"),
            F.count_if(reached >= 2).alias("carted_sessions"),
            F.count_if(reached >= 3).alias("purchased_sessions"),
        )
    )


BRAND_FUNNEL_BY_DAY_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (SELECT user_session, brand, event_type, event_time FROM clean_events
      WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT user_session, brand, min(event_time) AS t FROM e WHERE event_type = 'view' GROUP BY 1, 2),
c AS (SELECT e.user_session, e.brand, min(e.event_time) AS t FROM e JOIN v
        ON e.user_session = v.user_session AND e.brand = v.brand
      WHERE e.event_type = 'cart' AND e.event_time >= v.t GROUP BY 1, 2),
p AS (SELECT e.user_session, e.brand, min(e.event_time) AS t FROM e JOIN c
        ON e.user_session = c.user_session AND e.brand = c.brand
      WHERE e.event_type = 'purchase' AND e.event_time >= c.t GROUP BY 1, 2)
SELECT CAST(v.t AS DATE) AS event_date, v.brand, CAST(count(*) AS BIGINT) AS viewed_sessions,
       CAST(count(c.t) AS BIGINT) AS carted_sessions, CAST(count(p.t) AS BIGINT) AS purchased_sessions
FROM v LEFT JOIN c ON v.user_session = c.user_session AND v.brand = c.brand
       LEFT JOIN p ON v.user_session = p.user_session AND v.brand = p.brand
GROUP BY 1, 2
"""
