"""Automated users, told from people by their pace and by what they never do.

People look at a few products, pause, and now and then put something in the cart.
A crawler keeps an even pace for as long as it is active and only views.  Both
marks are needed: a busy shopper fills many minutes but buys, and most
people who buy nothing are active for a few minutes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.metrics import CART, PURCHASE


def crawler_users(events: DataFrame, least_pace: float = 0.2, most_chance: float = 1e-6) -> DataFrame:
    """(user_id, event_count, active_hours, pace, chance): users whose traffic looks automated.

    ``pace`` is the share of minutes with an event among all minutes of the
    hours in which the user is active.  ``chance`` is how likely a shopper with
    as many events would have so few carts and purchases (a Chernoff bound on
    the Poisson tail, at the rate of all users).  Users with at least
    ``least_pace`` and at most ``most_chance`` are returned.

    Events are counted per user and minute first, so a crawler's many events
    are never gathered in one task.
    """
    wants = F.col("event_type").isin(CART, PURCHASE)
    minutes = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", F.date_trunc("minute", "event_time").alias("_minute"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(wants).alias("_wants"))
    )
    hours = minutes.groupBy("user_id", F.date_trunc("hour", "_minute").alias("_hour")).agg(
        F.sum("_n").alias("_n"), F.sum("_wants").alias("_wants"), F.count(F.lit(1)).alias("_minutes")
    )
    users = hours.groupBy("user_id").agg(
        F.sum("_n").alias("event_count"),
        F.count(F.lit(1)).alias("active_hours"),
        (F.sum("_minutes") / (60 * F.count(F.lit(1)))).alias("pace"),
        F.sum("_wants").alias("_wants"),
    )
    # Half of all users have at least the median rate; crawlers can't shift it much.
    rate = users.where("event_count >= 10").agg(F.percentile_approx(F.col("_wants") / F.col("event_count"), 0.5)).first()[0] or 0.0
    due, had = F.col("event_count") * F.lit(rate), F.col("_wants")
    bound = F.exp(had - due + F.when(had > 0, had * F.ln(due / had)).otherwise(0.0))
    chance = F.when((due > had) & (due > 0), bound).otherwise(1.0)
    return (
        users.withColumn("chance", chance)
        .where((F.col("pace") >= least_pace) & (F.col("chance") <= most_chance))
        .select("user_id", "event_count", "active_hours", "pace", "chance")
    )
