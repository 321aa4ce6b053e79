"""Prices as the events show them: which held when, and which a session looked at."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.cleaning import CLEAN_EVENTS_CTE
from shopflow.operators.metrics import PURCHASE, VIEW

#: Bounds between price bands; each belongs to the band above it.
BAND_EDGES = (10.0, 100.0, 1000.0)


def known_price() -> Column:
    """The price, or NULL if it is not a number."""
    return F.when(~F.isnan("price"), F.col("price"))


def price_history(events: DataFrame) -> DataFrame:
    """Periods in which each product kept its price, the last of them open (``valid_to`` NULL).

    A price holds until an event shows another.  Of several prices at one
    time the lowest holds.  Events without a product, a time or a price are
    left out; repeated rows change nothing.

    Each hour of a product is first thinned out to its price changes, so the
    events of a product that sells all the time are compared by many tasks.
    Only the changes of a product are put in order together.
    """
    product = Window.partitionBy("product_id").orderBy("event_time")
    hour = Window.partitionBy("product_id", "_hour").orderBy("event_time")
    seen = (
        events.select("product_id", "event_time", known_price().alias("price"))
        .dropna()
        .groupBy("product_id", "event_time", F.date_trunc("hour", "event_time").alias("_hour"))
        .agg(F.min("price").alias("price"))
    )

    def changes(prices: DataFrame, window: Window) -> DataFrame:
        before = prices.withColumn("_before", F.lag("price").over(window))
        return before.where(F.col("_before").isNull() | (F.col("_before") != F.col("price"))).drop("_before")

    return changes(changes(seen, hour), product).select(
        "product_id", F.col("event_time").alias("valid_from"), F.lead("event_time").over(product).alias("valid_to"), "price"
    )


def price_bands_before_purchase(events: DataFrame, edges: tuple[float, ...] = BAND_EDGES) -> DataFrame:
    """Per session, how many price bands it viewed before its first purchase.

    A band counts if its earliest view comes before the first purchase.  So
    a session needs one time for each band, however many events it has.
    Without a purchase all views count.  Events without a session or a time
    are left out.
    """
    if list(edges) != sorted(set(edges)):
        raise ValueError("edges must ascend")
    time, price = F.col("event_time"), known_price()
    viewed = F.when(F.col("event_type") == VIEW, time)
    bounds = [None, *edges, None]
    firsts = []
    for low, high in zip(bounds, bounds[1:]):
        within = price.isNotNull()
        if low is not None:
            within &= price >= low
        if high is not None:
            within &= price < high
        firsts.append(F.min(F.when(within, viewed)).alias(f"_band_{len(firsts)}"))
    bought = F.col("first_purchase_time")
    counted = [F.coalesce(F.col(f"_band_{i}") < bought, bought.isNull() & F.col(f"_band_{i}").isNotNull()) for i in range(len(firsts))]
    return (
        events.where(F.col("user_session").isNotNull() & time.isNotNull())
        .groupBy("user_session")
        .agg(F.min(F.when(F.col("event_type") == PURCHASE, time)).alias("first_purchase_time"), *firsts)
        .select("user_session", "first_purchase_time", sum(c.cast("bigint") for c in counted).alias("price_bands_viewed"))
    )


PRICE_HISTORY_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (SELECT product_id, event_time, min(price) AS price FROM clean_events
      WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      GROUP BY 1, 2),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS before FROM e)
SELECT product_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to, price
FROM c WHERE before IS NULL OR before <> price
"""

PRICE_BANDS_BEFORE_PURCHASE_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (SELECT * FROM clean_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT user_session, min(event_time) FILTER (event_type = 'purchase') AS first_purchase_time FROM e GROUP BY 1)
SELECT p.user_session, p.first_purchase_time,
       count(DISTINCT CASE WHEN price < 10 THEN 1 WHEN price < 100 THEN 2 WHEN price < 1000 THEN 3 ELSE 4 END)
         FILTER (event_type = 'view' AND price IS NOT NULL AND NOT isnan(price)
                 AND (p.first_purchase_time IS NULL OR event_time < p.first_purchase_time)) AS price_bands_viewed
FROM p JOIN e ON p.user_session = e.user_session
GROUP BY 1, 2
"""
