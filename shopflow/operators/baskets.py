"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.cleaning import CLEAN_EVENTS_CTE
from shopflow.operators.metrics import PURCHASE
from shopflow.runtime import checkpointed

#: Products of a basket that meet in one task with as many others.
BLOCK = 500


def bought_together(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products with a common basket, and how much more often than by chance.

    A basket is what one user buys in one session, each product once.  ``lift``
    is the number of common baskets over what independent purchases would
    give.  Purchases without a session, user or product are left out.

    A basket's products are dealt to blocks, and every pair of blocks is a join
    key of its own, so the pairs of a very large basket come from many tasks.
    Nearly all baskets have a single block.
    """
    basket = ["user_session", "user_id"]
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull())
    items = bought.where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull()).select(*basket, "product_id").distinct()
    items = checkpointed(items)
    sizes = checkpointed(items.groupBy(*basket).agg(F.count(F.lit(1)).alias("_size")))
    n_baskets = sizes.count()

    last = F.floor((F.col("_size") - 1) / block)
    dealt = items.join(sizes, basket).select(
        *basket, "product_id", last.alias("_last"), F.pmod(F.xxhash64("product_id"), last + 1).alias("_own")
    )

    def side(name: str, first: Column, to: Column, keys: list[str]) -> DataFrame:
        """Products with every block that theirs is paired with."""
        other = F.explode(F.sequence(first, to)).alias("_other")
        return dealt.select(*basket, F.col("product_id").alias(name), F.col("_own"), other).toDF(*basket, name, *keys)

    own = F.col("_own")
    left = side("_left", own, F.col("_last"), ["_from", "_to"])
    right = side("_right", F.lit(0).cast("bigint"), own, ["_to", "_from"])
    one, two = F.col("_left"), F.col("_right")
    pairs = (
        left.join(right, [*basket, "_from", "_to"])
        # Within a block every pair meets twice, between blocks once.
        .where((F.col("_from") < F.col("_to")) | (one < two))
        .groupBy(F.least(one, two).alias("product_a"), F.greatest(one, two).alias("product_b"))
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    counts = checkpointed(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")))
    for name in ("a", "b"):
        pairs = pairs.join(counts.toDF(f"product_{name}", f"baskets_{name}"), f"product_{name}")
    lift = F.col("baskets_together") * F.lit(float(n_baskets)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_together", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
i AS (SELECT DISTINCT user_session, user_id, product_id FROM clean_events
      WHERE event_type = 'purchase' AND user_session IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
b AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT user_session, user_id FROM i)),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
      FROM i x JOIN i y ON x.user_session = y.user_session AND x.user_id = y.user_id
      WHERE x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, CAST(a.n AS BIGINT) AS baskets_a, CAST(c.n AS BIGINT) AS baskets_b,
       CAST(p.n AS BIGINT) AS baskets_together,
       CAST(p.n AS DOUBLE) * (SELECT baskets FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.product_id = p.product_a JOIN n c ON c.product_id = p.product_b
"""
