"""Approximate and exact order statistics, distinct counts, heavy hitters, sampling.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): mergeable,
  fixed-size and insensitive to repeated rows.
* Approximate percentiles use Spark's mergeable quantile sketch.
* Exact nearest-rank percentiles use a distributed digit-by-digit selection:
  each round counts values per next digit inside the digit prefix chosen so
  far, so the driver only ever sees a bounded table of digit counts.
* Heavy hitters use Spark's own mergeable sketch (``approx_top_k``).
* Session sampling hashes the session id with a seed, so a session is taken
  or not with no shuffle and the same seed gives the same sample.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.timeparse import event_date
from shopflow.operators.metrics import PURCHASE, VIEW
from shopflow.operators.sessions import SESSION_SUMMARY_CTE
from shopflow.runtime import checkpointed

PERCENTILES = (0.5, 0.9, 0.99)
DISTINCT_RSD = 0.01


def approx_daily_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per UTC date."""
    return (
        events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(event_date(F.col("event_time")).alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_brand_reach(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per raw brand."""
    return (
        events.where((F.col("event_type") == F.lit(VIEW)) & F.col("user_id").isNotNull())
        .groupBy("brand")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers"))
    )


def approx_percentiles(
    df: DataFrame, column: str, qs: tuple[float, ...] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """One row of approximate percentiles (rank error about 1 / accuracy)."""
    sketch = F.percentile_approx(F.col(column), list(qs), accuracy)
    return df.where(F.col(column).isNotNull()).agg(sketch.alias("_p")).select(
        *[F.col("_p")[i].alias(_name(q)) for i, q in enumerate(qs)]
    )


def _name(q: float) -> str:
    return "p" + format(q * 100, "g").replace(".", "_")


def _rank_needed(q: float, n: int) -> int:
    """Smallest count c with c >= q * n, computed exactly."""
    need = Fraction(str(q)) * n
    return max(1, -(-need.numerator // need.denominator))


def exact_percentiles_micros(
    values: DataFrame, column: str, qs: tuple[float, ...] = PERCENTILES, digit_bits: int = 12
) -> list[int | None]:
    """Nearest-rank percentiles of a non-negative integer column.

    Values are stored once, then selected one ``digit_bits``-wide digit at a
    time, from the top.  Each round is one aggregate for all percentiles over
    the values that start with a chosen prefix, returning at most
    2**digit_bits counts per percentile.
    """
    known = checkpointed(values.where(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias("_v")))
    stats = known.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("low"), F.max("_v").alias("top")).first()
    if not stats["n"]:
        return [None for _ in qs]
    if stats["low"] < 0:
        raise ValueError("values must be non-negative")
    rounds = -(-max(stats["top"].bit_length(), 1) // digit_bits)
    # Per percentile: the prefix chosen so far and the rank still to find in it.
    prefix = [0 for _ in qs]
    rank = [_rank_needed(q, stats["n"]) for q in qs]
    for level in range(rounds - 1, -1, -1):
        shift = level * digit_bits
        part = known
        if level < rounds - 1:
            part = known.where(F.shiftright("_v", shift + digit_bits).isin(*set(prefix)))
        counts = part.groupBy(F.shiftright("_v", shift).alias("_start")).agg(F.count(F.lit(1)).alias("_c")).collect()
        found = sorted((row["_start"], row["_c"]) for row in counts)
        for i, chosen in enumerate(prefix):
            for start, count in found:
                if start >> digit_bits != chosen:
                    continue
                if count >= rank[i]:
                    prefix[i] = start
                    break
                rank[i] -= count
    return prefix


def duration_percentiles(summary: DataFrame, qs: tuple[float, ...] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of session duration in minutes.

    Durations are whole microseconds divided by 60,000,000, so selection runs
    on the microsecond counts and converts back.
    """
    micros = summary.select(
        F.round(F.col("session_duration_minutes") * F.lit(60_000_000.0)).cast("bigint").alias("_us")
    )
    picked = exact_percentiles_micros(micros, "_us", qs)
    spark = summary.sparkSession
    schema = T.StructType([T.StructField(_name(q), T.DoubleType(), True) for q in qs])
    row = [None if v is None else v / 60_000_000.0 for v in picked]
    return spark.createDataFrame([row], schema)


def approx_duration_percentiles(summary: DataFrame, qs: tuple[float, ...] = PERCENTILES) -> DataFrame:
    return approx_percentiles(summary, "session_duration_minutes", qs)


def approx_top_products(events: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Products bought in at least ~1% of purchases, with estimated counts, in one pass.

    The sketch tracks 10,000 products, which keeps estimates well within 0.1%
    of all purchases.  So reporting those from 0.75% finds every product
    above 1% and none below 0.5%, and there are fewer than 200.
    """
    purchases = events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("product_id").isNotNull())
    found = purchases.agg(F.expr("approx_top_k(product_id, 200, 10000)").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select(F.explode("top").alias("hit"), "total")
        .where(F.col("hit.count") >= F.lit(report_share) * F.col("total"))
        .select(F.col("hit.item").alias("product_id"), F.col("hit.count").alias("est_purchases"))
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
_HASH_RANGE = 1 << 40


def session_sampled(session: Column, fraction: float, seed: int) -> Column:
    """True for a pseudo-random share ``fraction`` of session ids, fixed by ``seed``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), session), F.lit(_HASH_RANGE))
    return bucket < F.lit(int(fraction * _HASH_RANGE))


def sample_sessions(events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """All events of a random share of sessions (each session taken independently)."""
    return events.where(
        F.col("user_session").isNotNull() & session_sampled(F.col("user_session"), fraction, seed)
    )


# Reference query for DuckDB: exact nearest-rank percentiles of durations.
DURATION_PERCENTILES_SQL = f"""
WITH {SESSION_SUMMARY_CTE},
d AS (SELECT session_duration_minutes AS x,
             count(*) OVER () AS n,
             row_number() OVER (ORDER BY session_duration_minutes) AS r
      FROM session_summary WHERE session_duration_minutes IS NOT NULL)
SELECT min(x) FILTER (WHERE r >= ceil(0.5 * n)) AS p50,
       min(x) FILTER (WHERE r >= ceil(0.9 * n)) AS p90,
       min(x) FILTER (WHERE r >= ceil(0.99 * n)) AS p99
FROM d
"""

