"""Learned models over shopper behaviour, trained with Spark ML.

* Purchase propensity: logistic regression on per-session behaviour before
  the first purchase (views, carts, removals, elapsed minutes, prices).
  Open sessions (no purchase yet) are scored.
* Product recommendations: implicit-feedback ALS on per-(user, product)
  strength (view 1, cart 3, purchase 5).  Ids are re-numbered densely to
  the 32-bit integers ALS needs.  Each user's best products are found
  exactly, without scoring every product for every user.
* User segments: k-means on standardised per-user activity (sessions,
  events, purchase share, days since last seen).

Training and scoring run on the executors; only model coefficients live on
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timeparse import minutes_between
from shopflow.operators.matching import best_products
from shopflow.operators.metrics import CART, PURCHASE, VIEW
from shopflow.operators.prices import known_price
from shopflow.runtime import checkpoint_root

REMOVE = "remove_from_cart"
SEED = 7


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def _held_out(key: Column, share: float = 0.2, seed: int = SEED) -> Column:
    """A stable pseudo-random split: True for about ``share`` of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1000)) < F.lit(int(share * 1000))


PROPENSITY_FEATURES = ["views", "carts", "removals", "minutes", "avg_price", "max_price"]


def session_features(events: DataFrame) -> DataFrame:
    """Per session: behaviour before its first purchase, and whether it purchased.

    Sessions that begin with a purchase are left out, as nothing before it
    could tell it; so are events without a session or a time.

    Every minute of a session is summed up to its own first purchase.  The
    minutes up to the first one with a purchase then add up to the session,
    so that a session with very many events is handled by many tasks.
    """
    minute = ["user_session", "_minute"]
    price = known_price()
    timed = events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_session", "event_type", "event_time", price.alias("_price"), F.date_trunc("minute", "event_time").alias("_minute")
    )
    bought = F.min(F.when(_is_type(PURCHASE), F.col("event_time"))).over(Window.partitionBy(*minute))
    before = F.col("_bought").isNull() | (F.col("event_time") < F.col("_bought"))
    time = F.when(before, F.col("event_time"))
    per_minute = (
        timed.withColumn("_bought", bought)
        .groupBy(*minute, "_bought")
        .agg(
            F.count_if(before).alias("_events"),
            F.count_if(before & _is_type(VIEW)).alias("views"),
            F.count_if(before & _is_type(CART)).alias("carts"),
            F.count_if(before & _is_type(REMOVE)).alias("removals"),
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
            F.sum(F.when(before, F.col("_price"))).alias("_prices"),
            F.count(F.when(before, F.col("_price"))).alias("_priced"),
            F.max(F.when(before, F.col("_price"))).alias("max_price"),
        )
        .withColumn("_bought", F.min("_bought").over(Window.partitionBy("user_session")))
    )
    return (
        per_minute.where(F.col("_bought").isNull() | (F.col("_minute") <= F.col("_bought")))
        .groupBy("user_session", F.col("_bought").isNotNull().alias("purchased"))
        .agg(
            F.sum("_events").alias("_events"),
            *[F.sum(name).cast("double").alias(name) for name in ("views", "carts", "removals")],
            minutes_between(F.min("_first"), F.max("_last")).alias("minutes"),
            F.coalesce(F.try_divide(F.sum("_prices"), F.sum("_priced")), F.lit(0.0)).alias("avg_price"),
            F.coalesce(F.max("max_price"), F.lit(0.0)).alias("max_price"),
        )
        .where(F.col("_events") > 0)
        .drop("_events")
    )


def propensity_model(features: DataFrame):
    """Fit the propensity pipeline; returns (model, held-out area under ROC)."""
    data = features.withColumn("label", F.col("purchased").cast("double"))
    test_flag = _held_out(F.col("user_session"))
    train = data.where(~test_flag).persist(StorageLevel.MEMORY_AND_DISK)
    test = data.where(test_flag)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def purchase_propensity(events: DataFrame) -> DataFrame:
    """Purchase probability of every open session (no purchase yet)."""
    checkpoint_root(events.sparkSession)
    features = session_features(events).checkpoint(eager=True)
    model, _ = propensity_model(features)
    open_sessions = features.where(~F.col("purchased")).withColumn("label", F.lit(0.0))
    scored = model.transform(open_sessions)
    return scored.select(
        "user_session",
        *PROPENSITY_FEATURES,
        vector_to_array("probability")[1].alias("purchase_probability"),
    )


# Implicit feedback strength of one event.
FEEDBACK_WEIGHTS = {VIEW: 1.0, CART: 3.0, PURCHASE: 5.0}


def feedback(events: DataFrame) -> DataFrame:
    """(user_id, product_id, strength) summed over the user's events."""
    weight = F.lit(0.0)
    for name, w in reversed(list(FEEDBACK_WEIGHTS.items())):
        weight = F.when(_is_type(name), F.lit(w)).otherwise(weight)
    return (
        events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id", weight.alias("w"))
        .where(F.col("w") > 0)
        .groupBy("user_id", "product_id")
        .agg(F.sum("w").alias("strength"))
    )


def dense_index(values: DataFrame, column: str, index: str) -> DataFrame:
    """Map each distinct value of ``column`` to a dense integer 0..n-1.

    The distinct values are checkpointed so that row ids are fixed; each
    partition's ids are then shifted by the counts of earlier partitions
    (a table with one row per partition).
    """
    checkpoint_root(values.sparkSession)
    ids = values.select(column).distinct().select(
        column, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    ).checkpoint(eager=True)
    parts = ids.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_first"))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_p", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return ids.join(F.broadcast(offsets), "_p").select(
        column, (F.col("_off") + F.col("_m") - F.col("_first")).cast("int").alias(index)
    )


def recommendation_model(ratings: DataFrame, rank: int = 16, reg: float = 0.05, alpha: float = 10.0):
    als = ALS(
        userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=rank,
        regParam=reg, alpha=alpha, maxIter=10, coldStartStrategy="drop", seed=SEED,
        checkpointInterval=5,
    )
    return als.fit(ratings)


def indexed_feedback(events: DataFrame):
    """Feedback with dense user and product indices, plus the two index tables."""
    fb = feedback(events)
    users = dense_index(fb, "user_id", "_u")
    items = dense_index(fb, "product_id", "_i")
    return fb.join(users, "user_id").join(items, "product_id"), users, items


def product_recommendations(events: DataFrame, k: int = 10) -> DataFrame:
    """Top-k products per user from an implicit-feedback factor model."""
    checkpoint_root(events.sparkSession)
    ratings, users, items = indexed_feedback(events)
    ratings = ratings.checkpoint(eager=True)
    model = recommendation_model(ratings)
    return best_products(
        users.join(model.userFactors, F.col("_u") == F.col("id")),
        items.join(model.itemFactors, F.col("_i") == F.col("id")),
        k,
    )


SEGMENT_FEATURES = ["sessions", "events", "purchase_share", "recency_days"]


def user_profiles(events: DataFrame) -> DataFrame:
    """Per user: sessions, events, share of purchases and days since last seen."""
    per_pair = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is_type(PURCHASE)).alias("p"),
            F.max("event_time").alias("last"),
        )
    )
    users = per_pair.groupBy("user_id").agg(
        F.count("user_session").cast("double").alias("sessions"),
        F.sum("n").cast("double").alias("events"),
        (F.sum("p") / F.sum("n")).alias("purchase_share"),
        F.max("last").alias("last_seen"),
    )
    newest = users.agg(F.max("last_seen")).scalar()
    return users.withColumn(
        "recency_days",
        F.coalesce(
            (F.unix_micros(newest) - F.unix_micros(F.col("last_seen"))) / F.lit(86_400_000_000.0),
            F.lit(0.0),
        ),
    )


def user_segments(events: DataFrame, k: int = 4) -> DataFrame:
    """Assign every user to one of ``k`` activity segments (k-means)."""
    checkpoint_root(events.sparkSession)
    profiles = user_profiles(events).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=30),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)
