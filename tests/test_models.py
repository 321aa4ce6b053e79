import datetime as dt
import random

from pyspark.sql import functions as F

from shopflow.operators import models
from shopflow.plans import reports
from tests.conftest import data_dir, events_frame

START = dt.datetime(2026, 5, 1)


def _event(session, seconds, etype, product=1, price=5.0, user=1):
    return (START + dt.timedelta(seconds=seconds), etype, product, "1", "c", "b", price, user, session)


def test_features_end_at_the_first_purchase(spark):
    rows = [
        _event("a", 0, "view"), _event("a", 50, "cart", price=9.0), _event("a", 130, "view", price=float("nan")),
        _event("a", 135, "purchase", price=70.0), _event("a", 135, "view"), _event("a", 170, "purchase"), _event("a", 400, "cart"),
        _event("b", 0, "view", price=None), _event("b", 90, "remove_from_cart"),
        _event("c", 0, "purchase"), _event("c", 9, "view"), _event(None, 0, "view"),
    ]
    got = {r.user_session: tuple(r)[1:] for r in models.session_features(events_frame(spark, rows)).collect()}
    # purchased, views, carts, removals, minutes, average price, highest price
    assert got == {"a": (True, 2, 1, 0, 130 / 60, 7.0, 9.0), "b": (False, 1, 0, 1, 1.5, 5.0, 5.0)}


def test_propensity_finds_what_makes_sessions_buy(spark):
    """Made-up sessions buy more often the more they cart, and less the more they view."""
    rng = random.Random(5)
    rows = []
    for n in range(3000):
        carts, views = rng.randint(0, 3), rng.randint(1, 4)
        rows += [_event(f"s{n}", i, "view") for i in range(views)] + [_event(f"s{n}", 60 + i, "cart") for i in range(carts)]
        if rng.random() < 0.1 + 0.25 * carts - 0.05 * views:
            rows.append(_event(f"s{n}", 200, "purchase"))
    events = events_frame(spark, rows)
    features = models.session_features(events)
    assert models.propensity_model(features)[1] > 0.75
    scored = models.purchase_propensity(events)
    assert scored.count() == features.where(~F.col("purchased")).count()
    means = dict(scored.groupBy("carts").agg(F.avg("purchase_probability")).collect())
    assert 0 <= means[0] < means[1] < means[2] < means[3] <= 1


def test_recommendations_beat_bestsellers(spark):
    """Made-up users stay within one of five groups of products; some of their views are held out."""
    rng = random.Random(8)
    rows, hidden = [], {}
    for user in range(300):
        group = [10 * (user % 5) + i for i in range(10)]
        seen = rng.sample(group, 6)
        hidden[user] = set(group) - set(seen)
        rows += [_event(f"s{user}", i, "view", product, user=user) for i, product in enumerate(seen)]
    recs = models.product_recommendations(events_frame(spark, rows), k=10).collect()
    hits = sum(r.product_id in hidden[r.user_id] for r in recs)
    # Ten bestsellers for everyone would find a fifth of the held-out products.
    assert hits > 0.8 * sum(map(len, hidden.values()))


def test_segments_cover_every_user_once(spark):
    events = reports.cleaned(spark, data_dir("sf0.001"))
    seg = models.user_segments(events, k=3)
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_recommendations_are_known_products(spark):
    events = reports.cleaned(spark, data_dir("sf0.001"))
    recs = models.product_recommendations(events, k=5)
    products = events.select("product_id").distinct()
    assert recs.join(products, "product_id", "left_anti").count() == 0
    assert recs.groupBy("user_id").count().where(F.col("count") > 5).count() == 0
    ids = models.dense_index(events.where(F.col("user_id").isNotNull()), "user_id", "i")
    n = ids.count()
    assert sorted(r.i for r in ids.collect()) == list(range(n))
