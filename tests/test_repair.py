"""Filled-in events, brand spellings and crawlers."""

import datetime as dt
import random
from collections import Counter

import pytest

from shopflow.operators import crawlers, repair
from shopflow.plans import reports
from shopflow.sources.tables import read_shop_events
from tests.conftest import data_dir, events_frame


def _missing(value):
    return value is None or value.strip(" ") == '"NaN"'


def _fills(rows, key, name):
    """{key: value} that more than half of all rows with the key have."""
    values = {}
    for r in rows:
        if r[key] is not None:
            values.setdefault(r[key], Counter())[None if _missing(r[name]) else r[name]] += 1
    best = {k: max((n, v) for v, n in c.items() if v is not None) for k, c in values.items() if set(c) != {None}}
    return {k: v for k, (n, v) in best.items() if 2 * n > values[k].total()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_are_filled_from_majorities(spark, folder):
    events = read_shop_events(spark, data_dir(folder))
    rows = events.collect()
    brands, codes = _fills(rows, "product_id", "brand"), _fills(rows, "category_id", "category_code")
    want = []
    for r in rows:
        brand = brands.get(r.product_id) if _missing(r.brand) else None
        code = codes.get(r.category_id) if _missing(r.category_code) else None
        row = r.asDict() | {"brand": brand or r.brand, "category_code": code or r.category_code}
        if not _missing(row["brand"]) and not _missing(row["category_code"]):
            want.append((*row.values(), brand is not None, code is not None))
    got = [tuple(r) for r in repair.repaired_events(events).collect()]
    assert Counter(map(repr, got)) == Counter(map(repr, want))
    assert len(got) > reports.cleaned(spark, data_dir(folder)).count()


def test_spellings_of_one_brand_meet(spark):
    # Composed and decomposed accents, case, and several kinds of white space.
    spellings = ["Caf\u00e9 Noir", "cafe\u0301  noir", "\u00a0CAF\u00c9\u2003NOIR ", "cafe noir", "", " ", "x\x1cy", "x y"]
    counts = [2, 3, 3, 9, 1, 2, 1, 1]
    rows = [(None, "view", 1, "1", "c", s, 1.0, 1, "s") for s, n in zip(spellings, counts, strict=True) for _ in range(n)]
    got = {r.brand: (r.canonical_brand, r.event_count) for r in repair.brand_spelling_map(events_frame(spark, rows)).collect()}
    names = [spellings[1]] * 3 + ["cafe noir", " ", " ", "x\x1cy", "x y"]
    assert got == {s: (name, n) for s, name, n in zip(spellings, names, counts, strict=True)}


def test_crawlers_are_found_and_busy_people_spared(spark):
    # Made-up traffic: ordinary and very busy shoppers, and robots that view at an even pace.
    rng = random.Random(3)
    start = dt.datetime(2026, 5, 1)

    def event(user, at, kind):
        return (at, kind, rng.randrange(50), "1", "c", "b", 1.0, user, f"{user}-{at.date()}")

    rows = []
    for user in range(300):
        visits = 120 if user < 10 else rng.randint(1, 6)
        for _ in range(visits):
            at = start + dt.timedelta(minutes=rng.randrange(40_000))
            for _ in range(rng.randint(3, 25)):
                at += dt.timedelta(seconds=rng.expovariate(1 / 40))
                rows.append(event(user, at, rng.choices(["view", "cart", "purchase"], [90, 6, 4])[0]))
    robots = set(range(1000, 1008))
    for user in robots:
        at = start + dt.timedelta(hours=user - 1000)
        for _ in range(400):
            at += dt.timedelta(seconds=rng.choice([20, 30, 60]))
            rows.append(event(user, at, "view"))
    rows += [(None, "view", 1, "1", "c", "b", 1.0, 5, "s"), event(None, start, "view")]
    events = events_frame(spark, rows)
    assert {r.user_id for r in crawlers.crawler_users(events).collect()} == robots
    assert crawlers.crawler_users(events.limit(0)).collect() == []
