import json
import math
import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import behaviour, metrics
from shopflow.operators.decode import ingest_events, malformed_messages
from shopflow.runtime import new_work_dir
from shopflow.sources.messages import Topic
from shopflow.sources.tables import read_messages
from shopflow.streaming import ingest, live
from tests.conftest import data_dir


def _key(r):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else repr(round(v, 9))
        return repr(v)

    return tuple(norm(v) for v in r)


def _landing(spark, name, parts=3):
    """Copy the message table into ``parts`` files so the stream sees several batches."""
    work = new_work_dir(spark, "test-landing")
    messages = read_messages(spark, data_dir(name))
    for i in range(parts):
        messages.where(F.pmod(F.col("msg_offset"), F.lit(parts)) == i).write.mode("append").parquet(
            f"{work}/landing"
        )
    return messages, Topic(kind="folder", path=f"{work}/landing", options={"maxFilesPerTrigger": "1"}), work


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    messages, topic, work = _landing(spark, "odd")
    for _ in range(2):
        ingest.run_until_done(ingest.start_ingest(spark, topic, f"{work}/events", f"{work}/cp"))
    streamed = spark.read.parquet(f"{work}/events").collect()
    batch = ingest_events(messages).collect()
    assert sorted(map(_key, streamed)) == sorted(map(_key, batch))


def test_dead_letters_and_dated_layout(spark):
    messages, topic, work = _landing(spark, "sf0.001")
    ingest.run_until_done(
        ingest.start_ingest_with_dead_letters(spark, topic, f"{work}/ev", f"{work}/dead", f"{work}/cp1")
    )
    assert ingest.read_batches(spark, f"{work}/ev").count() == ingest_events(messages).count()
    ingest.run_until_done(ingest.start_ingest(spark, topic, f"{work}/dated", f"{work}/cp2", by_date=True))
    dated = spark.read.parquet(f"{work}/dated")
    assert dated.where(F.col("event_date") != F.to_date("event_time")).count() == 0
    assert dated.count() == ingest_events(messages).count()


def test_live_figures_equal_batch(spark, monkeypatch):
    # Places of old batches are used again within these few batches.
    monkeypatch.setattr(live, "SETTLE_EVERY", 2)
    messages, topic, work = _landing(spark, "odd", parts=6)
    events = ingest_events(messages)
    ingest.run_until_done(live.start_event_kpis(spark, topic, f"{work}/k", f"{work}/ck"))
    assert tuple(live.latest_by_key(spark, f"{work}/k", []).first()) == tuple(metrics.event_kpis(events).first())
    ingest.run_until_done(live.start_purchase_counts(spark, topic, f"{work}/b", f"{work}/cb"))
    assert live.top_brands(spark, f"{work}/b").collect() == metrics.top_brands(events).collect()
    assert live.top_products(spark, f"{work}/b").collect() == metrics.top_products(events).collect()
    assert len(os.listdir(f"{work}/b/recent")) == 4
    ingest.run_until_done(live.start_daily_event_kpis(spark, topic, f"{work}/d", f"{work}/cd"))
    got = sorted(map(tuple, live.latest_by_key(spark, f"{work}/d", ["event_date"]).collect()))
    assert got == sorted(map(tuple, behaviour.daily_event_kpis(events).collect()))
    ingest.run_until_done(live.start_session_activity(spark, topic, f"{work}/s", f"{work}/cs"))
    sessions = live.latest_by_key(spark, f"{work}/s", ["user_session"])
    want = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_time").alias("last_event_time"),
        (F.count_if(F.col("event_type") == "purchase") > 0).alias("has_purchase_event"),
    )
    assert sorted(map(_key, sessions.collect())) == sorted(map(_key, want.collect()))


def test_full_refresh_is_stable_and_matches_batch(spark):
    from shopflow.operators import sessions
    from shopflow.plans.refresh import refresh

    messages, topic, work = _landing(spark, "sf0.001")
    paths = (f"{work}/events", f"{work}/cp", f"{work}/summary")
    first = sorted(map(_key, refresh(spark, topic, *paths).collect()))
    rows_after_first = spark.read.parquet(f"{work}/events").count()
    second = sorted(map(_key, refresh(spark, topic, f"{work}/events", f"{work}/cp", f"{work}/summary2").collect()))
    assert first == second
    assert spark.read.parquet(f"{work}/events").count() == rows_after_first
    events = ingest_events(messages)
    want = sorted(map(_key, metrics.dashboard_figures(events, sessions.session_summary(events)).collect()))
    assert first == want


def _open_carts(events):
    """Carts by the plain rule: the latest cart event counts unless it was closed since."""
    carted, closed = {}, {}
    for r in events.collect():
        if None in (r.user_id, r.product_id, r.event_time) or r.event_type not in ("cart", "purchase", "remove_from_cart"):
            continue
        times = carted if r.event_type == "cart" else closed
        key = (r.user_id, r.product_id)
        times[key] = max(times.get(key, r.event_time), r.event_time)
    return {(*k, t) for k, t in carted.items() if k not in closed or closed[k] < t}


def test_open_carts_close_again(spark, monkeypatch):
    monkeypatch.setattr(live, "SETTLE_EVERY", 2)
    messages, topic, work = _landing(spark, "sf0.001", parts=5)

    def run():
        ingest.run_until_done(live.start_carts(spark, topic, f"{work}/c", f"{work}/cc"))

    run()
    want = _open_carts(ingest_events(messages))
    got = {tuple(r) for r in live.open_carts(spark, f"{work}/c").collect()}
    assert got == want and len(want) > 3
    # A purchase that arrives late, in another session, takes its cart away.
    user, product, at = sorted(want)[0]
    bought = json.dumps({"event_time": f"{at:%Y-%m-%d %H:%M:%S} UTC", "event_type": "purchase", "product_id": product, "category_code": "a.b",
                         "brand": "b", "price": 1.0, "user_id": user, "user_session": "other"})
    late = messages.limit(1).withColumn("msg_value", F.lit(bought).cast("binary"))
    late.write.mode("append").parquet(f"{work}/landing")
    run()
    whole = at.replace(microsecond=0) == at
    assert {tuple(r) for r in live.open_carts(spark, f"{work}/c").collect()} == (want - {(user, product, at)} if whole else want)


def test_audit_accounts_for_every_message(spark):
    messages, topic, work = _landing(spark, "odd")
    paths = [f"{work}/{n}" for n in ("ev", "dead", "cp", "audit")]
    ingest.run_until_done(ingest.start_ingest_with_dead_letters(spark, topic, *paths))
    audit, events = ingest.read_batches(spark, paths[3]), ingest.read_batches(spark, paths[0])
    rows = ingest.check_audit(audit, events).collect()
    assert all(r.messages == r.malformed + r.rejected + r.stored for r in rows)
    assert {r.broker_date: r.messages for r in rows} == {
        r.d: r["count"] for r in messages.groupBy(F.to_date("broker_time").alias("d")).count().collect()
    }
    assert sum(r.malformed for r in rows) == malformed_messages(messages).count() == ingest.read_batches(spark, paths[1]).count()
    assert sum(r.stored for r in rows) == ingest_events(messages).count()
    assert sum(r.stored_without_time for r in rows) == events.where("event_time IS NULL").count() > 0
    with pytest.raises(RuntimeError):
        ingest.check_audit(audit, events.limit(events.count() - 1))
