from shopflow.operators import quality
from tests.conftest import events_frame, ts


def test_copies_are_counted_across_partitions(spark):
    empty = (None,) * 9
    odd = (ts("00:00:01"), "view", 1, "1", None, "b", float("nan"), 1, "s")
    zero, minus = [(ts("00:00:02"), "cart", 2, "2", "c", None, price, 2, "s") for price in (0.0, -0.0)]
    once = [(ts("00:00:03"), "view", n, "1", "c", "b", 5.0, 1, "s") for n in range(50)]
    rows = [empty, odd, zero, *once, odd, empty, minus, empty, odd, empty]
    found = quality.repeated_event_rows(events_frame(spark, rows).repartition(5)).collect()
    assert sorted((str(r.event_time), r.event_type, r.product_id, r.copies) for r in found) == [
        ("2019-10-01 00:00:01", "view", 1, 3), ("2019-10-01 00:00:02", "cart", 2, 2), ("None", None, None, 4),
    ]


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    """Grouping where rows are read would keep nearly all of them in memory."""
    rows = [(ts("00:00:01"), "view", 1, "1", "c", "b", 1.0, 1, "s")] * 2
    plan = quality.repeated_event_rows(events_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange hashpartitioning")[1]
