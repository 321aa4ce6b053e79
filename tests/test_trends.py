import datetime as dt

from shopflow.operators import prices, trends
from tests.conftest import events_frame


def _view(day, hour):
    return (dt.datetime(2026, 5, day, hour, 30), "view", 1, "1", "c", "b", 1.0, 1, "s")


def test_an_hour_that_lost_its_events_is_reported(spark):
    rows = [_view(day, 9) for day in (1, 2, 3, 3, 5)]
    got = [tuple(r)[1:] for r in trends.traffic_baseline(events_frame(spark, rows)).orderBy("hour_start").collect()]
    assert got == [(1, None), (1, 1.0), (2, 1.0), (0, 1.0), (1, 1.0)]


def test_no_events_give_no_rows(spark):
    none = events_frame(spark, [])
    for job in (trends.traffic_baseline, trends.cohort_retention, prices.price_history, prices.price_bands_before_purchase):
        assert job(none).collect() == []
