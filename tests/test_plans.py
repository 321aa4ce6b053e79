"""Plan shape: built-in functions only, filters and columns pushed to the scan."""

from shopflow.plans import reports
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_plans(spark):
    folder = data_dir("sf0.001")
    for job in (reports.session_summary, reports.event_kpis, reports.top_brands, reports.event_transitions):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_reads_events_once_with_pruned_columns(spark):
    df = reports.summary(spark, data_dir("sf0.001"))
    assert "FileScan parquet" not in _plan(df)
    pairs_plan = _plan(reports.session_bounds(spark, data_dir("sf0.001")))
    schema = pairs_plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "price" not in schema and "category_id" not in schema


def test_kpis_push_cleaning_into_scan(spark):
    plan = _plan(reports.event_kpis(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(category_code), IsNotNull(brand)" in plan
