from shopflow.plans import adhoc
from tests.conftest import data_dir


def test_callers_views_stay_and_both_tables_answer(spark):
    spark.range(3).createOrReplaceTempView("events")
    folder = data_dir("sf0.001")
    assert adhoc.ask(spark, folder, "SELECT count(*) FROM events").first()[0] > 3
    assert adhoc.ask(spark, folder, "SELECT count(*) FROM user_session_summary").first()[0] > 0
    assert spark.table("events").count() == 3
    spark.catalog.dropTempView("events")
