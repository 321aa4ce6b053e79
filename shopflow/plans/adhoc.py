"""Ad-hoc Spark SQL over the events table and the session summary.

The caller supplies the SQL text and its named parameters; the two tables
are temporary views named ``events`` (cleaned events) and
``user_session_summary``, in a session of their own, so the caller's views stay
as they are.  The SQL runs with the session's permissions and
no sandbox: statements such as ``DROP`` or ``CREATE`` run immediately, so
only trusted callers should reach this function.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import cleaning, sessions
from shopflow.sources.tables import read_shop_events

EVENTS_VIEW = "events"
SUMMARY_VIEW = "user_session_summary"

# The sample question "the three most purchased brands", with parameters.
TOP_PURCHASED_BRANDS_QUERY = """
SELECT brand, count(*) AS purchase_count
FROM events
WHERE event_type = :event_type
GROUP BY brand
ORDER BY purchase_count DESC, brand ASC
LIMIT :k
"""


def ask(spark: SparkSession, tables_dir: str, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run caller SQL over the cleaned events and their session summary.

    The summary is built only for SQL that names it.
    """
    own = spark.newSession()
    events = cleaning.clean_events(read_shop_events(own, tables_dir))
    events.createOrReplaceTempView(EVENTS_VIEW)
    if SUMMARY_VIEW in sql.lower():
        sessions.session_summary(events).createOrReplaceTempView(SUMMARY_VIEW)
    return own.sql(sql, args=args or {})


def adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample question answered through the ad-hoc SQL path."""
    return ask(spark, tables_dir, TOP_PURCHASED_BRANDS_QUERY, {"event_type": "purchase", "k": 3})
