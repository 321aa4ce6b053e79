"""The cleaning rule applied before events are stored.

An event is kept when it has a category code and a brand, and neither of
them, stripped of spaces, is the missing marker ``"NaN"`` (with its quotes).
Kept rows are returned unchanged; nothing is trimmed or deduplicated.  Every
metric of the shop reads cleaned events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import is_missing_marker
from shopflow.schema import EVENT_COLUMNS

REQUIRED_FIELDS = ("category_code", "brand")

# Reasons a row fails the rule, in the order they are checked.
REJECT_REASONS = (
    "category_code_null",
    "category_code_marker",
    "brand_null",
    "brand_marker",
)


def keep_condition(required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    cond = F.lit(True)
    for name in required:
        col = F.col(name)
        cond = cond & col.isNotNull() & ~is_missing_marker(col)
    return cond


def clean_events(events: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Keep the rows that pass the cleaning rule, unchanged."""
    return events.where(keep_condition(required))


def reject_reason(required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """The first failed check of the rule, or NULL for a kept row."""
    reason = None
    for name in required:
        col = F.col(name)
        for failed, label in ((col.isNull(), f"{name}_null"), (is_missing_marker(col), f"{name}_marker")):
            reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    return reason


def rejected_events(events: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """The rows the rule removes, each with the first reason it failed."""
    return events.select(*EVENT_COLUMNS, reject_reason(required).alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


# Reference query over the raw ``shop_events`` table, for DuckDB.  Times are
# returned as UTC wall-clock timestamps without zone.
CLEAN_EVENTS_SQL = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM shop_events
WHERE category_code IS NOT NULL AND brand IS NOT NULL
  AND trim(category_code, ' ') <> '"NaN"' AND trim(brand, ' ') <> '"NaN"'
"""

# Common table expression naming the cleaned events, for the other queries.
CLEAN_EVENTS_CTE = f"clean_events AS ({CLEAN_EVENTS_SQL})"

REJECTED_EVENTS_SQL = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session,
       CASE WHEN category_code IS NULL THEN 'category_code_null'
            WHEN trim(category_code, ' ') = '"NaN"' THEN 'category_code_marker'
            WHEN brand IS NULL THEN 'brand_null'
            ELSE 'brand_marker' END AS reject_reason
FROM shop_events
WHERE NOT (category_code IS NOT NULL AND brand IS NOT NULL
  AND trim(category_code, ' ') <> '"NaN"' AND trim(brand, ' ') <> '"NaN"')
"""
