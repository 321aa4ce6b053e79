"""Column expressions shared by batch and streaming jobs.

Everything here is built from Spark's own functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from shopflow.functions.text import is_missing_marker, strip_spaces, title_case
from shopflow.functions.timeparse import event_date, hour_of_day, minutes_between, parse_event_time

__all__ = [
    "event_date",
    "hour_of_day",
    "is_missing_marker",
    "minutes_between",
    "parse_event_time",
    "strip_spaces",
    "title_case",
]
