"""Event time text and UTC calendar arithmetic.

Every expression here is independent of the session time zone: parsing
names UTC explicitly and dates and hours are computed from epoch
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, a space or T, time with an optional fraction
# of up to six digits, then optionally Z or " UTC".  Hours, minutes and
# seconds are range-checked here; impossible calendar dates are rejected by
# the timestamp constructor.
TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?(Z| UTC)?\z"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column) -> Column:
    """Parse event time text as UTC; anything else, or an impossible date, is NULL."""
    fraction = F.regexp_replace(F.substring(text, 20, 16), r"(Z| UTC)\z", "")
    seconds = F.concat(F.substring(text, 18, 2), fraction).cast("decimal(8,6)")
    stamp = F.try_make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    return F.when(text.rlike(TIME_TEXT), stamp)


def _whole(ts: Column, unit: int) -> Column:
    """Whole units since the epoch, rounded down in integers, so that far times stay exact."""
    micros = F.unix_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def event_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_whole(ts, _MICROS_PER_DAY).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(_whole(ts, _MICROS_PER_HOUR), F.lit(24)).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)
