"""Upkeep of the stored events and of the stored session summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shopflow.operators import sessions
from shopflow.sources.stored import DatedEvents, StoredTable


def merge_events(summary: StoredTable, new_events: DataFrame, batch: str) -> DataFrame:
    """Merge newly arrived cleaned events into the stored summary; return the stored table.

    Stored events are not read.  A batch that was merged before, by its name,
    changes nothing.
    """
    if summary.has_batch(batch):
        return summary.read()
    return summary.replace(sessions.merge_session_summary(summary.read(), new_events), batch)


def expire_events(events: DatedEvents, summary: StoredTable, before: dt.datetime) -> DataFrame:
    """Remove stored events from before a UTC time and summarise the others anew.

    Sessions that reach across that time keep what their remaining events
    say.  Events without a time stay.  The summary is replaced even if no event
    was left to remove, since an earlier run may have been interrupted.
    Returns the stored summary.
    """
    events.expire(before)
    return summary.replace(sessions.session_summary(events.read()))
