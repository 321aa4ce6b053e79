"""Text form of the places that a scan finds in a document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


#: Elements that are summed up together.
BLOCK = 256


def _sums_before(values: Column) -> Column:
    def step(state: Column, value: Column) -> Column:
        return F.struct((state["sum"] + value).alias("sum"), F.concat(state["out"], F.array(state["sum"])).alias("out"))

    return F.aggregate(values, F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out")), step)["out"]


def sums_before(values: Column) -> Column:
    """For each element of an integer array, the sum of all elements before it.

    Sums are built in blocks, as building an array one by one copies it each time.
    """
    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(values, at, BLOCK)
    )
    starts = _sums_before(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + x)))
    return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.transform(_sums_before(b), lambda x: x + start)))


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then ``rank``, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
