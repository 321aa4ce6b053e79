"""Filling in lost brands and categories, and one spelling for every brand."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import is_missing_marker
from shopflow.operators.cleaning import clean_events
from shopflow.runtime import checkpointed
from shopflow.schema import EVENT_COLUMNS

#: The characters with the Unicode property White_Space, as in a pattern.
WHITE_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _missing(name: str) -> Column:
    return F.col(name).isNull() | is_missing_marker(F.col(name))


def _majority(events: DataFrame, key: str, name: str) -> DataFrame:
    """(key, value): what more than half of all rows with the key have in column ``name``.

    Rows are counted per key and value first, so a key with very many rows
    is no burden to a single task.
    """
    counts = (
        events.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.when(~_missing(name), F.col(name)).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    most = F.max_by(F.struct("_value", "_n"), F.when(F.col("_value").isNotNull(), F.col("_n")))
    return (
        counts.groupBy("_key")
        .agg(F.sum("_n").alias("_all"), most.alias("_most"))
        .where(2 * F.col("_most._n") > F.col("_all"))
        .select(F.col("_key").alias(f"_{key}"), F.col("_most._value").alias(f"_{name}"))
    )


def repaired_events(events: DataFrame) -> DataFrame:
    """Events that pass the cleaning rule once lost brands and categories are filled in.

    A missing brand becomes the one that more than half of all events of the
    product have, a missing category code likewise that of the category id.
    ``brand_filled`` and ``category_code_filled`` tell what was filled; all else
    stays as it is.  Only events that lack something are joined with the
    majorities.
    """
    fills = [("product_id", "brand"), ("category_id", "category_code")]
    lost = _missing("brand") | _missing("category_code")
    rest = events.where(lost)
    for key, name in fills:
        # Stored, so that Spark can split the events of a product with very many.
        majority = checkpointed(_majority(events, key, name))
        rest = rest.join(majority, F.col(key) == F.col(f"_{key}"), "left")
    repaired = {name: F.when(_missing(name), F.coalesce(f"_{name}", name)).otherwise(F.col(name)).alias(name) for _, name in fills}
    filled = rest.select(
        *[repaired.get(c, F.col(c)) for c in EVENT_COLUMNS],
        *[(_missing(name) & F.col(f"_{name}").isNotNull()).alias(f"{name}_filled") for _, name in fills],
    )
    whole = events.where(~lost).select(*EVENT_COLUMNS, *[F.lit(False).alias(f"{name}_filled") for _, name in fills])
    return whole.unionByName(clean_events(filled))


def plain_spelling(brand: str) -> str:
    """A brand in composed Unicode form and lower case, with single spaces."""
    return re.sub(f"[{WHITE_SPACE}]+", " ", unicodedata.normalize("NFC", brand).lower()).strip(" ")


def brand_spelling_map(events: DataFrame) -> DataFrame:
    """(brand, canonical_brand, event_count) for every raw brand of the events.

    Spellings that differ only in case, white space or Unicode form are one
    brand, named by its most frequent spelling; ties go to the smallest text.
    Python runs once for every distinct brand, not for every event.
    """

    @F.pandas_udf("string")
    def plain(brand: pd.Series) -> pd.Series:
        return brand.map(plain_spelling)

    counts = events.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("event_count"))
    spelled = checkpointed(counts.withColumn("_plain", plain("brand")))
    best = spelled.groupBy("_plain").agg(F.min(F.struct(-F.col("event_count"), "brand")).alias("_best"))
    return spelled.join(best, "_plain").select("brand", F.col("_best.brand").alias("canonical_brand"), "event_count")
