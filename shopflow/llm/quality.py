"""Quality grades by ordinal regression on hashed text.

Graded ratings (0 worst) are modelled by one weighted sum over hashed text
features and a rising threshold between each grade and the next:
P(grade > k) = sigmoid(sum - threshold k).  All grades share the weights.  The
expected grade ranks documents, and the probability of the top grade selects
them.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots of the feature table.
TABLE_BITS = 18
#: Rated documents used for fitting, and their features in all, which bounds the memory of long texts.
SAMPLE_ROWS, SAMPLE_FEATURES = 12_000, 20_000_000
#: Features that fewer sampled documents have are left out.
MIN_DOCS = 5
STEPS, RATE, SHRINK = 250, 0.05, 2e-4

#: Runs of letters, digits or symbols.
PIECES = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


@dataclass(frozen=True)
class Model:
    """``thresholds`` rise; there is one less than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(text: str | None) -> np.ndarray:
    """Table slots of a text: its pieces in lower case and how repetitive and loud it is."""
    pieces = PIECES.findall(text or "")
    distinct = set(pieces)
    length = len(pieces).bit_length()
    loud = sum(map(str.isupper, distinct))
    names = {p.lower() for p in distinct}
    names |= {f"distinct {10 * len(distinct) // max(1, len(pieces))} of {length}", f"upper {4 * loud // max(1, len(distinct))}"}
    slots = [zlib.crc32(n.encode("utf-8", "surrogatepass")) >> (32 - TABLE_BITS) for n in names]
    return np.unique(np.array(slots, dtype=np.uint32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def regress(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> Model:
    """Maximum likelihood by full gradient steps (Adam); thresholds stay ordered by construction."""
    size = 1 << TABLE_BITS
    gaps = np.zeros(n_grades - 1)
    if not len(rows):
        return Model(np.zeros(size, np.float32), np.cumsum(np.exp(gaps)) - 1)
    counts = np.bincount(np.concatenate(rows), minlength=size)
    known = np.flatnonzero(counts >= min(MIN_DOCS, len(rows)))
    place = np.full(size, -1)
    place[known] = np.arange(len(known))
    slots = [place[r][place[r] >= 0] for r in rows]
    flat, row = np.concatenate(slots), np.repeat(np.arange(len(rows)), [len(s) for s in slots])
    # Parameters: a weight per feature, the first threshold, log gaps to the next ones.
    theta = np.zeros(len(known) + n_grades - 1)
    mean, var = np.zeros_like(theta), np.zeros_like(theta)
    top, bottom = grades == n_grades - 1, grades == 0
    for step in range(1, STEPS + 1):
        weights, first, logs = theta[: len(known)], theta[len(known)], theta[len(known) + 1 :]
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(logs))])
        total = np.bincount(row, weights[flat], minlength=len(rows))
        # P(grade) = P(grade >= g) - P(grade > g)
        over = np.where(bottom, 1.0, _sigmoid(total - cuts[np.maximum(grades - 1, 0)]))
        under = np.where(top, 0.0, _sigmoid(total - cuts[np.minimum(grades, n_grades - 2)]))
        chance = np.maximum(over - under, 1e-9)
        up, down = over * (1 - over) / chance, under * (1 - under) / chance
        slope = np.zeros_like(theta)
        slope[: len(known)] = np.bincount(flat, (down - up)[row], minlength=len(known)) / len(rows) + SHRINK * weights
        by_cut = np.array([up[grades - 1 == k].sum() - down[grades == k].sum() for k in range(n_grades - 1)]) / len(rows)
        slope[len(known)] = by_cut.sum()
        slope[len(known) + 1 :] = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(logs)
        mean, var = 0.9 * mean + 0.1 * slope, 0.999 * var + 0.001 * slope**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[known] = theta[: len(known)]
    return Model(weights, theta[len(known)] + np.concatenate([[0.0], np.cumsum(np.exp(theta[len(known) + 1 :]))]))


def fit(docs: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to ``ratings`` (doc_id, grade from 0 to ``n_grades`` - 1) of ``docs`` (doc_id, text).

    At most ``sample_rows`` ratings are used, chosen by a hash of their ids, and
    as many of those as have ``SAMPLE_FEATURES`` features together.
    Ratings that are NULL or out of range, or have no document, are ignored.
    """
    chosen = (
        ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
        .select(F.col("doc_id").alias("_id"), "grade")
        .orderBy(F.xxhash64("_id"), "_id", "grade")
        .limit(sample_rows)
    )

    @F.pandas_udf("binary")
    def slots(text: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in text], dtype=object)

    order = [F.xxhash64("doc_id"), "doc_id", "grade", "slots"]
    # The sample has a fixed bound, so it may go to every executor.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "grade", slots("text").alias("slots"))
        .orderBy(*order)
        .limit(sample_rows)
        .withColumn("_features", F.sum(F.octet_length("slots") / 4).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_features") <= SAMPLE_FEATURES)
        .collect()
    )
    return regress(
        [np.frombuffer(r.slots, dtype=np.uint32) for r in rows], np.array([r.grade for r in rows], dtype=int), n_grades
    )


def grade(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, expected_grade, top_probability) for every row of ``docs`` (doc_id, text).

    NULL and empty texts are graded by the features of an empty text.  Repeated
    rows are graded alike.  Other columns are ignored.
    """
    weights, cuts = model.weights, model.thresholds

    @F.pandas_udf("expected_grade double, top_probability double")
    def judge(text: pd.Series) -> pd.DataFrame:
        total = np.array([weights[features(t)].sum(dtype=float) for t in text])
        over = _sigmoid(total[:, None] - cuts)
        return pd.DataFrame({"expected_grade": over.sum(axis=1), "top_probability": over[:, -1]})

    return docs.select("doc_id", judge("text").alias("_grade")).select("doc_id", "_grade.*")
