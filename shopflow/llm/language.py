"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (1 to 3 letters) that occur
in both, counted once each and divided by the geometric mean of their numbers
of n-grams: a blended-spectrum presence kernel.  A classifier per language,
one against the rest, is fitted by kernel ridge regression in the space
spanned by landmark texts (Nyström approximation).

N-grams are hashed into a table of fixed size, so a text is a vector of zeros
and ones and its kernel with all landmarks is a product with the landmark
matrix.  Landmarks and their weights multiply out into one matrix with a
column per language; a batch of texts is scored by one product with it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Prediction for a text without letters.
UNDETERMINED = "und"
#: Slots of the n-gram table and the longest n-gram.
TABLE_BITS, LONGEST = 14, 3
#: Labelled texts used for fitting, in all, and how many of them are landmarks.
SAMPLE_ROWS, LANDMARKS = 2000, 300
RIDGE = 1e-2
#: Texts scored at once, and letters of one text hashed at once.
BATCH, BLOCK = 128, 1 << 20

#: Runs of letters, which may also hold signs such as fractions.
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """``weights`` has a row per table slot and a column per language."""

    languages: list[str]
    weights: np.ndarray


def presence(text: str | None) -> np.ndarray | None:
    """Which n-grams occur in a text, or None if it has no letter.

    Letters are in lower case and words are parted by single spaces.
    """
    words = LETTERS.findall((text or "").lower())
    words = [w for w in (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words) if w]
    if not words:
        return None
    letters = f" {' '.join(words)} "
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    for at in range(0, len(letters), BLOCK):
        # Blocks overlap, so that no n-gram is lost between them.
        block = letters[at : at + BLOCK + LONGEST - 1]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint32)
        grams = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, LONGEST + 1):
            if len(codes) < n:
                break
            grams = (grams[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
            table[grams >> np.uint32(32 - TABLE_BITS)] = True
    return table


def _unpack(rows: list[bytes]) -> np.ndarray:
    """Presence vectors scaled to length one."""
    bits = np.unpackbits(np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1), axis=1)
    bits = bits.astype(np.float32)
    bits /= np.sqrt(bits.sum(axis=1, keepdims=True))
    return bits


def _regress(packed: list[bytes], labels: list[str]) -> Model:
    """Kernel ridge regression on landmarks; the first rows of each language are the landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((1 << TABLE_BITS, 0), dtype=np.float32))
    marks = _unpack(packed[:LANDMARKS])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    basis = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate(
        [_unpack(packed[i : i + BATCH]) @ marks.T @ basis for i in range(0, len(packed), BATCH)]
    )
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    ridge = RIDGE * len(labels) / LANDMARKS * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + ridge, features.T @ wanted)
    return Model(languages, marks.T @ (basis @ solved).astype(np.float32))


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn the languages of ``docs`` (doc_id, text, lang) from a bounded sample.

    At most ``sample_rows`` rows are used, spread evenly over the languages
    and chosen by a hash of their ids.  Rows without a language, an id or a
    letter teach nothing.  Without any usable row the model knows no
    language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("_hash")
    )
    # About twice the rows needed are left of a common language before they are ranked.
    # No more than the first ``sample_rows`` languages can be in the sample, which
    # bounds the table and lets rows be thinned out where they are read.
    share = (
        labelled.groupBy(F.col("lang").alias("_lang"))
        .agg((F.lit(2.0 * sample_rows) / F.count(F.lit(1))).alias("_share"))
        .orderBy("_lang")
        .limit(sample_rows)
    )
    order = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (
        labelled.join(F.broadcast(share), F.col("lang") == F.col("_lang"))
        .where(F.col("_hash") / float(2**64) + 0.5 <= F.col("_share"))
        .select("doc_id", "lang", F.row_number().over(order).alias("_rank"))
        .where(F.col("_rank") <= sample_rows)
        .orderBy("_rank", "lang", "doc_id")
        .limit(sample_rows)
        .select(F.col("doc_id").alias("_id"), "_rank")
    )

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        found = [presence(t) for t in text]
        return pd.Series([None if p is None else np.packbits(p).tobytes() for p in found], dtype=object)

    # The sample has a fixed bound, so it may go to every executor.  Texts without
    # a letter go afterwards: Spark would move a filter below the join, and with
    # it the n-grams of every document.
    rows = (
        docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("_rank", "lang", "doc_id", packed("text").alias("grams"))
        .orderBy("_rank", "lang", "doc_id", "grams")
        .limit(sample_rows)
        .collect()
    )
    rows = [r for r in rows if r.grams is not None]
    return _regress([bytes(r.grams) for r in rows], [r.lang for r in rows])


def classifier(model: Model) -> Callable[[str], Column]:
    """A function of a text column that gives (lang_pred, score)."""
    languages, weights = model.languages, model.weights

    @F.pandas_udf("lang_pred string, score double")
    def classify(text: pd.Series) -> pd.DataFrame:
        labels, scores = [UNDETERMINED] * len(text), np.zeros(len(text))
        for i in range(0, len(text) if languages else 0, BATCH):
            found = [(i + j, p) for j, t in enumerate(text.iloc[i : i + BATCH]) if (p := presence(t)) is not None]
            if found:
                bits = np.array([p for _, p in found], dtype=np.float32)
                values = bits @ weights / np.sqrt(bits.sum(axis=1, keepdims=True))
                for (at, _), row in zip(found, values, strict=True):
                    labels[at] = languages[int(row.argmax())]
                    scores[at] = min(1.0, max(0.0, (float(row.max()) + 1) / 2))
        return pd.DataFrame({"lang_pred": labels, "score": scores})

    return classify


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from ``text`` alone.

    Texts that are NULL or have no letter get ``und`` and score 0, as do all
    texts if the model knows no language.  Columns named ``lang_pred`` or
    ``score`` in ``docs`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*names, classifier(model)("text").alias("_found")).select(*names, "_found.lang_pred", "_found.score")
