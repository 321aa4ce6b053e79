"""Hard negatives for training embeddings, found through rotated one-bit codes.

An anchor's positives are its nearest vectors of the same label; its hard
negatives are the nearest vectors of other labels that still score clearly
below the positive.  Both are exact searches by inner product.

Vectors are rotated at random and coded by the signs of their components.  With
each code its alignment with the vector is stored, that is the vector's length
along the code, so code times alignment is the part that the code explains.  The
rest is coded again, ``CODES`` times in all, and what is left in the end is
stored as a length.  An inner product with a query is then a sum of popcounts
over the query's bit planes, and by the Cauchy-Schwarz inequality it is wrong
by no more than the query's length times the length of the rest.  Only vectors
whose interval may hold a wanted score are scored in full, in integers.

Anchors and candidates both come in blocks of bounded size, and every task
works on one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.runtime import checkpointed

#: One-bit codes of a vector, and bit planes of a query.
CODES, PLANES = 8, 8
#: Candidates and anchors of one task.
CANDIDATE_ROWS, ANCHOR_ROWS = 4096, 2048
#: Share of the lengths by which an interval is widened, for rounding errors.
SLACK = 1e-9
#: What is stored of a vector's codes.
CODED = "codes binary, along array<double>, rest double"


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    """A random rotation, the same for all vectors of one length."""
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, along, rest) of each row: its codes as words, their alignments and the length left over."""
    n, length = vectors.shape
    rest = vectors @ rotation(length)
    codes, along = np.zeros((n, CODES, length), dtype=bool), np.zeros((n, CODES))
    for i in range(CODES):
        codes[:, i] = rest > 0
        signs = np.where(codes[:, i], 1.0, -1.0) / np.sqrt(length)
        along[:, i] = (rest * signs).sum(axis=1)
        rest = rest - along[:, i, None] * signs
    return _words(codes), along, np.linalg.norm(rest, axis=1)


class Block:
    """Candidates that are searched together."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy(np.int64)
        self.labels = rows["label"].to_numpy(np.int64)
        self.vectors = np.array(rows["vector"].tolist(), dtype=np.int64)
        # Words come first, candidates last, so that one word of all codes is one array.
        codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint64).reshape(len(rows), CODES, -1)
        self.codes = np.ascontiguousarray(codes.T)
        self.bits_set = np.bitwise_count(self.codes).sum(axis=0, dtype=np.int32)
        self.along = np.ascontiguousarray(np.array(rows["along"].tolist()).T)
        self.explained = np.abs(self.along).sum(axis=0)
        self.rest = rows["rest"].to_numpy(float)
        self.length = np.linalg.norm(self.vectors.astype(float), axis=1)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each candidate can have with ``query``."""
        size = len(query)
        turned = query.astype(float) @ rotation(size)
        step = max(np.ptp(turned) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - turned.min()) / step).astype(np.int64)
        near = turned.min() + step * levels

        def common(words: np.ndarray) -> np.ndarray:
            """Number of bits that each code shares with the given one."""
            return sum(np.bitwise_count(codes & word).astype(np.int32) for codes, word in zip(self.codes, words, strict=True))

        # A code's product with the query is twice the sum over its set bits, less the sum of all.
        planes = _words((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        steps = sum(common(plane) << i for i, plane in enumerate(planes))
        sums = step * steps + turned.min() * self.bits_set
        middle = (self.along * (2 * sums - near.sum())).sum(axis=0) / np.sqrt(size)
        length = np.linalg.norm(turned)
        error = self.rest * length + self.explained * np.linalg.norm(turned - near)
        error += SLACK * length * self.length
        return middle - error, middle + error

    def best(
        self, query: np.ndarray, allowed: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], span: tuple[float, float], k: int
    ) -> list[tuple[int, int]]:
        """(vec_id, score) of the ``k`` best allowed candidates with 100 times their score in ``span``."""
        low, high = 100 * bounds[0], 100 * bounds[1]
        likely = np.flatnonzero(allowed & (high >= span[0]) & (low <= span[1]))
        certain = likely[(low[likely] >= span[0]) & (high[likely] <= span[1])]
        if len(certain) > k:
            likely = likely[high[likely] >= np.partition(low[certain], -k)[-k]]
        scores = self.vectors[likely] @ query
        fits = (100 * scores >= span[0]) & (100 * scores <= span[1])
        ids, scores = self.ids[likely[fits]], scores[fits]
        order = np.lexsort((ids, -scores))[:k]
        return [(int(ids[i]), int(scores[i])) for i in order]


def _coded(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors as integers, with their codes, one row for each vec_id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))

    @F.pandas_udf(CODED)
    def coded(vector: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"codes": None, "along": None, "rest": 0.0}, index=vector.index, dtype=object)
        for _, same in vector.groupby(vector.map(len)):
            codes, along, rest = encode(np.array(same.tolist(), dtype=float))
            out.loc[same.index, "codes"] = pd.Series([c.tobytes() for c in codes], index=same.index, dtype=object)
            out.loc[same.index, "along"] = pd.Series(list(along), index=same.index, dtype=object)
            out.loc[same.index, "rest"] = rest
        return out.astype({"rest": float})

    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct(whole.alias("vector"), F.col("label").cast("bigint").alias("label"))).alias("_v"))
        .select("vec_id", "_v.*")
        .select("*", coded("vector").alias("_codes"))
        .select("vec_id", "label", "vector", "_codes.*", F.size("vector").alias("length"))
    )


def _search(
    anchors: DataFrame, rows: DataFrame, together: list[str], counts: tuple[int, int], find: Callable[[pd.Series, Block], Iterator[tuple]], out: str
) -> DataFrame:
    """What ``find`` gives for every anchor and every block of candidates that share ``together``."""
    blocks, anchor_blocks = counts[1] // CANDIDATE_ROWS + 1, counts[0] // ANCHOR_ROWS + 1
    keys = [*together, "_block", "_anchors"]

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def search(some: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in out.split(", ")]
        found = []
        if len(some) and len(candidates):
            block = Block(candidates)
            found = [row for _, anchor in some.iterrows() for row in find(anchor, block)]
        return pd.DataFrame(found, columns=names).astype("int64")

    # The search costs far more than its input's size suggests, so the number of
    # partitions follows the pairs of blocks.
    parts = 2 * blocks * anchor_blocks
    left = anchors.withColumn("_anchors", deal(anchor_blocks)).withColumn("_block", numbers(blocks))
    right = rows.withColumn("_block", deal(blocks)).withColumn("_anchors", numbers(anchor_blocks))
    # Anchors are some of the rows; new columns tell the two sides apart.
    left = left.toDF(*left.columns)
    return (
        left.repartition(parts, *keys)
        .groupBy(*keys)
        .cogroup(right.repartition(parts, *keys).groupBy(*keys))
        .applyInPandas(search, out)
    )


def _first(found: DataFrame, by: list[str], partner: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), partner)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label); ``is_anchor`` is a SQL
    condition on vec_id.  Components become integers, floor(scale * x), and a
    score is an integer inner product with the anchor.  Positives are the
    anchor's ``positives`` best other rows of its label.  For each of them the
    ``negatives`` best rows of other labels are returned whose score lies
    between the two ``percent`` of the positive's.  Ties go to the smaller
    vec_id; where there are fewer rows, all count.

    Rows with a NULL vec_id, label or vector, an empty vector, or a NULL or
    non-finite component take no part.  Rows that share a vec_id count as one,
    the smallest by vector and label.  Only vectors of the same length are
    compared.  Other columns are ignored.
    """
    rows = checkpointed(_coded(vectors, scale))
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector", "length")
    counts = rows.agg(F.count_if(F.expr(is_anchor)), F.count(F.lit(1))).first()

    def same_label(anchor: pd.Series, block: Block) -> Iterator[tuple]:
        query = np.asarray(anchor["vector"], dtype=np.int64)
        allowed = block.ids != anchor["vec_id"]
        for other, score in block.best(query, allowed, block.bounds(query), (-np.inf, np.inf), positives):
            yield anchor["vec_id"], other, score

    near = _search(
        anchors, rows, ["length", "label"], counts, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    near = checkpointed(_first(near, ["anchor_id"], "positive_id", "positive_score", positives))
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def other_label(anchor: pd.Series, block: Block) -> Iterator[tuple]:
        query = np.asarray(anchor["vector"], dtype=np.int64)
        allowed, bounds = block.labels != anchor["label"], block.bounds(query)
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            for other, found in block.best(query, allowed, bounds, (percent[0] * score, percent[1] * score), negatives):
                yield anchor["vec_id"], positive["positive_id"], other, score, found

    hard = _search(
        anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"),
        rows,
        ["length"],
        counts,
        other_label,
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    return _first(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
