"""Exact top-k by inner product with the threshold algorithm.

Vectors are cut into blocks.  Each block keeps one list of its vectors per
dimension, sorted by that component.  A query walks down all lists at once,
from the end that its own component favours, and scores every vector it meets
in full.  No vector that it has not met can score more than the sum of the
components at the current depth, so the walk through a block stops once that
bound is below the k-th best score.  The best k of all blocks are the answer.

Queries and candidates both come in blocks of bounded size, and every task
works on one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries of one task.
CANDIDATE_ROWS, QUERY_ROWS = 2048, 4096
#: Depth of the first step down the lists; every further step doubles it.
FIRST_DEPTH = 8


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): components as floor(scale * x), x as double.

    Vectors that are NULL or hold NULL or non-finite components are left
    out, as are rows without an id.  Rows that share an id count as one
    vector, the smallest in array order.
    """
    usable = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))).alias("vector"))
    )


def search_block(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, k: int, lists: np.ndarray) -> tuple:
    """(ids, scores) of the best ``k`` rows of one block, ties to the smaller id.

    ``lists[d]`` holds row numbers in ascending order of component d.
    """
    n = len(ids)
    rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    own = ids == query_id
    met = own.copy()
    best_ids, best = np.empty(0, np.int64), np.empty(0, rows.dtype)
    depth, step = 0, FIRST_DEPTH
    while not met.all():
        to = min(n, depth + step)
        seen = np.zeros(n, dtype=bool)
        seen[lists[rising, n - to : n - depth]] = True
        seen[lists[falling, depth:to]] = True
        if to == n:
            # Rows met in no list are left only where the query has no component but zero.
            seen[:] = True
        new = np.flatnonzero(seen & ~met)
        met |= seen
        found_ids, found = np.append(best_ids, ids[new]), np.append(best, rows[new] @ query)
        if len(found) > k:
            # Everything that ties with the k-th score stays until ids decide.
            high = found >= np.partition(found, len(found) - k)[len(found) - k]
            found_ids, found = found_ids[high], found[high]
        order = np.lexsort((found_ids, -found))[:k]
        best_ids, best = found_ids[order], found[order]
        depth, step = to, 2 * step
        if len(best) == k:
            bound = rows[lists[rising, n - depth], rising] @ query[rising]
            bound += rows[lists[falling, depth - 1], falling] @ query[falling]
            if bound < best[-1]:
                break
    return best_ids, best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def top_k(vectors: DataFrame, is_query: str, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each query.

    ``vectors`` has (vec_id, embedding); ``is_query`` is a SQL condition on
    vec_id.  Components are first turned into integers (see ``quantised``),
    so scores are exact while they fit a long.  Every vector but the query's
    own is a candidate if it has as many components.  Ties go to the smaller
    vec_id; queries with fewer than ``k`` candidates get them all.
    """
    usable = quantised(vectors, scale).withColumn("_length", F.size("vector"))
    queries = usable.where(is_query)
    n, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = n // CANDIDATE_ROWS + 1, n_queries // QUERY_ROWS + 1

    keys = ["_length", "_block", "_query_block"]

    def dealt(df: DataFrame, into: int, other: int, own: str, met: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side.

        The search costs far more than its input's size suggests, so the
        number of partitions follows the pairs of blocks.
        """
        return (
            df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(into)))
            .withColumn(met, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint"))))
            .repartition(2 * blocks * query_blocks, *keys)
        )

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(queries) and len(rows):
            ids, matrix = rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"])
            wanted = _matrix(queries["vector"])
            # Doubles hold these sums exactly below 2**53 and multiply faster.
            most = np.abs(matrix.astype(float)).max(initial=0) * np.abs(wanted.astype(float)).max(initial=0)
            if most * max(1, matrix.shape[1]) < 2.0**53:
                matrix, wanted = matrix.astype(float), wanted.astype(float)
            lists = np.argsort(matrix, axis=0, kind="stable").T
            for query_id, query in zip(queries["vec_id"].to_numpy(np.int64), wanted, strict=True):
                found = search_block(ids, matrix, query_id, query, k, lists)
                out += [(query_id, i, int(s)) for i, s in zip(*found, strict=True)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    met = (
        dealt(queries, query_blocks, blocks, "_query_block", "_block")
        .groupBy(*keys)
        .cogroup(dealt(usable, blocks, query_blocks, "_block", "_query_block").groupBy(*keys))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        met.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
