"""Exact best partners by inner product of learned factors.

The score of a user and a product is at most the product of their vectors'
lengths.  Products are therefore scored from the longest vector down, and a
user is done once no remaining product can reach the k-th best score.  Few
products have long vectors, so most users are done after a few hundred,
however many products there are.

Users and products come in blocks of bounded size; every task works on one
block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Users and products of one task.
USER_ROWS, PRODUCT_ROWS = 32_768, 65_536
#: Users scored at a time, and products of the first and of the largest step.
BATCH_ROWS, FIRST_STEP, LARGEST_STEP = 256, 512, 4096
#: Room for rounding when a score is compared with its upper bound.
SLACK = 1 + 1e-6


def _sortable(scores: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Longs that sort by score, then by index: the score's bits above the index."""
    bits = (scores.astype(np.float32) + np.float32(0)).view(np.int32).astype(np.int64)
    return ((bits ^ ((bits >> 63) & 0x7FFFFFFF)) << 32) | index


def _scores(keys: np.ndarray) -> np.ndarray:
    bits = keys >> 32
    return (bits ^ ((bits >> 63) & 0x7FFFFFFF)).astype(np.int32).view(np.float32)


def search_block(users: np.ndarray, products: np.ndarray, index: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of each user's best ``k`` products, best first.

    Ties go to the larger ``index``, which has one non-negative number below
    2**31 per product.  With fewer than ``k`` products, all are returned.
    """
    lengths = np.linalg.norm(products, axis=1)
    order = np.argsort(-lengths, kind="stable")
    products, lengths, ordered = products[order], lengths[order], index[order].astype(np.int64)
    reach = np.linalg.norm(users, axis=1) * SLACK
    k = min(k, len(products))
    best = np.empty((len(users), k), np.int64)
    for first in range(0, len(users), BATCH_ROWS):
        rows = np.arange(first, min(first + BATCH_ROWS, len(users)))
        start, step = 0, max(FIRST_STEP, k)
        while len(rows) and start < len(products):
            part = slice(start, start + step)
            found = _sortable(users[rows] @ products[part].T, ordered[part])
            if start:
                found = np.concatenate([best[rows], found], axis=1)
            found.partition(found.shape[1] - k, axis=1)
            best[rows] = found[:, -k:]
            start, step = start + step, min(2 * step, max(LARGEST_STEP, k))
            if start < len(products):
                # The k-th best is the first of the partitioned ones.
                bound = (reach[rows] * lengths[start]).astype(np.float32)
                rows = rows[bound >= _scores(best[rows, 0])]
    best = np.sort(best, axis=1)[:, ::-1]
    by_index = np.argsort(index)
    return by_index[np.searchsorted(index, best & 0x7FFFFFFF, sorter=by_index)], _scores(best)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def best_products(users: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, product_id, score): the ``k`` best products of every user.

    ``users`` has (_u, user_id, features) and ``products`` (_i, product_id,
    features), with dense indices from 0.  Equal scores are ranked by the
    larger product index.
    """
    user_blocks = users.count() // USER_ROWS + 1
    product_blocks = products.count() // PRODUCT_ROWS + 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def search(key: tuple, users: pa.Table, products: pa.Table) -> pa.Table:
        if not (len(users) and len(products)):
            return schema.empty_table()
        index = products["_i"].to_numpy()
        at, scores = search_block(_matrix(users["features"]), _matrix(products["features"]), index, k)
        found = [pa.array(scores.ravel()), pa.array(index[at].ravel()), products["product_id"].combine_chunks().take(pa.array(at.ravel()))]
        ends = pa.array(np.arange(len(users) + 1, dtype=np.int32) * at.shape[1])
        best = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(found, fields=list(entry)))
        return pa.table([users["user_id"], best], schema=schema)

    entry = pa.struct([("score", pa.float32()), ("_i", pa.int32()), ("product_id", pa.int64())])
    schema = pa.schema([("user_id", pa.int64()), ("best", pa.list_(entry))])
    # The search costs more than its input's size suggests, so the number of partitions follows the pairs of blocks.
    keys = ["_user_block", "_product_block"]
    partitions = 2 * user_blocks * product_blocks
    dealt_users = users.select(
        "user_id", "features", F.pmod("_u", F.lit(user_blocks)).alias(keys[0]), every(product_blocks).alias(keys[1])
    ).repartition(partitions, *keys)
    dealt_products = products.select(
        "_i", "product_id", "features", every(user_blocks).alias(keys[0]), F.pmod("_i", F.lit(product_blocks)).alias(keys[1])
    ).repartition(partitions, *keys)
    met = (
        dealt_users.groupBy(*keys)
        .cogroup(dealt_products.groupBy(*keys))
        .applyInArrow(search, "user_id bigint, best array<struct<score float, _i int, product_id bigint>>")
    )
    best = F.slice(F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k)
    return (
        met.groupBy("user_id")
        .agg(best.alias("best"))
        .select("user_id", F.posexplode("best").alias("_pos", "_found"))
        .select("user_id", (F.col("_pos") + 1).alias("rank"), "_found.product_id", "_found.score")
    )
