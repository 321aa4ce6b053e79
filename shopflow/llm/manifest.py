"""Merkle manifests of datasets, kept as append logs in postorder.

Every record has a digest.  The records of a group, in key order, are the leaves
of a tree: each run of ``fan`` nodes is hashed into a node above, until one is
left.  The groups' top nodes are the leaves of one more tree, whose top is the
digest of the whole dataset.

Trees are built by aligned builders.  A builder has ``fan ** levels`` leaves, one
whole subtree, and appends every node to its log once the node is complete:
children, then their parent.  A node's place in such a log follows from the
sizes of the subtrees before it, so siblings are read from their places and
nothing but digests is stored.  The top nodes of all builders are the leaves of
the next tier, which has a builder for each ``fan ** levels`` of them.

A proof holds a leaf's siblings on every level.  Folding a record's digest into
its proof gives the dataset's digest if and only if the record is unchanged.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.runtime import checkpointed

#: Characters of a digest.
HEX = 64
#: Siblings before and after the own node, from the lowest level up.
PROOF = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes and its text, ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"),
        256,
    )


def _digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def places(level: int, n_leaves: int, fan: int) -> np.ndarray:
    """Places of all nodes of one level in the log of a builder with so many leaves."""
    width = fan**level
    first = np.arange(-(-n_leaves // width)) * width
    last = np.minimum(first + width, n_leaves) - first
    # What is complete before the node's first leaf, and then the node's own subtree.
    before = sum(first // fan**k for k in range(n_leaves.bit_length()))
    return before + sum(-(-last // fan**k) for k in range(level + 1)) - 1


def build_log(leaves: list[str], levels: int, fan: int) -> str:
    """All nodes of a subtree with ``levels`` levels above its leaves, each after its children."""
    n = len(leaves)
    log = np.empty(places(levels, n, fan)[-1] + 1, dtype=object)
    nodes = leaves
    log[places(0, n, fan)] = nodes
    for level in range(1, levels + 1):
        nodes = [_digest("".join(nodes[i : i + fan])) for i in range(0, len(nodes), fan)]
        log[places(level, n, fan)] = nodes
    return "".join(log)


def siblings(log: str, n_leaves: int, levels: int, fan: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a builder, its siblings (before, after) on every level of the log."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in range(n_leaves)]
    for level in range(levels):
        nodes = [log[p * HEX : (p + 1) * HEX] for p in places(level, n_leaves, fan)]
        runs = ["".join(nodes[i : i + fan]) for i in range(0, len(nodes), fan)]
        for leaf, proof in enumerate(proofs):
            run, at = divmod(leaf // fan**level, fan)
            proof.append((runs[run][: at * HEX], runs[run][(at + 1) * HEX :]))
    return proofs


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_rank`` in their group, from 0, and the group's size ``_of``.

    Rows are dealt to partitions in sort order and numbered there, so that no
    group is sorted in one task.  Rows that are equal in ``order`` are spread
    as well.
    """
    marked = rows.withColumn("_tie", F.monotonically_increasing_id())
    order = [group, *order, "_tie"]
    placed = checkpointed(
        marked.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie").withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_at", 33))
    pieces = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_piece")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    whole = Window.partitionBy("_group")
    before = F.sum("_n").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("_start", F.coalesce(before, F.lit(0))).withColumn("_of", F.sum("_n").over(whole))
    return placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_piece"))).select(
        *rows.columns, (F.col("_start") + F.col("_at") - F.col("_first")).alias("_rank"), "_of"
    )


def _tier(nodes: DataFrame, fan: int, levels: int) -> DataFrame:
    """``nodes`` (tree, digest, _rank, _of, ...) with their builder and the levels that it adds."""
    added = sum(((F.col("_of") > fan**k).cast("int") for k in range(levels)), F.lit(0))
    return nodes.withColumn("_builder", F.expr(f"_rank DIV {fan**levels}")).withColumn("_levels", added)


def _write_logs(nodes: DataFrame, fan: int, levels: int) -> list[DataFrame]:
    """The logs of all tiers above ``nodes``, one row for each builder; the last tier has one for each tree.

    A log's row is a node of the next tier, so it has the columns of ``nodes``.
    """

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        one = rows.iloc[:1]
        log = build_log(rows.sort_values("_rank")["digest"].tolist(), int(one["_levels"].iloc[0]), fan)
        builders = -(-one["_of"] // fan**levels)
        return pd.DataFrame({"tree": one["tree"], "_rank": one["_builder"], "_of": builders, "digest": log[-HEX:], "log": log})

    tiers = []
    while not tiers or not nodes.where("_of > 1").isEmpty():
        nodes = checkpointed(
            _tier(nodes.select("tree", "digest", "_rank", "_of"), fan, levels)
            .groupBy("tree", "_builder")
            .applyInPandas(build, "tree string, _rank bigint, _of bigint, digest string, log string")
        )
        tiers.append(nodes)
    return tiers


def _read_proofs(nodes: DataFrame, tiers: list[DataFrame], above: DataFrame, fan: int, levels: int) -> DataFrame:
    """(tree, _rank, key, digest, found, proof, subroot, root) of ``nodes``.

    ``above`` has (tree, _rank, proof, subroot, root) of the trees' top nodes.
    """
    if len(tiers) > 1:
        inner = tiers[0].withColumn("key", F.lit(None).cast("string")).withColumn("found", F.col("digest"))
        above = _read_proofs(inner, tiers[1:], above, fan, levels)
    above = above.select(F.col("tree").alias("_tree"), F.col("_rank").alias("_above"), "proof", "subroot", "root")
    logs = tiers[0].join(above, (F.col("tree") == F.col("_tree")) & (F.col("_rank") == F.col("_above"))).select(
        "tree", F.col("_rank").alias("_builder"), "log", "proof", "subroot", "root"
    )

    def read(rows: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        rows, log = rows.sort_values("_rank"), logs.iloc[0]
        higher = [(step["before"], step["after"]) for step in log["proof"]]
        own = siblings(log["log"], len(rows), int(rows["_levels"].iloc[0]), fan)
        proofs = [[{"before": b, "after": a} for b, a in proof + higher] for proof in own]
        rows["proof"] = pd.Series(proofs, index=rows.index, dtype=object)
        return rows.drop(columns=["_builder", "_levels"]).assign(subroot=log["subroot"], root=log["root"])

    dealt = _tier(nodes.select("tree", "_rank", "_of", "key", "digest", "found"), fan, levels)
    dealt = dealt.toDF(*dealt.columns)
    return (
        dealt.groupBy("tree", "_builder")
        .cogroup(logs.groupBy("tree", "_builder"))
        .applyInPandas(
            read,
            "tree string, _rank bigint, _of bigint, key string, digest string, found string,"
            f" proof {PROOF}, subroot string, root string",
        )
    )


def audit(records: DataFrame, group: str, key: str, fan: int = 8, levels: int = 4) -> DataFrame:
    """(key, digest, proof, subroot, root, folded_root, verified) of every record.

    ``records`` has a text column ``group``, a column ``key`` (its name is kept
    in the result), ``digest`` as it was recorded (see ``record_digest``) and
    ``found``, the digest of what is there now.  Trees hold the records of a
    group in the order of their keys, and groups come in byte order; NULL comes
    first in both and is a group like any other.  ``proof`` lists the siblings
    (before, after) on each level up to ``root``; ``folded_root`` is what
    ``found`` gives with them, and ``verified`` tells whether that is ``root``.

    Nodes have up to ``fan`` children, and a task builds ``levels`` levels over
    ``fan ** levels`` records; the latter changes no result.

    Records that repeat a key are ordered by digest, and each has a leaf of its
    own.  A group with one record has that record's digest, without hashing.
    No records give no rows.  Other columns are ignored.
    """
    rows = checkpointed(
        records.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(key).alias("key"), "digest", "found")
    )
    leaves = _ranked(rows, "tree", ["key", "digest"]).withColumn("key", F.col("key").cast("string"))
    tiers = _write_logs(leaves, fan, levels)
    groups = _ranked(
        tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("digest").alias("found")), "tree", ["key"]
    )
    group_tiers = _write_logs(groups, fan, levels)
    top = group_tiers[-1].select(
        "tree", "_rank", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root")
    )
    subroots = _read_proofs(groups, group_tiers, top, fan, levels).select(
        F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("_rank"), "proof", F.col("digest").alias("subroot"), "root"
    )
    folded = F.aggregate("proof", F.col("found"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))
    return (
        _read_proofs(leaves, tiers, subroots, fan, levels)
        .withColumn("folded_root", folded)
        .select(
            F.col("key").cast(records.schema[key].dataType).alias(key),
            "digest",
            "proof",
            "subroot",
            "root",
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
