import hashlib

import pytest
from pyspark.sql import functions as F

from shopflow.llm import manifest

SCHEMA = "id bigint, part string, text string, proof int, _rank int, tree string"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(nodes, fan):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[i : i + fan]) for i in range(0, len(below), fan)])
    return levels


def _siblings(levels, at, fan):
    out = []
    for level in levels[:-1]:
        run = range(at // fan * fan, min(at // fan * fan + fan, len(level)))
        out += [level[i] for i in run if i != at]
        at //= fan
    return out


def _plain(rows, fan):
    """{(id, digest): (proof, subroot, root)} from whole trees."""
    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _hash(*map(field, row[:3]))))
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = [_levels([d for *_, d in sorted(groups[g])], fan) for g in names]
    top = _levels([t[-1][0] for t in trees], fan)
    out = {}
    for n, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, (known, key, digest) in enumerate(sorted(groups[name])):
            proof = _siblings(tree, at, fan) + _siblings(top, n, fan)
            out.setdefault((key if known else None, digest), []).append(("".join(proof), tree[-1][0], top[-1][0]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("fan,levels", [(8, 4), (2, 2), (3, 1)])
def test_audit_matches_whole_trees(spark, fan, levels):
    rows = [(2**60 - i * 7, ["a", "b", "é", "", None][min(i % 11, 4)], f"Text {i}", 1, 1, "x") for i in range(150)]
    rows += [(5, "one", "Alone", 1, 1, "x"), (None, "a", "No id", 1, 1, "x"), (6, "a", None, 1, 1, "x"), (7, "b", "", 1, 1, "x")]
    rows += [(8, "b", "Again", 1, 1, "x")] * 3 + [(8, "b", "Other", 1, 1, "x"), (9, "b", "Long " * 200_000, 1, 1, "x")]
    now = F.when(F.col("id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    records = spark.createDataFrame(rows, SCHEMA).select(
        "*", manifest.record_digest(*map(F.col, ("id", "part", "text"))).alias("digest"), manifest.record_digest(F.col("id"), F.col("part"), now).alias("found")
    )
    result = manifest.audit(records, "part", "id", fan, levels)
    assert result.columns == ["id", "digest", "proof", "subroot", "root", "folded_root", "verified"]
    got = {}
    for r in result.collect():
        got.setdefault((r.id, r.digest), []).append(("".join(s.before + s.after for s in r.proof), r.subroot, r.root))
        changed = r.id is not None and r.id % 3 == 0 and r.digest != _hash("1:6", "1:a", "-")
        assert r.verified == (r.folded_root == r.root) == (not changed)
    assert {k: sorted(v) for k, v in got.items()} == _plain(rows, fan)
    assert manifest.audit(records.limit(0), "part", "id").collect() == []
    (alone,) = manifest.audit(records.where("id = 5"), "part", "id").collect()
    assert alone.digest == alone.subroot == alone.root and alone.proof == [] and alone.verified


def test_logs_hold_every_node_after_its_children():
    leaves = [_hash(str(i)) for i in range(8 * 8 + 3)]
    log = manifest.build_log(leaves, 3, 8)
    nodes = [log[i : i + 64] for i in range(0, len(log), 64)]
    levels = _levels(leaves, 8)
    assert sorted(nodes) == sorted(n for level in levels for n in level)
    assert nodes[:8] == leaves[:8] and nodes[8] == levels[1][0] and nodes[-1] == levels[-1][0]
