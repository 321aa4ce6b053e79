import math
import random

from shopflow.llm import topk

SCHEMA = "vec_id bigint, embedding array<float>, score int, rank string"


def _plain(rows, k):
    ok = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in ok if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ok[q], v, strict=True)), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def test_matches_full_scan(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 90)
    monkeypatch.setattr(topk, "QUERY_ROWS", 30)
    rng = random.Random(1)
    values = [x / 64 for x in range(-64, 65)]  # exact as floats
    rows = [(i, rng.choices(values, k=6), 1, "x") for i in range(400)]
    rows += [(i, rows[i % 7][1], 1, "x") for i in range(400, 440)]
    rows += [(500, None, 1, "x"), (505, [None] * 6, 1, "x"), (510, [math.inf] * 6, 1, "x"), (515, [math.nan] * 6, 1, "x")]
    rows += [(520, [0.0] * 6, 1, "x"), (525, [1.0, 2.0], 1, "x"), (526, [1.0, 3.0], 1, "x"), (530, [], 1, "x"), (None, [1.0] * 6, 1, "x")]
    # Blocks have to meet when they are spread over many partitions, too.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in topk.top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", 5).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _plain(rows, 5)


def test_repeated_and_huge_vectors(spark):
    rows = [(5, [1.0, 1.0], 1, "x")] * 2 + [(1, [2.0**20, 1.0], 1, "x"), (2, [-(2.0**20), 1.0], 1, "x")]
    got = [tuple(r) for r in topk.top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", 5).orderBy("rank").collect()]
    assert got == [(5, 1, 1, 2**36 + 2**16), (5, 2, 2, -(2**36) + 2**16)]
    assert topk.top_k(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0", 5).collect() == []
