import math
import random

import numpy as np
import pandas as pd

from shopflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, codes int"


def _plain(rows):
    """(anchor, positive, rank, negative, scores) by scoring every pair."""
    ok = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v):
            ok[i] = ([math.floor(256 * x) for x in v], label)
    out = set()
    for a, (vector, label) in ok.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, w, strict=True)), i, m) for i, (w, m) in ok.items() if i != a and len(w) == len(vector))
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out |= {(a, i, n + 1, j, -positive, -s) for n, (s, j, _) in enumerate(fits[:3])}
    return out


def test_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 30)
    rng = random.Random(1)
    rows = [(i, [x / 64 for x in rng.choices(range(-64, 65), k=10)], rng.choice([0, 0, 0, 1, 2]), "x", 1) for i in range(300)]
    rows += [(i, rows[i % 7][1], i % 3, "x", 1) for i in range(300, 340)]
    rows += [(500, None, 1, "x", 1), (505, [None] * 10, 1, "x", 1), (510, [math.inf] * 10, 1, "x", 1), (515, [math.nan] * 10, 1, "x", 1)]
    rows += [(520, [0.0] * 10, 1, "x", 1), (525, [1.0, 2.0], 1, "x", 1), (526, [1.0, 3.0], 1, "x", 1), (527, [1.0, 1.0], 2, "x", 1)]
    rows += [(530, [], 1, "x", 1), (None, [1.0] * 10, 1, "x", 1), (535, [1.0] * 10, None, "x", 1), (540, [1.0] * 10, 77, "x", 1)]
    docs = spark.createDataFrame(rows + rows[:20], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine(docs, "vec_id % 5 = 0").collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == _plain(rows)
    assert hard_negatives.mine(docs.limit(0), "vec_id % 5 = 0").collect() == []


def test_intervals_hold_the_score_and_leave_few_rows():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(3000, 70)) / 8).astype(np.int64)
    vectors[0] = 0
    codes, along, rest = hard_negatives.encode(vectors.astype(float))
    block = hard_negatives.Block(
        pd.DataFrame({"vec_id": range(3000), "label": 0, "vector": list(vectors), "codes": [c.tobytes() for c in codes], "along": list(along), "rest": rest})
    )
    shares = []
    for query in vectors[:40]:
        low, high = block.bounds(query)
        scores = vectors @ query
        assert (low <= scores).all() and (scores <= high).all()
        shares.append((high >= np.sort(low)[-6]).mean())
    assert np.median(shares) < 0.2
