import itertools
import random

import numpy as np
import xxhash

from shopflow.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, anchor int"


def _plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, most=2):
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= most:
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: find(i) for i, _ in prints}


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É É é"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts += [" ".join(base)] * 2
        for _ in range(6):
            edited = list(base)
            edited[rng.randrange(400)] = "changed"
            texts.append(" ".join(edited))
    texts.append("long " * 200_000)
    rows = [(i, t, "x", 0) for i, t in enumerate(texts, start=3)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [(i, _plain_fingerprint(t)) for i, t, *_ in rows]
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(prints)
    groups = _plain_groups(prints)
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) > 12


def test_anchors_join_all_values_within_the_threshold():
    rng = random.Random(2)
    for bits in (0, 1, 2, 3):
        for _ in range(60):
            a = rng.getrandbits(64)
            b = a
            for p in rng.sample(range(64), bits):
                b ^= 1 << p
            at = simhash.anchors(np.array([a, b], dtype=np.uint64), bits)
            assert set(at[0]) & set(at[1])
            assert all((int(x) ^ a).bit_count() <= 1 + (bits + 1) // 2 for x in at[0])


def test_one_document_of_each_group_stays(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "wxy")
    rows = [(4, text, "a", 1), (2, text, "b", 1), (2, text, "b", 1), (9, "other words here now", "c", 2), (None, text, "d", 3)]
    # Two texts under one id are two documents; texts without any id are grouped as well.
    rows += [(2, other, "e", 1), (7, other, "f", 1), (None, third, "g", 1), (None, third, "g", 1)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "anchor"]
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept.collect()) == [(0, "g"), (2, "b"), (2, "e"), (9, "c")]
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.drop_near_duplicates(empty).collect() == []
    assert simhash.near_duplicate_groups(empty).collect() == []
