import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, weight int, size string, copies int"


def _plain_targets(sizes, weights, most):
    """Share out all words by weight; whatever exceeds a cap is shared again among the rest."""
    targets, left, free = {}, float(sum(sizes.values())), dict(weights)
    while free:
        level = left / sum(free.values()) if sum(free.values()) else 0
        over = [s for s in free if level * free[s] > most * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def test_word_count_splits_at_ascii_whitespace(spark):
    texts = [None, "", "  ", "a", " a  b\t\nc ", "a b c", "\x0ba\x0cb\r"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(mixing.word_count(F.col("text"))).collect()]
    assert got == [len((t or "").encode().split()) for t in texts]


@pytest.mark.parametrize("sizes", [[5, 500, 60, 7000, 1, 0], [10, 10, 10], [1, 1000], [0, 0], [900, 3, 3, 3]])
def test_targets_match_repeated_sharing(spark, sizes):
    sizes = dict(zip([None, "a", "b", "c", "d", "e"], sizes, strict=False))
    weights = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    got = mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"),
        spark.createDataFrame(list(weights.items()), "source string, weight int"),
    )
    assert {r.source: r.target for r in got.collect()} == pytest.approx(_plain_targets(sizes, weights, 3))


def _documents(spark, rng, n):
    rows = [(i, " ".join("w" * min(4000, int(rng.paretovariate(1.1) * 20))), rng.choice("aaaaabcd"), 1, "x", 1) for i in range(n)]
    rows += [(n, None, "a", 1, "x", 1), (n + 1, "", None, 1, "x", 1), (n + 2, "few words", None, 1, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_targets_within_one_document(spark):
    docs = _documents(spark, random.Random(3), 6000)
    weights = mixing.cycling_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    rows = mixing.mix_copies(docs, weights).collect()
    assert len(rows) == 6003
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 3
    for s in taken:
        assert abs(taken[s] - target[s]) <= largest[s] + 1e-6
    again = mixing.mix_copies(docs.repartition(7), weights).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}


def test_rounding_keeps_expected_copies(spark):
    rows = [(f"s{g}", 1000 * g + i, 10 * i, 3.0 * i) for g in range(300) for i in range(1, 11)]
    items = spark.createDataFrame(rows, "source string, doc_id bigint, size bigint, words double")
    full = Counter(r.doc_id % 1000 for r in mixing.round_copies(items).collect())
    assert all(60 <= full[i] <= 120 for i in range(1, 11))


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = _documents(spark, random.Random(4), 300)
    weights = mixing.cycling_weights(docs)
    copies = {r.doc_id: r.copies for r in mixing.mix_copies(docs, weights).collect() if r.copies}
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == copies
    assert mixing.mix(docs.limit(0), weights).collect() == []
    twice = docs.unionByName(docs).unionByName(docs.select(F.lit(None).cast("bigint").alias("doc_id"), *docs.columns[1:]))
    assert mixing.mix(twice, weights).count() > 0


def test_rows_without_id_are_taken_by_the_whole_part_of_their_rate(spark):
    rows = [(None, "one two", "a", 1, "x", 1)] * 10 + [(None, "one two", "b", 1, "x", 1)] * 10
    rows += [(i, "one two", "b", 1, "x", 1) for i in range(20)]
    # 80 words: source a takes 50 of its 20 words (rate 2.5), source b 30 of its 60 (rate 0.5).
    weights = spark.createDataFrame([("a", 5), ("b", 3)], "source string, weight int")
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA), weights).where("doc_id IS NULL")
    assert Counter(r.source for r in mixed.collect()) == {"a": 20}
