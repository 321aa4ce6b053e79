from collections import Counter

from shopflow.llm import sharding

SCHEMA = "doc_id bigint, source string, text string, slot string, count int"


def test_shards_match_the_mixture_and_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 100)
    rows = [(i, None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}", "t", "x", 1) for i in range(3001)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = sharding.assign_shards(docs, 8, seed=5)
    got = out.collect()
    assert out.columns == ["doc_id", "source", "text", "count", "shard", "slot"]
    assert sorted(r.doc_id for r in got) == list(range(3001))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    for source, n in Counter(r[1] for r in rows).items():
        for shard in range(8):
            assert abs(sum(r.source == source and r.shard == shard for r in got) - n / 8) <= 2
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs.repartition(5), 8, seed=5).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in got}


def test_odd_rows_each_get_a_place(spark):
    rows = [(None, None, None, None, None)] * 2 + [(1, "", "t", "a", 1)] * 3
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), 2).collect() == []
