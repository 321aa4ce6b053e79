import datetime as dt

import numpy as np
import pytest

from shopflow.operators import graphs
from tests.conftest import events_frame

BASE = dt.datetime(2026, 5, 1)


def _ev(sess, minute, product, etype="view"):
    return (BASE + dt.timedelta(minutes=minute), etype, product, "1", "c", "b", 1.0, 1, sess)


def test_components_follow_shared_sessions(spark):
    rows = [_ev("a", 0, 1), _ev("a", 1, 2), _ev("b", 0, 2), _ev("b", 3, 3), _ev("c", 0, 7), _ev("c", 1, 8),
            _ev("d", 0, 9), _ev("e", 0, 5, "cart"), _ev("f", 0, 3), _ev("f", 1, 4)]
    got = {r.product_id: r.component_id for r in graphs.co_view_components(events_frame(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7, 9: 9}


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([((i * 7919) % 1009, ((i + 1) * 7919) % 1009) for i in range(600)], "src long, dst long")
    got = graphs.connected_components(edges).collect()
    assert len(got) == 601 and {r.component_id for r in got} == {min(r.node for r in got)}
    assert graphs.connected_components(edges.where("src = dst")).collect() == []


def test_unconverged_ranks_are_an_error(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError):
        graphs.pagerank(nodes, edges, max_rounds=2)


def test_pagerank_matches_dense_solution(spark):
    rows = [_ev("s", 0, 1), _ev("s", 1, 2), _ev("s", 2, 3), _ev("s", 3, 1), _ev("t", 0, 2),
            _ev("t", 1, 3), _ev("t", 2, 3), _ev("u", 0, 4), _ev("u", 1, 2), _ev("w", 0, 5)]
    got = {r.product_id: r.pagerank for r in graphs.product_pagerank(events_frame(spark, rows)).collect()}
    nodes = [1, 2, 3, 4, 5]
    w = np.zeros((5, 5))
    for a, b in [(1, 2), (2, 3), (3, 1), (2, 3), (4, 2)]:
        w[a - 1, b - 1] += 1
    n, d = 5, 0.85
    p = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1 / n) for i in range(n)])
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * r @ p
    assert sum(got.values()) == pytest.approx(1.0)
    for i, node in enumerate(nodes):
        assert got[node] == pytest.approx(r[i], rel=1e-7)


def test_steady_state_matches_dense_solution(spark):
    counts = [("view", "view", 5), ("view", "cart", 3), ("cart", "purchase", 2), ("cart", "view", 1),
              ("purchase", "view", 4), ("view", "odd", 1)]
    df = spark.createDataFrame(counts, "from_type string, to_type string, transition_count bigint")
    got = {r.event_type: r.steady_share for r in graphs.stationary_shares(df).collect()}
    types = sorted({a for a, _, _ in counts} | {b for _, b, _ in counts})
    idx = {t: i for i, t in enumerate(types)}
    m = np.zeros((len(types), len(types)))
    for a, b, c in counts:
        m[idx[a], idx[b]] += c
    p = np.array([row / row.sum() if row.sum() else np.full(len(types), 1 / len(types)) for row in m])
    x = np.full(len(types), 1 / len(types))
    for _ in range(5000):
        x = x @ p
    for t in types:
        assert got[t] == pytest.approx(x[idx[t]], abs=1e-9)


def test_a_circling_chain_has_no_steady_state(spark):
    counts = [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)]
    df = spark.createDataFrame(counts, "from_type string, to_type string, transition_count bigint")
    with pytest.raises(RuntimeError):
        graphs.stationary_shares(df)
    assert graphs.stationary_shares(df.limit(0)).collect() == []
