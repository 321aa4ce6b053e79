import numpy as np
import pytest

from shopflow.operators import matching, models
from tests.conftest import events_frame, ts


def _vectors(rng, n, rank=4):
    """Small whole components give exact scores and many ties; few vectors are long."""
    return rng.integers(-3, 4, (n, rank)).astype(float) * rng.choice([1.0, 1.0, 1.0, 16.0], (n, 1))


def _best(users, products, index, k):
    """Every user's best k (index, score) by scoring all products."""
    return [sorted(zip(scores, index.tolist()), reverse=True)[:k] for scores in (users @ products.T).tolist()]


@pytest.mark.parametrize("n", [3, 700, 3000])
def test_search_equals_scoring_everything(n):
    rng = np.random.default_rng(n)
    users, products = _vectors(rng, 300), _vectors(rng, n)
    users[0] = 0
    index = rng.permutation(2 * n)[:n].astype(np.int32)
    at, scores = matching.search_block(users, products, index, 10)
    assert [list(zip(s, i)) for s, i in zip(scores.tolist(), index[at].tolist())] == _best(users, products, index, 10)


def test_blocks_together_give_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(matching, "USER_ROWS", 20)
    monkeypatch.setattr(matching, "PRODUCT_ROWS", 30)
    rng = np.random.default_rng(1)
    users, products = _vectors(rng, 50), _vectors(rng, 100)
    found = matching.best_products(
        spark.createDataFrame([(i, i + 1000, v) for i, v in enumerate(users.tolist())], "_u int, user_id long, features array<float>"),
        spark.createDataFrame([(i, i + 5000, v) for i, v in enumerate(products.tolist())], "_i int, product_id long, features array<float>"),
        7,
    ).collect()
    want = _best(users, products, np.arange(100), 7)
    assert {(r.user_id, r.rank): (r.score, r.product_id) for r in found} == {
        (u + 1000, rank): (score, i + 5000) for u, best in enumerate(want) for rank, (score, i) in enumerate(best, 1)
    }
    assert len(found) == 50 * 7


def test_recommendations_do_not_pair_all_users_with_all_products(spark):
    rows = [(ts("00:00:00"), "view", u % 7 + i, "1", "c", "b", 5.0, u, f"s{u}") for u in range(30) for i in range(3)]
    plan = models.product_recommendations(events_frame(spark, rows), k=2)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan and "Join Cross" not in plan
