"""Joint effects compared with a dense solution of the same equations."""

import numpy as np
import pytest

from rateflow.operators.joint_effects import fit_joint_effects

SCHEMA = "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"


def dense(rows, reg_lambda):
    """(item effects, user effects) from the normal equations of all effects at once."""
    users, items = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    a = np.zeros((len(rows), len(items) + len(users)))
    for k, (_, user, item, _) in enumerate(rows):
        a[k, items.index(item)] = a[k, len(items) + users.index(user)] = 1
    y = np.array([r[3] for r in rows])
    b = np.linalg.solve(a.T @ a + reg_lambda * np.eye(a.shape[1]), a.T @ (y - y.mean()))
    return dict(zip(items, b)), dict(zip(users, b[len(items):]))


def made_rows():
    """Invented ratings: one item that everyone rates, a heavy rater, repeated pairs and a separate island."""
    draw = np.random.default_rng(8)
    pairs = [(u, 1) for u in range(1, 40)] + [(99, i) for i in range(1, 60)]
    pairs += [(int(draw.integers(1, 40)), int(draw.zipf(1.5)) % 60 + 1) for _ in range(400)]
    pairs += [(1000, 1000), (1000, 1001), (1001, 1001)] + [(5, 1)] * 7
    return [(k, u, i, float(draw.integers(1, 11)) / 2) for k, (u, i) in enumerate(pairs)]


@pytest.mark.parametrize("reg_lambda", [0.25, 5.0])
def test_effects_equal_a_dense_solution(spark, reg_lambda):
    rows = made_rows()
    model = fit_joint_effects(spark.createDataFrame(rows, SCHEMA), reg_lambda)
    items, users = dense(rows, reg_lambda)
    assert {r["item_id"]: r["b_i"] for r in model.items.collect()} == pytest.approx(items, abs=1e-4)
    assert {r["user_id"]: r["b_u"] for r in model.users.collect()} == pytest.approx(users, abs=1e-4)
    assert {r["item_id"]: r["n_i"] for r in model.items.collect()} == {i: sum(r[2] == i for r in rows) for i in items}


def test_a_penalty_is_needed(spark):
    with pytest.raises(ValueError):
        fit_joint_effects(spark.createDataFrame(made_rows()[:5], SCHEMA), 0.0)


def test_equal_ratings_have_no_effects(spark):
    model = fit_joint_effects(spark.createDataFrame([(1, 1, 1, 3.0), (2, 2, 1, 3.0)], SCHEMA), 1.0)
    assert [r["b_i"] for r in model.items.collect()] == [0.0]
