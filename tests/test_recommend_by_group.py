"""Recommendations with a user's own group effects, compared with all user x item pairs."""

import numpy as np
import pytest

from rateflow.operators.effects import fit_effects
from rateflow.operators.recommend_by_group import recommend_by_group

SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"


def test_lists_equal_all_pairs(spark):
    """Invented ratings: many equal effects, a user who rated all but four items, groups of one item."""
    draw = np.random.default_rng(11)
    pairs = {(u, int(i)) for u in range(30) for i in draw.choice(90, draw.integers(1, 25), replace=False)}
    pairs |= {(50, i) for i in range(86)} | {(51, i) for i in range(90)}
    rows = [(u, i, float(draw.integers(1, 11)) / 2) for u, i in sorted(pairs)]
    rated = spark.createDataFrame(rows, SCHEMA)
    model = fit_effects(rated, 1.0)
    group = {i: i % 7 if i < 80 else i for i in range(90)}
    effects = {(u, group[i]): round(float(draw.normal()), 1) for u, i in sorted(pairs)}
    got = recommend_by_group(
        model, spark.createDataFrame(list(group.items()), "item_id bigint, grp bigint"),
        spark.createDataFrame([(*key, e) for key, e in effects.items()], "user_id bigint, grp bigint, b_g double"), rated, base=model.mu,
    )
    items = {r["item_id"]: r["b_i"] for r in model.items.collect()}
    want = {}
    for r in model.users.collect():
        u = r["user_id"]
        preds = [(model.mu + b + r["b_u"] + effects.get((u, group[i]), 0.0), i) for i, b in items.items() if (u, i) not in pairs]
        preds = sorted((-round(pred, 9), i) for pred, i in preds)
        want |= {(u, pos, i): -pred for pos, (pred, i) in enumerate(preds[:10], 1)}
    assert {tuple(r)[:3]: r["pred"] for r in got.collect()} == pytest.approx(want)
    assert {pos for u, pos, *_ in want if u == 50} == {1, 2, 3, 4} and not [1 for u, *_ in want if u == 51]
