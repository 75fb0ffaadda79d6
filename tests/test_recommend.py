"""Recommendations compared with a brute-force ranking of every user x item pair."""

import random

from rateflow.operators import recommend
from rateflow.operators.effects import fit_effects
from rateflow.operators.recommend import recommend_top_items

SCHEMA = "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"


def brute_force(model, rated, k):
    items = {r["item_id"]: r["b_i"] for r in model.items.collect()}
    users = {r["user_id"]: r["b_u"] for r in model.users.collect()}
    seen = {(r["user_id"], r["item_id"]) for r in rated.collect()}
    out = set()
    for u, bu in users.items():
        cands = sorted(((model.mu + bi + bu, i) for i, bi in items.items() if (u, i) not in seen),
                       key=lambda t: (-t[0], t[1]))
        for pos, (pred, i) in enumerate(cands[:k], start=1):
            out.add((u, pos, i, round(pred, 9)))
    return out


def run(spark, rows, k, **kw):
    dev = spark.createDataFrame(rows, SCHEMA)
    model = fit_effects(dev, 1.0)
    got = {(r["user_id"], r["pos"], r["item_id"], round(r["pred"], 9))
           for r in recommend_top_items(model, dev, k=k, **kw).collect()}
    return got, brute_force(model, dev, k)


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(1, 1500):
        user = rng.randint(1, 40)
        item = rng.randint(1, 80)
        rows.append((rid, user, item, rng.randint(1, 10) / 2))
    # One heavy rater who rated almost everything: beyond the shallow depth.
    rows += [(5000 + i, 99, i, 3.0 + (i % 3) / 2) for i in range(1, 76)]
    got, want = run(spark, rows, k=10, depth=30)
    assert got == want


def test_equal_effects_break_ties_by_item_id(spark):
    rows = [(i, 1, i, 4.0) for i in range(1, 6)] + [(10 + i, 2, i, 4.0) for i in range(1, 4)]
    got, want = run(spark, rows, k=3, margin=1, depth=4)
    assert got == want


def test_hundreds_of_equal_effects_need_no_more_candidates(spark, monkeypatch):
    asked, free_ranks = [], recommend._free_ranks
    monkeypatch.setattr(recommend, "_free_ranks", lambda users, want, n: asked.append(want) or free_ranks(users, want, n))
    rows = [(i, 1, i, 4.0) for i in range(1, 401)] + [(1000 + i, 2 + i % 3, i, 4.0) for i in range(1, 10)]
    got, want = run(spark, rows, k=5, margin=3)
    assert got == want
    assert set(asked) == {8}
