"""Effect models, RMSE and tuning on a hand-computed fixture."""

import glob
import os
from bisect import bisect_left, bisect_right
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from report_checks import folder

from rateflow.functions.columns import is_graded
from rateflow.operators.effects import attach_effects, fit_effects, global_mean, predict, rmse
from rateflow.operators.joins import warm_rows
from rateflow.operators.tuning import best_lambda, kfold_lambda_sweep, lambda_sweep
from rateflow.plans import explore, model_reports
from rateflow.sources.tables import read_ratings

SCHEMA = "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"
TRAIN = [(1, 1, 1, 5.0), (2, 1, 2, 3.0), (3, 2, 1, 4.0), (4, 2, 2, 2.0), (5, 3, 1, 3.0), (6, 3, 3, 1.0)]
HOLDOUT = [(7, 1, 3, 2.0), (8, 3, 2, 2.5), (9, 4, 1, 4.0)]


@pytest.fixture
def data(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = warm_rows(spark.createDataFrame(HOLDOUT, SCHEMA), train)
    return train, test


def effects(model):
    items = {r["item_id"]: r["b_i"] for r in model.items.collect()}
    users = {r["user_id"]: r["b_u"] for r in model.users.collect()}
    return items, users


def score(df):
    return df.first()["rmse"]


def test_warm_rows_drop_unseen_user(data):
    _, test = data
    assert sorted(r["rating_id"] for r in test.collect()) == [7, 8]


def test_mean_item_and_user_effects(data):
    train, test = data
    mu = global_mean(train)
    assert mu == 3.0
    model = fit_effects(train, 0.0, mu)
    items, users = effects(model)
    assert items == pytest.approx({1: 1.0, 2: -0.5, 3: -2.0})
    assert users == pytest.approx({1: 0.75, 2: -0.25, 3: -0.5})
    assert score(rmse(test.withColumn("pred", F.lit(mu)))) == pytest.approx(0.790569, abs=1e-6)
    assert score(rmse(predict(test, model, use_users=False))) == pytest.approx(0.707107, abs=1e-6)
    assert score(rmse(predict(test, model))) == pytest.approx(0.395285, abs=1e-6)


def test_shrunk_effects_lambda_one(data):
    train, test = data
    model = fit_effects(train, 1.0)
    items, users = effects(model)
    assert items == pytest.approx({1: 3 / 4, 2: -1 / 3, 3: -1.0})
    assert users == pytest.approx({1: 19 / 36, 2: -5 / 36, 3: -7 / 12})
    preds = {r["rating_id"]: r["pred"] for r in predict(test, model).collect()}
    assert preds == pytest.approx({7: 91 / 36, 8: 25 / 12})
    assert score(rmse(predict(test, model))) == pytest.approx(0.475479, abs=1e-6)


def test_missing_effect_gives_null_prediction_and_null_rmse(spark, data):
    train, _ = data
    model = fit_effects(train, 0.0)
    cold = spark.createDataFrame(HOLDOUT, SCHEMA)
    preds = {r["rating_id"]: r["pred"] for r in predict(cold, model).collect()}
    assert preds[9] is None
    assert score(rmse(predict(cold, model))) is None


def test_attach_effects_keeps_columns_and_leaves_unseen_keys_null(spark, data):
    train, _ = data
    model = fit_effects(train, 0.0)
    rows = spark.createDataFrame(HOLDOUT + [(9, 4, 1, 4.0), (10, 1, 7, 1.0)], SCHEMA)
    out = attach_effects(rows, model)
    assert out.columns == ["rating_id", "user_id", "item_id", "rating", "b_i", "b_u"]
    got = {r["rating_id"]: (r["b_i"], r["b_u"]) for r in out.collect()}
    assert out.count() == 5
    assert got[7] == pytest.approx((-2.0, 0.75))
    assert got[9][0] == pytest.approx(1.0) and got[9][1] is None
    assert got[10][0] is None and got[10][1] == pytest.approx(0.75)
    items_only = attach_effects(rows, model, use_users=False)
    assert items_only.columns == ["rating_id", "user_id", "item_id", "rating", "b_i"]


def test_rmse_is_null_on_no_rows(spark):
    empty = spark.createDataFrame([], "rating DOUBLE, pred DOUBLE")
    assert score(rmse(empty)) is None


def test_predictions_are_not_clipped(spark):
    train = spark.createDataFrame([(1, 1, 1, 5.0), (2, 2, 1, 5.0), (3, 1, 2, 5.0), (4, 3, 2, 1.0)], SCHEMA)
    model = fit_effects(train, 0.0, mu=4.0)
    pred = predict(train.where("rating_id = 1"), model).first()["pred"]
    assert pred == pytest.approx(6.0)


def test_final_refit_keeps_given_mean(spark, data):
    train, _ = data
    model = fit_effects(train, 1.0, mu=2.0)
    assert model.mu == 2.0
    items, _ = effects(model)
    assert items[1] == pytest.approx((3 + 2 + 1) / 4)


def test_sweep_matches_one_fit_per_lambda(data):
    train, test = data
    lambdas = [0.0, 0.5, 1.0, 2.5]
    curve = {r["reg_lambda"]: r["rmse"] for r in lambda_sweep(train, test, None, lambdas).collect()}
    for lam in lambdas:
        expected = score(rmse(predict(test, fit_effects(train, lam))))
        assert curve[lam] == pytest.approx(expected, abs=1e-12)
    assert curve[1.0] == pytest.approx(0.475479, abs=1e-6)


def test_sweep_in_batches_equals_one_plan(data, monkeypatch):
    import rateflow.operators.tuning as tuning

    train, test = data
    lambdas = [k / 4 for k in range(9)]
    whole = {r["reg_lambda"]: r["rmse"] for r in lambda_sweep(train, test, None, lambdas).collect()}
    monkeypatch.setattr(tuning, "LAMBDAS_PER_PLAN", 2)
    parts = {r["reg_lambda"]: r["rmse"] for r in tuning.lambda_sweep(train, test, None, lambdas).collect()}
    assert parts == pytest.approx(whole)


def test_best_lambda_skips_nulls_and_takes_smallest_on_tie(spark):
    curve = spark.createDataFrame([(1.0, 0.5), (2.0, 0.5), (3.0, None)], "reg_lambda DOUBLE, rmse DOUBLE")
    row = best_lambda(curve).first()
    assert (row["reg_lambda"], row["rmse"]) == (1.0, 0.5)
    nulls = spark.createDataFrame([(1.0, None)], "reg_lambda DOUBLE, rmse DOUBLE")
    row = best_lambda(nulls).first()
    assert row["reg_lambda"] is None and row["rmse"] is None


def test_kfold_marks_single_best(spark):
    rows = [(i, i % 7, i % 5 + (i % 3), float(1 + (i * 7) % 9) / 2) for i in range(1, 200)]
    dev = spark.createDataFrame(rows, SCHEMA)
    out = kfold_lambda_sweep(dev, k=5, lambdas=[0.0, 1.0, 5.0]).collect()
    assert len(out) == 3
    assert sum(r["best"] for r in out) == 1
    best = min(out, key=lambda r: (r["mean_rmse"], r["reg_lambda"]))
    assert best["best"]


def test_kfold_scores_match_plain_arithmetic(spark):
    rows = [(i, i % 7, i % 5 + (i % 3), float(1 + (i * 7) % 9) / 2) for i in range(1, 200)] + [(200, 99, 1, 2.0)]

    def fold_rmse(fold, lam):
        train = [r for r in rows if r[0] % 5 != fold]
        mu = sum(r[3] for r in train) / len(train)
        shrunk = lambda values: sum(values) / (len(values) + lam)
        b_i = {i: shrunk([r[3] - mu for r in train if r[2] == i]) for i in {r[2] for r in train}}
        b_u = {u: shrunk([r[3] - mu - b_i[r[2]] for r in train if r[1] == u]) for u in {r[1] for r in train}}
        errors = [r[3] - mu - b_i[r[2]] - b_u[r[1]] for r in rows if r[0] % 5 == fold and r[1] in b_u and r[2] in b_i]
        return (sum(e * e for e in errors) / len(errors)) ** 0.5

    got = kfold_lambda_sweep(spark.createDataFrame(rows, SCHEMA), k=5, lambdas=[0.0, 2.0]).collect()
    want = {lam: sum(fold_rmse(fold, lam) for fold in range(5)) / 5 for lam in (0.0, 2.0)}
    assert {r["reg_lambda"]: r["mean_rmse"] for r in got} == pytest.approx(want)


def test_validation_ratings_reach_only_the_last_score(spark):
    first = model_reports.run(spark, folder("sf0.001"), "first")
    scores = [r["rmse"] for r in first.train_and_evaluate().orderBy("pos").collect()]
    tables = {os.path.basename(p) for p in glob.glob(first.work_dir.removeprefix("file:") + "/tables/*")}
    assert tables == {"dev_validation", "train_test", "final_model", "leaderboard", "scores"}

    changed = model_reports.run(spark, folder("sf0.001"), "changed")
    other = F.when(F.col("part") == "validation", 5.5 - F.col("rating")).otherwise(F.col("rating"))
    changed.outer = replace(first.outer, rows=first.outer.rows.withColumn("rating", other))
    again = [r["rmse"] for r in changed.train_and_evaluate().orderBy("pos").collect()]
    assert again[:4] == pytest.approx(scores[:4]) and changed.reg_lambda == first.reg_lambda
    assert abs(again[4] - scores[4]) > 0.01


def test_approximate_reports_stay_near_exact_ones(spark):
    source = folder("sf0.01")
    exact = explore.distinct_counts(spark, source).first()
    near = explore.approx_distinct_counts(spark, source).first()
    assert all(abs(near[c] - exact[c]) <= 0.05 * exact[c] for c in ("n_users", "n_items"))
    ratings = sorted(r[0] for r in read_ratings(spark, source).where(is_graded("rating")).select("rating").collect())
    found = {r["q"]: r["value"] for r in explore.approx_rating_quantiles(spark, source).collect()}
    assert set(found) == {0, 0.25, 0.5, 0.75, 1} and (found[0], found[1]) == (ratings[0], ratings[-1])
    for q, value in found.items():
        slack = 0.01 * len(ratings)
        assert bisect_left(ratings, value) - slack <= q * len(ratings) <= bisect_right(ratings, value) + slack


def test_residual_factors_index_ids_beyond_32_bits(spark):
    from rateflow.operators.factors import residual_factors

    big = 10**12
    rows = [(i, big + i % 9, big + i % 7, float(1 + (i * 5) % 9) / 2) for i in range(1, 300)]
    train = spark.createDataFrame(rows, SCHEMA)
    model = fit_effects(train, 1.0)
    out = residual_factors(train, train.limit(20), model, rank=2, max_iter=2)
    preds = out.collect()
    assert len(preds) == 20
    assert all(r["pred"] is not None and r["pred_base"] is not None for r in preds)
