"""Features of earlier rows against a direct count, and bootstrap intervals against known errors."""

import numpy as np
import pytest

from rateflow.operators import intervals
from rateflow.operators.history import add_history
from rateflow.operators.intervals import bootstrap_scores


def test_history_counts_strictly_earlier_rows(spark):
    """Invented ratings of few items within days, many at the same second, and one before 1970."""
    draw = np.random.default_rng(12)
    rows = [(k, int(draw.integers(0, 4)), int(draw.integers(0, 30)) * 20_000, float(draw.integers(1, 11)) / 2) for k in range(300)]
    rows += [(1000, 1, -5, 2.0), (1001, 9, 7, 3.0), (1002, 9, 7, 4.0)]
    df = spark.createDataFrame(rows, "rating_id bigint, item_id bigint, ts bigint, rating double")
    got = {r["rating_id"]: (r["item_n"], r["item_mean"]) for r in add_history(df, "item_id", "item").collect()}
    assert len(got) == len(rows)
    for k, item, ts, _ in rows:
        before = [r for _, i, t, r in rows if i == item and t < ts]
        assert got[k] == (len(before), pytest.approx(np.mean(before)) if before else None)


def test_history_sends_each_row_once(spark):
    """Of all shuffles, only one carries rating_id: that of the rows themselves."""
    df = spark.range(1000).selectExpr("id AS rating_id", "id % 7 AS item_id", "id * 90000 AS ts", "1.5D AS rating")
    plan = add_history(df.hint("merge"), "item_id", "item")._jdf.queryExecution().executedPlan()
    text = plan.toString().splitlines()
    exchanges = [n for n, line in enumerate(text) if "Exchange hashpartitioning" in line]
    assert sum("rating_id" in text[n + 1] for n in exchanges) == 1
    assert len(exchanges) <= 4


def test_intervals_match_drawn_rows(spark):
    draw = np.random.default_rng(13)
    a = draw.normal(size=3000)
    b = a * 0.9 + draw.normal(size=3000) * 0.2
    df = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(zip(a, b))], "rating_id bigint, a double, b double")
    first, second = bootstrap_scores(df, ["a", "b"])
    assert bootstrap_scores(df.repartition(3), ["a", "b"])[1] == pytest.approx(second)
    at = draw.integers(0, 3000, (4000, 3000))
    ra, rb = np.sqrt((a[at] ** 2).mean(axis=1)), np.sqrt((b[at] ** 2).mean(axis=1))
    assert first[0] == pytest.approx(np.sqrt((a**2).mean())) and first[3:] == (None,) * 3
    for got, values in ((first[1:3], ra), (second[1:3], rb), (second[4:], ra - rb)):
        low, high = np.quantile(values, [0.025, 0.975])
        assert got == pytest.approx((low, high), abs=(high - low) / 10)


def test_intervals_of_missing_predictions(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 1.0, 2.0)], "rating_id bigint, a double, b double")
    assert bootstrap_scores(df, ["a", "b"]) == [(1.0, 1.0, 1.0, None, None, None), (None,) * 6]
    assert bootstrap_scores(df.where("false"), ["a"]) == [(None,) * 6]
    assert intervals.DRAWS % intervals.DRAWS_AT_ONCE == 0
