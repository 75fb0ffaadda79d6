"""Ranking metrics on a hand-computed case."""

from math import log2

import pytest

from rateflow.operators.ranking_metrics import score_lists


def test_scores_of_short_lists(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (3, 1, 13)], "user_id bigint, pos int, item_id bigint")
    none = lists.where("false")
    relevant = spark.createDataFrame([(1, 11), (1, 99), (2, 98), (4, 10)], "user_id bigint, item_id bigint")
    got = {r["method"]: tuple(r)[1:] for r in score_lists({"a": lists, "none": none}, relevant, k=3).collect()}
    ideal = 1 + 1 / log2(3)
    assert got["a"] == pytest.approx((3, 1 / 3 / 3, 1 / 2 / 3, 1 / log2(3) / ideal / 3, 4))
    assert got["none"] == (3, 0.0, 0.0, 0.0, 0)
    assert [tuple(r)[1:] for r in score_lists({"a": lists}, relevant.where("false"), k=3).collect()] == [(0, None, None, None, 4)]
