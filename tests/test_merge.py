"""Merging dropped ratings into loaded ones, and the backtest on years too few to test."""

from pyspark.sql import functions as F

from rateflow.plans.evaluation import backtest
from rateflow.plans.merge import latest_ratings

LOADED = "rating_id bigint, user_id bigint, item_id bigint, rating double, ts bigint"
DROPPED = "archive string, member string, line_no bigint, user_id bigint, item_id bigint, rating double, ts bigint"


def test_the_latest_rating_wins_and_a_second_merge_changes_nothing(spark):
    loaded = spark.createDataFrame(
        [(1, 1, 1, 3.0, 10), (2, 1, 1, 4.0, 10), (3, 1, 2, 2.0, None), (4, 2, 1, 5.0, 50), (5, 3, 3, 3.3, 90)], LOADED
    )
    dropped = spark.createDataFrame(
        [("a", "m", 1, 1, 1, 1.0, 10), ("a", "m", 2, 1, 2, 1.5, 0), ("b", "m", 1, 2, 1, 0.5, 49), ("a", "m", 9, 3, 3, 1.0, 7),
         ("b", "m", 2, 3, 3, 2.0, 7)], DROPPED
    )
    merged = latest_ratings(loaded, dropped)
    rows = {tuple(r) for r in merged.collect()}
    assert rows == {(1, 1, 4.0, 10, "kept"), (1, 2, 1.5, 0, "updated"), (2, 1, 5.0, 50, "kept"), (3, 3, 2.0, 7, "new")}
    plan = latest_ratings(loaded, dropped)._jdf.queryExecution().executedPlan().toString()  # not run yet, so shown once
    assert plan.count("Sort [") == 1  # all ratings are sorted once, after their only shuffle
    again = latest_ratings(merged.withColumn("rating_id", F.monotonically_increasing_id()), dropped)
    assert {tuple(r) for r in again.collect()} == {(*r[:4], "kept") for r in rows}


def test_a_backtest_needs_an_earlier_year(spark, scratch_dir):
    ratings = spark.createDataFrame([(1, 1, 1, 3.0, 10), (2, 1, 2, 4.0, None)], LOADED)
    assert backtest(ratings, f"{scratch_dir}/one").count() == 0
    assert backtest(ratings.where("false"), f"{scratch_dir}/none").count() == 0
