"""Physical-plan checks: the properties that keep the jobs fast on large data."""

import pytest
from report_checks import folder

from rateflow.functions.columns import is_graded
from rateflow.operators.split import stratified_holdout
from rateflow.operators.joins import warm_rows
from rateflow.plans import explore, model_reports, quality
from rateflow.plans.model_reports import run
from rateflow.sources.tables import read_ratings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model_run(spark):
    return run(spark, folder("sf0.001"), "plan_shapes")


def test_split_labelling_is_one_narrow_pass(spark):
    graded = read_ratings(spark, folder("sf0.01")).where(is_graded("rating")).select("rating_id", "rating")
    plan = plan_of(stratified_holdout(graded))
    assert "Exchange" not in plan
    assert "Window" not in plan


def test_model_plans_run_without_python(model_run):
    from rateflow.operators.effects import predict, rmse

    for df in (model_run.curve, rmse(predict(model_run.test, model_run.plain))):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fits_read_only_the_train_partition(model_run):
    plan = model_run.train.groupBy("item_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan
    assert "ReadSchema: struct<item_id:bigint>" in plan


def test_counting_reports_aggregate_before_the_catalogue_join(spark):
    df = explore.ratings_per_item(spark, folder("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate sits below the join: the catalogue meets one row per item.
    assert plan.index("Join") < plan.index("Aggregate")


def test_top_k_keeps_k_rows_per_task(spark):
    df = explore.top_titles(spark, folder("sf0.01"))
    assert "TakeOrderedAndProject" in plan_of(df)


def test_distinct_counts_share_one_scan(spark):
    df = explore.distinct_counts(spark, folder("sf0.01"))
    assert plan_of(df).count("FileScan") == 1
    assert df.first()["n_users"] > 0


def test_exploration_counts_come_from_one_scan(spark):
    from rateflow.operators.profile import profile_counts_table

    plan = plan_of(profile_counts_table(read_ratings(spark, folder("sf0.01"))))
    assert plan.count("FileScan") == 1
    assert "Expand" in plan


def test_removing_copies_needs_no_sort(spark):
    plan = plan_of(quality.dedupe_ratings(spark, folder("sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scoring_rows_are_not_shuffled_for_few_keys(spark):
    ratings = read_ratings(spark, folder("sf0.001"))
    plan = plan_of(warm_rows(ratings, ratings.where("rating_id % 2 = 1")))
    assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("report", [model_reports.stratified_split, model_reports.cold_rows])
def test_holdout_reports_read_ratings_alone(spark, report):
    plan = plan_of(report(spark, folder("sf0.001")))
    assert "ratings.parquet" in plan and "movies.parquet" not in plan


def test_each_pass_of_the_split_hashes_a_row_once(spark):
    rows = spark.range(1000).selectExpr("id AS rating_id", "CAST(1 + id % 5 AS DOUBLE) AS rating")
    labeled = stratified_holdout(rows)
    for some in (labeled, labeled.where("holdout"), labeled.where("NOT holdout")):
        steps = some._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert max(step.count("md5(") for step in steps) == 1


def test_only_the_best_items_of_rated_ones_are_shuffled(spark):
    from rateflow.operators.recommend import rated_ranks

    rated = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 8), (2, 9)], "user_id BIGINT, item_id BIGINT")
    ranked = spark.createDataFrame([(7, 1), (8, 2), (9, 3)], "item_id BIGINT, rank BIGINT")
    found = rated_ranks(rated, ranked, 3, depth=2)
    assert {r["user_id"]: r["ranks"] for r in found.collect()} == {1: [1, 2], 2: [2]}
    assert plan_of(found).split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
