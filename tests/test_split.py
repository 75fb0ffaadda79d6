"""The stratified holdout: strata, exact sizes, independence from partitioning."""

import math

import pyarrow.parquet as pq
import pytest
from report_checks import duck, folder
from pyspark.sql import functions as F

import rateflow.operators.split as split
from rateflow.functions.columns import is_graded
from rateflow.operators.split import as_fraction, separate_holdout, stratified_holdout
from rateflow.plans.model_reports import STRATIFIED_SPLIT_SQL
from rateflow.plans.splits import split_ratings, split_tuning, split_validation
from rateflow.sources.tables import read_movies, read_ratings


def labels(df):
    return {r["rating_id"]: (r["stratum"], r["holdout"]) for r in df.collect()}


def test_ten_grades_give_four_strata_and_four_held_out(spark):
    rows = [(i, float(i) / 2) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "rating_id BIGINT, rating DOUBLE")
    out = stratified_holdout(df, "0.1").collect()
    sizes = {}
    for r in out:
        sizes[r["stratum"]] = sizes.get(r["stratum"], 0) + 1
    assert sizes == {1: 3, 2: 2, 3: 2, 4: 3}
    assert sum(r["holdout"] for r in out) == 4


def test_share_is_held_exactly():
    assert math.ceil(100 * as_fraction(0.07)) == 7
    assert as_fraction("0.1").denominator == 10


def test_single_value_is_one_stratum(spark):
    df = spark.createDataFrame([(i, 3.0) for i in range(25)], "rating_id BIGINT, rating DOUBLE")
    out = stratified_holdout(df).collect()
    assert {r["stratum"] for r in out} == {1}
    assert sum(r["holdout"] for r in out) == 3


@pytest.fixture(scope="module")
def graded(spark):
    return read_ratings(spark, folder("sf0.01")).where(is_graded("rating")).select("rating_id", "rating")


def test_split_equals_window_statement(spark, graded):
    got = labels(stratified_holdout(graded))
    con = duck(folder("sf0.01"))
    want = {r[0]: (r[1], r[2]) for r in con.execute(STRATIFIED_SPLIT_SQL).fetchall()}
    assert got == want


def test_split_ignores_partitioning(graded):
    base = labels(stratified_holdout(graded))
    shuffled = labels(stratified_holdout(graded.repartition(13, "rating")))
    assert base == shuffled


def test_finer_buckets_give_same_split(graded, monkeypatch):
    base = labels(stratified_holdout(graded))
    monkeypatch.setattr(split, "ROWS_PER_BUCKET", 50)
    assert split.bucket_digits(50_000) == 3
    assert labels(split.stratified_holdout(graded)) == base


def test_each_stratum_holds_out_its_ceiling(graded):
    out = stratified_holdout(graded).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("holdout").alias("h")
    )
    for r in out.collect():
        assert r["h"] == -(-r["n"] // 10)


@pytest.mark.parametrize("seed", range(6))
def test_random_tables_match_the_window_form(spark, seed):
    import random

    import duckdb

    rng = random.Random(seed)
    n = rng.randint(1, 400)
    grades = rng.sample([k / 2 for k in range(1, 11)], rng.randint(1, 10))
    rows = [(rng.randint(1, 10**12), rng.choice(grades)) for _ in range(n)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "rating_id BIGINT, rating DOUBLE")
    got = labels(stratified_holdout(df, salt="inner:1:"))
    con = duckdb.connect()
    con.execute("CREATE TABLE t (rating_id BIGINT, rating DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    from rateflow.plans.model_reports import _labeled_sql

    want = {r[0]: (r[2], r[3]) for r in con.execute(_labeled_sql("t", "inner:1:")).fetchall()}
    assert got == want


def test_held_out_rows_come_from_a_stored_table(graded):
    kept, held = separate_holdout(graded)
    assert "md5(" not in held._jdf.queryExecution().optimizedPlan().toString()
    assert labels(kept.unionByName(held)) == labels(stratified_holdout(graded))


def test_rows_of_one_repeated_id_are_held_out_together(spark):
    # The hash of 5 lies far behind the first quarter, where a tenth of as many different ids would be found.
    df = spark.createDataFrame([(5, 3.0)] * 1000, "rating_id BIGINT, rating DOUBLE")
    assert stratified_holdout(df).where("holdout").count() == 1000


def test_only_repeating_columns_are_stored_with_a_dictionary(spark, tmp_path):
    rows = [(i, i % 50, i % 20, 3.0, 10**9 + i) for i in range(2000)]
    ratings = spark.createDataFrame(rows, "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    movies = spark.createDataFrame([(i, f"Film {i}", "Drama") for i in range(20)], "item_id BIGINT, title STRING, genres STRING")
    assert split_validation(ratings, movies, str(tmp_path)).rows.count() == 2000
    with_dictionary = set()
    for file in tmp_path.glob("dev_validation/part=*/*.parquet"):
        stored = pq.ParquetFile(file).metadata
        for group in map(stored.row_group, range(stored.num_row_groups)):
            columns = map(group.column, range(group.num_columns))
            with_dictionary |= {c.path_in_schema for c in columns if c.has_dictionary_page}
    assert {"user_id", "item_id", "title"} <= with_dictionary
    assert not {"rating_id", "ts"} & with_dictionary


def parts(split):
    columns = ("rating_id", "stratum", "holdout", "part")
    return sorted(tuple(r) for r in split.rows.select(*columns).collect())


def test_both_splits_together_equal_one_after_the_other(spark, tmp_path):
    ratings, movies = read_ratings(spark, folder("sf0.01")), read_movies(spark, folder("sf0.01"))
    outer, inner = split_ratings(ratings, movies, f"{tmp_path}/together")
    first = split_validation(ratings, movies, f"{tmp_path}/apart")
    assert parts(outer) == parts(first)
    assert parts(inner) == parts(split_tuning(first.part("dev"), f"{tmp_path}/apart"))
    columns = sorted(first.part("dev").columns)
    for part in ("dev", "validation"):
        got, want = outer.part(part).select(columns), first.part(part).select(columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_each_rating_is_stored_in_one_part_only(spark, tmp_path):
    ratings, movies = read_ratings(spark, folder("sf0.001")), read_movies(spark, folder("sf0.001"))
    outer, _ = split_ratings(ratings, movies, str(tmp_path))
    stored = sum(pq.ParquetFile(file).metadata.num_rows for file in tmp_path.glob("**/*.parquet"))
    assert stored == outer.rows.count() == ratings.where(is_graded("rating")).count()


def test_repeated_ids_are_split_alike_together_and_apart(spark, tmp_path):
    # Either split would look for a tenth of as many different ids among the first hashes, where 5 is not.
    rows = [(5, i % 7, i % 5, 3.0, i) for i in range(1000)] + [(i, i % 7, i % 5, 4.0, i) for i in range(10, 2000)]
    ratings = spark.createDataFrame(rows, "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    movies = spark.createDataFrame([(i, f"Film {i}", "Drama") for i in range(5)], "item_id BIGINT, title STRING, genres STRING")
    outer, inner = split_ratings(ratings, movies, f"{tmp_path}/together")
    first = split_validation(ratings, movies, f"{tmp_path}/apart")
    assert parts(outer) == parts(first)
    assert parts(inner) == parts(split_tuning(first.part("dev"), f"{tmp_path}/apart"))
