"""Ranking, genres, profiles, joins and column functions on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded, utc_year
from rateflow.operators import genres as G
from rateflow.operators import profile as P
from rateflow.operators.joins import dimension_size, fits_broadcast, flag_unseen, lookup_join
from rateflow.operators.ranking import global_position, rank_within, top_k
from rateflow.plans.quality import check_ratings, clean_and_quarantine, dedupe, problem_of

RATINGS = "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES = "item_id BIGINT, title STRING, genres STRING"


def test_utc_year_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (0,), (None,)], "ts BIGINT")
        assert [r[0] for r in df.select(utc_year("ts")).collect()] == [1999, 2000, 1970, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_year_replaces_timestamp(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 4.0, 946684800, "A (1999)", "Drama"), (2, 1, 2, 3.0, None, None, None)],
        "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, title STRING, genres STRING",
    )
    out = G.year_in_place_of_ts(df)
    assert out.columns == ["rating_id", "user_id", "item_id", "rating", "title", "genres", "rating_year"]
    assert {r["rating_id"]: r["rating_year"] for r in out.collect()} == {1: 2000, 2: None}


def test_graded_values(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 5.0, 3.3, 4.25, 0.0, 5.5, -1.0, 10.0, None]], "rating DOUBLE")
    assert [r[0] for r in df.select(is_graded("rating")).collect()] == [True, True] + [False] * 7


def test_counts_keep_ties_at_the_edge(spark):
    df = spark.createDataFrame([("g", 1, 9), ("g", 2, 7), ("g", 3, 7), ("g", 4, 1)], "g STRING, item_id BIGINT, n BIGINT")
    assert sorted(r["item_id"] for r in rank_within(df, ["g"], [F.col("n").desc()], 2).collect()) == [1, 2, 3]
    top = top_k(df, 2, [F.col("n").desc(), F.col("item_id")]).collect()
    assert [(r["pos"], r["item_id"]) for r in top] == [(1, 1), (2, 2)]


def test_global_position_is_a_total_order(spark):
    rows = [(u, (u * 37) % 11) for u in range(1, 301)]
    df = spark.createDataFrame(rows, "user_id BIGINT, n BIGINT").repartition(7)
    got = {r["user_id"]: r["pos"] for r in global_position(df, [F.col("n").desc(), F.col("user_id")], num_partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {u: i + 1 for i, (u, _) in enumerate(expected)}


def test_genre_pieces(spark):
    movies = spark.createDataFrame([(1, "t", "A|B"), (2, "t", "A"), (3, "t", None), (4, "t", "A|"), (5, "t", "")], MOVIES)
    ratings = spark.createDataFrame([(i, 1, i, 4.0, 0) for i in range(1, 7)], RATINGS)
    enriched = lookup_join(ratings, movies, "item_id", "left")
    rows = G.explode_genres(enriched).collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item_id"], []).append((r["pos"], r["genre"]))
    assert sorted(by_item[1]) == [(1, "A"), (2, "B")]
    assert by_item[2] == [(1, "A")]
    assert by_item[3] == [(1, None)]
    assert sorted(by_item[4]) == [(1, "A"), (2, "")]
    assert by_item[5] == [(1, "")]
    assert by_item[6] == [(1, None)]  # unknown item
    per_genre = {r["genre"]: r["n"] for r in G.ratings_per_genre(ratings, movies).collect()}
    assert per_genre == {"A": 3, "B": 1, "": 2, None: 2}


def test_three_genre_rating_counts_three_times_per_year(spark):
    movies = spark.createDataFrame([(1, "t", "A|B|C")], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 1, 4.0, 946684800)], RATINGS)
    assert [(r["rating_year"], r["n"]) for r in G.ratings_per_year(ratings, movies).collect()] == [(2000, 3)]


def test_histogram_with_one_item_id(spark):
    ratings = spark.createDataFrame([(i, 1, 7, 4.0, 0) for i in range(5)], RATINGS)
    rows = P.item_id_histogram(ratings).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["n"]) for r in rows] == [(0, 7.0, 7.0, 5)]


def test_histogram_counts_every_row(spark):
    ratings = spark.createDataFrame([(i, 1, (i * 13) % 997 + 1, 4.0, 0) for i in range(2000)], RATINGS)
    rows = P.item_id_histogram(ratings).collect()
    assert sum(r["n"] for r in rows) == 2000
    assert len(rows) == 500


def test_titles_shared_by_items_merge(spark):
    movies = spark.createDataFrame([(1, "Same", "A"), (2, "Same", "B")], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 1, 4.0, 0), (2, 1, 2, 3.0, 0)], RATINGS)
    assert P.ratings_per_item(ratings, movies).count() == 2
    assert [(r["title"], r["n"]) for r in P.top_titles(ratings, movies).collect()] == [("Same", 2)]


def test_problem_precedence_and_dedupe(spark):
    movies = spark.createDataFrame([(1, "t", "A")], MOVIES)
    rows = [(1, 1, 1, None, None), (2, 1, 1, 3.3, None), (3, 1, 1, 3.0, None), (4, 1, 2, 3.0, 5), (5, 1, 1, 3.0, 5)]
    ratings = spark.createDataFrame(rows, RATINGS).withColumn("loaded_at", F.current_timestamp())
    got = {r["rating_id"]: r["problem"] for r in problem_of(ratings, movies).collect()}
    assert got == {1: "null_rating", 2: "off_grid", 3: "null_ts", 4: "unknown_item", 5: None}
    copies = spark.createDataFrame(
        [(10, 1, 1, None, None), (11, 1, 1, None, None), (12, 1, 1, 4.0, 5), (9, 1, 1, 4.0, 5), (13, 1, 1, 4.0, 6)],
        RATINGS,
    ).withColumn("loaded_at", F.current_timestamp())
    once = dedupe(copies)
    assert sorted(r["rating_id"] for r in once.collect()) == [9, 10, 13]
    assert sorted(r["rating_id"] for r in dedupe(once).collect()) == [9, 10, 13]


def test_cold_flags(spark):
    train = spark.createDataFrame([(1, 1, 1, 4.0, 0)], RATINGS)
    held = spark.createDataFrame([(2, 1, 1, 4.0, 0), (3, 2, 1, 4.0, 0), (4, 1, 9, 4.0, 0)], RATINGS)
    got = {r["rating_id"]: (r["cold_user"], r["cold_item"]) for r in flag_unseen(held, train).collect()}
    assert got == {2: (False, False), 3: (True, False), 4: (False, True)}


@pytest.mark.parametrize("n", [0, 3])
def test_lookup_join_without_broadcast_gives_same_rows(spark, n):
    facts = spark.createDataFrame([(1, 1, 1, 4.0, 0), (2, 1, 5, 4.0, 0)], RATINGS)
    movies = spark.createDataFrame([(1, "t", "A")], MOVIES)
    out = lookup_join(facts, movies, "item_id", "left", max_broadcast_rows=n)
    assert sorted((r["rating_id"], r["title"]) for r in out.collect()) == [(1, "t"), (2, None)]


def test_dimension_size_measures_strings_and_bounds_broadcast(spark):
    movies = spark.createDataFrame([(1, "abc", "A|B"), (2, None, "C"), (3, "\u00e9", None)], MOVIES)
    # item_id is 8 bytes a row; strings count their UTF-8 bytes, NULL counts none.
    assert dimension_size(movies) == (3, 3 * 8 + (3 + 0 + 2) + (3 + 1 + 0))
    effects = spark.createDataFrame([(1, 0.5)], "item_id BIGINT, b_i DOUBLE")
    assert dimension_size(effects, dim_rows=10) == (10, 160)
    assert fits_broadcast(movies, max_bytes=33)
    assert not fits_broadcast(movies, max_bytes=32)
    assert not fits_broadcast(movies, max_rows=2)


def test_lookup_join_over_the_byte_bound_gives_same_rows(spark):
    facts = spark.createDataFrame([(1, 1, 1, 4.0, 0), (2, 1, 5, 4.0, 0)], RATINGS)
    movies = spark.createDataFrame([(1, "t", "A")], MOVIES)
    out = lookup_join(facts, movies, "item_id", "left", max_broadcast_bytes=1)
    assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["rating_id"], r["title"]) for r in out.collect()) == [(1, "t"), (2, None)]


def test_clean_rows_and_quarantine_partition_the_table(spark, scratch_dir):
    movies = spark.createDataFrame([(1, "t", "A")], MOVIES)
    rows = [(1, 1, 1, 4.0, 5), (2, 1, 1, None, 5), (3, 1, 2, 3.0, 5)]
    ratings = spark.createDataFrame(rows, RATINGS).withColumn("loaded_at", F.current_timestamp())
    clean, quarantine = clean_and_quarantine(check_ratings(ratings, movies, scratch_dir))
    assert [r["rating_id"] for r in clean.collect()] == [1]
    assert sorted((r["rating_id"], r["problem"]) for r in quarantine.collect()) == [
        (2, "null_rating"), (3, "unknown_item")
    ]
    assert set(clean.columns) == {"rating_id", "user_id", "item_id", "rating", "ts", "loaded_at"}


def test_sink_overwrites_and_keeps_microseconds(spark, scratch_dir):
    from datetime import datetime

    from rateflow.sources.sinks import write_table

    rows = [(1, datetime(2001, 2, 3, 4, 5, 6, 789012)), (1, datetime(2001, 2, 3, 4, 5, 6, 789012))]
    df = spark.createDataFrame(rows, "rating_id BIGINT, loaded_at TIMESTAMP")
    path = f"{scratch_dir}/table"
    write_table(df, path)
    again = write_table(df, path)
    got = again.collect()
    assert len(got) == 2
    assert got[0]["loaded_at"].microsecond == 789012
