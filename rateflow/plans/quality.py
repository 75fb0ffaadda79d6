"""Data-quality and preparation jobs over the loaded ratings table.

All of them are single-pass projections, a broadcast catalogue lookup or one
hash aggregate, so they scale linearly with the ratings table. The ``*_SQL``
constants restate them over the tables ``ratings`` and ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import GRADES, is_graded, utc_year
from rateflow.operators.joins import lookup_join
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_movies, read_ratings

RATING_COLUMNS = ("rating_id", "user_id", "item_id", "rating", "ts", "loaded_at")


def problem_of(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``problem``: the first of null_rating, off_grid, null_ts,
    unknown_item that applies, else NULL."""
    known = movies.select("item_id").distinct().withColumn("_known", F.lit(True))
    joined = lookup_join(ratings, known, "item_id", "left")
    problem = (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~is_graded("rating"), "off_grid")
        .when(F.col("ts").isNull(), "null_ts")
        .when(F.col("_known").isNull(), "unknown_item")
    )
    return joined.withColumn("problem", problem).drop("_known")


def dedupe(ratings: DataFrame) -> DataFrame:
    """One row per group of copies (equal user, item, rating and ts, NULL equal to NULL):
    the row with the smallest rating_id. Idempotent."""
    kept = ratings.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.min_by("loaded_at", "rating_id").alias("loaded_at"), F.min("rating_id").alias("rating_id")
    )
    return kept.select(*RATING_COLUMNS)


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with its title and genres, NULL for unknown items; one row per rating."""
    return lookup_join(
        ratings.select("rating_id", "user_id", "item_id", "rating", "ts"),
        movies.select("item_id", "title", "genres"),
        "item_id",
        "left",
    ).select("rating_id", "user_id", "item_id", "rating", "ts", "title", "genres")


# ------------------------------------------------------------------- SQL
GRADES_SQL = ", ".join(str(g) for g in GRADES)

VALIDATE_RATINGS_SQL = f"""
SELECT r.rating_id,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN ({GRADES_SQL}) THEN 'off_grid'
            WHEN r.ts IS NULL THEN 'null_ts'
            WHEN m.item_id IS NULL THEN 'unknown_item' END AS problem
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
"""

DEDUPE_RATINGS_SQL = """
SELECT min(rating_id) AS rating_id, user_id, item_id, rating, ts, arg_min(loaded_at, rating_id) AS loaded_at
FROM ratings GROUP BY user_id, item_id, rating, ts
"""

ENRICH_RATINGS_SQL = """
SELECT r.rating_id, r.user_id, r.item_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
"""

RATING_YEAR_SQL = """
SELECT rating_id, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_year FROM ratings
"""

WRITE_RESULTS_SQL = "SELECT rating_id, user_id, item_id, rating, ts, loaded_at FROM ratings"


# ----------------------------------------------------------------- reports
def check_ratings(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Writes every rating with its ``problem`` under ``out_dir``, partitioned into the
    clean rows and the quarantine, and returns the written table."""
    labeled = problem_of(ratings, movies).withColumn("quarantined", F.col("problem").isNotNull())
    return write_table(labeled, f"{out_dir}/checked", partition_by=["quarantined"])


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, problem) for every rating; clean rows and the quarantine are written."""
    checked = check_ratings(read_ratings(spark, folder), read_movies(spark, folder),
                            new_work_dir(spark, "validate_ratings"))
    return checked.select("rating_id", "problem")


def clean_and_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows and the quarantine of a table written by ``validate_ratings``."""
    return (
        checked.where(~F.col("quarantined")).drop("quarantined", "problem"),
        checked.where(F.col("quarantined")).drop("quarantined"),
    )


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with repeated loads removed (smallest rating_id of each copy group kept)."""
    return dedupe(read_ratings(spark, folder))


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with title and genres from the catalogue."""
    return enrich(read_ratings(spark, folder), read_movies(spark, folder))


def rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, ts, rating_year): the UTC calendar year of each rating."""
    return read_ratings(spark, folder).select("rating_id", "ts", utc_year("ts").alias("rating_year"))


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table written to a new folder (overwrite) and read back unchanged."""
    return write_table(read_ratings(spark, folder), f"{new_work_dir(spark, 'write_results')}/ratings")
