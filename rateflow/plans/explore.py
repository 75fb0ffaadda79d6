"""Exploration reports of the ratings table, one function per report.

Each report takes ``(spark, folder)``, reads ``ratings`` (and ``movies``) from
the folder and returns a DataFrame. ``explore_ratings`` writes them all. The
``*_SQL`` constants state each report in plain SQL over the tables ``ratings``
and ``movies``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import GRADES, is_graded
from rateflow.operators import genres as G
from rateflow.operators import profile as P
from rateflow.operators.joins import lookup_join
from rateflow.operators.ranking import global_position
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_movies, read_ratings

GRADE_LIST_SQL = ", ".join(str(g) for g in GRADES)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, folder), read_movies(spark, folder)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = _tables(spark, folder)
    return lookup_join(
        ratings.select("rating_id", "user_id", "item_id", "rating", "ts"),
        movies.select("item_id", "title", "genres"),
        "item_id",
        "left",
    ).select("rating_id", "user_id", "item_id", "rating", "ts", "title", "genres")


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM ratings"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the ratings table."""
    return P.row_count(read_ratings(spark, folder))


DISTINCT_COUNTS_SQL = (
    "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM ratings"
)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct users and items that have ratings."""
    return P.distinct_counts(read_ratings(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and items, for very large tables."""
    return P.approx_distinct_counts(read_ratings(spark, folder))


RATING_PROFILE_SQL = """
SELECT min(rating) AS lower_score, max(rating) AS upper_score,
       count(*) FILTER (WHERE rating IS NULL) AS missing_values
FROM ratings
"""


def rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest rating and the number of missing ratings."""
    return P.rating_profile(read_ratings(spark, folder))


RATINGS_PER_ITEM_SQL = """
SELECT r.item_id, m.title, count(*) AS n
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
GROUP BY r.item_id, m.title
"""


def ratings_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings of each item, with its title."""
    return P.ratings_per_item(*_tables(spark, folder))


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings at each rating value (NULL and off-grid values included)."""
    return P.rating_distribution(read_ratings(spark, folder))


ITEM_ID_HISTOGRAM_SQL = """
WITH s AS (SELECT min(item_id) AS lo, max(item_id) AS hi, count(*) AS n
           FROM ratings WHERE item_id IS NOT NULL),
w AS (SELECT lo, hi, n, (hi - lo) / 499 AS w FROM s WHERE n > 0),
counts AS (SELECT CAST(ceil(r.item_id / w.w - 0.5) AS BIGINT) AS bin, count(*) AS n
           FROM ratings r, w WHERE w.w > 0 AND r.item_id IS NOT NULL GROUP BY 1),
bins AS (SELECT CAST(unnest(range(CAST(ceil(lo / w - 0.5) AS BIGINT),
                                  CAST(ceil(hi / w - 0.5) AS BIGINT) + 1)) AS BIGINT) AS bin
         FROM w WHERE w > 0)
SELECT b.bin, b.bin * w.w - w.w / 2 AS bin_lo, b.bin * w.w + w.w / 2 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins b CROSS JOIN w LEFT JOIN counts c ON b.bin = c.bin
UNION ALL
SELECT 0, CAST(lo AS DOUBLE), CAST(lo AS DOUBLE), n FROM w WHERE w = 0
"""


def item_id_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows in 500 equal-width bins of item id, empty bins included."""
    return P.item_id_histogram(read_ratings(spark, folder))


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, user_id) AS pos
FROM ratings GROUP BY user_id
"""


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings per user with pos, busiest users first."""
    return P.ratings_per_user(read_ratings(spark, folder))


USERS_BELOW_CAP_SQL = """
SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id HAVING count(*) < 2000
"""


def users_below_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Users with strictly fewer than 2000 ratings and their counts."""
    return P.users_below_cap(read_ratings(spark, folder))


TOP_RATING_VALUES_SQL = f"""
SELECT rating, n, rank FROM (
  SELECT rating, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
  FROM (SELECT rating, count(*) AS n FROM ratings
        WHERE rating IN ({GRADE_LIST_SQL}) GROUP BY rating))
WHERE rank <= 5
"""


def top_rating_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent graded rating values, ties at the edge kept."""
    return P.top_rating_values(read_ratings(spark, folder))


TOP_ITEMS_SQL = f"""
SELECT pos, item_id, title, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS pos, item_id, title, n
  FROM ({RATINGS_PER_ITEM_SQL}))
WHERE pos <= 10
"""


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most rated items with their titles."""
    return P.top_items(*_tables(spark, folder))


TOP_TITLES_SQL = """
SELECT pos, title, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS LAST) AS INTEGER) AS pos, title, n
  FROM (SELECT m.title, count(*) AS n FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
        GROUP BY m.title))
WHERE pos <= 25
"""


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most rated titles; items sharing a title counted together."""
    return P.top_titles(*_tables(spark, folder))


PREVIEW_ROWS_SQL = """
SELECT pos, rating_id, user_id, item_id, rating, ts, title, genres FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.rating_id) AS INTEGER) AS pos, r.rating_id, r.user_id,
         r.item_id, r.rating, r.ts, m.title, m.genres
  FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id)
WHERE pos <= 10
"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten enriched ratings by rating_id."""
    return P.preview_rows(*_tables(spark, folder))


# Exploded enriched ratings: one row per genre piece; NULL genres give one NULL piece.
EXPLODED_SQL = """
SELECT rating_id, user_id, item_id, rating, ts, title, unnest(parts) AS genre,
       CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos
FROM (SELECT r.rating_id, r.user_id, r.item_id, r.rating, r.ts, m.title,
             coalesce(string_split(m.genres, '|'), [NULL::VARCHAR]) AS parts
      FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id)
"""

EXPLODE_GENRES_SQL = f"SELECT rating_id, item_id, genre, pos FROM ({EXPLODED_SQL})"


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rating and genre piece of the rated item."""
    return G.explode_genres(enriched(spark, folder))


GENRE_LEVEL_TABLE_SQL = f"""
SELECT rating_id, pos, user_id, item_id, rating, title, genre,
       CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_year
FROM ({EXPLODED_SQL})
"""


def genre_level_table(spark: SparkSession, folder: str) -> DataFrame:
    """The genre-level table (exploded genres, UTC rating year, no raw ts), written."""
    table = G.genre_level_table(enriched(spark, folder))
    return write_table(table, f"{new_work_dir(spark, 'genre_level_table')}/genre_level")


DROP_TIMESTAMP_SQL = """
SELECT r.rating_id, r.user_id, r.item_id, r.rating, m.title, m.genres,
       CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS rating_year
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
"""


def drop_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ratings with the UTC rating year in place of the raw timestamp (before the explode)."""
    return G.year_in_place_of_ts(enriched(spark, folder))


RATINGS_PER_GENRE_SQL = f"SELECT genre, count(*) AS n FROM ({EXPLODED_SQL}) GROUP BY genre"


def ratings_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Number of exploded rating rows per genre."""
    return G.ratings_per_genre(*_tables(spark, folder))


GENRE_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS pos, genre, n
FROM ({RATINGS_PER_GENRE_SQL})
"""


def _genre_ranking(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_genre = G.ratings_per_genre(ratings, movies)
    ranked = global_position(per_genre, [F.col("n").desc(), F.col("genre").asc_nulls_last()])
    return ranked.select("pos", "genre", "n")


def genre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All genres ranked by number of rating rows."""
    return _genre_ranking(*_tables(spark, folder))


RATINGS_PER_YEAR_SQL = f"""
SELECT rating_year, count(*) AS n FROM ({GENRE_LEVEL_TABLE_SQL}) GROUP BY rating_year
"""


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-genre pairs per UTC year of rating."""
    return G.ratings_per_year(*_tables(spark, folder))


TOP_N_PER_GROUP_SQL = f"""
SELECT genre, item_id, n, rank FROM (
  SELECT genre, item_id, n, CAST(rank() OVER (PARTITION BY genre ORDER BY n DESC) AS INTEGER) AS rank
  FROM (SELECT genre, item_id, count(*) AS n FROM ({EXPLODED_SQL}) GROUP BY genre, item_id))
WHERE rank <= 10
"""


def _top_n_per_group(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = G.counts_per_genre_item(ratings, movies)
    return P.top_n_per_group(counts, "genre", 10).select("genre", "item_id", "n", "rank")


def top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Within each genre, the ten most rated items, ties at the edge kept."""
    return _top_n_per_group(*_tables(spark, folder))


APPROX_QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rating quantiles (the stratum cut points) in one pass; exact ends."""
    graded = read_ratings(spark, folder).where(is_graded("rating"))
    probs = list(APPROX_QUANTILE_PROBS)
    row = graded.agg(
        F.percentile_approx("rating", probs, 10000).alias("qs"), F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )
    values = F.array(
        *[
            F.struct(
                F.lit(q).alias("q"),
                (F.col("lo") if q == 0.0 else F.col("hi") if q == 1.0 else F.get(F.col("qs"), i)).alias("value"),
            )
            for i, q in enumerate(probs)
        ]
    )
    return row.select(F.inline(values))


# Reports in the order the exploration job writes them; each is built from the
# shared count tables (see ``_report_builders``) except the preview.
REPORT_NAMES = (
    "row_count", "distinct_counts", "rating_profile", "ratings_per_item", "rating_distribution",
    "item_id_histogram", "ratings_per_user", "users_below_cap", "top_rating_values", "top_items",
    "ratings_per_genre", "genre_ranking", "ratings_per_year", "top_n_per_group", "top_titles", "preview_rows",
)


def _report_builders(ratings: DataFrame, movies: DataFrame, values: DataFrame, users: DataFrame,
                     year_items: DataFrame, items: DataFrame) -> dict:
    genre_items = G.counts_per_genre_item_from(items, movies)
    per_genre = G.ratings_per_genre_from(genre_items)
    return {
        "row_count": lambda: P.row_count_from(values),
        "distinct_counts": lambda: P.distinct_counts_from(users, items),
        "rating_profile": lambda: P.rating_profile_from(values),
        "ratings_per_item": lambda: P.ratings_per_item_from(items, movies),
        "rating_distribution": lambda: values,
        "item_id_histogram": lambda: P.item_id_histogram_from(items),
        "ratings_per_user": lambda: P.ratings_per_user_from(users),
        "users_below_cap": lambda: P.users_below_cap_from(users),
        "top_rating_values": lambda: P.top_rating_values_from(values),
        "top_items": lambda: P.top_items_from(items, movies),
        "ratings_per_genre": lambda: per_genre,
        "genre_ranking": lambda: global_position(
            per_genre, [F.col("n").desc(), F.col("genre").asc_nulls_last()]
        ).select("pos", "genre", "n"),
        "ratings_per_year": lambda: G.ratings_per_year_from(year_items, movies),
        "top_n_per_group": lambda: P.top_n_per_group(genre_items, "genre", 10).select(
            "genre", "item_id", "n", "rank"
        ),
        "top_titles": lambda: P.top_titles_from(items, movies),
        "preview_rows": lambda: P.preview_rows(ratings, movies),
    }


REPORT_SQL = {
    "row_count": ROW_COUNT_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "rating_profile": RATING_PROFILE_SQL,
    "ratings_per_item": RATINGS_PER_ITEM_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "item_id_histogram": ITEM_ID_HISTOGRAM_SQL,
    "ratings_per_user": RATINGS_PER_USER_SQL,
    "users_below_cap": USERS_BELOW_CAP_SQL,
    "top_rating_values": TOP_RATING_VALUES_SQL,
    "top_items": TOP_ITEMS_SQL,
    "ratings_per_genre": RATINGS_PER_GENRE_SQL,
    "genre_ranking": GENRE_RANKING_SQL,
    "ratings_per_year": RATINGS_PER_YEAR_SQL,
    "top_n_per_group": TOP_N_PER_GROUP_SQL,
    "top_titles": TOP_TITLES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
}

EXPLORE_RATINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})" for name, sql in REPORT_SQL.items()
)


def explore_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes every profile and genre report and returns (report, n_rows) per report.

    The ratings table is aggregated once, in a single GROUPING SETS pass, into
    per-value, per-user and per-(year, item) counts; every report except the
    ten-row preview is derived from those small tables.
    """
    out_dir = out_dir or new_work_dir(spark, "explore_ratings")
    ratings, movies = _tables(spark, folder)
    # One scan of the ratings: the three count tables are written together.
    counts_table = write_table(
        P.profile_counts_table(ratings), f"{out_dir}/_counts", partition_by=["_set"]
    )
    values, users, year_items = P.split_profile_counts(counts_table)
    items = write_table(
        year_items.groupBy("item_id").agg(F.sum("n").cast("long").alias("n")), f"{out_dir}/_items"
    )
    builders = _report_builders(ratings, movies, values, users, year_items, items)
    counts = None
    for name in REPORT_NAMES:
        written = write_table(builders[name](), f"{out_dir}/{name}")
        count = written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("n_rows"))
        counts = count if counts is None else counts.unionByName(count)
    return counts
