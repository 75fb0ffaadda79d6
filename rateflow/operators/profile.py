"""Profiles of the rating table: sizes, distributions and rankings.

All are hash aggregates with map-side partial aggregation, so skewed keys (one
item with a tenth of the rows, one very heavy rater) cost one partial row per
task. Catalogue attributes are joined after aggregating, to the small result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded
from rateflow.operators.joins import lookup_join
from rateflow.operators.ranking import global_position, rank_within, top_k

HISTOGRAM_BINS = 500


# -- the small aggregates every count-based report is derived from ----------------
def value_counts(ratings: DataFrame) -> DataFrame:
    """(rating, n): rows per rating value, NULL and off-grid values as their own groups."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def item_counts(ratings: DataFrame) -> DataFrame:
    """(item_id, n): rows per item."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def user_counts(ratings: DataFrame) -> DataFrame:
    """(user_id, n): rows per user."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


PROFILE_KEYS = ("rating", "user_id", "rating_year", "item_id")
PROFILE_SETS = (("rating",), ("user_id",), ("rating_year", "item_id"))


def _set_id(grouped: tuple[str, ...]) -> int:
    """grouping_id of a set: one bit per key left out of it, first key highest."""
    n = len(PROFILE_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(PROFILE_KEYS) if k not in grouped)


def profile_counts_table(ratings: DataFrame) -> DataFrame:
    """Per-value, per-user and per-(UTC year, item) row counts in ONE pass.

    A single GROUPING SETS aggregate reads the ratings once; rows of the three
    count tables are told apart by ``_set`` (the grouping id: a NULL rating or
    year is a real group, so NULLs cannot mark them). Partial aggregation runs
    before the shuffle, so skewed keys cost one partial row per task.
    """
    from rateflow.functions.columns import utc_year

    rows = ratings.select("rating", "user_id", "item_id", utc_year("ts").alias("rating_year"))
    return rows.groupingSets([list(s) for s in PROFILE_SETS], *PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(*PROFILE_KEYS).cast("int").alias("_set")
    )


def split_profile_counts(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(value_counts, user_counts, year_item_counts) from ``profile_counts_table``."""
    parts = [counts.where(F.col("_set") == _set_id(s)).select(*s, "n") for s in PROFILE_SETS]
    return parts[0], parts[1], parts[2]


# -- reports ----------------------------------------------------------------------
def row_count(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("n_rows"))


def row_count_from(values: DataFrame) -> DataFrame:
    return values.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"))


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Exact distinct users and items (NULL keys are not values)."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("item_id").alias("n_items")
    )


def distinct_counts_from(users: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct users and items from the per-user and per-item count tables."""
    keys = users.select(F.lit("u").alias("_k"), F.col("user_id").alias("_id")).unionByName(
        items.select(F.lit("i").alias("_k"), F.col("item_id").alias("_id"))
    )
    return keys.agg(
        F.count_if((F.col("_k") == "u") & F.col("_id").isNotNull()).cast("long").alias("n_users"),
        F.count_if((F.col("_k") == "i") & F.col("_id").isNotNull()).cast("long").alias("n_items"),
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items: one pass, fixed memory."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("n_items"),
    )


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Lowest and highest non-NULL rating and the number of NULL ratings."""
    return rating_profile_from(value_counts(ratings))


def rating_profile_from(values: DataFrame) -> DataFrame:
    return values.agg(
        F.min("rating").alias("lower_score"),
        F.max("rating").alias("upper_score"),
        F.coalesce(F.sum(F.when(F.col("rating").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "missing_values"
        ),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """(rating, n); NULL and off-grid values are groups of their own."""
    return value_counts(ratings)


def ratings_per_item(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(item_id, title, n): counted per item first, then titled (NULL when unknown)."""
    return ratings_per_item_from(item_counts(ratings), movies)


def ratings_per_item_from(items: DataFrame, movies: DataFrame) -> DataFrame:
    titled = lookup_join(items, movies.select("item_id", "title"), "item_id", "left")
    return titled.select("item_id", "title", "n")


def item_id_histogram(ratings: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per equal-width bin of item_id, empty bins included."""
    return item_id_histogram_from(item_counts(ratings), bins)


def item_id_histogram_from(items: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per equal-width bin of item_id from per-item counts, empty bins included.

    w = (hi - lo) / (bins - 1); bin b holds b*w - w/2 < x <= b*w + w/2, so
    b = ceil(x / w - 0.5). With w = 0 there is one bin 0 holding every row.
    """
    spark = items.sparkSession
    ids = items.where(F.col("item_id").isNotNull())
    lo, hi, n = ids.agg(F.min("item_id"), F.max("item_id"), F.sum("n")).first()
    schema = "bin BIGINT, bin_lo DOUBLE, bin_hi DOUBLE, n BIGINT"
    if lo is None:
        return spark.createDataFrame([], schema)
    w = (hi - lo) / (bins - 1)
    if w == 0:
        return spark.createDataFrame([(0, float(lo), float(lo), int(n))], schema)
    b = F.ceil(F.col("item_id") / F.lit(w) - F.lit(0.5))
    counts = ids.groupBy(b.cast("long").alias("bin")).agg(F.sum("n").alias("_n"))
    first, last = math.ceil(lo / w - 0.5), math.ceil(hi / w - 0.5)
    # The bin range is bounded by the bin count, whatever the data size.
    all_bins = spark.range(first, last + 1).withColumnRenamed("id", "bin")
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") * F.lit(w) - F.lit(w) / 2).alias("bin_lo"),
        (F.col("bin") * F.lit(w) + F.lit(w) / 2).alias("bin_hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """(user_id, n, pos): busiest first, ties by smaller user_id; pos over all users."""
    return ratings_per_user_from(user_counts(ratings))


def ratings_per_user_from(users: DataFrame) -> DataFrame:
    return global_position(users, [F.col("n").desc(), F.col("user_id").asc_nulls_last()])


def users_below_cap(ratings: DataFrame, cap: int = 2000) -> DataFrame:
    """(user_id, n) for users with strictly fewer than ``cap`` rows (a HAVING filter)."""
    return users_below_cap_from(user_counts(ratings), cap)


def users_below_cap_from(users: DataFrame, cap: int = 2000) -> DataFrame:
    return users.where(F.col("n") < cap)


def top_rating_values(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Graded values kept while fewer than k values have a larger count (ties kept)."""
    return top_rating_values_from(value_counts(ratings), k)


def top_rating_values_from(values: DataFrame, k: int = 5) -> DataFrame:
    dist = values.where(is_graded("rating"))
    # At most ten graded values exist, so one window partition is bounded.
    ranked = dist.withColumn("rank", F.rank().over(Window.orderBy(F.col("n").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rating", "n", "rank")


def top_items(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """(pos, item_id, title, n): the k most rated items, ties by smaller item_id."""
    return top_items_from(item_counts(ratings), movies, k)


def top_items_from(items: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    counts = ratings_per_item_from(items, movies)
    return top_k(counts, k, [F.col("n").desc(), F.col("item_id").asc()]).select("pos", "item_id", "title", "n")


def top_titles(ratings: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """(pos, title, n): the k most rated titles; items sharing a title count together."""
    return top_titles_from(item_counts(ratings), movies, k)


def top_titles_from(items: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    per_title = ratings_per_item_from(items, movies).groupBy("title").agg(F.sum("n").cast("long").alias("n"))
    return top_k(per_title, k, [F.col("n").desc(), F.col("title").asc_nulls_last()]).select("pos", "title", "n")


def preview_rows(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the smallest rating_id, enriched, with pos 1..k."""
    head = top_k(ratings.select("rating_id", "user_id", "item_id", "rating", "ts"), k, [F.col("rating_id")])
    enriched = lookup_join(head, movies.select("item_id", "title", "genres"), "item_id", "left")
    return enriched.select("pos", "rating_id", "user_id", "item_id", "rating", "ts", "title", "genres")


def top_n_per_group(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Rows of (group, item_id, n) ranked by n within each group, rank <= k, ties kept."""
    return rank_within(counts, [group], [F.col("n").desc()], k)

