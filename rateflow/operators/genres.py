"""Genre tokens: ``genres`` is cut at every ``|``; empty pieces are genres too.

Reports that only count rows per genre never explode the fact table: ratings
are first counted per item (a partial aggregate), the small catalogue is
exploded per item, and the counts are multiplied out. The full exploded table
is built only where its rows are the output (``explode_genres`` and the
genre-level table), and there the catalogue join is a pipelined broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.columns import utc_year
from rateflow.operators.joins import lookup_join


def genre_pieces(genres: str | Column = "genres") -> Column:
    """Array of the pieces of ``genres`` split at every '|', trailing empties kept."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, r"\|", -1)


def piece_count(genres: str | Column = "genres") -> Column:
    """Rows a genres value explodes into: its number of pieces, 1 when NULL."""
    return F.coalesce(F.size(genre_pieces(genres)), F.lit(1)).cast("long")


def explode_genres(enriched: DataFrame, keep: tuple[str, ...] = ("rating_id", "item_id")) -> DataFrame:
    """One row per (row, genre piece): ``keep`` columns, ``genre`` and 1-based ``pos``.

    NULL genres give one row with NULL genre and pos 1.
    """
    exploded = enriched.select(*keep, F.posexplode_outer(genre_pieces("genres")).alias("_p", "genre"))
    return exploded.select(*keep, "genre", F.coalesce(F.col("_p") + 1, F.lit(1)).cast("int").alias("pos"))


def year_in_place_of_ts(enriched: DataFrame) -> DataFrame:
    """Enriched ratings with ``rating_year`` (UTC) added and the raw ``ts`` dropped.

    The year is all the genre-level reports use of the time, so the epoch
    column is not carried into the (several times larger) exploded table.
    """
    return enriched.withColumn("rating_year", utc_year("ts")).drop("ts")


def genre_level_table(enriched: DataFrame) -> DataFrame:
    """Exploded genres with the UTC rating year added and the raw timestamp dropped."""
    rows = year_in_place_of_ts(enriched).select(
        "rating_id", "user_id", "item_id", "rating", "title", "genres", "rating_year"
    )
    out = rows.select(
        "rating_id",
        "user_id",
        "item_id",
        "rating",
        "title",
        "rating_year",
        F.posexplode_outer(genre_pieces("genres")).alias("_p", "genre"),
    )
    return out.select(
        "rating_id",
        F.coalesce(F.col("_p") + 1, F.lit(1)).cast("int").alias("pos"),
        "user_id",
        "item_id",
        "rating",
        "title",
        "genre",
        "rating_year",
    )


def item_genres(movies: DataFrame) -> DataFrame:
    """(item_id, genre) for every piece of every catalogue item."""
    return movies.select("item_id", F.explode_outer(genre_pieces("genres")).alias("genre"))


def counts_per_genre_item(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, item_id, n): exploded-row counts per genre and item, without exploding facts."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts_per_genre_item_from(per_item, movies)


def counts_per_genre_item_from(items: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, item_id, n) from per-item counts (item_id, n); items missing from the
    catalogue fall in the NULL genre."""
    joined = lookup_join(items.select("item_id", F.col("n").alias("_n")), item_genres(movies), "item_id", "left")
    return joined.groupBy("genre", "item_id").agg(F.sum("_n").alias("n"))


def ratings_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, n): rows of the exploded table per genre; NULL and '' are groups."""
    return ratings_per_genre_from(counts_per_genre_item(ratings, movies))


def ratings_per_genre_from(genre_items: DataFrame) -> DataFrame:
    return genre_items.groupBy("genre").agg(F.sum("n").cast("long").alias("n"))


def year_item_counts(ratings: DataFrame) -> DataFrame:
    """(rating_year, item_id, n): rows per UTC rating year and item."""
    return ratings.groupBy(utc_year("ts").alias("rating_year"), "item_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(rating_year, n): genre-level rows per UTC year (a k-genre rating counts k times)."""
    return ratings_per_year_from(year_item_counts(ratings), movies)


def ratings_per_year_from(year_items: DataFrame, movies: DataFrame) -> DataFrame:
    pieces = movies.select("item_id", piece_count("genres").alias("_k"))
    joined = lookup_join(year_items, pieces, "item_id", "left")
    weight = F.coalesce(F.col("_k"), F.lit(1))
    return joined.groupBy("rating_year").agg(F.sum(F.col("n") * weight).cast("long").alias("n"))
