"""Jobs that find the same film, or the same person, under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators.overlap import overlapping_accounts
from rateflow.operators.titles import match_films
from rateflow.plans.ingest import archive_lines
from rateflow.session import new_work_dir
from rateflow.sources.lines import parse_items, parse_ratings
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_movies


def match_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The film of every item id in the catalogue and in the archives' own catalogues (mapping written)."""
    out = new_work_dir(spark, "match_titles")
    listings = read_movies(spark, folder).select("item_id", "title")
    listings = listings.unionByName(parse_items(archive_lines(spark, folder)).select("item_id", "title"))
    return write_table(match_films(listings, out), f"{out}/film_of_item")


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts in the archives whose rated items agree to at least 70%."""
    rated = parse_ratings(archive_lines(spark, folder)).select("user_id", "item_id")
    return overlapping_accounts(rated, new_work_dir(spark, "duplicate_accounts"))
