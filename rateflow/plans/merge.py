"""Merges the ratings of new archive drops into the ratings loaded before.

The result holds each user's latest rating of each item, and says whether a drop changed it.
It is written as a whole, so a job that is started again merges nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded
from rateflow.plans.ingest import PARSE_RATINGS_SQL
from rateflow.plans.quality import GRADES_SQL
from rateflow.session import new_work_dir
from rateflow.sources.lines import parse_ratings
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_ratings, read_raw_lines


def latest_ratings(loaded: DataFrame, dropped: DataFrame) -> DataFrame:
    """(user_id, item_id, rating, ts, status) of the latest graded rating of each user and item.

    A NULL ``ts`` is older than any other. At the same time a loaded row beats a dropped one,
    then the larger ``rating_id`` or (archive, member, line_no) wins. Status is 'new' for a pair
    that was not loaded, 'updated' when a dropped row wins and 'kept' otherwise.
    """

    def versions(rows: DataFrame, is_loaded: bool, archive: str, member: str, number: str) -> DataFrame:
        order = F.struct(
            "ts", F.lit(is_loaded).alias("loaded"), F.expr(archive).alias("archive"), F.expr(member).alias("member"),
            F.col(number).alias("number"), "rating",
        )
        return rows.where(is_graded("rating")).select("user_id", "item_id", order.alias("version"))

    both = versions(loaded, True, "''", "''", "rating_id").unionByName(versions(dropped, False, "archive", "member", "line_no"))
    # Nearly every pair has one row, so merging before the shuffle would only sort all rows once more.
    latest = both.repartition("user_id", "item_id").groupBy("user_id", "item_id").agg(
        F.max("version").alias("latest"), F.max("version.loaded").alias("was_loaded")
    )
    status = F.when(~F.col("was_loaded"), "new").when(F.col("latest.loaded"), "kept").otherwise("updated")
    return latest.select("user_id", "item_id", "latest.rating", "latest.ts", status.alias("status"))


MERGE_ARCHIVES_SQL = f"""
WITH versions AS (
  SELECT user_id, item_id, rating, ts, TRUE AS loaded, '' AS archive, '' AS member, rating_id AS number FROM ratings
  UNION ALL
  SELECT user_id, item_id, rating, ts, FALSE, archive, member, line_no FROM ({PARSE_RATINGS_SQL})),
ranked AS (
  SELECT *, bool_or(loaded) OVER (PARTITION BY user_id, item_id) AS was_loaded,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, loaded DESC, archive DESC,
                            member DESC, number DESC, rating DESC) AS place
  FROM versions WHERE rating IN ({GRADES_SQL}))
SELECT user_id, item_id, rating, ts, CASE WHEN NOT was_loaded THEN 'new' WHEN loaded THEN 'kept' ELSE 'updated' END AS status
FROM ranked WHERE place = 1
"""


def merge_archives(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each user's latest rating of each item after all drops (table written, to ``out_dir`` if given)."""
    merged = latest_ratings(read_ratings(spark, folder), parse_ratings(read_raw_lines(spark, folder)))
    return write_table(merged, f"{out_dir or new_work_dir(spark, 'merge_archives')}/merged")
