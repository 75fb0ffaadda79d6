"""Activity reports kept current by streams over the ratings files in a folder.

With the ``state`` folder of an earlier run each goes on from there and reads only new files.
The ``*_SQL`` constants restate the reports over the table ``ratings`` for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators.activity import find_bursts, users_by_period
from rateflow.plans.quality import GRADES_SQL
from rateflow.plans.streams import table_source
from rateflow.session import new_work_dir
from rateflow.streaming.activity_stream import DAILY_RATINGS, MONTHLY_USERS, Summary, current_summary, start_summary
from rateflow.streaming.progress import run_to_end
from rateflow.streaming.ratings_stream import ratings_stream

_DATED_SQL = f"""
SELECT item_id, user_id, rating, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
FROM ratings WHERE rating IN ({GRADES_SQL}) AND ts IS NOT NULL
"""

RATING_BURSTS_SQL = f"""
WITH daily AS (SELECT item_id, day, count(*) AS n, sum(rating) AS total FROM ({_DATED_SQL}) GROUP BY ALL),
known AS (
  SELECT *, coalesce(sum(n) OVER w, 0) AS n_before, sum(total) OVER w AS total_before FROM daily
  WINDOW w AS (PARTITION BY item_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT item_id, day, n, CAST(n_before AS BIGINT) AS n_before, total / n AS mean_rating, total_before / n_before AS mean_before
FROM known WHERE n >= 5 AND 28 * n >= 5 * n_before
"""

#: Exact counts; the report may be off by a few per cent.
DISTINCT_USERS_BY_PERIOD_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS month FROM ({_DATED_SQL})),
months AS (SELECT DISTINCT month FROM active)
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT a.user_id) AS n_users
FROM months f JOIN months l ON f.month <= l.month JOIN active a ON a.month BETWEEN f.month AND l.month GROUP BY ALL
"""


def _add_new(spark: SparkSession, folder: str, state: str, summary: Summary) -> DataFrame:
    """Adds the ratings files that ``state`` has not seen yet, and returns the merged summary."""
    source = ratings_stream(spark, table_source(folder, "ratings"))
    run_to_end(lambda: start_summary(source, state, summary))
    return current_summary(spark, state, summary)


def rating_bursts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Days on which an item got five times as many ratings as in the four weeks before."""
    return find_bursts(_add_new(spark, folder, state or new_work_dir(spark, "rating_bursts"), DAILY_RATINGS))


def distinct_users_by_period(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Number of active users in every range of months, estimated from stored monthly summaries."""
    monthly = _add_new(spark, folder, state or new_work_dir(spark, "monthly_users"), MONTHLY_USERS)
    return users_by_period(monthly, new_work_dir(spark, "users_by_period"))
