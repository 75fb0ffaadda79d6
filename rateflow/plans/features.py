"""Training features that never see the future.

``FEATURES_AT_RATING_TIME_SQL`` restates the report over the table ``ratings`` for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded
from rateflow.operators.history import add_history
from rateflow.plans.quality import GRADES_SQL
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_ratings


def _before_sql(key: str) -> str:
    return f"(PARTITION BY {key} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


FEATURES_AT_RATING_TIME_SQL = f"""
SELECT rating_id, count(*) OVER {_before_sql("item_id")} AS item_n, avg(rating) OVER {_before_sql("item_id")} AS item_mean,
       count(*) OVER {_before_sql("user_id")} AS user_n, avg(rating) OVER {_before_sql("user_id")} AS user_mean
FROM ratings WHERE rating IN ({GRADES_SQL}) AND ts IS NOT NULL
"""


def features_at_rating_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of the earlier ratings of each rating's item and of its user (table written)."""
    rows = read_ratings(spark, folder).where(is_graded("rating") & F.col("ts").isNotNull())
    rows = rows.select("rating_id", "user_id", "item_id", "ts", "rating")
    known = add_history(add_history(rows, "item_id", "item"), "user_id", "user")
    return write_table(known.drop("user_id", "item_id", "ts", "rating"), f"{new_work_dir(spark, 'features')}/features")
