"""Summaries of rating activity that new ratings are added to while they stream in.

Each micro-batch appends its own summary rows: counts and rating sums per item and day, or a
sketch of the users per month. Rows of the same key merge exactly as if all ratings had come at
once, in whatever order they arrive. Every ``COMPACT_EVERY`` batches the merged rows are written
as a snapshot, so a reader never scans more than that many batches, and no rating is read twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rateflow.functions.columns import is_graded, utc_date
from rateflow.streaming.progress import read_batches, write_batch
from rateflow.streaming.ratings_stream import COMPACT_EVERY

#: A sketch of 2^14 registers estimates the users with a standard error of 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Summary:
    """A table of summary rows: what a batch of (item_id, user_id, rating, day) adds, and how rows merge."""

    name: str
    schema: T.StructType
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


DAILY_RATINGS = Summary(
    "daily_ratings",
    T.StructType().add("item_id", T.LongType()).add("day", T.DateType()).add("n", T.LongType()).add("rating_sum", T.DoubleType()),
    lambda rows: rows.groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")),
    lambda rows: rows.groupBy("item_id", "day").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")),
)

MONTHLY_USERS = Summary(
    "monthly_users",
    T.StructType().add("month", T.DateType()).add("users", T.BinaryType()),
    lambda rows: rows.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")),
    lambda rows: rows.groupBy("month").agg(F.hll_union_agg("users").alias("users")),
)


def current_summary(spark: SparkSession, state_dir: str, summary: Summary) -> DataFrame:
    """The merged rows of everything that has arrived."""
    snapshots = read_batches(spark, f"{state_dir}/{summary.name}_snapshots", summary.schema)
    rows = read_batches(spark, f"{state_dir}/{summary.name}", summary.schema)
    upto = snapshots.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        rows = snapshots.where(F.col("batch_id") == upto).unionByName(rows.where(F.col("batch_id") > upto))
    return summary.merge(rows)


def start_summary(ratings: DataFrame, state_dir: str, summary: Summary, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Starts adding the graded, dated rows of ``ratings`` until its input is drained."""
    rows = ratings.where(is_graded("rating")).select("item_id", "user_id", "rating", utc_date("ts").alias("day")).where("day IS NOT NULL")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(summary.summarise(batch), f"{state_dir}/{summary.name}", batch_id)
        if batch_id % compact_every == compact_every - 1:
            write_batch(current_summary(batch.sparkSession, state_dir, summary), f"{state_dir}/{summary.name}_snapshots", batch_id)

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", f"{state_dir}/checkpoint")
    return writer.trigger(availableNow=True).start()
