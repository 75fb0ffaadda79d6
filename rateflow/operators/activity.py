"""Reports drawn from summaries of rating activity: sudden rushes on an item, users of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.joins import lookup_join
from rateflow.sources.sinks import write_table


def find_bursts(daily: DataFrame, days_before: int = 28, times_usual: int = 5, least: int = 5) -> DataFrame:
    """Days on which an item got at least ``times_usual`` times its usual number of ratings.

    ``daily`` holds (item_id, day, n, rating_sum), one row per item and day. Usual is the mean of the
    ``days_before`` days before; days with fewer than ``least`` ratings never count.
    """
    before = Window.partitionBy("item_id").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    rows = daily.withColumns(
        {"n_before": F.coalesce(F.sum("n").over(before), F.lit(0)), "sum_before": F.sum("rating_sum").over(before)}
    )
    rushes = rows.where((F.col("n") >= least) & (F.col("n") * days_before >= F.col("n_before") * times_usual))
    mean = lambda total, n: F.col(total) / F.col(n)
    return rushes.select(
        "item_id", "day", "n", "n_before", mean("rating_sum", "n").alias("mean_rating"),
        F.when(F.col("n_before") > 0, mean("sum_before", "n_before")).alias("mean_before"),
    )


def users_by_period(monthly: DataFrame, work_dir: str) -> DataFrame:
    """(first_month, last_month, n_users) for every range of the months of ``monthly`` (month, users).

    ``users`` are mergeable sketches, in which a user counts once however often merged. So any range
    is the union of two blocks of 1, 2, 4, ... months that may overlap, and only those are stored.
    """
    # One row per calendar month, so a single task numbers them at any size of the ratings.
    place = F.row_number().over(Window.orderBy("month")) - 1
    months = write_table(monthly.select("month", place.cast("bigint").alias("place"), "users"), f"{work_dir}/months")
    n = months.count()
    block = lambda level, at: F.lit(n).cast("bigint") * level + at  # a number for each block by its level and first month
    levels = months.select("place", "users")
    blocks = levels.withColumnRenamed("place", "block")
    for level in range(1, n.bit_length()):
        half = 1 << (level - 1)
        later = levels.select((F.col("place") - half).alias("place"), F.col("users").alias("more"))
        merged = levels.join(later, "place").select("place", F.hll_union("users", "more").alias("users"))
        levels = write_table(merged, f"{work_dir}/level-{level}")
        blocks = blocks.unionByName(levels.select(block(level, F.col("place")).alias("block"), "users"))
    blocks = write_table(blocks, f"{work_dir}/blocks")

    last = F.explode(F.sequence("place", F.lit(n - 1).cast("bigint"))).alias("last")
    ranges = months.select(F.col("month").alias("first_month"), "place", last)
    ranges = ranges.withColumn("level", F.expr("length(bin(last - place + 1)) - 1"))
    ranges = ranges.select(
        "first_month", "last", block(F.col("level"), F.col("place")).alias("block"),
        block(F.col("level"), F.expr("last + 1 - shiftleft(1L, level)")).alias("end_block"),
    )
    ranges = lookup_join(ranges, months.select(F.col("place").alias("last"), F.col("month").alias("last_month")), "last", "inner")
    ranges = lookup_join(ranges, blocks, "block", "inner")
    ranges = lookup_join(ranges, blocks.select(F.col("block").alias("end_block"), F.col("users").alias("end_users")), "end_block", "inner")
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(F.hll_union("users", "end_users")).alias("n_users"))
