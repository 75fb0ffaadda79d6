"""Sorting, top-k and ranking without single-partition windows over large tables.

* ``top_k``: ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject`` - each task
  keeps its own k best rows, so only k rows per task reach the final merge.
* ``rank_within``: ``rank() <= k`` per group; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle.
* ``global_position``: the 1-based position of every row of an unbounded table
  in a total order, from a range-partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.session import work_root


def top_k(df: DataFrame, k: int, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``pos`` 1..k (order must be a total order)."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so one partition for numbering is fine.
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Rows whose rank in their group is at most ``k``; ties at the edge are all kept."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.rank().over(w).cast("int")).where(F.col(rank) <= k)


def global_position(
    df: DataFrame, order: Sequence[Column], pos: str = "pos", num_partitions: int | None = None
) -> DataFrame:
    """Adds ``pos``, the 1-based position of each row in the total ``order``.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so partition boundaries and in-partition order are fixed.
    Each partition's size gives an offset (a table of one row per partition,
    so its broadcast is bounded), and a row's position is its offset plus its
    index inside the partition. No step puts the whole table in one task.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stable = ordered.checkpoint(eager=True)
    tagged = stable.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(pos, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )
