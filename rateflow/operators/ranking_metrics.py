"""How good recommended lists are, measured against the items that users went on to like."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gain(pos: Column) -> Column:
    return F.lit(1.0) / F.log2(pos + 1)


def score_lists(lists: Mapping[str, DataFrame], relevant: DataFrame, k: int = 10) -> DataFrame:
    """(method, n_users, precision_at_k, recall_at_k, ndcg_at_k, n_items) of each method's lists.

    Lists hold (user_id, pos, item_id) with pos from 1 to ``k``; ``relevant`` the distinct
    (user_id, item_id) pairs worth finding. Means go over all users with relevant items, with or
    without a list, and are NULL if there are none. ``n_items`` counts the distinct items listed
    for anyone.
    """
    listed = reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("method"), "user_id", "pos", "item_id") for name, rows in lists.items()))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_relevant"))), F.lit(0.0), lambda total, pos: total + _gain(pos))
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_relevant")).withColumn("ideal", ideal)
    hits = listed.join(relevant, ["user_id", "item_id"]).groupBy("method", "user_id").agg(F.count(F.lit(1)).alias("hits"), F.sum(_gain(F.col("pos"))).alias("gain"))
    sums = hits.join(wanted, "user_id").groupBy("method").agg(
        F.sum(F.col("hits") / F.lit(k)).alias("precision"), F.sum(F.col("hits") / F.col("n_relevant")).alias("recall"), F.sum(F.col("gain") / F.col("ideal")).alias("ndcg")
    )
    methods = relevant.sparkSession.createDataFrame([(name,) for name in lists], "method string")
    shown = listed.groupBy("method").agg(F.count_distinct("item_id").alias("n_items"))
    users = wanted.agg(F.count(F.lit(1)).alias("n_users"))
    table = methods.join(sums, "method", "left").join(shown, "method", "left").join(F.broadcast(users))  # one row

    def mean(total: str) -> Column:
        return F.when(F.col("n_users") > 0, F.coalesce(total, F.lit(0.0)) / F.col("n_users"))

    return table.select(
        "method", "n_users", mean("precision").alias(f"precision_at_{k}"), mean("recall").alias(f"recall_at_{k}"),
        mean("ndcg").alias(f"ndcg_at_{k}"), F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
    )
