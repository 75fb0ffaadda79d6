"""Top-k unrated items per user when each user also likes or dislikes groups of items.

Under pred = base + b_i + b_u + b_ug, with an effect for each user and group (such as a genres
text), the order of all items differs from user to user, but within one group everyone shares it.
So there is one sorted list per group, and a user's best items are found by a threshold: the k
lists with the best unrated heads hold them all. Groups that a user never rated have no effect;
their best items over all such groups come from one further list. No user is ever paired with
all items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.effects import EffectsModel
from rateflow.operators.joins import lookup_join
from rateflow.operators.recommend import nth_free
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

#: Predictions equal to so many decimals tie.
DECIMALS = 9


def _best_first(value: str) -> list[Column]:
    return [F.round(value, DECIMALS).desc(), F.col("item_id").asc()]


def _rows_free(lists: DataFrame, k: int) -> DataFrame:
    """The places (``rank``) of the first ``k`` free items of each list; ``size`` is its length."""
    free = F.col("size") - F.size("ranks")
    nth = F.explode(F.when(free > 0, F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(k).cast("bigint"), free))))
    return lists.withColumn("nth", nth).withColumn("rank", nth_free(F.col("ranks"), F.col("nth"))).drop("ranks", "size", "nth")


def _first_k(rows: DataFrame, k: int) -> DataFrame:
    """Each user's k rows with the highest ``value``, with ``pos``."""
    order = Window.partitionBy("user_id").orderBy(*_best_first("value"))
    return rows.withColumn("pos", F.row_number().over(order).cast("int")).where(F.col("pos") <= k)


def recommend_by_group(
    model: EffectsModel, groups: DataFrame, group_effects: DataFrame, rated: DataFrame, base: float, k: int = 10, work_dir: str | None = None
) -> DataFrame:
    """(user_id, pos, item_id, pred): each user's k best unrated items, ties by item_id.

    ``groups`` maps item_id to ``grp``, never NULL; ``group_effects`` holds (user_id, grp, b_g) for the groups of
    the items that a user rated, and ``rated`` their (user_id, item_id) pairs. Items and users
    without an effect in ``model`` are left out. ``base`` is the part of every prediction.
    """
    folder = work_dir or new_work_dir(rated.sparkSession, "recommend_by_group")
    # The catalogue's items with their places in their group's list: windows over a small table.
    in_group = Window.partitionBy("grp")
    items = model.items.select("item_id", "b_i").join(groups.select("item_id", "grp"), "item_id")
    items = items.withColumn("rank", F.row_number().over(in_group.orderBy(*_best_first("b_i"))).cast("bigint"))
    items = write_table(items.withColumn("size", F.count(F.lit(1)).over(in_group)), f"{folder}/lists")
    n_items = items.count()
    heads = items.where(F.col("rank") <= k)
    heads = heads.withColumn("place", F.row_number().over(Window.orderBy(*_best_first("b_i"))).cast("bigint"))
    heads = write_table(heads.select("grp", "item_id", "b_i", "place"), f"{folder}/heads")
    n_heads = heads.count()

    # Repeated pairs fall together in a list's set of ranks.
    ranks = lookup_join(rated.select("user_id", "item_id"), items.select("item_id", "grp", "rank", "size"), "item_id", "inner", dim_rows=n_items)
    lists = ranks.groupBy("user_id", "grp").agg(F.sort_array(F.collect_set("rank")).alias("ranks"), F.first("size").alias("size"))
    lists = write_table(lists.join(group_effects.select("user_id", "grp", "b_g"), ["user_id", "grp"]), f"{folder}/user_lists")

    by_rank = items.select("grp", "rank", "item_id", "b_i")

    def valued(found: DataFrame) -> DataFrame:
        placed = lookup_join(found, by_rank, ["grp", "rank"], "inner", dim_rows=n_items)
        return placed.withColumn("value", F.col("b_i") + F.col("b_g"))

    open_lists = _first_k(valued(_rows_free(lists, 1)), k).select("user_id", "grp")
    own = valued(_rows_free(lists.join(open_lists, ["user_id", "grp"], "left_semi"), k)).select("user_id", "item_id", "value")

    # The other groups' heads lie in one list, from which the heads of the user's own groups are missing.
    taken = heads.groupBy("grp").agg(F.collect_list("place").alias("places"))
    taken = lookup_join(lists.select("user_id", "grp"), taken, "grp", "inner")
    taken = taken.groupBy("user_id").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("ranks"))
    users = model.users.select("user_id", "b_u")
    taken = users.select("user_id").join(taken, "user_id", "left").withColumn("ranks", F.coalesce("ranks", F.array().cast("array<bigint>")))
    free = _rows_free(taken.withColumn("size", F.lit(n_heads).cast("bigint")), k).withColumnRenamed("rank", "place")
    others = lookup_join(free, heads.select("place", "item_id", F.col("b_i").alias("value")), "place", "inner", dim_rows=n_heads)

    best = _first_k(own.unionByName(others.select("user_id", "item_id", "value")).join(users, "user_id"), k)
    return best.select("user_id", "pos", "item_id", (F.lit(float(base)) + F.col("value") + F.col("b_u")).alias("pred"))
