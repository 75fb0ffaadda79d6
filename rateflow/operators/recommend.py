"""Top-k unrated items per user under the additive model, without user x item pairs.

Under pred = mu + b_i + b_u the user term is a constant per user, so every user
ranks items in the same global order (b_i descending, item_id ascending). A
user's recommendations are the first k items of that order the user has not
rated. With the global rank of each item, the j-th free rank of a user with
sorted rated ranks r_1 < r_2 < ... is found by one fold over those ranks
(start at j; step past every rated rank at or below the current value).

Only rated ranks up to ``depth`` are gathered per user, which bounds the
per-user array; a user who rated so many of the top items that fewer than the
needed free ranks remain within ``depth`` is recomputed with all of their ranks,
so the result is exact for everyone. Floating-point sums can make items with
different b_i tie on pred; ``margin`` extra candidates are scored and re-sorted
by (pred desc, item_id), and a user whose tie run reaches past the margin is
recomputed with a wider one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.effects import EffectsModel
from rateflow.operators.joins import lookup_join
from rateflow.operators.ranking import global_position
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

DEFAULT_DEPTH = 1000


def nth_free(ranks: Column, n: Column) -> Column:
    """The ``n``-th rank, from 1, that is missing in the sorted array ``ranks``."""
    return F.aggregate(ranks, n, lambda at, rank: at + F.when(rank <= at, 1).otherwise(0))


def _free_ranks(users: DataFrame, want: int, n_items: int) -> DataFrame:
    """Rows (user_id, b_u, j, rank) for the first ``want`` free ranks of each user.

    ``users`` has user_id, b_u and ``ranks``: the sorted rated ranks that matter.
    """
    n_free = F.lit(n_items) - F.size("ranks")
    out = users.withColumn("j", F.explode(F.sequence(F.lit(1), F.least(F.lit(want), n_free))))
    return out.withColumn("rank", nth_free(F.col("ranks"), F.col("j"))).drop("ranks")


def rated_ranks(rated: DataFrame, ranked: DataFrame, n_items: int, depth: int | None = None, subset: DataFrame | None = None) -> DataFrame:
    """(user_id, ranks): the sorted distinct ranks of the items that each user rated, up to ``depth``.

    Repeated pairs fall together in a user's set, so only ranks within the depth are shuffled.
    """
    best = ranked if depth is None else ranked.where(F.col("rank") <= depth)
    rows = lookup_join(rated.select("user_id", "item_id"), best.select("item_id", "rank"), "item_id", "inner", dim_rows=n_items)
    if subset is not None:
        rows = rows.join(subset, "user_id", "left_semi")
    return rows.groupBy("user_id").agg(F.sort_array(F.collect_set("rank")).alias("ranks"))


def recommend_top_items(
    model: EffectsModel,
    rated: DataFrame,
    k: int = 10,
    margin: int = 10,
    depth: int = DEFAULT_DEPTH,
    work_dir: str | None = None,
) -> DataFrame:
    """(user_id, pos, item_id, pred): each user's k best unrated items, ties by item_id.

    ``rated`` holds (user_id, item_id) pairs the users already rated. The item
    ranking and each round's top k (with its redo flag) are written under
    ``work_dir`` (a fresh folder under the work root by default), so the scoring
    of a round runs once and the redo check reads the written rows.
    """
    folder = work_dir or new_work_dir(rated.sparkSession, "recommend")
    ranked = write_table(
        global_position(model.items.select("item_id", "b_i"), [F.col("b_i").desc(), F.col("item_id").asc()],
                        pos="rank"),
        f"{folder}/item_ranks",
    )
    n_items = ranked.count()
    # The next lower effect after each item's own: the one behind the last item with an equal effect.
    after = ranked.groupBy("b_i").agg((F.max("rank") + 1).alias("rank"))
    after = after.join(ranked.select("rank", F.col("b_i").alias("next_b")), "rank", "left").select("b_i", "next_b")
    by_rank = write_table(ranked.join(after, "b_i").select("rank", "item_id", "b_i", "next_b"), f"{folder}/next_effects")
    users = model.users.select("user_id", "b_u")

    def gathered(depth_limit: int | None, subset: DataFrame | None) -> DataFrame:
        base = users if subset is None else users.join(subset, "user_id", "left_semi")
        arrays = rated_ranks(rated, ranked, n_items, depth_limit, subset)
        return base.join(arrays, "user_id", "left").withColumn(
            "ranks", F.coalesce(F.col("ranks"), F.array().cast("array<bigint>"))
        )

    results = []
    want = k + margin
    shallow = gathered(depth, None)
    # Exact when enough free ranks lie within the depth, or the depth covers every item.
    enough = (F.lit(depth) - F.size("ranks") >= F.lit(want)) | F.lit(depth >= n_items)
    pending = shallow.where(enough)
    deep = gathered(None, shallow.where(~enough).select("user_id"))
    round_no = 0
    for batch in (pending, deep):
        w = want
        while True:
            round_no += 1
            scored = _score(_free_ranks(batch, w, n_items), by_rank, n_items, model.mu)
            top = write_table(_top_flagged(scored, k, w, n_items), f"{folder}/top_{round_no}")
            redo = top.where(F.col("redo")).select("user_id").distinct()
            results.append(top.where(~F.col("redo")).drop("redo"))
            if redo.isEmpty():
                break
            w = min(w * 4, n_items)
            batch = gathered(None, redo)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _score(free: DataFrame, by_rank: DataFrame, n_items: int, mu: float) -> DataFrame:
    joined = lookup_join(free, by_rank, "rank", "inner", dim_rows=n_items)
    preds = {"pred": F.lit(mu) + F.col("b_i") + F.col("b_u"), "next_pred": F.lit(mu) + F.col("next_b") + F.col("b_u")}
    return joined.withColumns(preds)


def _top_flagged(scored: DataFrame, k: int, want: int, n_items: int) -> DataFrame:
    """Top k by (pred desc, item_id) per user, with ``redo`` true for a user for whom items past
    the ``want`` candidates may belong there. Candidates with equal effects come by item_id, so
    this takes different effects that rounding makes equal predictions, at the end of the
    candidates or right behind them. One window pass over each user's candidates gives both."""
    w = Window.partitionBy("user_id").orderBy(F.col("pred").desc(), F.col("item_id").asc())
    whole = Window.partitionBy("user_id")
    ranked = scored.withColumn("pos", F.row_number().over(w).cast("int"))
    if want >= n_items:
        redo = F.lit(False)
    else:
        kth = F.max(F.when(F.col("pos") == k, F.col("pred"))).over(whole)
        ranked = ranked.withColumn("kth", kth)
        tied = F.when(F.col("pred") == F.col("kth"), F.col("b_i"))
        mixed = (F.min(tied).over(whole) < F.max(tied).over(whole)) | (F.min("next_pred").over(whole) >= F.col("kth"))
        redo = (F.max("j").over(whole) == F.lit(want)) & (F.min("pred").over(whole) >= F.col("kth")) & mixed
    flagged = ranked.withColumn("redo", F.coalesce(redo, F.lit(False)))
    return flagged.where(F.col("pos") <= k).select("user_id", "pos", "item_id", "pred", "redo")
