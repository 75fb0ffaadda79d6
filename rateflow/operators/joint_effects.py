"""Item and user effects fitted together.

The one-pass fit takes item effects first and leaves users the rest. Here both minimise the
regularised squared error at once:

    sum (rating - mu - b_i - b_u)^2 + lambda * (sum b_i^2 + sum b_u^2)

Given the items, every user effect follows directly, so only a linear system over the items is
left, which conjugate gradients solve. A step reads the stored (user, item) pairs twice and
writes one small table of items; only a few sums reach the driver. The system's smallest
eigenvalue is at least lambda, so the size of the residual bounds the error of every effect, and
the fit stops when that bound is met.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.effects import EffectsModel, global_mean
from rateflow.operators.joins import lookup_join
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

#: Largest error of an effect.
TOLERANCE = 1e-4
MAX_STEPS = 1000


def _pulled(pairs: DataFrame, items: DataFrame, value: str, n_items: int, n_users: int) -> DataFrame:
    """(item_id, pulled): what the users' answer to item values ``value`` sends back to each item."""
    valued = lookup_join(pairs, items.select("item_id", F.col(value).alias("v")), "item_id", "inner", dim_rows=n_items)
    sums = valued.groupBy("user_id").agg(F.sum(F.col("n") * F.col("v")).alias("t"))
    back = lookup_join(pairs, sums, "user_id", "inner", dim_rows=n_users)
    return back.groupBy("item_id").agg(F.sum(F.col("share") * F.col("t")).alias("pulled"))


def fit_joint_effects(
    train: DataFrame, reg_lambda: float, mu: float | None = None, work_dir: str | None = None, tolerance: float = TOLERANCE
) -> EffectsModel:
    """Both effects of every item and user of ``train``, each within ``tolerance`` of the exact solution.

    Repeated rows count each time. ``reg_lambda`` must be positive: without a penalty, all item
    effects could rise and all user effects fall together.
    """
    if reg_lambda <= 0:
        raise ValueError("joint effects need a positive penalty")
    folder = work_dir or new_work_dir(train.sparkSession, "joint_effects")
    mu = global_mean(train) if mu is None else mu
    lam = F.lit(float(reg_lambda))
    rest = F.sum(F.col("rating") - F.lit(mu))
    grouped = train.groupBy("user_id", "item_id").agg(rest.alias("s"), F.count(F.lit(1)).alias("n"))
    users = grouped.groupBy("user_id").agg(F.sum("s").alias("s_u"), F.sum("n").alias("n_u"))
    users = write_table(users, f"{folder}/users")
    n_users = users.count()
    pairs = lookup_join(grouped, users, "user_id", "inner", dim_rows=n_users)
    share = F.col("n") / (F.col("n_u") + lam)
    # Rows of a user lie together, so that the sums of users shrink before they are shuffled.
    pairs = pairs.select("user_id", "item_id", "s", "n", share.alias("share"), (share * F.col("s_u")).alias("taken"))
    pairs = write_table(pairs.repartition("user_id").sortWithinPartitions("user_id"), f"{folder}/pairs")

    size = F.sum("n") + lam
    start = pairs.groupBy("item_id").agg(size.alias("d"), F.sum(F.col("s") - F.col("taken")).alias("r"))
    state = start.select("item_id", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("p"))
    state = write_table(state, f"{folder}/step_0")
    n_items = state.count()
    left = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    step = 0
    while sqrt(max(left, 0.0)) > tolerance * reg_lambda:
        step += 1
        if step > MAX_STEPS:
            raise RuntimeError(f"joint effects did not settle within {MAX_STEPS} steps")
        pulled = _pulled(pairs, state, "p", n_items, n_users)
        q = F.col("d") * F.col("p") - F.col("pulled")
        state = write_table(lookup_join(state, pulled, "item_id", "inner", dim_rows=n_items).withColumn("q", q).drop("pulled"), f"{folder}/step_{step}")
        r, p, q, d = (F.col(c) for c in "rpqd")
        pq, rr, rq, qq, rr_d, rq_d, qq_d = state.agg(*map(F.sum, (p * q, r * r, r * q, q * q, r * r / d, r * q / d, q * q / d))).first()
        along = rr_d / pq
        left = rr - 2 * along * rq + along * along * qq
        turn = (rr_d - 2 * along * rq_d + along * along * qq_d) / rr_d
        new_r = r - F.lit(along) * q
        state = state.select("item_id", "d", (F.col("x") + F.lit(along) * p).alias("x"), new_r.alias("r"), (new_r / d + F.lit(turn) * p).alias("p"))

    items = state.select("item_id", F.col("x").alias("b_i"), F.round(F.col("d") - lam).cast("bigint").alias("n_i"))
    items = write_table(items, f"{folder}/item_effects")
    valued = lookup_join(pairs, items.select("item_id", "b_i"), "item_id", "inner", dim_rows=n_items)
    sums = valued.groupBy("user_id").agg(F.sum(F.col("s") - F.col("n") * F.col("b_i")).alias("rest"), F.sum("n").alias("n_u"))
    fitted = write_table(sums.select("user_id", (F.col("rest") / (F.col("n_u") + lam)).alias("b_u"), "n_u"), f"{folder}/user_effects")
    return EffectsModel(mu, float(reg_lambda), items, fitted, n_items, n_users)
