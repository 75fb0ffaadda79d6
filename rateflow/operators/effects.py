"""Additive rating predictors: global mean, item effect, user effect, with shrinkage.

    pred(u, i) = mu + b_i + b_u
    b_i = sum(rating - mu)       / (n_i + lambda)      per item
    b_u = sum(rating - mu - b_i) / (n_u + lambda)      per user, after the items

Items are fitted first and users on the residual, once; lambda 0 gives the plain
mean deviations. Each fit is a partial + final hash aggregate, so the one item
that draws a tenth of all ratings costs one partial row per task, not one task.
Fitted effect tables are written to the shared work folder: that cuts lineage,
survives lost executors and gives an exact row count for the broadcast check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.columns import null_safe_rmse
from rateflow.operators.joins import lookup_join
from rateflow.sources.sinks import write_table


@dataclass
class EffectsModel:
    """A fitted model: two scalars and two effect tables."""

    mu: float
    reg_lambda: float
    items: DataFrame  # item_id, b_i, n_i
    users: DataFrame  # user_id, b_u, n_u
    n_items: int | None = None
    n_users: int | None = None


def global_mean(train: DataFrame, rating: str = "rating") -> float | None:
    """Mean rating over all rows, repeated rows counted each time (a scalar)."""
    value = train.agg(F.avg(rating)).first()[0]
    return None if value is None else float(value)


def item_effects(train: DataFrame, mu: float, reg_lambda: float = 0.0) -> DataFrame:
    """(item_id, b_i, n_i) with b_i = sum(rating - mu) / (n_i + lambda)."""
    return (
        train.groupBy("item_id")
        .agg(F.sum(F.col("rating") - F.lit(mu)).alias("_s"), F.count(F.lit(1)).alias("n_i"))
        .select("item_id", (F.col("_s") / (F.col("n_i") + F.lit(float(reg_lambda)))).alias("b_i"), "n_i")
    )


def user_effects(
    train: DataFrame, mu: float, items: DataFrame, reg_lambda: float = 0.0, items_rows: int | None = None
) -> DataFrame:
    """(user_id, b_u, n_u) with b_u = sum(rating - mu - b_i) / (n_u + lambda)."""
    joined = lookup_join(
        train.select("user_id", "item_id", "rating"), items.select("item_id", "b_i"), "item_id", "inner",
        dim_rows=items_rows,
    )
    return (
        joined.groupBy("user_id")
        .agg(
            F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")).alias("_s"),
            F.count(F.lit(1)).alias("n_u"),
        )
        .select("user_id", (F.col("_s") / (F.col("n_u") + F.lit(float(reg_lambda)))).alias("b_u"), "n_u")
    )


def fit_effects(
    train: DataFrame,
    reg_lambda: float = 0.0,
    mu: float | None = None,
    work_dir: str | None = None,
) -> EffectsModel:
    """Fit items then users on ``train``; ``mu`` defaults to the mean of ``train``.

    With ``work_dir`` both effect tables are written there and read back.
    """
    if mu is None:
        mu = global_mean(train)
    items = item_effects(train, mu, reg_lambda)
    n_items = None
    if work_dir:
        items = write_table(items, f"{work_dir}/item_effects")
        n_items = items.count()
    users = user_effects(train, mu, items, reg_lambda, items_rows=n_items)
    n_users = None
    if work_dir:
        users = write_table(users, f"{work_dir}/user_effects")
        n_users = users.count()
    return EffectsModel(mu, float(reg_lambda), items, users, n_items, n_users)


def attach_effects(df: DataFrame, model: EffectsModel, use_items: bool = True, use_users: bool = True) -> DataFrame:
    """Adds ``b_i`` and/or ``b_u`` looked up by item and user; NULL for an unseen key.

    Each effect table is broadcast only when its known row count is within the
    broadcast bound (see ``lookup_join``); otherwise the lookup is a shuffle join.
    """
    out = df
    added = []
    if use_items:
        out = lookup_join(out, model.items.select("item_id", "b_i"), "item_id", "left", dim_rows=model.n_items)
        added.append("b_i")
    if use_users:
        out = lookup_join(out, model.users.select("user_id", "b_u"), "user_id", "left", dim_rows=model.n_users)
        added.append("b_u")
    return out.select(*df.columns, *[c for c in added if c not in df.columns])


def predict(
    df: DataFrame, model: EffectsModel, use_items: bool = True, use_users: bool = True, pred: str = "pred"
) -> DataFrame:
    """Adds ``pred`` = mu (+ b_i) (+ b_u), unclipped; NULL when a needed effect is missing."""
    expr = F.lit(model.mu)
    if use_items:
        expr = expr + F.col("b_i")
    if use_users:
        expr = expr + F.col("b_u")
    out = attach_effects(df, model, use_items, use_users).withColumn(pred, expr)
    return out.drop(*[c for c in ("b_i", "b_u") if c in out.columns and c not in df.columns])


def rmse(df: DataFrame, truth: str = "rating", pred: str = "pred") -> DataFrame:
    """One row: rmse, NULL when there are no rows or any pair has a NULL."""
    return df.agg(null_safe_rmse(truth, pred).alias("rmse"))


def scored(method: str, score: DataFrame) -> DataFrame:
    """Labels a one-row RMSE table: (method, rmse)."""
    return score.select(F.lit(method).alias("method"), F.col("rmse").cast("double").alias("rmse"))
