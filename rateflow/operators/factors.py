"""Low-rank user and item factors learned on the residuals of the shrunk-effect model.

The residual r - (mu + b_i + b_u) of every train row is fitted with Spark ML's
alternating least squares (``pyspark.ml.recommendation.ALS``), which partitions
users and items into blocks and exchanges factors by shuffles, so it scales
with the cluster. A prediction is the additive baseline plus the factor dot
product; pairs whose user or item has no factor keep the baseline.
ALS needs 32-bit ids; larger ids are mapped to dense indexes first.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.effects import EffectsModel, predict
from rateflow.operators.joins import lookup_join
from rateflow.operators.ranking import global_position

INT_MAX = 2**31 - 1


def _index(train: DataFrame, key: str) -> tuple[DataFrame | None, str]:
    """(id table or None, column to use): dense 32-bit ids when the raw ids do not fit."""
    lo, hi = train.agg(F.min(key), F.max(key)).first()
    if lo is not None and lo >= 0 and hi <= INT_MAX:
        return None, key
    ids = global_position(train.select(key).distinct(), [F.col(key)], pos="_idx")
    return ids.select(key, (F.col("_idx") - 1).cast("int").alias(f"{key}_idx")), f"{key}_idx"


def residual_factors(
    train: DataFrame,
    test: DataFrame,
    base: EffectsModel,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.5,
    seed: int = 1,
) -> DataFrame:
    """``test`` rows with ``pred_base`` (additive model) and ``pred`` (plus factors)."""
    fit_rows = predict(train.select("user_id", "item_id", "rating"), base, pred="_base")
    fit_rows = fit_rows.withColumn("residual", F.col("rating") - F.col("_base"))
    user_ids, ucol = _index(fit_rows, "user_id")
    item_ids, icol = _index(fit_rows, "item_id")

    def with_index(df: DataFrame) -> DataFrame:
        out = df
        if user_ids is not None:
            out = lookup_join(out, user_ids, "user_id", "left")
        if item_ids is not None:
            out = lookup_join(out, item_ids, "item_id", "left")
        return out.withColumn(ucol, F.col(ucol).cast("int")).withColumn(icol, F.col(icol).cast("int"))

    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol=ucol,
        itemCol=icol,
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=seed,
        nonnegative=False,
        checkpointInterval=5,
    )
    model = als.fit(with_index(fit_rows).select(ucol, icol, "residual"))
    scored = predict(test.select("rating_id", "user_id", "item_id", "rating"), base, pred="pred_base")
    factored = model.transform(with_index(scored))
    bump = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(
        F.col("prediction")
    )
    return factored.withColumn("pred", F.col("pred_base") + bump).select(
        "rating_id", "user_id", "item_id", "rating", "pred_base", "pred"
    )
