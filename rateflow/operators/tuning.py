"""Choosing the shrinkage penalty.

The sweep fits and scores every lambda of a grid in ONE plan instead of one
fit per lambda. Per-item sums and counts do not depend on lambda, so they are
aggregated once; the user aggregate carries one residual sum per lambda, and
the scoring aggregate one squared-error mean per lambda. The grid therefore
costs columns, not passes over the data. Large grids are cut into batches that
stay under ``spark.sql.codegen.maxFields`` so every stage keeps code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import null_safe_rmse
from rateflow.operators.effects import global_mean
from rateflow.operators.joins import lookup_join
from rateflow.sources.sinks import write_table

# Penalties tried by default: 0, 0.25, 0.5, ..., 10 (41 values).
LAMBDA_GRID: tuple[float, ...] = tuple(k / 4 for k in range(41))
# Lambdas per fused plan; keeps aggregate outputs well under codegen's field limit.
LAMBDAS_PER_PLAN = 48


def _sweep_batch(
    train: DataFrame, test: DataFrame, mu: float, lambdas: Sequence[float], item_stats: DataFrame, n_items: int
) -> DataFrame:
    m = F.lit(mu)
    lam = [F.lit(float(x)) for x in lambdas]
    with_items = lookup_join(
        train.select("user_id", "item_id", "rating"), item_stats, "item_id", "inner", dim_rows=n_items
    )
    user_sums = with_items.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n_u"),
        *[
            F.sum(F.col("rating") - m - F.col("_s_i") / (F.col("_n_i") + lam[k])).alias(f"_r{k}")
            for k in range(len(lambdas))
        ],
    )
    scored = lookup_join(
        test.select("user_id", "item_id", "rating"), item_stats, "item_id", "left", dim_rows=n_items
    ).join(user_sums, "user_id", "left")
    errors = scored.agg(
        *[
            null_safe_rmse(
                "rating",
                m + F.col("_s_i") / (F.col("_n_i") + lam[k]) + F.col(f"_r{k}") / (F.col("_n_u") + lam[k]),
            ).alias(f"_e{k}")
            for k in range(len(lambdas))
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(x)).alias("reg_lambda"), F.col(f"_e{k}").alias("rmse"))
            for k, x in enumerate(lambdas)
        ]
    )
    return errors.select(F.inline(rows))


def lambda_sweep(
    train: DataFrame,
    test: DataFrame,
    mu: float | None = None,
    lambdas: Sequence[float] = LAMBDA_GRID,
    work_dir: str | None = None,
) -> DataFrame:
    """(reg_lambda, rmse): the regularised item-then-user model fitted on ``train`` and
    scored on ``test`` for every lambda; rmse is NULL when any prediction is NULL."""
    if mu is None:
        mu = global_mean(train)
    stats = train.groupBy("item_id").agg(
        F.sum(F.col("rating") - F.lit(mu)).alias("_s_i"), F.count(F.lit(1)).alias("_n_i")
    )
    if work_dir:
        stats = write_table(stats, f"{work_dir}/item_sums")
    n_items = stats.count()
    parts = [
        _sweep_batch(train, test, mu, lambdas[i : i + LAMBDAS_PER_PLAN], stats, n_items)
        for i in range(0, len(lambdas), LAMBDAS_PER_PLAN)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def best_lambda(curve: DataFrame) -> DataFrame:
    """One row: the lambda with the smallest non-NULL rmse (smallest lambda on a tie),
    and that rmse; NULL in both when no score is usable."""
    usable = curve.where(F.col("rmse").isNotNull())
    best = usable.agg(F.min_by(F.struct("rmse", "reg_lambda"), F.struct("rmse", "reg_lambda")).alias("b"))
    return best.select(
        F.col("b.reg_lambda").cast("double").alias("reg_lambda"), F.col("b.rmse").cast("double").alias("rmse")
    )


def kfold_lambda_sweep(
    dev: DataFrame,
    k: int = 5,
    lambdas: Sequence[float] = LAMBDA_GRID,
    fold_col: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """(reg_lambda, mean_rmse, best): k-fold cross-validated choice of the penalty.

    Fold f is ``pmod(rating_id, k)`` unless ``fold_col`` names a fold column. For
    each fold the model is fitted on the other folds with their own mean, and the
    fold's rows whose item and user occur in those folds are scored.

    All k models are fitted in one plan: every row is repeated once for each of
    the k - 1 models it trains (tagged ``_f``), so per-fold item sums, per-fold
    user sums (one column per lambda) and per-fold errors are single aggregates
    keyed by the fold, instead of k passes over the data.
    """
    fold = F.col(fold_col) if fold_col else F.pmod(F.col("rating_id"), F.lit(k))
    data = dev.select("user_id", "item_id", "rating", fold.cast("int").alias("_fold"))
    if work_dir:
        data = write_table(data, f"{work_dir}/folds")
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("_fold"))
    train = data.select("user_id", "item_id", "rating", F.explode(others).alias("_f"))
    # Model f trains on every fold but f, so its mean is (S - S_f) / (N - N_f): k sums over
    # the rows themselves instead of an aggregate over the k - 1 copies of each row.
    # A row with a NULL fold trains no model; a NULL rating counts nowhere, as with avg.
    per_fold = data.where(F.col("_fold").isNotNull()).groupBy("_fold").agg(
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("s"), F.count("rating").alias("n")
    )
    sums = {int(r["_fold"]): (float(r["s"]), int(r["n"])) for r in per_fold.collect()}
    s_all, n_all = sum(v[0] for v in sums.values()), sum(v[1] for v in sums.values())
    means = {}
    for f in range(k):
        s_f, n_f = sums.get(f, (0.0, 0))
        if n_all - n_f > 0:
            means[f] = (s_all - s_f) / (n_all - n_f)
    mu = None
    for f, value in means.items():
        mu = F.when(F.col("_f") == f, F.lit(value)) if mu is None else mu.when(F.col("_f") == f, F.lit(value))
    train = train.withColumn("_mu", mu)
    stats = train.groupBy("_f", "item_id").agg(
        F.sum(F.col("rating") - F.col("_mu")).alias("_s_i"), F.count(F.lit(1)).alias("_n_i")
    )
    if work_dir:
        stats = write_table(stats, f"{work_dir}/fold_item_sums")
    n_stats = stats.count()
    lam = [F.lit(float(x)) for x in lambdas]
    with_items = lookup_join(train, stats, ["_f", "item_id"], "inner", dim_rows=n_stats)
    user_sums = with_items.groupBy("_f", "user_id").agg(
        F.count(F.lit(1)).alias("_n_u"),
        *[
            F.sum(F.col("rating") - F.col("_mu") - F.col("_s_i") / (F.col("_n_i") + lam[j])).alias(f"_r{j}")
            for j in range(len(lambdas))
        ],
    )
    # A fold's scored rows are its rows whose item and user both have fitted sums.
    test = data.withColumnRenamed("_fold", "_f").withColumn("_mu", mu)
    scored = lookup_join(test, stats, ["_f", "item_id"], "inner", dim_rows=n_stats).join(
        user_sums, ["_f", "user_id"], "inner"
    )
    errors = scored.groupBy("_f").agg(
        *[
            null_safe_rmse(
                "rating",
                F.col("_mu") + F.col("_s_i") / (F.col("_n_i") + lam[j]) + F.col(f"_r{j}") / (F.col("_n_u") + lam[j]),
            ).alias(f"_e{j}")
            for j in range(len(lambdas))
        ]
    )
    rows = F.array(
        *[F.struct(F.lit(float(x)).alias("reg_lambda"), F.col(f"_e{j}").alias("rmse")) for j, x in enumerate(lambdas)]
    )
    curves = errors.select("_f", F.inline(rows))
    mean = curves.groupBy("reg_lambda").agg(F.avg("rmse").alias("mean_rmse"))
    # One row per grid value: a bounded table, so a global window is fine here.
    order = Window.orderBy(F.col("mean_rmse").asc_nulls_last(), F.col("reg_lambda").asc())
    return mean.withColumn("best", F.row_number().over(order) == 1).select(
        F.col("reg_lambda").cast("double"), F.col("mean_rmse").cast("double"), "best"
    )
