"""The modelling job: split, fit baselines, sweep, choose, refit and validate.

``ModelRun`` computes each stage once, on demand, and keeps the written tables
for the stages after it. Validation rows are used only by the final score:
everything up to the chosen penalty sees train and test alone.

Only scalars (``mu``, the chosen lambda) and the small curve reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded, null_safe_rmse
from rateflow.operators.effects import (
    EffectsModel,
    fit_effects,
    global_mean,
    item_effects,
    predict,
    rmse,
    scored,
)
from rateflow.operators.joins import lookup_join, warm_rows
from rateflow.operators.ranking import top_k
from rateflow.operators.split import stratified_holdout
from rateflow.operators.tuning import LAMBDA_GRID, best_lambda, lambda_sweep
from rateflow.plans.splits import Split, split_ratings
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

MEAN_METHOD = "Just the average"
ITEM_METHOD = "Movie Effect Model"
ITEM_USER_METHOD = "Movie + User Effects Model"
REGULARIZED_METHOD = "Regularized Movie + User Effects Model"
FINAL_METHOD = "Final Regularized Movie+User Effects Model"


class ModelRun:
    """One run of the modelling job over ``ratings`` and ``movies``, writing to ``work_dir``."""

    def __init__(self, spark: SparkSession, ratings: DataFrame, movies: DataFrame, work_dir: str,
                 lambdas: tuple[float, ...] = LAMBDA_GRID):
        self.spark = spark
        self.ratings = ratings
        self.movies = movies
        self.work_dir = work_dir
        self.lambdas = lambdas

    # -- splits ---------------------------------------------------------------
    @cached_property
    def splits(self) -> tuple[Split, Split]:
        return split_ratings(self.ratings, self.movies, f"{self.work_dir}/tables")

    @cached_property
    def outer(self) -> Split:
        return self.splits[0]

    @cached_property
    def inner(self) -> Split:
        return self.splits[1]

    @property
    def dev(self) -> DataFrame:
        return self.outer.part("dev")

    @property
    def validation(self) -> DataFrame:
        return self.outer.part("validation")

    @property
    def train(self) -> DataFrame:
        return self.inner.part("train")

    @property
    def test(self) -> DataFrame:
        return self.inner.part("test")

    # -- fits -----------------------------------------------------------------
    @cached_property
    def mu(self) -> float:
        return global_mean(self.train)

    @cached_property
    def plain(self) -> EffectsModel:
        """Unregularised item and user effects on train."""
        return fit_effects(self.train, 0.0, self.mu, f"{self.work_dir}/plain")

    @cached_property
    def curve(self) -> DataFrame:
        sweep = lambda_sweep(self.train, self.test, self.mu, self.lambdas, f"{self.work_dir}/sweep")
        return write_table(sweep, f"{self.work_dir}/lambda_curve")

    @cached_property
    def best(self) -> DataFrame:
        return best_lambda(self.curve)

    @cached_property
    def reg_lambda(self) -> float | None:
        value = self.best.first()["reg_lambda"]
        return None if value is None else float(value)

    @cached_property
    def regularized(self) -> EffectsModel:
        return fit_effects(self.train, self._chosen(), self.mu, f"{self.work_dir}/regularized")

    @cached_property
    def final(self) -> EffectsModel:
        """Both shrunk effects refitted on all of dev, with the train mean."""
        return fit_effects(self.dev, self._chosen(), self.mu, f"{self.work_dir}/final")

    def _chosen(self) -> float:
        if self.reg_lambda is None:
            raise ValueError("no lambda has a usable score")
        return self.reg_lambda

    # -- scores ---------------------------------------------------------------
    def score_mean(self) -> DataFrame:
        return scored(MEAN_METHOD, rmse(self.test.withColumn("pred", F.lit(self.mu))))

    def score_item(self) -> DataFrame:
        return scored(ITEM_METHOD, rmse(predict(self.test, self.plain, use_users=False)))

    def score_item_user(self) -> DataFrame:
        return scored(ITEM_USER_METHOD, rmse(predict(self.test, self.plain)))

    def score_regularized(self) -> DataFrame:
        return scored(REGULARIZED_METHOD, rmse(predict(self.test, self.regularized)))

    def score_final(self) -> DataFrame:
        return scored(FINAL_METHOD, rmse(predict(self.validation, self.final)))

    def leaderboard(self) -> DataFrame:
        """(pos, method, rmse): the four test scores in a fixed order."""
        parts = [self.score_mean(), self.score_item(), self.score_item_user(), self.score_regularized()]
        return _numbered(parts)

    def final_model_table(self) -> DataFrame:
        """(kind, id, effect, n, mu, reg_lambda): the refitted model as one table."""
        m = self.final
        items = m.items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"),
                               F.col("b_i").alias("effect"), F.col("n_i").alias("n"))
        users = m.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                               F.col("b_u").alias("effect"), F.col("n_u").alias("n"))
        return items.unionByName(users).select(
            "kind", "id", "effect", "n", F.lit(m.mu).alias("mu"), F.lit(m.reg_lambda).alias("reg_lambda")
        )

    def predicted_vs_true(self, k: int = 10) -> DataFrame:
        """The k validation rows with the smallest rating_id, final prediction beside truth."""
        head = top_k(self.validation.select("rating_id", "user_id", "item_id", "rating"), k,
                     [F.col("rating_id")])
        return predict(head, self.final).select("pos", "rating_id", "pred", "rating")

    def train_and_evaluate(self) -> DataFrame:
        """Runs every stage, writes every table and returns the five scores with pos.

        The splits write dev, validation, train and test, each once, as parts of their tables.
        """
        out = self.work_dir
        write_table(self.final_model_table(), f"{out}/tables/final_model")
        board = write_table(self.leaderboard(), f"{out}/tables/leaderboard")
        final = self.score_final()
        result = board.unionByName(final.select(F.lit(5).alias("pos"), "method", "rmse"))
        return write_table(result, f"{out}/tables/scores")


def _numbered(parts: list[DataFrame]) -> DataFrame:
    out = None
    for i, part in enumerate(parts, start=1):
        row = part.select(F.lit(i).alias("pos"), "method", "rmse")
        out = row if out is None else out.unionByName(row)
    return out


def item_average_holdout_rmse(ratings: DataFrame, salt: str = "outer:1:", work_dir: str | None = None) -> DataFrame:
    """(n_scored, rmse): how well an item's average predicts a rating it has not seen.

    Graded rows get the stratified holdout; the rest is train; held-out rows whose
    item and user both occur in train are scored by mu + b_i. The labelled rows are
    written once, under ``work_dir`` or a fresh folder.
    """
    folder = work_dir or new_work_dir(ratings.sparkSession, "item_average")
    graded = ratings.where(is_graded("rating")).select("rating_id", "user_id", "item_id", "rating")
    labeled = write_table(stratified_holdout(graded, salt=salt), f"{folder}/labeled", partition_by=["holdout"])
    train = labeled.where(~F.col("holdout"))
    scoring = warm_rows(labeled.where(F.col("holdout")), train)
    mu = global_mean(train)
    items = item_effects(train, mu)
    pred = lookup_join(scoring, items.select("item_id", "b_i"), "item_id", "left")
    pred = pred.withColumn("pred", F.lit(mu) + F.col("b_i"))
    return pred.agg(F.count(F.lit(1)).alias("n_scored"), null_safe_rmse("rating", "pred").alias("rmse"))
