"""Split and model reports, one ``(spark, folder)`` function per report.

Every function reads ``ratings`` and ``movies`` from ``folder``, runs the stages
of ``ModelRun`` it needs in a fresh work folder and returns one DataFrame.
The ``*_SQL`` constants restate each report in SQL over the tables ``ratings``
and ``movies`` (built from the common ``SPLIT_CTES``); tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import GRADES, is_graded
from rateflow.operators.effects import EffectsModel, attach_effects as attach_effects_of, fit_effects, predict
from rateflow.operators.effects import rmse as rmse_of
from rateflow.operators.joins import flag_unseen
from rateflow.operators.tuning import kfold_lambda_sweep as kfold_sweep
from rateflow.plans import modeling
from rateflow.plans.modeling import ModelRun
from rateflow.plans.splits import label_holdout, split_validation
from rateflow.plans.splits import split_report as split_report_of
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_movies, read_ratings

# Penalty of the stand-alone shrunk-effect reports.
REPORT_LAMBDA = 3.0


def run(spark: SparkSession, folder: str, name: str) -> ModelRun:
    """A modelling run over the tables in ``folder`` with its own work folder."""
    return ModelRun(spark, read_ratings(spark, folder), read_movies(spark, folder), new_work_dir(spark, name))


# --------------------------------------------------------------------------- SQL
GRADES_SQL = ", ".join(str(g) for g in GRADES)


def _labeled_sql(src: str, salt: str) -> str:
    """Adds stratum and holdout to the rows of CTE ``src`` (exact window form)."""
    return f"""
  SELECT s.*, (row_number() OVER (PARTITION BY stratum
                                  ORDER BY md5('{salt}' || CAST(rating_id AS VARCHAR)), rating_id)
               <= (count(*) OVER (PARTITION BY stratum) + 9) // 10) AS holdout
  FROM (SELECT x.*, CAST(1 + len(list_filter(c.cuts[2:len(c.cuts) - 1], lambda v: x.rating > v))
                         AS INTEGER) AS stratum
        FROM {src} x,
             (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts
              FROM {src}) c) s"""


def _effects_sql(prefix: str, src: str, mu: str, lam: str) -> str:
    """CTEs ``{prefix}_items`` and ``{prefix}_users``: shrunk effects fitted on ``src``."""
    return f"""
{prefix}_items AS (
  SELECT item_id, sum(rating - {mu}) / (count(*) + {lam}) AS b_i, count(*) AS n_i
  FROM {src} GROUP BY item_id),
{prefix}_users AS (
  SELECT t.user_id, sum(t.rating - {mu} - i.b_i) / (count(*) + {lam}) AS b_u, count(*) AS n_u
  FROM {src} t JOIN {prefix}_items i ON t.item_id = i.item_id GROUP BY t.user_id)"""


def _rmse_sql(err: str) -> str:
    return f"CASE WHEN count(*) > 0 AND count(*) = count({err}) THEN sqrt(avg(({err}) * ({err}))) END"


SPLIT_CTES = f"""
WITH graded AS (
  SELECT r.rating_id, r.user_id, r.item_id, r.rating, r.ts, m.title, m.genres
  FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
  WHERE r.rating IN ({GRADES_SQL})),
outer_l AS ({_labeled_sql("graded", "outer:1:")}),
outer_split AS (
  SELECT o.*, NOT EXISTS (SELECT 1 FROM outer_l k WHERE NOT k.holdout AND k.user_id = o.user_id)
                AS cold_user,
              NOT EXISTS (SELECT 1 FROM outer_l k WHERE NOT k.holdout AND k.item_id = o.item_id)
                AS cold_item
  FROM outer_l o),
outer_parts AS (
  SELECT *, CASE WHEN holdout AND NOT cold_user AND NOT cold_item THEN 'validation' ELSE 'dev' END AS part
  FROM outer_split),
dev AS (SELECT rating_id, user_id, item_id, rating, ts, title, genres FROM outer_parts WHERE part = 'dev'),
validation AS (
  SELECT rating_id, user_id, item_id, rating, ts, title, genres FROM outer_parts WHERE part = 'validation'),
inner_l AS ({_labeled_sql("dev", "inner:1:")}),
train AS (SELECT rating_id, user_id, item_id, rating, ts, title, genres FROM inner_l WHERE NOT holdout),
test AS (
  SELECT rating_id, user_id, item_id, rating, ts, title, genres, stratum FROM inner_l h
  WHERE holdout AND EXISTS (SELECT 1 FROM train t WHERE t.user_id = h.user_id)
                AND EXISTS (SELECT 1 FROM train t WHERE t.item_id = h.item_id)),
mu AS (SELECT avg(rating) AS mu FROM train),
{_effects_sql("plain", "train", "(SELECT mu FROM mu)", "0")},
{_effects_sql("reg3", "train", "(SELECT mu FROM mu)", str(REPORT_LAMBDA))},
grid AS (SELECT CAST(range AS DOUBLE) / 4 AS lam FROM range(41)),
item_sums AS (
  SELECT item_id, sum(rating - (SELECT mu FROM mu)) AS s_i, count(*) AS n_i FROM train GROUP BY item_id),
sweep_users AS (
  SELECT g.lam, t.user_id, sum(t.rating - (SELECT mu FROM mu) - i.s_i / (i.n_i + g.lam)) AS r_u,
         count(*) AS n_u
  FROM train t JOIN item_sums i ON t.item_id = i.item_id CROSS JOIN grid g GROUP BY g.lam, t.user_id),
curve AS (
  SELECT g.lam AS reg_lambda,
         {_rmse_sql("t.rating - ((SELECT mu FROM mu) + i.s_i / (i.n_i + g.lam) + u.r_u / (u.n_u + g.lam))")}
           AS rmse
  FROM test t CROSS JOIN grid g
  LEFT JOIN item_sums i ON t.item_id = i.item_id
  LEFT JOIN sweep_users u ON u.user_id = t.user_id AND u.lam = g.lam
  GROUP BY g.lam),
best AS (SELECT reg_lambda, rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, reg_lambda LIMIT 1),
{_effects_sql("regbest", "train", "(SELECT mu FROM mu)", "(SELECT reg_lambda FROM best)")},
{_effects_sql("final", "dev", "(SELECT mu FROM mu)", "(SELECT reg_lambda FROM best)")}
"""


def _score_sql(method: str, rows: str, items: str | None, users: str | None) -> str:
    pred = "(SELECT mu FROM mu)"
    joins = ""
    if items:
        pred += " + i.b_i"
        joins += f" LEFT JOIN {items} i ON t.item_id = i.item_id"
    if users:
        pred += " + u.b_u"
        joins += f" LEFT JOIN {users} u ON t.user_id = u.user_id"
    return f"SELECT '{method}' AS method, {_rmse_sql(f't.rating - ({pred})')} AS rmse FROM {rows} t{joins}"


STRATIFIED_SPLIT_SQL = SPLIT_CTES + "SELECT rating_id, stratum, holdout FROM outer_l"
VALIDATION_SPLIT_SQL = (
    SPLIT_CTES + "SELECT rating_id, user_id, item_id, rating, ts, title, genres, part FROM outer_parts"
)
TUNING_SPLIT_SQL = SPLIT_CTES + """
SELECT rating_id, user_id, item_id, rating, 'train' AS part FROM train
UNION ALL SELECT rating_id, user_id, item_id, rating, 'test' AS part FROM test"""
COLD_ROWS_SQL = SPLIT_CTES + """
SELECT rating_id, user_id, item_id, rating, cold_user, cold_item FROM outer_split
WHERE holdout AND (cold_user OR cold_item)"""
SPLIT_REPORT_SQL = SPLIT_CTES + """
SELECT 'outer' AS stage, stratum, count(*) AS n_rows, count(*) FILTER (WHERE holdout) AS n_holdout,
       count(*) FILTER (WHERE part = 'validation') AS n_kept,
       count(*) FILTER (WHERE holdout AND part = 'dev') AS n_cold
FROM outer_parts GROUP BY stratum
UNION ALL
SELECT 'inner', l.stratum, count(*), count(*) FILTER (WHERE l.holdout),
       count(t.rating_id), count(*) FILTER (WHERE l.holdout) - count(t.rating_id)
FROM inner_l l LEFT JOIN test t ON l.rating_id = t.rating_id GROUP BY l.stratum"""
GLOBAL_MEAN_SQL = SPLIT_CTES + "SELECT mu FROM mu"
ITEM_EFFECTS_SQL = SPLIT_CTES + "SELECT item_id, b_i FROM plain_items"
USER_EFFECTS_SQL = SPLIT_CTES + "SELECT user_id, b_u FROM plain_users"
ITEM_EFFECTS_REG_SQL = SPLIT_CTES + "SELECT item_id, b_i, n_i FROM reg3_items"
USER_EFFECTS_REG_SQL = SPLIT_CTES + "SELECT user_id, b_u, n_u FROM reg3_users"
PREDICT_RATINGS_SQL = SPLIT_CTES + """
SELECT t.rating_id, t.rating, (SELECT mu FROM mu) + i.b_i + u.b_u AS pred
FROM test t LEFT JOIN plain_items i ON t.item_id = i.item_id LEFT JOIN plain_users u ON t.user_id = u.user_id"""
ATTACH_EFFECTS_SQL = SPLIT_CTES + """
SELECT t.rating_id, t.user_id, t.item_id, t.rating, i.b_i, u.b_u
FROM test t LEFT JOIN plain_items i ON t.item_id = i.item_id LEFT JOIN plain_users u ON t.user_id = u.user_id"""
RMSE_SQL = SPLIT_CTES + f"""
SELECT {_rmse_sql("t.rating - ((SELECT mu FROM mu) + i.b_i + u.b_u)")} AS rmse
FROM test t LEFT JOIN plain_items i ON t.item_id = i.item_id LEFT JOIN plain_users u ON t.user_id = u.user_id"""
SCORE_MEAN_MODEL_SQL = SPLIT_CTES + _score_sql(modeling.MEAN_METHOD, "test", None, None)
SCORE_ITEM_MODEL_SQL = SPLIT_CTES + _score_sql(modeling.ITEM_METHOD, "test", "plain_items", None)
SCORE_ITEM_USER_MODEL_SQL = SPLIT_CTES + _score_sql(
    modeling.ITEM_USER_METHOD, "test", "plain_items", "plain_users"
)
LAMBDA_SWEEP_SQL = SPLIT_CTES + "SELECT reg_lambda, rmse FROM curve"
BEST_LAMBDA_SQL = SPLIT_CTES + "SELECT reg_lambda, rmse FROM best"
SCORE_REGULARIZED_MODEL_SQL = SPLIT_CTES + _score_sql(
    modeling.REGULARIZED_METHOD, "test", "regbest_items", "regbest_users"
)
FINAL_REFIT_SQL = SPLIT_CTES + """
SELECT 'item' AS kind, item_id AS id, b_i AS effect, n_i AS n, (SELECT mu FROM mu) AS mu,
       (SELECT reg_lambda FROM best) AS reg_lambda FROM final_items
UNION ALL
SELECT 'user', user_id, b_u, n_u, (SELECT mu FROM mu), (SELECT reg_lambda FROM best) FROM final_users"""
FINAL_VALIDATION_RMSE_SQL = SPLIT_CTES + _score_sql(
    modeling.FINAL_METHOD, "validation", "final_items", "final_users"
)
MODEL_LEADERBOARD_SQL = SPLIT_CTES + f"""
SELECT 1 AS pos, * FROM ({_score_sql(modeling.MEAN_METHOD, "test", None, None)})
UNION ALL SELECT 2, * FROM ({_score_sql(modeling.ITEM_METHOD, "test", "plain_items", None)})
UNION ALL SELECT 3, * FROM ({_score_sql(modeling.ITEM_USER_METHOD, "test", "plain_items", "plain_users")})
UNION ALL SELECT 4, * FROM ({_score_sql(modeling.REGULARIZED_METHOD, "test", "regbest_items", "regbest_users")})"""
TRAIN_AND_EVALUATE_SQL = MODEL_LEADERBOARD_SQL + f"""
UNION ALL SELECT 5, * FROM ({_score_sql(modeling.FINAL_METHOD, "validation", "final_items", "final_users")})"""
PREDICTED_VS_TRUE_SQL = SPLIT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY v.rating_id) AS INTEGER) AS pos, v.rating_id,
       (SELECT mu FROM mu) + i.b_i + u.b_u AS pred, v.rating
FROM validation v LEFT JOIN final_items i ON v.item_id = i.item_id
LEFT JOIN final_users u ON v.user_id = u.user_id
ORDER BY v.rating_id LIMIT 10"""
SCORE_NEW_RATINGS_SQL = SPLIT_CTES + """
SELECT r.rating_id, (SELECT mu FROM mu) + i.b_i + u.b_u AS pred,
       (i.b_i IS NOT NULL AND u.b_u IS NOT NULL) AS known
FROM ratings r LEFT JOIN final_items i ON r.item_id = i.item_id
LEFT JOIN final_users u ON r.user_id = u.user_id"""
ITEM_AVERAGE_HOLDOUT_RMSE_SQL = SPLIT_CTES + f""",
avg_train AS (SELECT * FROM outer_l WHERE NOT holdout),
avg_mu AS (SELECT avg(rating) AS mu FROM avg_train),
avg_items AS (SELECT item_id, avg(rating - (SELECT mu FROM avg_mu)) AS b_i FROM avg_train GROUP BY item_id),
avg_scored AS (
  SELECT h.rating, (SELECT mu FROM avg_mu) + i.b_i AS pred FROM outer_l h
  JOIN avg_items i ON h.item_id = i.item_id
  WHERE h.holdout AND EXISTS (SELECT 1 FROM avg_train t WHERE t.user_id = h.user_id))
SELECT count(*) AS n_scored, {_rmse_sql("rating - pred")} AS rmse FROM avg_scored"""
KFOLD_LAMBDA_SWEEP_SQL = SPLIT_CTES + f""",
folds AS (SELECT range AS f FROM range(5)),
kd AS (SELECT *, CAST(((rating_id % 5) + 5) % 5 AS INTEGER) AS fold FROM dev),
k_mu AS (SELECT f, avg(rating) AS mu FROM folds JOIN kd ON kd.fold <> f GROUP BY f),
k_items AS (
  SELECT fo.f, kd.item_id, sum(kd.rating - m.mu) AS s_i, count(*) AS n_i
  FROM folds fo JOIN kd ON kd.fold <> fo.f JOIN k_mu m ON m.f = fo.f GROUP BY fo.f, kd.item_id),
k_users AS (
  SELECT fo.f, g.lam, kd.user_id, sum(kd.rating - m.mu - i.s_i / (i.n_i + g.lam)) AS r_u, count(*) AS n_u
  FROM folds fo JOIN kd ON kd.fold <> fo.f JOIN k_mu m ON m.f = fo.f
  JOIN k_items i ON i.f = fo.f AND i.item_id = kd.item_id CROSS JOIN grid g
  GROUP BY fo.f, g.lam, kd.user_id),
k_scores AS (
  SELECT fo.f, g.lam,
         {_rmse_sql("kd.rating - (m.mu + i.s_i / (i.n_i + g.lam) + u.r_u / (u.n_u + g.lam))")} AS rmse
  FROM folds fo JOIN kd ON kd.fold = fo.f JOIN k_mu m ON m.f = fo.f CROSS JOIN grid g
  JOIN k_items i ON i.f = fo.f AND i.item_id = kd.item_id
  JOIN k_users u ON u.f = fo.f AND u.lam = g.lam AND u.user_id = kd.user_id
  GROUP BY fo.f, g.lam),
k_mean AS (SELECT lam AS reg_lambda, avg(rmse) AS mean_rmse FROM k_scores GROUP BY lam)
SELECT reg_lambda, mean_rmse, row_number() OVER (ORDER BY mean_rmse, reg_lambda) = 1 AS best FROM k_mean"""


# --------------------------------------------------------------------- reports
def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, stratum, holdout): the reproducible 10% holdout of graded ratings."""
    graded = read_ratings(spark, folder).where(is_graded("rating"))
    return label_holdout(graded.select("rating_id", "rating"), "outer:1:").select(
        "rating_id", "stratum", "holdout"
    )


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Graded enriched ratings labelled 'dev' or 'validation' (tables written)."""
    m = run(spark, folder, "validation_split")
    outer = split_validation(m.ratings, m.movies, f"{m.work_dir}/tables")
    return outer.rows.select("rating_id", "user_id", "item_id", "rating", "ts", "title", "genres", "part")


def tuning_split(spark: SparkSession, folder: str) -> DataFrame:
    """Dev rows labelled 'train' or 'test'; cold test rows are dropped (tables written)."""
    m = run(spark, folder, "tuning_split")
    cols = ["rating_id", "user_id", "item_id", "rating"]
    return m.train.select(*cols, F.lit("train").alias("part")).unionByName(
        m.test.select(*cols, F.lit("test").alias("part"))
    )


def cold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows whose user or item never occurs outside the holdout."""
    graded = read_ratings(spark, folder).where(is_graded("rating"))
    labeled = label_holdout(graded.select("rating_id", "user_id", "item_id", "rating"), "outer:1:")
    flagged = flag_unseen(labeled.where(F.col("holdout")), labeled.where(~F.col("holdout")))
    return flagged.where(F.col("cold_user") | F.col("cold_item")).select(
        "rating_id", "user_id", "item_id", "rating", "cold_user", "cold_item"
    )


def split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of each split stage per stratum."""
    m = run(spark, folder, "split_report")
    return split_report_of(m.outer, m.inner)


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """(mu): the mean train rating."""
    m = run(spark, folder, "global_mean")
    return m.train.agg(F.avg("rating").cast("double").alias("mu"))


def item_effects(spark: SparkSession, folder: str) -> DataFrame:
    """(item_id, b_i): mean deviation of each train item from the train mean."""
    return run(spark, folder, "item_effects").plain.items.select("item_id", "b_i")


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, b_u): mean train residual of each user after the item effect."""
    return run(spark, folder, "user_effects").plain.users.select("user_id", "b_u")


def _reg3(spark: SparkSession, folder: str, name: str) -> EffectsModel:
    m = run(spark, folder, name)
    return fit_effects(m.train, REPORT_LAMBDA, m.mu, f"{m.work_dir}/reg")


def item_effects_reg(spark: SparkSession, folder: str) -> DataFrame:
    """(item_id, b_i, n_i): item effects shrunk with lambda 3."""
    return _reg3(spark, folder, "item_effects_reg").items.select("item_id", "b_i", "n_i")


def user_effects_reg(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, b_u, n_u): user effects shrunk with lambda 3 after the shrunk items."""
    return _reg3(spark, folder, "user_effects_reg").users.select("user_id", "b_u", "n_u")


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, rating, pred): mu + b_i + b_u for every test row, unclipped."""
    m = run(spark, folder, "predict_ratings")
    return predict(m.test.select("rating_id", "user_id", "item_id", "rating"), m.plain).select(
        "rating_id", "rating", "pred"
    )


def attach_effects(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, user_id, item_id, rating, b_i, b_u): each test row with its unregularised effects."""
    m = run(spark, folder, "attach_effects")
    return attach_effects_of(m.test.select("rating_id", "user_id", "item_id", "rating"), m.plain)


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """(rmse) of the unregularised predictions on the test set."""
    return rmse_of(predict_ratings(spark, folder))


def score_mean_model(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "score_mean_model").score_mean()


def score_item_model(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "score_item_model").score_item()


def score_item_user_model(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "score_item_user_model").score_item_user()


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """(reg_lambda, rmse) for the 41 penalties 0, 0.25, ..., 10 (curve written)."""
    return run(spark, folder, "lambda_sweep").curve


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """(reg_lambda, rmse): the penalty with the lowest test RMSE."""
    return run(spark, folder, "best_lambda").best


def score_regularized_model(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "score_regularized_model").score_regularized()


def final_refit(spark: SparkSession, folder: str) -> DataFrame:
    """The refitted model on dev as (kind, id, effect, n, mu, reg_lambda) (tables written)."""
    return run(spark, folder, "final_refit").final_model_table()


def final_validation_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "final_validation_rmse").score_final()


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, method, rmse) of the four test scores (leaderboard written)."""
    m = run(spark, folder, "model_leaderboard")
    return write_table(m.leaderboard(), f"{m.work_dir}/leaderboard")


def predicted_vs_true(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder, "predicted_vs_true").predicted_vs_true()


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job; returns the four test scores and the validation score."""
    return run(spark, folder, "train_and_evaluate").train_and_evaluate()


def item_average_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """(n_scored, rmse) of mean + item effect on the warm outer holdout."""
    return modeling.item_average_holdout_rmse(read_ratings(spark, folder))


def score_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(rating_id, pred, known): the final model applied to every ratings row (written)."""
    m = run(spark, folder, "score_new_ratings")
    batch = read_ratings(spark, folder).select("rating_id", "user_id", "item_id")
    out = predict(batch, m.final).select(
        "rating_id", "pred", F.col("pred").isNotNull().alias("known")
    )
    return write_table(out, f"{m.work_dir}/scored")


def kfold_lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """(reg_lambda, mean_rmse, best): the penalty chosen by five-fold cross-validation on dev."""
    m = run(spark, folder, "kfold_lambda_sweep")
    dev = split_validation(m.ratings, m.movies, f"{m.work_dir}/tables").part("dev")
    return kfold_sweep(dev, k=5, work_dir=f"{m.work_dir}/kfold")
