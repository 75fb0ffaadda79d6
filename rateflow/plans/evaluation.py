"""Where and when the rating model errs.

* a backtest that predicts each year's ratings from the years before it,
* the final model's validation error by kind of item, user, genre, year and rating,
* intervals of the test scores, which show whether a model's gain could be chance.

The ``*_SQL`` constants restate the reports over the tables ``ratings`` and ``movies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded, utc_year
from rateflow.operators.effects import predict
from rateflow.operators.genres import genre_pieces
from rateflow.operators.intervals import bootstrap_scores
from rateflow.operators.joins import lookup_join
from rateflow.plans.model_reports import GRADES_SQL, SPLIT_CTES, run
from rateflow.plans.modeling import ITEM_METHOD, ITEM_USER_METHOD, MEAN_METHOD, REGULARIZED_METHOD
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table
from rateflow.sources.tables import read_ratings

# Penalty of every model in the backtest.
BACKTEST_LAMBDA = 5.0


def backtest(ratings: DataFrame, work_dir: str, reg_lambda: float = BACKTEST_LAMBDA) -> DataFrame:
    """Error on each year's graded ratings of a model fitted to all earlier years.

    All years' models are fitted in one plan. Item sums are built per year and then added up
    for each later year. A user's effect is only needed in years in which the user rates, so a
    rating is repeated for those years alone. The driver sees one row per calendar year.
    """
    spark = ratings.sparkSession
    dated = ratings.where(is_graded("rating")).select("user_id", "item_id", "rating", utc_year("ts").alias("rated"))
    rows = write_table(dated.where("rated IS NOT NULL"), f"{work_dir}/rows")
    years = rows.groupBy("rated").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).orderBy("rated").collect()
    past, n, s = [], 0, 0.0
    for year in years:
        if n:
            past.append((year["rated"], n, s / n))
        n, s = n + year["n"], s + year["s"]
    means = F.broadcast(spark.createDataFrame(past, "rating_year int, n_train bigint, mu double"))

    per_year = rows.groupBy("item_id", "rated").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    sums = per_year.join(means, F.col("rating_year") > F.col("rated")).groupBy("item_id", "rating_year", "mu")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    b_i = (F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(reg_lambda))
    items = write_table(sums.select("item_id", "rating_year", b_i.alias("b_i")), f"{work_dir}/item_effects")

    active = write_table(rows.select("user_id", F.col("rated").alias("rating_year")).distinct(), f"{work_dir}/active_years")
    seen = lookup_join(rows, active, "user_id", "inner").where("rating_year > rated").join(means, "rating_year")
    seen = lookup_join(seen, items, ["item_id", "rating_year"], "inner").groupBy("user_id", "rating_year")
    b_u = F.sum(F.col("rating") - F.col("mu") - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(reg_lambda))
    users = write_table(seen.agg(b_u.alias("b_u")), f"{work_dir}/user_effects")

    tested = rows.withColumnRenamed("rated", "rating_year").join(means, "rating_year")
    tested = lookup_join(tested, items, ["item_id", "rating_year"], "left")
    tested = lookup_join(tested, users, ["user_id", "rating_year"], "left")
    error = F.col("rating") - F.col("mu") - F.coalesce("b_i", F.lit(0.0)) - F.coalesce("b_u", F.lit(0.0))
    known = F.col("b_i").isNotNull() & F.col("b_u").isNotNull()
    return tested.groupBy("rating_year", "n_train").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(known).alias("n_known"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(F.when(known, error * error))).alias("rmse_known"),
    )


def _power_of_ten(count: str) -> Column:
    """The largest power of ten not above a positive count, as text."""
    return F.expr(f"concat('1', repeat('0', length(cast({count} AS string)) - 1))")


def errors_by_segment(predicted: DataFrame) -> DataFrame:
    """(dimension, segment, n, rmse, bias) of (rating, pred, n_i, n_u, genres, ts) rows.

    Each row counts once in every dimension, but once per piece of its genres.
    """

    def part(dimension: str, segment: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), segment.cast("string").alias("segment"))

    pieces = F.coalesce(genre_pieces("genres"), F.array(F.lit(None).cast("string")))
    single = F.array(
        part("all", F.lit("all")),
        part("item_support", _power_of_ten("n_i")),
        part("user_activity", _power_of_ten("n_u")),
        part("rating_year", utc_year("ts")),
        part("rating", F.col("rating").cast("decimal(3,1)")),
    )
    parts = F.concat(single, F.transform(pieces, lambda piece: part("genre", piece)))
    error = F.col("error")
    return (
        predicted.select((F.col("pred") - F.col("rating")).alias("error"), F.inline(parts))
        .groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"))
    )


# ------------------------------------------------------------------- SQL
BACKTEST_BY_YEAR_SQL = f"""
WITH dated AS (
  SELECT user_id, item_id, rating, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rated
  FROM ratings WHERE rating IN ({GRADES_SQL}) AND ts IS NOT NULL),
past AS (
  SELECT y.rating_year, d.* FROM (SELECT DISTINCT rated AS rating_year FROM dated) y JOIN dated d ON d.rated < y.rating_year),
means AS (SELECT rating_year, avg(rating) AS mu, count(*) AS n_train FROM past GROUP BY rating_year),
items AS (
  SELECT p.rating_year, p.item_id, sum(p.rating - m.mu) / (count(*) + {BACKTEST_LAMBDA}) AS b_i
  FROM past p JOIN means m USING (rating_year) GROUP BY ALL),
users AS (
  SELECT p.rating_year, p.user_id, sum(p.rating - m.mu - i.b_i) / (count(*) + {BACKTEST_LAMBDA}) AS b_u
  FROM past p JOIN means m USING (rating_year) JOIN items i USING (rating_year, item_id) GROUP BY ALL),
tested AS (
  SELECT m.rating_year, m.n_train, i.b_i IS NOT NULL AND u.b_u IS NOT NULL AS known,
         d.rating - m.mu - coalesce(i.b_i, 0) - coalesce(u.b_u, 0) AS error
  FROM dated d JOIN means m ON m.rating_year = d.rated
  LEFT JOIN items i ON i.rating_year = d.rated AND i.item_id = d.item_id
  LEFT JOIN users u ON u.rating_year = d.rated AND u.user_id = d.user_id)
SELECT rating_year, n_train, count(*) AS n_rows, count(*) FILTER (WHERE known) AS n_known,
       sqrt(avg(error * error)) AS rmse, sqrt(avg(error * error) FILTER (WHERE known)) AS rmse_known
FROM tested GROUP BY rating_year, n_train
"""

ERROR_REPORT_SQL = SPLIT_CTES + """,
predicted AS (
  SELECT v.*, i.n_i, u.n_u, (SELECT mu FROM mu) + i.b_i + u.b_u - v.rating AS error
  FROM validation v JOIN final_items i ON v.item_id = i.item_id JOIN final_users u ON v.user_id = u.user_id),
parts AS (
  SELECT 'all' AS dimension, 'all' AS segment, error FROM predicted
  UNION ALL SELECT 'item_support', CAST(CAST(10 ** floor(log10(n_i)) AS BIGINT) AS VARCHAR), error FROM predicted
  UNION ALL SELECT 'user_activity', CAST(CAST(10 ** floor(log10(n_u)) AS BIGINT) AS VARCHAR), error FROM predicted
  UNION ALL SELECT 'rating_year', CAST(year(make_timestamp(ts * 1000000)) AS VARCHAR), error FROM predicted
  UNION ALL SELECT 'rating', CAST(CAST(rating AS DECIMAL(3, 1)) AS VARCHAR), error FROM predicted
  UNION ALL SELECT 'genre', unnest(coalesce(string_split(genres, '|'), [NULL])), error FROM predicted)
SELECT dimension, segment, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM parts GROUP BY dimension, segment
"""


# ----------------------------------------------------------------- reports
def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How well each year's ratings would have been predicted from earlier years alone."""
    return backtest(read_ratings(spark, folder), new_work_dir(spark, "backtest_by_year"))


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of the final model by item support, user activity, genre, year and rating."""
    m = run(spark, folder, "error_report")
    rows = m.validation.select("user_id", "item_id", "rating", "ts", "genres")
    rows = lookup_join(rows, m.final.items, "item_id", "left", dim_rows=m.final.n_items)
    rows = lookup_join(rows, m.final.users, "user_id", "left", dim_rows=m.final.n_users)
    return errors_by_segment(rows.withColumn("pred", F.lit(m.final.mu) + F.col("b_i") + F.col("b_u")))


def score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's test RMSE and its gain over the model before it, with 95% bootstrap intervals."""
    m = run(spark, folder, "score_intervals")
    rows = m.test.select("rating_id", "user_id", "item_id", "rating").withColumn("mean", F.lit(m.mu))
    rows = predict(rows, m.plain, use_users=False, pred="item")
    rows = predict(predict(rows, m.plain, pred="item_user"), m.regularized, pred="regularized")
    models = {"mean": MEAN_METHOD, "item": ITEM_METHOD, "item_user": ITEM_USER_METHOD, "regularized": REGULARIZED_METHOD}
    errors = rows.select("rating_id", *((F.col("rating") - F.col(name)).alias(name) for name in models))
    found = [(pos, method, *scores) for pos, (method, scores) in enumerate(zip(models.values(), bootstrap_scores(errors, list(models))), 1)]
    bounds = "rmse double, rmse_lo double, rmse_hi double, gain double, gain_lo double, gain_hi double"
    return spark.createDataFrame(found, f"pos int, method string, {bounds}")
