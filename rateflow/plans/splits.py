"""The two holdout splits of the modelling job.

Outer split (dev / validation): graded ratings, enriched with title and genres,
get a stratified 10% holdout. A held-out row whose user and item both occur
among the kept rows goes to validation; a cold one returns to dev, so no row is
lost. Inner split (train / test): the same rule on dev with another salt, but
cold held-out rows are left out of both, and the warm ones form the test set.

Each split is written once to the shared work folder, with one partition for each
part, so every later fit and score reads only the part it needs and no executor
loss forces the split to be recomputed. The kept rows are written first, straight into
their partition, which needs no sort; the users and items that occur in them are read from
there. Only the held-out tenth goes through the warm/cold joins.

A modelling run needs both splits and makes them together (``split_ratings``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.columns import is_graded, md5_order_key
from rateflow.operators.joins import distinct_keys, fits_broadcast, flag_unseen, lookup_join
from rateflow.operators.split import (
    ABOVE_ALL, find_strata, held_out, last_hashes, separate_holdout, stratified_holdout, stratum_of, value_counts,
)
from rateflow.session import new_work_dir
from rateflow.sources.sinks import plain_columns, write_table

OUTER_SALT = "outer:1:"
INNER_SALT = "inner:1:"
HOLDOUT_SHARE = "0.1"

FACT_COLUMNS = ("rating_id", "user_id", "item_id", "rating", "ts")
#: Nearly every rating has its own.
DISTINCT_COLUMNS = ("rating_id", "ts")
#: What the fits and scores need; titles stay with dev and validation.
MODEL_COLUMNS = FACT_COLUMNS + ("genres",)


@dataclass
class Split:
    """The rows of a split with ``stratum``, ``holdout`` and ``part``, and the names of its parts."""

    rows: DataFrame
    kept: str
    held: str

    def part(self, name: str) -> DataFrame:
        """Rows of one part, without the columns of the split."""
        return self.rows.where(F.col("part") == name).drop("stratum", "holdout", "part")


def label_holdout(df: DataFrame, salt: str, p: str = HOLDOUT_SHARE) -> DataFrame:
    """Rows of ``df`` with stratum and holdout (lazy; no table written)."""
    return stratified_holdout(df, p=p, salt=salt)


def write_parts(
    df: DataFrame, salt: str, p: str, path: str, kept: str, held: str, cold: str,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Split:
    """Writes the rows of ``df`` under ``path`` by part: ``kept``, or of the holdout ``held``, or ``cold`` when
    the user or item occurs in no kept row. ``finish`` is applied to the rows on their way."""
    stay, out = separate_holdout(df, p, salt)
    stay = finish(stay)
    stored = write_table(stay, f"{path}/part={kept}", mostly_distinct=DISTINCT_COLUMNS)
    out = flag_unseen(out, stored)
    unseen = F.col("cold_user") | F.col("cold_item")
    for part, rows in ((held, out.where(~unseen)), (cold, out.where(unseen))):
        rows = finish(rows.drop("cold_user", "cold_item"))
        rows.write.mode("append" if part == kept else "overwrite").options(**plain_columns(DISTINCT_COLUMNS)).parquet(f"{path}/part={part}")
    schema = stay.withColumn("part", F.lit(kept)).schema
    return Split(df.sparkSession.read.schema(schema).parquet(path), kept, held)


def split_validation(
    ratings: DataFrame, movies: DataFrame, work_dir: str, p: str = HOLDOUT_SHARE, salt: str = OUTER_SALT
) -> Split:
    """Graded ratings into dev and validation, written under ``work_dir``."""
    # Parts depend on the ratings only, so the passes that find them read the bare facts; the
    # catalogue is joined once, in the pass that writes the rows.
    graded = ratings.where(is_graded("rating")).select(*FACT_COLUMNS)
    catalogue = movies.select("item_id", "title", "genres")
    columns = [*FACT_COLUMNS, "title", "genres", "stratum", "holdout"]

    def enriched(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, catalogue, "item_id", "left").select(*columns)

    return write_parts(graded, salt, p, f"{work_dir}/dev_validation", kept="dev", held="validation", cold="dev", finish=enriched)


def split_tuning(dev: DataFrame, work_dir: str, p: str = HOLDOUT_SHARE, salt: str = INNER_SALT) -> Split:
    """Dev into train and a warm test set, written under ``work_dir``; cold held-out rows are in neither."""
    return write_parts(dev.select(*MODEL_COLUMNS), salt, p, f"{work_dir}/train_test", kept="train", held="test", cold="dropped")


def split_ratings(ratings: DataFrame, movies: DataFrame, work_dir: str, p: str = HOLDOUT_SHARE) -> tuple[Split, Split]:
    """Both splits: that of ``split_validation``, and that of ``split_tuning`` on its dev rows.

    Dev is stored by the parts of the inner split, so each rating is stored in one part only. The two hashes
    of a rating tell of about four in five that neither split can hold them out: these go straight to train.
    """
    found = _split_once(ratings, movies, work_dir, p, all_open=False)
    return found or _split_once(ratings, movies, work_dir, p, all_open=True)


def _split_once(ratings: DataFrame, movies: DataFrame, work_dir: str, p: str, all_open: bool) -> tuple[Split, Split] | None:
    """``split_ratings``, or None where a stratum holds out rows behind the hashes expected of them, as with
    many repeated ids. With ``all_open``, every rating may be held out and this can't happen."""
    scratch = new_work_dir(ratings.sparkSession, "splits")
    catalogue = movies.select("item_id", "title", "genres")
    catalogue = F.broadcast(catalogue) if fits_broadcast(catalogue) else catalogue
    columns = [*FACT_COLUMNS, "title", "genres", "holdout"]
    cold = F.col("cold_user") | F.col("cold_item")

    def store(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        rows.select(*columns).write.mode(mode).options(**plain_columns(DISTINCT_COLUMNS)).parquet(path)

    graded = ratings.where(is_graded("rating")).select(*FACT_COLUMNS)
    outer = find_strata(write_table(value_counts(graded), f"{scratch}/values"), p)
    hashed = graded.withColumn("stratum", stratum_of(F.col("rating"), outer.cuts))
    hashed = hashed.withColumn("_h", md5_order_key(OUTER_SALT)).withColumn("_inner", md5_order_key(INNER_SALT))
    outer_bound, inner_bound = F.lit(ABOVE_ALL), F.lit(ABOVE_ALL)
    if not all_open:
        # The strata of dev are not known yet, but hardly differ from those of all ratings.
        outer_bound, inner_bound = outer.bound(), F.lit(outer.without_holdout(p).widest_bound())
    is_open = (F.col("_h") < outer_bound) | (F.col("_inner") < inner_bound)
    opened = write_table(hashed.where(is_open), f"{scratch}/open", mostly_distinct=(*DISTINCT_COLUMNS, "_h", "_inner"))
    last, enough = last_hashes(opened.where(F.col("_h") < outer_bound), outer)
    if not enough and not all_open:
        return None
    train = f"{work_dir}/train_test/part=train"
    store(hashed.where(~is_open).join(catalogue, "item_id", "left").withColumn("holdout", F.lit(False)), train)
    settled = ratings.sparkSession.read.schema("user_id BIGINT, item_id BIGINT, rating DOUBLE").parquet(train)
    known = {key: write_table(distinct_keys(settled, key), f"{scratch}/{key}") for key in ("user_id", "item_id")}

    opened = opened.withColumn("holdout", held_out(last))
    kept = opened.where(~F.col("holdout"))
    held = write_table(flag_unseen(opened.where("holdout"), kept, known=known), f"{scratch}/held")
    validation = f"{work_dir}/dev_validation/part=validation"
    store(held.where(~cold).join(catalogue, "item_id", "left"), validation)
    rest = kept.unionByName(held.where(cold).select(*kept.columns)).join(catalogue, "item_id", "left")
    rest = write_table(rest.select(*columns, F.col("_inner").alias("_h")), f"{scratch}/dev", mostly_distinct=(*DISTINCT_COLUMNS, "_h"))

    values = value_counts(settled.select("rating").unionByName(rest.select("rating")))
    inner = find_strata(write_table(values, f"{scratch}/dev_values"), p)
    rest = rest.withColumn("stratum", stratum_of(F.col("rating"), inner.cuts))
    last, enough = last_hashes(rest.where(F.col("_h") < inner_bound), inner)
    if not enough and not all_open:
        return None
    kept = rest.where(~held_out(last))
    held = write_table(flag_unseen(rest.where(held_out(last)), kept, known=known), f"{scratch}/held_dev")
    store(kept, train, "append")
    store(held.where(~cold), f"{work_dir}/train_test/part=test")
    store(held.where(cold), f"{work_dir}/train_test/part=dropped")

    schema = rest.select(*columns).schema
    warm = ratings.sparkSession.read.schema(schema).parquet(validation).withColumn("part", F.lit("validation"))
    dev = ratings.sparkSession.read.schema(schema.add("part", "string")).parquet(f"{work_dir}/train_test")
    both = dev.withColumn("part", F.lit("dev")).unionByName(warm)
    outer_rows = both.withColumn("stratum", stratum_of(F.col("rating"), outer.cuts))
    dev = dev.withColumn("stratum", stratum_of(F.col("rating"), inner.cuts)).withColumn("holdout", F.col("part") != "train")
    inner_rows = dev.select(*MODEL_COLUMNS, "stratum", "holdout", "part")
    return Split(outer_rows, "dev", "validation"), Split(inner_rows, "train", "test")


def split_report(outer: Split, inner: Split) -> DataFrame:
    """(stage, stratum, n_rows, n_holdout, n_kept, n_cold) for both splits."""

    def stage(name: str, split: Split) -> DataFrame:
        warm = F.col("part") == split.held
        return split.rows.groupBy(F.lit(name).alias("stage"), F.col("stratum").cast("int").alias("stratum")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("holdout").alias("n_holdout"),
            F.count_if(warm).alias("n_kept"),
            F.count_if(F.col("holdout") & ~warm).alias("n_cold"),
        )

    return stage("outer", outer).unionByName(stage("inner", inner))
