"""Running tables over a stream of ratings files.

``item counts``: a stateful streaming aggregation (state in the checkpoint's
state store) emits, per micro-batch, the items whose count changed with their
full current count and rating sum (update mode). Each batch is appended as a
versioned slice; the current table is the newest slice of every item. Periodic
snapshots of the current table bound how much of that log a reader scans.

``effects``: shrunk item and user effects need the final item effects inside
the user sums, so they cannot be updated in place. Each micro-batch instead
appends its partial sums per (user, item) - additive, hence exact - and the
effects are refreshed from those partials whenever they are read; periodic
snapshots fold the partials into one row per pair.

Both keep their progress in a checkpoint under the shared work folder, so a
stopped job resumes where it stopped, and neither counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rateflow.functions.columns import is_graded
from rateflow.operators.joins import lookup_join
from rateflow.sources.tables import RATINGS_SCHEMA
from rateflow.streaming.progress import read_batches, write_batch

ITEM_STATE_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
    ]
)

PAIR_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
    ]
)


def ratings_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ratings files arriving in ``source_dir`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# Micro-batches between snapshots of the running item counts.
COMPACT_EVERY = 50


def _write_item_slice(df: DataFrame, batch_id: int, state_dir: str, compact_every: int) -> None:
    write_batch(df, f"{state_dir}/item_counts", batch_id)
    if compact_every and batch_id % compact_every == compact_every - 1:
        compact_item_counts(df.sparkSession, state_dir, batch_id)


def start_item_counts(
    ratings: DataFrame, state_dir: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Starts the running per-item count and rating sum of graded ratings.

    Every ``compact_every`` batches the current table is also written as a
    snapshot, so readers never scan more than that many slices of the log.
    """
    counts = (
        ratings.where(is_graded("rating"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_item_slice(df, batch_id, state_dir, compact_every))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_item_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """(item_id, n, rating_sum) now: the newest snapshot plus the slices written after it."""
    snapshots = read_batches(spark, f"{state_dir}/item_snapshots", ITEM_STATE_SCHEMA)
    upto = snapshots.agg(F.max("batch_id")).first()[0]
    log = read_batches(spark, f"{state_dir}/item_counts", ITEM_STATE_SCHEMA)
    if upto is not None:
        # Partition pruning: only slices newer than the snapshot are read.
        log = snapshots.where(F.col("batch_id") == upto).unionByName(log.where(F.col("batch_id") > upto))
    latest = log.groupBy("item_id").agg(F.max_by(F.struct("n", "rating_sum"), "batch_id").alias("v"))
    return latest.select("item_id", F.col("v.n").alias("n"), F.col("v.rating_sum").alias("rating_sum"))


def compact_item_counts(spark: SparkSession, state_dir: str, upto_batch: int) -> None:
    """Writes the running table as it stands after ``upto_batch`` as a snapshot.

    Idempotent: a replayed batch rewrites the same snapshot folder.
    """
    state = _latest_item_state(spark, state_dir)
    write_batch(state, f"{state_dir}/item_snapshots", upto_batch)


def current_item_counts(spark: SparkSession, state_dir: str, movies: DataFrame) -> DataFrame:
    """(item_id, title, n, mean_rating): the current count and mean of every item, titled."""
    latest = _latest_item_state(spark, state_dir).select(
        "item_id", F.struct("n", "rating_sum").alias("v")
    )
    current = latest.select(
        "item_id", F.col("v.n").alias("n"), (F.col("v.rating_sum") / F.col("v.n")).alias("mean_rating")
    )
    titled = lookup_join(current, movies.select("item_id", "title"), "item_id", "left")
    return titled.select("item_id", "title", "n", "mean_rating")


def _append_pair_sums(batch: DataFrame, batch_id: int, state_dir: str, compact_every: int = 0) -> None:
    sums = batch.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
    )
    write_batch(sums, f"{state_dir}/pair_sums", batch_id)
    if compact_every and batch_id % compact_every == compact_every - 1:
        write_batch(_pair_totals(batch.sparkSession, state_dir), f"{state_dir}/pair_snapshots", batch_id)


def _pair_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """(user_id, item_id, n, rating_sum) over everything so far: the newest snapshot
    of per-pair totals plus the partial sums appended after it."""
    snapshots = read_batches(spark, f"{state_dir}/pair_snapshots", PAIR_DELTA_SCHEMA)
    upto = snapshots.agg(F.max("batch_id")).first()[0]
    deltas = read_batches(spark, f"{state_dir}/pair_sums", PAIR_DELTA_SCHEMA)
    if upto is not None:
        deltas = snapshots.where(F.col("batch_id") == upto).unionByName(deltas.where(F.col("batch_id") > upto))
    return deltas.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )


def start_effect_sums(
    ratings: DataFrame, state_dir: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Starts appending per-batch (user, item) partial sums of graded ratings; every
    ``compact_every`` batches the totals so far are snapshotted per pair."""
    graded = ratings.where(is_graded("rating")).select("user_id", "item_id", "rating")
    writer = graded.writeStream.foreachBatch(
        lambda df, batch_id: _append_pair_sums(df, batch_id, state_dir, compact_every)
    ).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_effects(spark: SparkSession, state_dir: str, reg_lambda: float = 5.0) -> DataFrame:
    """(kind, id, effect, n): item and user effects refreshed from all partial sums so far.

    mu is the mean of all graded ratings; b_i = sum(rating - mu) / (n_i + lambda);
    b_u = sum(rating - mu - b_i) / (n_u + lambda) with the current item effects.
    """
    pairs = _pair_totals(spark, state_dir)
    lam = F.lit(float(reg_lambda))
    items = pairs.groupBy("item_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("s"))
    totals = items.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    if not totals["n"]:
        return spark.createDataFrame([], "kind STRING, id BIGINT, effect DOUBLE, n BIGINT")
    mu = F.lit(totals["s"] / totals["n"])
    item_fx = items.select("item_id", ((F.col("s") - F.col("n") * mu) / (F.col("n") + lam)).alias("b_i"), "n")
    joined = lookup_join(pairs, item_fx.select("item_id", "b_i"), "item_id", "inner")
    user_fx = joined.groupBy("user_id").agg(
        F.sum(F.col("rating_sum") - F.col("n") * mu - F.col("n") * F.col("b_i")).alias("_s"),
        F.sum("n").alias("n"),
    ).select("user_id", (F.col("_s") / (F.col("n") + lam)).alias("b_u"), "n")
    return item_fx.select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("b_i").alias("effect"), "n"
    ).unionByName(
        user_fx.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("effect"), "n")
    )
