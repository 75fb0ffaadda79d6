"""Streaming load of archive lines.

Lines arrive in any order and batch size. Each micro-batch appends its parsed
ratings, its catalogue lines and its quarantined lines as three batch-keyed
tables. Because a rating's catalogue line may arrive after the rating, the
join to the catalogue of the same archive happens when the table is read, so
the current table always equals the batch load over every line seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rateflow.plans.ingest import catalogue, join_catalogue
from rateflow.sources import lines as L
from rateflow.sources.tables import RAW_LINES_SCHEMA
from rateflow.streaming.progress import read_batches, write_batch

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def raw_lines_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def load_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Appends one micro-batch of lines: parsed ratings, catalogue lines and quarantine."""
    batch.persist()
    try:
        parsed = L.parse_ratings(batch).select(*PARSED_SCHEMA.fieldNames())
        write_batch(parsed, f"{state_dir}/ratings", batch_id)
        write_batch(catalogue(batch), f"{state_dir}/catalogue", batch_id)
        write_batch(L.bad_lines(batch), f"{state_dir}/quarantine", batch_id)
    finally:
        batch.unpersist()


def start_archive_load(lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, batch_id, state_dir)).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_archive_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The loaded ratings joined to their archive's catalogue, over all lines so far."""
    ratings = read_batches(spark, f"{state_dir}/ratings", PARSED_SCHEMA).drop("batch_id")
    items = read_batches(spark, f"{state_dir}/catalogue", CATALOGUE_SCHEMA).drop("batch_id")
    return join_catalogue(ratings, items)


def current_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
