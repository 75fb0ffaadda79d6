"""Exactly-once output for ``foreachBatch`` sinks.

Every micro-batch writes into its own folder ``<table>/batch_id=<n>`` with
overwrite semantics. A batch replayed after a crash (Structured Streaming
replays the last uncommitted batch from its checkpoint) overwrites its own
earlier, possibly partial, output, so no row is lost or written twice.
Readers see the table as one partitioned Parquet table with a ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches written so far, with their ``batch_id``; empty when none exist yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(table)


def run_to_end(query_starter: Callable[[], object]) -> None:
    """Start a query with an available-now trigger and wait until it has drained its input."""
    query = query_starter()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
