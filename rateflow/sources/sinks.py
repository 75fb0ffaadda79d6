"""The table sink every report and job writes through.

Tables are written as Parquet with ``overwrite`` semantics, so writing again to
the same folder replaces its content, and are returned as a fresh read of what
landed on storage. That read cuts the lineage: later stages start from durable
files instead of recomputing (or losing, with an executor) the upstream plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
    mostly_distinct: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return the rows read back.

    ``replace_partitions_only`` switches to dynamic partition overwrite: only the
    partitions present in ``df`` are replaced, so rerunning a load for some
    archives never duplicates them and leaves the others untouched.
    ``mostly_distinct`` columns are stored plainly (see ``plain_columns``).
    """
    writer = df.write.mode("overwrite").options(**plain_columns(mostly_distinct))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    # The schema keeps the types of partition columns, which Spark would infer from folder
    # names, and lets a table without rows be read. Partition columns come back last.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def plain_columns(names: Sequence[str]) -> dict[str, str]:
    """Write options that store these columns without first trying a dictionary of their values.

    Where hardly a value repeats, the dictionary outgrows its limit and is dropped, but only after much work.
    """
    return {f"parquet.enable.dictionary#{name}": "false" for name in names}
