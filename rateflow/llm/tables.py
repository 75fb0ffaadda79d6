"""Stored intermediate tables and joins that stay even when one key is very common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.session import new_work_dir

#: A key counts as common when it holds at least one in so many rows; so at most this
#: many keys are common, which bounds the table that is broadcast for them.
COMMON_SHARE = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def present_key(column: str | Column) -> Column:
    """A string that is never NULL and differs for every value, NULL included, so that it joins."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), value.cast("string")))


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return int(docs.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0])


def attach_by_key(rows: DataFrame, table: DataFrame, key: str, count: str, total: int, value: str) -> DataFrame:
    """Left join of ``table`` (one row per ``key``) that adds ``value`` and splits common keys.

    ``count`` is the column of ``table`` with the number of ``rows`` that hold the key and
    ``total`` the number of all rows. Common keys (see ``COMMON_SHARE``) are broadcast; their
    rows leave the shuffle join under a key of their own, spread by a hash of the whole row.
    """
    limit = max(2, total // COMMON_SHARE)
    common = table.where(F.col(count) >= limit).select(key, F.col(value).alias("__common"), F.lit(True).alias("__is"))
    rest = table.where(F.col(count) < limit).select(F.struct(F.col(key), F.lit(0).alias("salt")).alias("__key"), F.col(value).alias("__rest"))
    salt = F.when(F.col("__is"), F.lit(1) + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)).cast("int")).otherwise(0)
    tagged = rows.join(F.broadcast(common), key, "left").withColumn("__key", F.struct(F.col(key), salt.alias("salt")))
    return tagged.join(rest, "__key", "left").select(*rows.columns, F.coalesce("__common", "__rest").alias(value))
