"""Equi-joins used across the library.

* ``lookup_join`` attaches a dimension (catalogue, effect table) to facts. The
  dimension is broadcast only after its row count and the byte size of its
  values are checked against bounds; beyond them the join stays a shuffle join
  that AQE can split on skew.
* ``warm_rows`` / ``flag_unseen`` are the semi- and anti-join logic of the
  splits: the *distinct* training keys are written and measured first, so a popular
  item in the scoring rows needs no shuffle, or one that AQE can split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

# Largest dimension that is ever broadcast: at most this many rows, and at most this
# many bytes of column values (strings measured, fixed-width types by their width).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_MEASURED_TYPES = (T.StringType, T.BinaryType)
# Bytes per value of fixed-width types; other (nested) types count as NESTED_WIDTH.
_WIDTHS = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}
NESTED_WIDTH = 64


def _width(dtype: T.DataType) -> int:
    return _WIDTHS.get(type(dtype), NESTED_WIDTH)


def dimension_size(dim: DataFrame, dim_rows: int | None = None) -> tuple[int, int]:
    """(rows, bytes) of ``dim``: its row count and the byte size of its values.

    Fixed-width columns count their width per row; string and binary columns
    are measured (``octet_length``) in the same single aggregate as the count.
    A known ``dim_rows`` of a table without such columns needs no pass at all.
    Nested types count a fixed estimate per value.
    """
    measured = [f.name for f in dim.schema.fields if isinstance(f.dataType, _MEASURED_TYPES)]
    fixed = sum(_width(f.dataType) for f in dim.schema.fields if f.name not in measured)
    if dim_rows is not None and not measured:
        return dim_rows, dim_rows * fixed
    row = dim.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}") for i, c in enumerate(measured)],
    ).first()
    n = int(row["n"])
    return n, n * fixed + sum(int(row[f"b{i}"]) for i in range(len(measured)))


def fits_broadcast(
    dim: DataFrame,
    dim_rows: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``dim`` is proven small enough to broadcast to every executor."""
    rows, size = dimension_size(dim, dim_rows)
    return rows <= max_rows and size <= max_bytes


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dim_rows: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``fact JOIN dim`` with a broadcast of ``dim`` only when it is proven small.

    ``dim_rows`` may pass a row count that is already known (for instance from a
    just-written table); otherwise the dimension is measured first (one pass).
    """
    if fits_broadcast(dim, dim_rows, max_broadcast_rows, max_broadcast_bytes):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` (partial aggregation before the shuffle)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def seen_keys(training: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """``distinct_keys``, and those of ``known``, written once and measured: marked for broadcast when proven small.

    Larger keys stay a plain stored table, so that a join with them can be split where a
    popular key makes it uneven.
    """
    keys = distinct_keys(training, key)
    if known is not None:
        keys = keys.union(known.select(key)).distinct()
    keys = write_table(keys, new_work_dir(training.sparkSession, f"seen_{key}"))
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def warm_rows(
    scoring: DataFrame, training: DataFrame, keys: Sequence[str] = ("item_id", "user_id")
) -> DataFrame:
    """Rows of ``scoring`` whose every key occurs in ``training`` (chained semi-joins).

    Repeated training keys change nothing; repeated scoring rows are all kept.
    """
    out = scoring
    for key in keys:
        out = out.join(seen_keys(training, key), key, "left_semi")
    return out.select(*scoring.columns)


def flag_unseen(
    scoring: DataFrame, training: DataFrame, keys: Sequence[str] = ("user_id", "item_id"),
    known: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Adds ``cold_<key>`` booleans: true when the row's key never occurs in ``training``.

    Key names ``user_id``/``item_id`` give ``cold_user``/``cold_item``. ``known`` may hold, for each
    key, distinct values of further training rows.
    """
    out = scoring
    for key in keys:
        seen = seen_keys(training, key, (known or {}).get(key)).withColumnRenamed(key, "_seen")
        flag = F.col("_seen").isNull()
        out = out.join(seen, F.col(key) == F.col("_seen"), "left").withColumn("cold_" + key.removesuffix("_id"), flag).drop("_seen")
    flags = [c for c in out.columns if c not in scoring.columns]
    return out.select(*scoring.columns, *flags)
