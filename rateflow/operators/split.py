"""Exact, reproducible stratified holdout that scales past one task per stratum.

Strata: the distinct 0/25/50/75/100% quantiles (linear interpolation between
order statistics) of a numeric column cut it into right-closed intervals, the
lowest value included in the first. A stratum of n rows holds out exactly
ceil(n * p) rows: its first rows in the order of ``md5(salt || id)``, then id.

The naive form - ``row_number`` over a window partitioned by stratum - would
send every row of a stratum (a quarter of the table) to one task. Instead:

1. a count of the rows of each value gives the cut points, the strata's sizes and so how
   many rows each holds out;
2. hashes spread evenly, so those rows are among the first ``quota + slack`` that the hash
   alone tells apart: one pass stores them (about a tenth of the table at p = 0.1);
3. in this small table a ``(stratum, bucket)`` count finds the bucket where the running count
   crosses the quota, and only the rows of that bucket are ranked, to find the last held-out
   hash of each stratum. Should a stratum have too few rows there, as with many repeated ids,
   all rows are taken instead;
4. labelling is then one comparison per row, of its hash with the last one of its
   stratum. Equal hashes belong to equal ids, so no id is needed to tell them apart.

The bucket count grows with the data so a boundary bucket stays small. Each pass names a
row's hash once: Spark repeats an expression wherever a filter or projection names it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import md5_order_key
from rateflow.session import new_work_dir
from rateflow.sources.sinks import write_table

QUANTILE_PROBS: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)
# Average rows per (stratum, bucket) the bucket count aims for.
ROWS_PER_BUCKET = 200_000
MAX_BUCKET_HEX_DIGITS = 5
# Rows stored beyond the quota, in standard deviations of how many hashes fall below a bound.
SLACK = 8
# Sorts behind every hash.
ABOVE_ALL = "g"


def as_fraction(p: float | str | Fraction) -> Fraction:
    """A holdout share held exactly, so ceil(n * 0.07) is ceil(7n / 100)."""
    return p if isinstance(p, Fraction) else Fraction(str(p))


def stratum_of(value: Column, cuts: Sequence[float]) -> Column:
    """1-based interval index of ``value`` among right-closed intervals between cuts."""
    if len(cuts) <= 2:
        return F.lit(1)
    expr = F.when(value <= F.lit(cuts[1]), F.lit(1))
    for i in range(2, len(cuts) - 1):
        expr = expr.when(value <= F.lit(cuts[i]), F.lit(i))
    return expr.otherwise(F.lit(len(cuts) - 1)).cast("int")


def quantile_cuts(counts: DataFrame, probs: Sequence[float] = QUANTILE_PROBS) -> tuple[tuple[float, ...], int]:
    """Distinct interpolated quantiles and the row count, from the number ``n`` of rows of each ``value``."""
    row = counts.agg(F.percentile("value", list(probs), F.col("n")).alias("q"), F.sum("n").alias("n")).first()
    return tuple(sorted(set(float(q) for q in row["q"] or []))), int(row["n"] or 0)


@dataclass
class Strata:
    """Cut points, and for each stratum how many rows it has and holds out."""

    cuts: tuple[float, ...]
    sizes: dict[int, int]
    quotas: dict[int, int]

    def bound(self) -> Column:
        """A hash, by the row's stratum, below which all held-out rows lie, but for the rarest chance."""
        return _by_stratum({s: hash_bound(quota, self.sizes[s]) for s, quota in self.quotas.items()}, "")

    def widest_bound(self) -> str:
        """The highest of these hashes."""
        return max((hash_bound(quota, self.sizes[s]) for s, quota in self.quotas.items()), default=ABOVE_ALL)

    def without_holdout(self, p: float | str | Fraction) -> Strata:
        """The same strata without the rows held out, of which a share ``p`` is to be held out in turn."""
        sizes = {s: n - self.quotas[s] for s, n in self.sizes.items() if n > self.quotas[s]}
        return Strata(self.cuts, sizes, {s: math.ceil(n * as_fraction(p)) for s, n in sizes.items()})


def held_out(last: dict[int, str]) -> Column:
    """Whether a row with ``stratum`` and hash ``_h`` is held out, given the strata's last held-out hashes."""
    return F.col("_h") <= _by_stratum(last, "")


@dataclass
class Holdout:
    """Rows with ``stratum`` and hash ``_h``, the stored ``first`` ones, and each stratum's last held-out hash."""

    rows: DataFrame
    first: DataFrame
    last: dict[int, str]

    def label(self) -> Column:
        """Whether a row is held out."""
        return held_out(self.last)


def find_holdout(df: DataFrame, p: float | str | Fraction, salt: str, value_col: str, id_col: str, columns: Sequence[str]) -> Holdout:
    """The holdout of ``df``; ``columns`` are stored of the rows that may belong to it."""
    folder = new_work_dir(df.sparkSession, "holdout")
    strata = find_strata(write_table(value_counts(df, value_col), f"{folder}/values"), p)
    rows = df.withColumn("stratum", stratum_of(F.col(value_col), strata.cuts)).withColumn("_h", md5_order_key(salt, F.col(id_col)))
    for name, bound in (("first", strata.bound()), ("all", F.lit(ABOVE_ALL))):
        first = write_table(rows.where(F.col("_h") < bound).select(*columns, "stratum", "_h"), f"{folder}/{name}", mostly_distinct=(id_col, "_h"))
        last, enough = last_hashes(first, strata, id_col)
        if enough:
            break
    return Holdout(rows, first, last)


def value_counts(df: DataFrame, value_col: str = "rating") -> DataFrame:
    """(value, n): the number of rows of each value."""
    return df.groupBy(F.col(value_col).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def find_strata(counts: DataFrame, p: float | str | Fraction) -> Strata:
    """The strata of rows whose ``value_counts`` are given, when a share ``p`` is held out."""
    cuts, _ = quantile_cuts(counts)
    sizes = counts.groupBy(stratum_of(F.col("value"), cuts).alias("stratum")).agg(F.sum("n").alias("n")).collect()
    sizes = {int(r["stratum"]): int(r["n"]) for r in sizes}
    return Strata(cuts, sizes, {s: math.ceil(n * as_fraction(p)) for s, n in sizes.items()})


def last_hashes(first: DataFrame, strata: Strata, id_col: str = "rating_id") -> tuple[dict[int, str], bool]:
    """Each stratum's last held-out hash, found among its rows with the ``first`` hashes; false if these are too few."""
    digits = bucket_digits(sum(strata.sizes.values()))
    base = first.withColumn("_bucket", F.conv(F.substring("_h", 1, digits), 16, 10).cast("long"))
    boundaries = boundary_buckets(base, strata.quotas)
    return boundary_last_hashes(base, boundaries, id_col), boundaries.keys() == strata.quotas.keys()


def hash_bound(quota: int, size: int) -> str:
    """A hash below which at least ``quota`` of ``size`` different ids lie, but for the rarest chance."""
    share = (quota + SLACK * (math.sqrt(quota) + SLACK)) / size
    return ABOVE_ALL if share >= 1 else f"{int(share * 16**8):08x}"


def stratified_holdout(
    df: DataFrame,
    p: float | str | Fraction = "0.1",
    salt: str = "outer:1:",
    value_col: str = "rating",
    id_col: str = "rating_id",
) -> DataFrame:
    """Adds ``stratum`` (int, 1 = lowest) and ``holdout`` (boolean) to every row of ``df``.

    The returned plan is a pure per-row projection of ``df``: the small
    aggregates above fix the last held-out hash of each stratum, so labelling
    needs no shuffle, window or union.
    """
    found = find_holdout(df, p, salt, value_col, id_col, [id_col])
    return found.rows.withColumn("holdout", found.label()).drop("_h")


def separate_holdout(
    df: DataFrame,
    p: float | str | Fraction = "0.1",
    salt: str = "outer:1:",
    value_col: str = "rating",
    id_col: str = "rating_id",
) -> tuple[DataFrame, DataFrame]:
    """The kept and the held-out rows of ``stratified_holdout``; the latter are read from a stored table."""
    found = find_holdout(df, p, salt, value_col, id_col, df.columns)
    # What a filter has settled is a constant after it, so that no row is hashed again to be written.
    kept, held = (
        rows.where(label).withColumn("holdout", F.lit(out)).drop("_h")
        for rows, label, out in ((found.rows, ~found.label(), False), (found.first, found.label(), True))
    )
    return kept, held


def _by_stratum(values: dict[int, int | str], other: int | str) -> Column:
    """The value of a row's stratum, or ``other`` for a stratum without one."""
    listed = F.array(*[F.lit(values.get(s, other)) for s in range(1, len(QUANTILE_PROBS))])
    return F.element_at(listed, F.col("stratum"))


def boundary_last_hashes(base: DataFrame, boundaries: dict[int, tuple[int, int]], id_col: str) -> dict[int, str]:
    """Per stratum, the hash of the last row held out from its boundary bucket.

    Only the boundary buckets' rows are ranked; one row per stratum comes back.
    """
    if not boundaries:
        return {}
    bucket = _by_stratum({s: b for s, (b, _) in boundaries.items()}, -1)
    need = _by_stratum({s: k for s, (_, k) in boundaries.items()}, 0)
    w = Window.partitionBy("stratum").orderBy("_h", id_col)
    rows = (
        base.where(F.col("_bucket") == bucket)
        .select("stratum", "_h", id_col)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == need)
        .collect()
    )
    return {int(r["stratum"]): r["_h"] for r in rows}


def bucket_digits(n_rows: int) -> int:
    """Hex digits of md5 used as bucket: 16^d buckets keep each near ROWS_PER_BUCKET rows."""
    if n_rows <= ROWS_PER_BUCKET:
        return 1
    return max(1, min(MAX_BUCKET_HEX_DIGITS, math.ceil(math.log(n_rows / ROWS_PER_BUCKET, 16))))


def boundary_buckets(base: DataFrame, quotas: dict[int, int]) -> dict[int, tuple[int, int]]:
    """Per stratum, the bucket where the running count reaches its quota, and how many
    of its rows are still needed. Works on the (stratum, bucket) count table only."""
    counts = base.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        counts.withColumn("_upto", F.sum("_n").over(running))
        .withColumn("_quota", _by_stratum(quotas, 0).cast("long"))
        .where((F.col("_upto") - F.col("_n") < F.col("_quota")) & (F.col("_quota") <= F.col("_upto")))
        .select("stratum", "_bucket", (F.col("_quota") - (F.col("_upto") - F.col("_n"))).alias("_need"))
        .collect()
    )
    return {int(r["stratum"]): (int(r["_bucket"]), int(r["_need"])) for r in rows}
