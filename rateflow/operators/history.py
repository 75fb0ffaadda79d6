"""What was known of a key just before each row: counts and means over strictly earlier rows.

A plain window over a key would put all rows of a very popular item in one task. Here running
totals are taken in two steps: over the months of a key, and within each month. So no task holds
more than a key's months or the rows of one month, and each row is sent once for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = 30 * 86_400


def add_history(rows: DataFrame, key: str, name: str, value: str = "rating", at: str = "ts") -> DataFrame:
    """Adds ``{name}_n`` and ``{name}_mean`` of ``value`` over the rows with the same ``key`` and a smaller ``at``.

    Rows with an equal ``at`` never count. Without earlier rows the number is 0 and the mean NULL.
    ``key`` and ``at`` (seconds) must not be NULL. NULL values count as rows of value 0.
    """
    month = F.floor(F.col(at) / MONTH)
    amount = F.coalesce(value, F.lit(0.0))

    months = rows.groupBy(F.col(key), month.alias("_month")).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s"))
    before = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "_month", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_months") for c in ("n", "s")])
    within = Window.partitionBy(key, "_month").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    known = rows.withColumn("_month", month).withColumns(
        {"_n": F.count(F.lit(1)).over(within), "_s": F.coalesce(F.sum(amount).over(within), F.lit(0.0))}
    ).join(months, [key, "_month"])
    n, s = F.col("_n") + F.col("_n_months"), F.col("_s") + F.col("_s_months")
    return known.select(*rows.columns, n.alias(f"{name}_n"), F.when(n > 0, s / n).alias(f"{name}_mean"))
