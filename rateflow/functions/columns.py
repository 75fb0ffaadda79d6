"""Column-level building blocks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star grid a usable rating must lie on: 0.5, 1.0, ..., 5.0.
GRADES: tuple[float, ...] = tuple(k / 2 for k in range(1, 11))


# Days since 1970-01-01 of the first and last date that a DATE column can show.
DAYS_OF_DATES = (-719162, 2932896)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_graded(rating: str | Column = "rating") -> Column:
    """True when the rating is one of the ten half-star grades (NULL-safe: NULL is false)."""
    halves = _col(rating) * 2
    return F.coalesce(_col(rating).between(GRADES[0], GRADES[-1]) & (halves == F.rint(halves)), F.lit(False))


def utc_date(ts: str | Column = "ts") -> Column:
    """Calendar day of epoch seconds, in UTC whatever the session time zone.

    Days since the epoch are taken with floor division and turned into a DATE,
    which carries no zone, so 946684799 is 1999-12-31 and 946684800 is 2000-01-01
    everywhere. Seconds outside the years 1 to 9999 give NULL.
    """
    days = F.floor(_col(ts) / F.lit(86400)).try_cast("int")
    return F.date_from_unix_date(F.when(days.between(*DAYS_OF_DATES), days))


def utc_year(ts: str | Column = "ts") -> Column:
    """Calendar year of epoch seconds in UTC; NULL outside the years 1 to 9999."""
    return F.year(utc_date(ts)).cast("int")


def md5_order_key(salt: str, key: str | Column = "rating_id") -> Column:
    """Lower-case hex md5 of ``salt || key`` - a seeded, partition-independent order."""
    return F.md5(F.concat(F.lit(salt), _col(key).cast("string")))


def null_safe_rmse(truth: str | Column, pred: str | Column) -> Column:
    """Aggregate expression: sqrt(mean((truth - pred)^2)).

    NULL when there are no rows or when any pair has a NULL, so a missing
    prediction is never silently skipped (Spark's ``avg`` would skip it).
    """
    err = _col(truth) - _col(pred)
    n_all = F.count(F.lit(1))
    n_ok = F.count(err)
    return F.when((n_all > 0) & (n_all == n_ok), F.sqrt(F.avg(err * err)))
