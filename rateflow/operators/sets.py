"""Set operations on rating tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def append_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """UNION ALL by column name: every row of every table kept, repeats included.

    A narrow operation - no shuffle - as when cold held-out rows return to dev.
    """
    return reduce(lambda a, b: a.unionByName(b), others, first)
