"""Groups of ids that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.sources.sinks import write_table


def least_linked(links: DataFrame, work_dir: str) -> DataFrame:
    """(id, root): for every id in ``links`` (a, b), the least id that it is linked with through any chain.

    In each round an id takes the least root of its neighbours and then the root of that one, so
    roots travel several times as far as in the round before. Only a sum reaches the driver.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(both.unionByName(both.select("a", F.col("a").alias("b"))).distinct(), f"{work_dir}/links")
    roots = write_table(both.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "id"), f"{work_dir}/roots-0")
    total, turn = None, 0
    while True:
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:  # roots only ever get smaller, so an equal sum means that none changed
            return roots
        total, turn = now, turn + 1
        near = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        beyond = roots.select(F.col("id").alias("near"), "root")
        roots = write_table(near.join(beyond, "near").select(F.col("a").alias("id"), "root"), f"{work_dir}/roots-{turn}")
