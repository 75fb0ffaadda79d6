"""Accounts that rated nearly the same items, found by MinHash signatures and then measured exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.sources.sinks import write_table

#: Two accounts are compared when all hashes of a band agree. At a similarity of 0.7 a band agrees with
#: probability 0.7^6, so that none of 60 does for one pair in 1,800; at 0.1 one pair in 17,000 is compared.
BANDS, HASHES_PER_BAND = 60, 6


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def band_keys(sets: pa.ListArray) -> np.ndarray:
    """One row of ``BANDS`` numbers for each non-empty set of integers; equal bands give equal numbers."""
    starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
    items = _mixed(sets.flatten().to_numpy().view(np.uint64))
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for k in range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND):
            salt = _mixed(np.array([k + 1], np.uint64))
            key = _mixed(key ^ np.minimum.reduceat(_mixed(items ^ salt), starts))
        keys[:, band] = key
    return keys


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = pa.array(band_keys(batch.column(1)).view(np.int64).reshape(-1))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), keys)
            yield pa.RecordBatch.from_arrays([batch.column(0), bands], ["account", "bands"])


def overlapping_accounts(rated: DataFrame, work_dir: str, at_least: float = 0.7, min_items: int = 10) -> DataFrame:
    """(user_a, user_b, n_common, similarity) of all pairs of users with nearly the same items.

    Similarity is the number of items in common over that of items of either, from ``rated`` (user_id,
    item_id), repeated rows once. Users with fewer than ``min_items`` items are left out. Users with
    equal items are compared as one. Both figures are exact; see ``BANDS`` for how rarely a pair is missed.
    """
    users = rated.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")).where(F.size("items") >= min_items)
    users = write_table(users.withColumn("same", F.struct(F.xxhash64("items"), F.xxhash64(F.lit(1), "items"))), f"{work_dir}/users")
    sets = users.groupBy("same").agg(F.min("user_id").alias("account"))
    members = write_table(users.join(sets, "same").select("account", "user_id", F.size("items").alias("n")), f"{work_dir}/members")
    items = users.join(sets, [users["same"] == sets["same"], users["user_id"] == sets["account"]]).select("account", "items")
    items = write_table(items, f"{work_dir}/items")

    bands = items.mapInArrow(_with_bands, "account bigint, bands array<bigint>").select("account", F.explode("bands").alias("band"))
    bands = write_table(bands, f"{work_dir}/bands")
    near = bands.select("band", F.col("account").alias("a")).join(bands.select("band", F.col("account").alias("b")), "band").where("a < b")
    near = near.select("a", "b").distinct()
    pairs = near.join(items.select(F.col("account").alias("a"), F.col("items").alias("of_a")), "a")
    pairs = pairs.join(items.select(F.col("account").alias("b"), F.col("items").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    pairs = pairs.select("a", "b", common.alias("n_common"), (F.size("of_a") + F.size("of_b")).alias("n_both"))
    pairs = pairs.withColumn("similarity", F.col("n_common") / (F.col("n_both") - F.col("n_common"))).where(F.col("similarity") >= at_least)

    left, right = (members.select(F.col("account").alias(side), F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    across = pairs.join(left, "a").join(right, "b").select(
        F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"), "n_common", "similarity"
    )
    equal = left.join(right, F.col("a") == F.col("b")).where("user_a < user_b")
    return across.unionByName(equal.select("user_a", "user_b", F.col("n_a").cast("bigint").alias("n_common"), F.lit(1.0).alias("similarity")))
