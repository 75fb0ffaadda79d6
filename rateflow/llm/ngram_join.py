"""Documents whose word n-gram sets are nearly equal, as groups linked by Jaccard similarity.

1. The corpus tells each document which of its n-grams stand elsewhere too. Two similar sets
   share one of their rarest n-grams, so a document whose rarest ones stand nowhere else has no
   partner. For most documents the work ends here.
2. Equal sets become one node. Nodes that share a rare n-gram fall into one cluster.
3. Clusters are dealt to blocks of bounded size. A block multiplies its sparse document by
   n-gram matrix with its transpose, some columns at a time, and drops documents as soon as
   their overlaps can't reach the bound that the set sizes give. It returns a spanning forest of
   the links, not all pairs.
4. Connected components over these links are the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from rateflow.llm.components import components
from rateflow.llm.consult import consult, in_chunks
from rateflow.llm.tables import attach_by_key, stored
from rateflow.llm.words import shingle_sets
from rateflow.session import table_path

WORDS = 5
PERCENT = 80
BLOCK = 512
COLUMNS = 2048


def count_elsewhere(asked: np.ndarray) -> np.ndarray:
    """How many documents hold each n-gram, two a chunk and 255 in all at most.

    A record has 31 bits of the hash, which within a shard tell nearly all n-grams apart, and
    one for "twice or more in this chunk". A collision makes an n-gram look less rare, no more.
    """
    _, at = np.unique(asked >> np.uint32(1), return_inverse=True)
    return np.minimum(np.bincount(at, 1 + (asked & np.uint32(1))), 255)[at].astype(np.uint8)


def shared_grams(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of (id, text): id, n_shingles, node (a digest of the set), and for documents that may
    have a partner ``grams``, their n-grams found elsewhere from rare to common, and ``prefix``, how
    many of these a partner must share one of."""

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple]:
        sets = [s for piece in table["text"].chunks for s in shingle_sets(piece, words)]
        keys, count = np.unique(np.concatenate(sets), return_counts=True)
        low = (keys & np.uint64(0x7FFFFFFF)).astype(np.uint32) << np.uint32(1)
        return keys, low | (count > 1).astype(np.uint32), (sets, keys)

    def use(table: pa.Table, state: tuple, found: np.ndarray) -> pa.Table:
        sets, keys = state
        rows = []
        for grams in sets:
            holders = found[np.searchsorted(keys, grams)]
            prefix = len(grams) - -(-percent * len(grams) // 100) + 1 - int((holders == 1).sum())
            shared = holders > 1
            order = np.lexsort((grams[shared], holders[shared])) if len(grams) and prefix > 0 else None
            rows.append((len(grams), xxh3_128_hexdigest(grams.tobytes()), None if order is None else grams[shared][order].tobytes(), prefix))
        n, node, grams, prefix = zip(*rows)
        columns = [table["id"], pa.array(n, pa.int64()), pa.array(node, pa.string()), pa.array(grams, pa.binary()), pa.array(prefix, pa.int32())]
        return pa.table(columns, ["id", "n_shingles", "node", "grams", "prefix"])

    chunked, chunks = in_chunks(docs)
    schema = "id bigint, n_shingles bigint, node string, grams binary, prefix int"
    return consult(chunked, chunks, ask, count_elsewhere, use, schema, np.dtype("u4"), np.dtype("u1"))


def linked(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    ``sizes`` are those of the whole sets; ``sets`` may lack n-grams that no other set has.
    """
    column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[count[column] > 1], column[count[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    need = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    left = np.bincount(row, minlength=len(sets))
    root, alive = np.arange(len(sets)), np.arange(len(sets))
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + COLUMNS, COLUMNS)) if len(column) else [0]
    for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[start:end], column[start:end] - k * COLUMNS] = 1
        left = left - np.bincount(row[start:end], minlength=len(sets))
        overlap[np.ix_(alive, alive)] += part[alive] @ part[alive].T
        possible = overlap[np.ix_(alive, alive)] + np.minimum.outer(left[alive], left[alive]) >= need[np.ix_(alive, alive)]
        np.fill_diagonal(possible, False)
        alive = alive[possible.any(1)]
    links = (overlap >= need)[np.ix_(alive, alive)]
    label = np.arange(len(alive))
    while len(alive):
        least = np.minimum(label, np.where(links, label[None, :], len(alive)).min(1))
        if (least == label).all():
            break
        label = least
    root[alive] = alive[label]
    return root


def _links_of_block(percent: int):
    def links(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_pylist()
        sets = [np.frombuffer(grams, np.uint64) for grams in table["grams"].to_pylist()]
        root = linked(table["n_shingles"].to_numpy(), sets, percent)
        pairs = [(nodes[i], nodes[r]) for i, r in enumerate(root.tolist()) if i != r]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())})

    return links


def _blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Deals clustered nodes to blocks so that each pair of a cluster that can be similar meets.

    Small clusters share a block. The nodes of a large one are dealt to parts by size and hash;
    each pair of parts is a block, if sizes in them differ little enough.
    """
    sizes = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    dealt = nodes.join(stored(sizes, "cluster-sizes"), "cluster").withColumn("parts", F.ceil(F.col("n") / BLOCK))
    shared = F.pmod(F.xxhash64("cluster"), F.lit(nodes.count() // BLOCK + 1)).cast("string")
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    part = F.struct(band.alias("band"), F.pmod(F.xxhash64("node"), "parts").alias("part"))
    others = F.flatten(
        F.transform(F.array(*[F.lit(d) for d in (-1, 0, 1)]), lambda d: F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct((band + d).alias("band"), i.alias("part"))))
    )
    pairs = F.transform(others, lambda other: F.concat_ws("/", "cluster", F.to_json(F.least(part, other)), F.to_json(F.greatest(part, other))))
    return dealt.select("node", "n_shingles", "grams", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(shared))).alias("block"))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two texts are linked when their sets of ``words``-word n-grams share ``percent`` % or more of
    their union. A text with fewer words has one n-gram, all its words; one without words is
    linked with nothing and keeps its own id. NULL ids only count where a group has no other.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = stored(shared_grams(rows, words, percent), "shared-grams")
    nodes = stored(found.where("grams IS NOT NULL AND n_shingles > 0").dropDuplicates(["node"]), "nodes")
    rare = F.transform(F.sequence(F.lit(1), F.least("prefix", F.length("grams") / 8).cast("int")), lambda i: F.substring(F.col("grams"), i * 8 - 7, F.lit(8)))
    tokens = stored(nodes.where("length(grams) > 0").select("node", F.explode(rare).alias("gram")), "rare-grams")
    first = stored(tokens.groupBy("gram").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-holders")
    clusters = components(tokens.join(first, "gram").select(F.col("node").alias("a"), F.col("first").alias("b")))
    roots = clusters.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct()
    members = clusters.select("node", F.col("root").alias("cluster")).unionByName(roots)
    blocks = _blocks(stored(nodes.join(members, "node"), "clustered"), percent)
    links = components(blocks.groupBy("block").applyInArrow(_links_of_block(percent), "a string, b string"))

    rooted = found.select("id", "n_shingles", "node").join(links, "node", "left")
    rooted = stored(rooted.select("id", "n_shingles", F.coalesce("root", "node").alias("group")), "rooted")
    least = rooted.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    joined = attach_by_key(rooted, stored(least.where("n > 1"), "groups"), "group", "n", rooted.count(), "component_id")
    return joined.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-gram sets have a similarity of 0.9 or more."""
    return similar_groups(spark.read.parquet(table_path(folder, "documents")), words=3, percent=90)
