"""Questions of all documents to corpus-wide facts, and the answers back beside the texts.

Documents are dealt to chunks of a few megabytes of text. A chunk asks about each of its keys
(hashes of words, lines or passages) once; keys are dealt to shards, so a key that is common
in the whole corpus reaches its shard once per chunk. A shard sees all questions about its
keys and answers them, and each chunk gets its answers beside its own documents. Questions and
answers travel as packed numpy records. Chunks and shards grow in number with the corpus, not
in size, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.llm.tables import text_bytes

CHUNK_BYTES = 8 << 20

#: From a chunk's documents: an evenly spread 64-bit hash of each key, a record about it, and
#: anything that ``use`` needs of this work. The same documents in any order give the same keys
#: and records in the same order.
Ask = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, object]]
#: From all records that reached a shard: one answer to each.
Answer = Callable[[np.ndarray], np.ndarray]
#: From a chunk's documents, what ``ask`` kept of them and the answers, in the order of its keys.
Use = Callable[[pa.Table, object, np.ndarray], pa.Table]


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Adds ``chunk`` by a hash of the whole row, and tells the number of chunks."""
    chunks = text_bytes(docs) // chunk_bytes + 1
    return docs.withColumn("chunk", F.pmod(F.xxhash64(*docs.columns), F.lit(chunks)).cast("int")), chunks


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts keys of a shard together, these shards, and where each one starts."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    return order, *np.unique(shard[order], return_index=True)


def consult(
    docs: DataFrame, chunks: int, ask: Ask, answer: Answer, use: Use, schema: T.StructType | str, questions: np.dtype, answers: np.dtype
) -> DataFrame:
    """Runs ``use`` on each chunk of ``docs`` (see ``in_chunks``) with the answers to its questions.

    ``questions`` and ``answers`` are the numpy types of the records; ``schema`` is that of the
    rows that ``use`` returns. There are as many shards as chunks.
    """

    def asked(table: pa.Table) -> pa.Table:
        keys, records, _ = ask(table)
        order, shards, starts = _by_shard(keys, chunks)
        parts = [part.tobytes() for part in np.split(records[order], starts[1:])] if len(shards) else []
        chunk = np.full(len(shards), table["chunk"][0].as_py())
        return pa.table({"shard": pa.array(shards, pa.int32()), "chunk": pa.array(chunk, pa.int32()), "data": pa.array(parts, pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        parts = table["data"].to_pylist()
        found = answer(np.frombuffer(b"".join(parts), questions)).astype(answers, copy=False)
        ends = np.cumsum([len(part) // questions.itemsize for part in parts])
        replies = [part.tobytes() for part in np.split(found, ends[:-1])]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "data": pa.array(replies, pa.binary())})

    def used(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _, state = ask(table)
        order, *_ = _by_shard(keys, chunks)
        found = np.zeros(len(keys), answers)
        found[order] = np.frombuffer(b"".join(replies.sort_by("shard")["data"].to_pylist()), answers)
        return use(table, state, found)

    by_shard = docs.groupBy("chunk").applyInArrow(asked, "shard int, chunk int, data binary").groupBy("shard")
    replies = by_shard.applyInArrow(answered, "chunk int, shard int, data binary")
    return docs.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(used, schema)
