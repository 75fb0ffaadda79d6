"""Lines repeated across documents, found through minimal perfect hashes.

Each shard of the corpus's line hashes builds a minimal perfect hash, which numbers its
distinct lines without storing them. By that number compact arrays hold a fingerprint, the
count of documents and the largest doc_id. Documents probe the arrays with their line hashes;
the lines themselves are never shuffled or joined.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.llm.consult import consult, in_chunks
from rateflow.llm.words import mix
from rateflow.session import table_path

SPACE = b" \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
NO_ID = np.iinfo(np.int64).min

QUESTION = np.dtype([("key", "u8"), ("print", "u8"), ("docs", "i8"), ("last", "i8")])
ANSWER = np.dtype([("docs", "i8"), ("last", "i8")])


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, in about four bits a key.

    At each level a key takes the place that its hash names, if no other key wants the same;
    the others go to the next level. A key's number is the count of taken places before its own.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.5):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, level = 0, 0
        while len(keys):
            at = self._place(keys, level, int(len(keys) * spread) + 1)
            wanted = np.bincount(at, minlength=int(len(keys) * spread) + 1)
            taken = wanted == 1
            self.levels.append((np.packbits(taken), self.size + np.cumsum(taken, dtype=np.int64) - 1))
            self.size += int(taken.sum())
            keys, level = keys[~taken[at]], level + 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not given may get any number, or -1."""
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, rank) in enumerate(self.levels):
            at = self._place(keys[open_keys], level, len(rank))
            hit = bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
            found[open_keys[hit]] = rank[at[hit]]
            open_keys = open_keys[~hit]
        return found


class LineIndex:
    """Fingerprint, count of documents and largest doc_id of each distinct line of a shard."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, last: np.ndarray):
        distinct, first = np.unique(keys, return_index=True)
        self.hash = PerfectHash(distinct)
        self.prints = np.zeros(self.hash.size, np.uint64)
        self.prints[self.hash.number(distinct)] = prints[first]
        number = self.hash.number(keys)
        self.docs = np.zeros(self.hash.size, np.int64)
        np.add.at(self.docs, number, docs)
        self.last = np.full(self.hash.size, NO_ID)
        np.maximum.at(self.last, number, last)

    def probe(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count of documents, largest doc_id) of each line; count 0 for lines unknown to the shard."""
        number = self.hash.number(keys)
        known = (number >= 0) & (self.prints[number] == prints)
        return np.where(known, self.docs[number], 0), np.where(known, self.last[number], NO_ID)


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def _long_keys(text: str | None, min_chars: int) -> list[tuple[int, int, int]]:
    """(place of the line, two halves of its key's hash) of all lines whose key is long enough."""
    found = []
    for at, line in enumerate((text or "").encode().split(b"\n")):
        key = line_key(line)
        if len(key) >= min_chars and len(key.decode()) >= min_chars:
            digest = hashlib.blake2b(key, digest_size=16).digest()
            found.append((at, int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")))
    return found


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its other columns, the text without repeated lines, ``n_lines`` and ``n_dropped``.

    A line counts as repeated when its key has ``min_chars`` code points or more and stands in
    ``min_docs`` rows or more; only the row with the largest id keeps it. NULL ids are smaller
    than all others, and rows that share an id decide alike. NULL counts as an empty text and
    comes back as one. Columns named n_lines or n_dropped are replaced.
    """
    kept = docs.drop("n_lines", "n_dropped")
    rest = [name for name in kept.columns if name != text_column]
    rows = kept.select(
        F.struct(*rest).alias("row"), F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    chunked, chunks = in_chunks(rows)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list]:
        keys = [_long_keys(text, min_chars) for text in table["text"].to_pylist()]
        rows = [(*key, 1, doc) for doc, lines in zip(table["id"].to_pylist(), keys) for key in {x[1:] for x in lines}]
        found = np.array(rows, QUESTION)
        _, first, at, count = np.unique(found[["key", "print"]], return_index=True, return_inverse=True, return_counts=True)
        merged = found[first]
        merged["docs"] = count
        np.maximum.at(merged["last"], at, found["last"])
        return merged["key"], merged, keys

    def answer(asked: np.ndarray) -> np.ndarray:
        found = np.zeros(len(asked), ANSWER)
        index = LineIndex(asked["key"], asked["print"], asked["docs"], asked["last"])
        found["docs"], found["last"] = index.probe(asked["key"], asked["print"])
        return found

    def use(table: pa.Table, keys: list, found: np.ndarray) -> pa.Table:
        distinct = sorted({key[1:] for lines in keys for key in lines})
        last = {key: doc for key, count, doc in zip(distinct, found["docs"].tolist(), found["last"].tolist()) if count >= min_docs}
        texts, lines, dropped = [], [], []
        for doc, text, own in zip(table["id"].to_pylist(), table["text"].to_pylist(), keys):
            out = {at for at, *key in own if last.get(tuple(key), doc) != doc}
            split = text.split("\n")
            texts.append("\n".join(line for at, line in enumerate(split) if at not in out) if out else text)
            lines.append(len(split))
            dropped.append(len(out))
        columns = [table["row"], pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.table(columns, ["row", "text", "n_lines", "n_dropped"])

    schema = T.StructType([rows.schema["row"], *(T.StructField(c, k) for c, k in (("text", T.StringType()), ("n_lines", T.LongType()), ("n_dropped", T.LongType())))])
    found = consult(chunked, chunks, ask, answer, use, schema, QUESTION, ANSWER)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in kept.columns]
    return found.select(*columns, "n_lines", "n_dropped")


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what it keeps."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
