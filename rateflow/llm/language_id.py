"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: how often every byte followed the ``ORDER`` bytes before
it, and each shorter run of them. A byte that is new in a context escapes to the next shorter one,
at a price set by how many different bytes the context has seen (method C), and bytes that the
longer context knows no longer count there. With counts frozen after learning, this gives every
text an exact code length in each language; the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.session import table_path

#: Bytes of context before each byte.
ORDER = 4
#: About so many labelled documents of each language are learnt from, or all if there are fewer.
SAMPLE_DOCS = 1000
#: Different runs of ORDER + 1 bytes that are learnt at most over all languages, the most frequent ones.
MAX_RUNS = 1 << 20
#: Bytes of text coded together.
PIECE = 1 << 20
#: Memory for code lengths already worked out, in each Python process.
MEMO_BYTES = 48 << 20
UNKNOWN = "und"

#: What stands before the first byte of a text.
_BEFORE = b"\n" * ORDER


def _low(order: int) -> np.uint64:
    """The mask of a run's last ``order`` bytes."""
    return np.uint64((1 << 8 * order) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class ContextTree:
    """The frozen counts of one language. Runs hold ORDER + 1 bytes, the coded one lowest."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []  # by length of context: known runs, their counts; known contexts and their figures
        for order in range(ORDER + 1):
            keys, at = np.unique(runs & _low(order + 1), return_inverse=True)
            count = np.bincount(at, weights=counts, minlength=len(keys))
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(owner, weights=count, minlength=len(contexts))
            different = np.bincount(owner, minlength=len(contexts)).astype(float)
            if order:  # what the next shorter context has seen of the bytes that this one knows
                shorter_keys, shorter_count = self.levels[-1][:2]
                seen = shorter_count[_find(shorter_keys, keys & _low(order))]
                covered = np.bincount(owner, weights=seen, minlength=len(contexts))
            else:
                covered = np.zeros(len(contexts))
            self.levels.append((keys, count, contexts, total, different, covered))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of each run's last byte after the others."""
        bits = np.zeros(len(runs))
        left = np.arange(len(runs))
        covered, known = np.zeros(len(runs)), np.zeros(len(runs))  # by the longer context, if any
        escaped = np.zeros(len(runs), bool)
        for order in range(ORDER, -1, -1):
            keys, count, contexts, total, different, covers = self.levels[order]
            node = _find(contexts, runs[left] >> np.uint64(8) & _low(order))
            reached = left[node >= 0]
            node = node[node >= 0]
            if not len(reached):
                continue
            new = different[node] - known[reached]
            # Without a longer context new bytes are weighed beside the known ones as well.
            whole = np.where(escaped[reached], total[node] - covered[reached] + new, total[node] + different[node])
            at = _find(keys, runs[reached] & _low(order + 1))
            hit = at >= 0
            bits[reached[hit]] += np.log2(whole[hit] / count[at[hit]])
            missed = ~hit & (new > 0)
            bits[reached[missed]] += np.log2(whole[missed] / new[missed])
            covered[reached], known[reached], escaped[reached] = covers[node], different[node], True
            left = np.setdiff1d(left, reached[hit], assume_unique=True)
        bits[left] += np.log2(np.maximum(256 - known[left], 1))
        return bits


class LanguageModel:
    """The context trees of all learnt languages."""

    def __init__(self, languages: list[str], trees: list[ContextTree]):
        self.languages, self.trees = languages, trees
        self._memo: tuple[np.ndarray, np.ndarray] | None = None  # made where texts are coded

    def _remembered(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each run in the table of known code lengths, and the table."""
        if self._memo is None:
            slots = 1 << (MEMO_BYTES // (8 + 4 * len(self.trees))).bit_length() - 1
            self._memo = np.full(slots, 1 << 63, np.uint64), np.zeros((len(self.trees), slots), np.float32)
        keys, bits = self._memo
        return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - len(keys).bit_length())).astype(np.int64), keys, bits

    def run_bits(self, runs: np.ndarray) -> Iterator[np.ndarray]:
        """For one language after the other, the code length of each run's last byte.

        Texts repeat most runs, so lengths are kept in a table of fixed size, where a run may
        take the place of another one.
        """
        slot, keys, bits = self._remembered(runs)
        missing = np.flatnonzero(keys[slot] != runs)
        distinct, first, at = np.unique(runs[missing], return_index=True, return_inverse=True)
        fresh = [tree.bits(distinct).astype(np.float32) for tree in self.trees]
        for known, new in zip(bits, fresh):
            found = known[slot]
            found[missing] = new[at]
            yield found
        place, chosen = np.unique(slot[missing[first]], return_index=True)
        keys[place] = distinct[chosen]
        for known, new in zip(bits, fresh):
            known[place] = new[chosen]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """texts x languages: the bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.trees)))
        held: list[tuple[int, bytes]] = []
        size = 0
        for i, text in enumerate(texts):
            for start in range(0, len(text), PIECE):
                before = text[start - ORDER : start] if start else _BEFORE
                held.append((i, before + text[start : start + PIECE]))
                size += len(held[-1][1])
                if size >= PIECE:
                    self._add(total, held)
                    held, size = [], 0
        if held:
            self._add(total, held)
        return total

    def _add(self, total: np.ndarray, pieces: list[tuple[int, bytes]]) -> None:
        """Adds the code lengths of pieces, each with its context in front, to their texts' totals."""
        data = np.frombuffer(b"".join(piece for _, piece in pieces), np.uint8).astype(np.uint64)
        runs = np.zeros(len(data) - ORDER, np.uint64)
        for k in range(ORDER + 1):
            runs = runs << np.uint64(8) | data[k : k + len(runs)]
        ends = np.cumsum([len(piece) for _, piece in pieces]) - ORDER
        starts = np.concatenate([[0], ends[:-1] + ORDER])
        cuts = np.ravel(np.column_stack([starts, ends]))[:-1]  # between them lie runs over two pieces
        owners = np.array([i for i, _ in pieces])
        for language, bits in enumerate(self.run_bits(runs)):
            np.add.at(total[:, language], owners, np.add.reduceat(bits, cuts, dtype=np.float64)[::2])

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """(language, its share of the probability of the text) of each text.

        Without a letter, or before anything was learnt, this is ``und`` with a share of 0.
        """
        lettered = [i for i, text in enumerate(texts) if text and self.trees and any(map(str.isalpha, text))]
        bits = self.code_lengths([texts[i].encode() for i in lettered])
        names, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for i, own in zip(lettered, bits):
            best = int(own.argmin())
            names[i] = self.languages[best]
            shares[i] = float(1 / np.exp2(np.maximum(own[best] - own, -1000)).sum())
        return names, shares


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, run, n) for each batch of (lang, text)."""
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = np.frombuffer(_BEFORE + text.encode(), np.uint8).astype(np.uint64)
            runs = np.zeros(len(data) - ORDER, np.uint64)
            for k in range(ORDER + 1):
                runs = runs << np.uint64(8) | data[k : k + len(runs)]
            runs, counts = np.unique(runs, return_counts=True)
            names = pa.array([lang]).take(pa.array(np.zeros(len(runs), np.int64)))
            yield pa.record_batch([names.cast(pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "n"])


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learns the languages named in ``lang_column`` from a sample of their texts.

    Rows without language or text teach nothing. Each language gives about SAMPLE_DOCS documents,
    chosen by a hash of id and text, so that a language with most of the rows costs no more than
    another.
    """
    place = F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), place.alias("place")).dropna()
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))))
    counted = rows.where(F.col("place") < share[F.col("lang")]).mapInArrow(_count_runs, "lang string, run bigint, n bigint")
    found = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang", "run").limit(MAX_RUNS).toPandas()
    languages = sorted(sizes)
    trees = []
    for lang in languages:
        own = found[found["lang"] == lang]
        trees.append(ContextTree(own["run"].to_numpy().astype(np.uint64), own["n"].to_numpy().astype(float)))
    return LanguageModel(languages, trees)


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``lang_pred`` and ``score``, that language's share of the text's probability.

    NULL texts and texts without a letter are ``und`` with a score of 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = shared.value.identify(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["__id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(identify, f"__id {kind}, lang_pred string, score double").withColumnRenamed("__id", id_column)


def is_held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of documents that languages are never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = learn_languages(docs.where(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
