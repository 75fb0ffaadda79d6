"""A hashed maximum-entropy language model over words.

A word's probability is that of its class times that of the word within the class, both given
the four words before. Each of these words (n-gram and skip features) and the pair of the last
two names a row of a hashed weight table; the rows' sum gives the logits of a softmax.

The most frequent words have ids in classes of ``WIDTH``. Every rarer word belongs to a class
of words with the same ending, in which its share follows its count in the training texts. One
class holds all unknown words as a single event. The counts cover all training texts, and the
weights are learnt from every word of them: in each round all tasks follow the gradient through
their own texts, and their weights are averaged on the executors, in a tree. The weight tables
grow with the cube root of the words learnt from: every task holds them, so at 10^13 words they
must still fit one (see ``weight_rows``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rateflow.llm.consult import consult, in_chunks
from rateflow.llm.tables import stored
from rateflow.llm.words import mix, split_words
from rateflow.session import table_path

WIDTH = 64
FREQUENT_CLASSES = 32
ENDINGS = WIDTH - FREQUENT_CLASSES - 1
UNKNOWN = WIDTH - 1
#: Rows of a weight table at least, and rows for each unit of the cube root of the number of words.
LEAST_ROWS, ROWS_PER_ROOT = 1 << 13, 16
#: Weight rows in one record on the way to their average, and records that are averaged at a time.
ROWS_PER_PART, FAN_IN = 512, 64
HISTORY = 4
ROUNDS = 4
BATCH = 8192
SHORT_RUN = 12
RATE = 0.15
#: A weight row's past squared gradients are divided by this before they slow its pace.
SLOWNESS = 16
#: Taken off each count of a rare word, since words seen once or twice were often seen by chance.
DISCOUNT = 0.75
#: A word cannot hold a line end, so this stands for the end of a text.
END = np.uint64(xxh3_64_intdigest("\n"))
ONCE = np.uint16(1 << 15)

QUESTION = np.dtype([("key", "u8"), ("n", "u4")])
PART = pa.schema([("part", pa.int32()), ("task", pa.int32()), ("words", pa.float64()), ("data", pa.binary())])
ENCODED = "id bigint, learn boolean, n_tokens bigint, n_known bigint, log_counts double, log_rare double, codes binary"


def ending_classes(words: pa.Array) -> np.ndarray:
    """The class of each rare word by its last two letters."""
    endings = pc.utf8_slice_codeunits(pc.utf8_rtrim(words, characters=".,;:!?"), start=-2).dictionary_encode()
    classes = [FREQUENT_CLASSES + crc32(ending.encode()) % ENDINGS for ending in endings.dictionary.to_pylist()]
    return np.array(classes, np.int64)[endings.indices.to_numpy()]


@dataclass
class Vocabulary:
    """Frequent words by sorted hash with their ids, and size and distinct words of each rare class."""

    keys: np.ndarray
    ids: np.ndarray
    frequent_counts: np.ndarray
    class_counts: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, ending, n) of every distinct word of the texts of (id, text, learn) that are to be learnt from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(0))
            n = np.bincount(words.code, minlength=len(words.distinct))
            keys = np.append(words.hashes(), END).view(np.int64)
            endings = np.append(ending_classes(words.distinct), 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(endings, pa.int32()), pa.array(np.append(n, batch.num_rows))], ["key", "ending", "n"])

    return docs.where("learn").select("text").mapInArrow(count, "key bigint, ending int, n bigint").groupBy("key").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarises ``counts``; the driver sees the frequent words and one row per class."""
    size = FREQUENT_CLASSES * WIDTH
    first = counts.orderBy((F.col("key") == int(END.view(np.int64))).desc(), F.col("n").desc(), "key").limit(size).collect()
    totals = {r["ending"]: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    class_counts, class_words = np.zeros(WIDTH), np.zeros(WIDTH)
    for ending, row in totals.items():
        class_counts[ending], class_words[ending] = row["n"], row["words"]
    for row in first:
        class_counts[row["ending"]] -= row["n"]
        class_words[row["ending"]] -= 1
    keys = np.array([r["key"] for r in first], np.int64).view(np.uint64)
    order = np.argsort(keys)
    frequent = np.zeros(size)
    frequent[: len(first)] = [r["n"] for r in first]
    return Vocabulary(keys[order], order, frequent, class_counts, class_words, sum(r["n"] for r in totals.values()), sum(r["words"] for r in totals.values()))


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each text as codes: class times WIDTH plus place in the class, with ONCE added to words seen once.

    Also the counts that need single words: n_known, the sum of log10(count + 1), and the sum of
    log10 of the shares of rare words in their classes.
    """

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray, object]:
        words = split_words(table["text"].combine_chunks())
        learn = table["learn"].to_numpy()
        weight = np.repeat(learn, np.diff(words.cuts))
        keys = np.append(words.hashes(), END)
        order = np.argsort(keys)
        records = np.zeros(len(keys), QUESTION)
        records["key"], records["n"] = keys, np.append(np.bincount(words.code, weight, len(words.distinct)), learn.sum())
        return keys[order], records[order], (words, order, keys)

    def answer(asked: np.ndarray) -> np.ndarray:
        _, at = np.unique(asked["key"], return_inverse=True)
        return np.bincount(at, asked["n"])[at]

    def use(table: pa.Table, state: tuple, found: np.ndarray) -> pa.Table:
        words, order, keys = state
        count = np.zeros(len(order))
        count[order] = found
        code = np.append(ending_classes(words.distinct) * WIDTH, 0)
        place = np.minimum(np.searchsorted(vocab.keys, keys), len(vocab.keys) - 1)
        frequent = vocab.keys[place] == keys if len(vocab.keys) else np.zeros(len(keys), bool)
        rare = ~frequent & (count > 0)
        kind = code // WIDTH
        share = (count - DISCOUNT) / np.maximum(vocab.class_counts - DISCOUNT * vocab.class_words, DISCOUNT / 4)[kind]
        log_share = np.log10(share, out=np.zeros(len(share)), where=rare)
        if len(vocab.keys):
            code[frequent] = vocab.ids[place[frequent]]
        code[count == 0] = UNKNOWN * WIDTH
        code = code.astype(np.uint16) | np.where(rare & (count == 1), ONCE, np.uint16(0))
        ends = words.cuts[1:]
        tokens = np.insert(words.code, ends, len(keys) - 1)
        cuts = words.cuts + np.arange(len(words.cuts))
        total = lambda values: np.add.reduceat(values[tokens], cuts[:-1])
        flat = code[tokens]
        columns = [
            table["id"], table["learn"], pa.array(np.diff(cuts)), pa.array(total((count > 0).astype(np.int64))), pa.array(total(np.log10(count + 1))),
            pa.array(total(log_share)), pa.array([flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        ]
        return pa.table(columns, [part.split()[0] for part in ENCODED.split(", ")])

    chunked, chunks = in_chunks(docs)
    return consult(chunked, chunks, ask, answer, use, ENCODED, QUESTION, np.dtype("f8"))


def _histories(codes: list[np.ndarray], first: int = 0, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Every ``step``-th of all codes in a row, and the feature hashes of each: one column per feature."""
    pad = np.full(HISTORY, WIDTH * WIDTH, np.uint64)
    flat = np.concatenate([x for text in codes for x in (pad, text.astype(np.uint64))])
    own = np.concatenate([x for text in codes for x in (np.zeros(HISTORY, bool), np.ones(len(text), bool))])
    at = np.flatnonzero(own)[first::step]
    before = [flat[at - k] for k in range(1, HISTORY + 1)]
    features = [np.zeros(len(at), np.uint64), *(x + np.uint64((k + 1) << 20) for k, x in enumerate(before)), (before[0] << np.uint64(13)) + before[1] + np.uint64(1 << 40)]
    return flat[at].astype(np.int64), np.stack([mix(f) for f in features], 1)


def weight_rows(tokens: int) -> int:
    """Rows of each weight table for so many words to learn from, a power of two."""
    return max(LEAST_ROWS, 1 << int(ROWS_PER_ROOT * np.cbrt(tokens)).bit_length())


def _rows(table: np.ndarray, features: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """The rows of ``table`` for features; its first WIDTH rows belong to the first feature, which is always on."""
    small = np.min_scalar_type(len(table) - 1).type
    spread = (features ^ np.asarray(salt, np.uint64)[..., None]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    rows = (spread * np.uint64(len(table) - WIDTH) >> np.uint64(32)).astype(small) + small(WIDTH)
    rows[:, 0] = salt
    return rows


def _logits(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of each word's weight rows, less its largest value so that no exponential overflows."""
    logits = table.take(rows[:, 0], 0)
    for k in range(1, rows.shape[1]):
        logits += table.take(rows[:, k], 0)
    logits -= logits.max(1, keepdims=True)
    return logits


def _log_chance(table: np.ndarray, rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of the softmax at each word's target."""
    logits = _logits(table, rows)
    own = logits[np.arange(len(target)), target]
    return own - np.log(np.exp(logits, out=logits).sum(1))


def _run_sums(values: np.ndarray, order: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values``, taken in ``order``, over the runs that begin at ``start``.

    Most runs are short and are summed side by side, one row of each at a time; the rest of a long run is summed at once.
    """
    length = np.diff(start, append=len(order))
    sums = values.take(order[start], 0)
    for k in range(1, SHORT_RUN):
        longer = np.flatnonzero(length > k)
        sums[longer] += values.take(order[start[longer] + k], 0)
    for i in np.flatnonzero(length > SHORT_RUN):
        sums[i] += np.ones(length[i] - SHORT_RUN, values.dtype) @ values.take(order[start[i] + SHORT_RUN : start[i] + length[i]], 0)
    return sums


def first_weights(vocab: Vocabulary, once: float) -> np.ndarray:
    """Weights that give each class and frequent word its share of the training texts.

    ``once`` is the share of words seen once, which is the chance that a new text's word is unknown.
    """
    weights = np.zeros((2, weight_rows(vocab.tokens), WIDTH), np.float32)
    by_class = vocab.frequent_counts.reshape(FREQUENT_CLASSES, WIDTH)
    classes = vocab.class_counts.copy()
    classes[:FREQUENT_CLASSES] = by_class.sum(1)
    classes[UNKNOWN] = once * classes.sum()
    weights[0, 0] = np.log((classes + 0.1) / (classes + 0.1).sum())
    weights[1, :FREQUENT_CLASSES] = np.where(by_class > 0, np.log(np.maximum(by_class, 1) / np.maximum(by_class.sum(1, keepdims=True), 1)), -30)
    return weights


def _batches(column: pa.Array, size: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    held, total = [], 0
    for value in column:
        held.append(np.frombuffer(value.as_buffer(), np.uint16))
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _follow(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
    """One step along the gradient for a batch, each weight row at a pace set by its past gradients."""
    slope = _logits(table, rows)
    np.exp(slope, out=slope)
    slope /= slope.sum(1, keepdims=True)
    slope[np.arange(len(target)), target] -= 1
    for k in range(rows.shape[1]):
        order = np.argsort(rows[:, k], kind="stable")
        row = rows[order, k]
        start = np.flatnonzero(np.diff(row, prepend=row[0] + row.dtype.type(1)))
        row, step = row[start], _run_sums(slope, order, start)
        squares[row] += np.einsum("ij,ij->i", step, step) / SLOWNESS
        step *= (RATE / np.sqrt(squares[row] + 1))[:, None]
        table[row] -= step


def _learnt(weights: np.ndarray, turn: int, column: pa.Array, squares: np.ndarray) -> None:
    """Follows the gradient through every ROUNDS-th word of the texts, beginning with ``turn``."""
    for texts in _batches(column):
        codes, features = _histories([text & ~ONCE for text in texts], turn, ROUNDS)
        codes[np.concatenate(texts)[turn::ROUNDS] & ONCE > 0] = UNKNOWN * WIDTH
        order = np.random.default_rng(turn).permutation(len(codes))
        for start in range(0, len(codes), BATCH):
            at = order[start : start + BATCH]
            kind, place = np.divmod(codes[at], WIDTH)
            _follow(weights[0], squares[0], _rows(weights[0], features[at], np.zeros(len(at), np.int64)), kind)
            in_class = kind < FREQUENT_CLASSES
            if in_class.any():
                _follow(weights[1], squares[1], _rows(weights[1], features[at[in_class]], kind[in_class]), place[in_class])


def _average(table: pa.Table) -> pa.Table:
    """One record for the weights of several, each counted by the words it was learnt from."""
    words = table["words"].to_pylist()
    mean = sum(np.frombuffer(x.as_buffer(), np.float32) * (w / sum(words)) for x, w in zip(table["data"], words)).astype(np.float32)
    return pa.table({"part": table["part"][:1], "task": table["task"][:1], "words": [sum(words)], "data": pa.array([mean.tobytes()], pa.binary())})


def averaged(parts: DataFrame, tasks: int, fan_in: int = FAN_IN) -> DataFrame:
    """The mean of each part over (part, task, words, data) of ``tasks`` tasks, at most ``fan_in`` records at a time."""
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        parts = parts.withColumn("task", F.col("task") % tasks).groupBy("part", "task").applyInArrow(_average, parts.schema)
    return parts


def train(encoded: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Weights after ROUNDS rounds; only their average over all tasks reaches the driver."""
    context = encoded.sparkSession.sparkContext
    texts = encoded.where("learn").select("codes")
    tasks = texts.rdd.getNumPartitions()
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, words = shared.value.copy(), 0
            squares = np.zeros(own.shape[:2], own.dtype)
            for batch in batches:
                _learnt(own, turn, batch.column(0), squares)
                words += batch.column(0).nbytes
            task = TaskContext.get().partitionId()
            for part, rows in enumerate(own.reshape(-1, ROWS_PER_PART, WIDTH) if words else []):
                yield pa.RecordBatch.from_pylist([{"part": part, "task": task, "words": float(words), "data": rows.tobytes()}], PART)

        parts = averaged(texts.mapInArrow(learn, "part int, task int, words double, data binary"), tasks).select("part", "data").collect()
        if parts:
            weights = np.concatenate([np.frombuffer(r["data"], np.float32) for r in sorted(parts, key=lambda r: r["part"])]).reshape(weights.shape)
    return weights


def _text_scores(weights: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Sum over each text of log10 of class and, for frequent words, of place in the class."""
    codes, features = _histories([text & ~ONCE for text in texts])
    score = np.empty(len(codes))
    for start in range(0, len(codes), BATCH):
        kind, place = np.divmod(codes[start : start + BATCH], WIDTH)
        piece = features[start : start + BATCH]
        part = _log_chance(weights[0], _rows(weights[0], piece, np.zeros(len(kind), np.int64)), kind).astype(np.float64)
        inner = np.flatnonzero(kind < FREQUENT_CLASSES)
        if len(inner):
            part[inner] += _log_chance(weights[1], _rows(weights[1], piece[inner], kind[inner]), place[inner])
        score[start : start + BATCH] = part
    cuts = np.cumsum([0, *map(len, texts)])
    return np.add.reduceat(score, cuts[:-1]) / np.log(10)


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, learn, n_tokens, n_known, train_tokens, base_score and score.

    ``learn`` is a condition on the row; counts and weights come from the texts where it holds.
    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of
    single words by their counts plus one. NULL counts as an empty text, which has its end only.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(F.expr(learn), F.lit(True)).alias("learn"))
    counts = stored(word_counts(rows), "word-counts")
    vocab = vocabulary(counts)
    once = counts.where("n = 1").count() / max(1, vocab.tokens)
    encoded = stored(encode(rows, vocab), "encoded-texts")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, first_weights(vocab, once)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([_text_scores(shared.value, texts) for texts in _batches(batch.column("codes"))] or [[]])
            columns = [*batch.columns[:-1], pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "score"])

    scored = encoded.mapInArrow(score, ENCODED.replace("codes binary", "score double"))
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(vocab.tokens + vocab.words + 1))
    return scored.select(
        F.col("id").alias(id_column), "learn", "n_tokens", "n_known", F.lit(vocab.tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + F.col("log_rare")).alias("score"),
    )


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that never sees one document in seven."""
    scored = score_texts(spark.read.parquet(table_path(folder, "documents")), "crc32(cast(doc_id AS string)) % 7 != 2")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
