"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

Each word enters the network as two inputs: the evidence of the word as a whole and that of its
strongest run of ``GRAM`` characters, which also speaks for unseen forms. Evidence is how much more often the labelled toxic texts hold the word
or run than the clean ones. The network reads windows of ``WINDOW`` words that overlap by half;
a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.words import Words, split_words
from rateflow.session import table_path

WINDOW, STRIDE = 64, 32
HIDDEN = 8
INPUTS = 2
GRAM = 5
#: The network is fitted on at most so many labelled texts of each kind, drawn by a hash of their ids.
TOXIC_TEXTS, CLEAN_TEXTS = 1000, 3000
#: Longer texts are scored but not learnt from, which bounds what the driver gathers.
LEARNT_BYTES = 1 << 16
#: Evidence counts as if so many texts of the usual mix had held each word besides.
PRIOR = 5.0
#: Steps along the gradient, each with so many texts, whatever the number of texts.
STEPS, STEP_TEXTS = 750, 64
WINDOWS_AT_ONCE = 2048
#: Texts scored at once, which bounds a task's memory however many rows arrive together.
TEXTS_AT_ONCE = 1000


def _grams(word: str) -> list[str]:
    word = f"^{word}"
    return [word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]


@dataclass
class Weights:
    """The log-odds of words and of runs of characters."""

    words: dict[str, float]
    grams: dict[str, float]

    def inputs(self, words: list[str]) -> np.ndarray:
        """The inputs of each word."""
        whole = [self.words.get(word, 0.0) for word in words]
        runs = [max([self.grams.get(gram, 0.0) for gram in _grams(word)]) for word in words]
        return np.stack([np.array(whole, np.float32), np.array(runs, np.float32)], 1)


@dataclass
class Evidence:
    """Texts of each kind that hold a word or a run of characters, as (toxic, clean)."""

    words: dict[str, tuple[int, int]]
    grams: dict[str, tuple[int, int]]
    share: float

    @classmethod
    def of(cls, texts: list[list[str]], labels: np.ndarray) -> Evidence:
        counts = []
        for parts in (lambda words: set(words), lambda words: {g for w in set(words) for g in _grams(w)}):
            toxic, clean = Counter(), Counter()
            for words, label in zip(texts, labels):
                (toxic if label else clean).update(parts(words))
            counts.append({k: (toxic[k], clean[k]) for k in toxic.keys() | clean.keys() if toxic[k] + clean[k] > 1})
        return cls(*counts, float(labels.mean()))

    def weights(self, own: tuple[int, int] = (0, 0)) -> Weights:
        """What the counts say; ``own`` is taken off all of them, for words of a text that was counted."""
        usual = np.log(self.share / (1 - self.share))

        def log_odds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
            texts = np.maximum(np.array(list(counts.values()) or [(0, 0)], float) - own, 0)
            chance = (texts[:, 0] + PRIOR * self.share) / (texts.sum(1) + PRIOR)
            return dict(zip(counts, (np.log(chance / (1 - chance)) - usual).tolist()))

        return Weights(log_odds(self.words), log_odds(self.grams))

    def inputs(self, words: list[str], own: tuple[int, int] = (0, 0)) -> np.ndarray:
        """The inputs of each word; see ``weights`` for ``own``."""
        return self.weights(own).inputs(words)


def windows(words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text; one window for an empty text."""
    return np.arange(0, max(1, words - STRIDE), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, one for each direction, whose states attention weighs and sums."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
        self.weights = {
            "x": scaled(2, INPUTS, 3 * HIDDEN), "h": scaled(2, HIDDEN, 3 * HIDDEN), "b": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "attend": scaled(2 * HIDDEN), "out": scaled(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows ``x`` (window, word, input), of which only ``real`` words count."""
        w, (n, length, _) = self.weights, x.shape
        states, steps = np.zeros((n, length, 2 * HIDDEN), np.float32), [[], []]
        for way in (0, 1):
            h, into = np.zeros((n, HIDDEN), np.float32), x @ w["x"][way] + w["b"][way]
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                back, at = h @ w["h"][way], into[:, t]
                gates = _sigmoid(at[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
                new = np.tanh(at[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * back[:, 2 * HIDDEN :])
                after = h + gates[:, :HIDDEN] * real[:, t, None] * (new - h)
                if keep:
                    steps[way].append((t, h, back, gates, new))
                h = after
                states[:, t, way * HIDDEN : (way + 1) * HIDDEN] = h
        focus = np.where(real > 0, states @ w["attend"], -30)
        focus = np.exp(focus - focus.max(1, keepdims=True)) * real
        focus /= np.maximum(focus.sum(1, keepdims=True), 1e-9)
        pooled = (focus[:, :, None] * states).sum(1)
        return pooled @ w["out"] + w["bias"][0], (states, steps, focus, pooled)

    def slopes(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss by all weights."""
        w = self.weights
        logit, (states, steps, focus, pooled) = self.forward(x, real, keep=True)
        d_logit = ((_sigmoid(logit) - target)[:, None] / len(x)).astype(x.dtype)
        d = {name: np.zeros_like(value) for name, value in w.items()}
        d["bias"][0], d["out"] = d_logit.sum(), (d_logit * pooled).sum(0)
        d_pooled = d_logit * w["out"]
        d_focus = focus * ((states - pooled[:, None]) * d_pooled[:, None]).sum(2)
        d["attend"] = (d_focus[:, :, None] * states).sum((0, 1))
        d_states = focus[:, :, None] * d_pooled[:, None] + d_focus[:, :, None] * w["attend"]
        for way in (0, 1):
            d_h = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, back, gates, new in reversed(steps[way]):
                d_h = d_h + d_states[:, t, way * HIDDEN : (way + 1) * HIDDEN]
                update, reset = gates[:, :HIDDEN] * real[:, t, None], gates[:, HIDDEN:]
                d_new = d_h * update * (1 - new * new)
                d_update = d_h * (new - h) * real[:, t, None] * gates[:, :HIDDEN] * (1 - gates[:, :HIDDEN])
                d_reset = d_new * back[:, 2 * HIDDEN :] * reset * (1 - reset)
                d_in = np.concatenate([d_update, d_reset, d_new], 1)
                d_back = np.concatenate([d_update, d_reset, d_new * reset], 1)
                d["x"][way] += x[:, t].T @ d_in
                d["b"][way] += d_in.sum(0)
                d["h"][way] += h.T @ d_back
                d_h = d_h * (1 - update) + d_back @ w["h"][way].T
        return d

    def text_logits(self, inputs: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, whose words are rows cuts[i]:cuts[i + 1], its highest logit and where that window starts."""
        starts = [windows(n) for n in np.diff(cuts)]
        text = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        first = np.concatenate(starts) + cuts[text]
        logit = np.concatenate([self.forward(*cut_windows(inputs, first[i : i + WINDOWS_AT_ONCE], cuts[text[i : i + WINDOWS_AT_ONCE] + 1]))[0] for i in range(0, len(first), WINDOWS_AT_ONCE)])
        order = np.lexsort((logit, text))
        best = order[np.append(np.flatnonzero(np.diff(text)), len(text) - 1)]
        return logit[best], first[best]


def cut_windows(inputs: np.ndarray, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of windows, filled up with zeros, and 1 for each real word."""
    at = first[:, None] + np.arange(WINDOW)
    real = (at < ends[:, None]).astype(np.float32)
    padded = inputs if len(inputs) else np.zeros((1, INPUTS), np.float32)
    return padded[np.minimum(at, len(padded) - 1)] * real[:, :, None], real


def fit(texts: list[str], labels: np.ndarray, seed: int = 0) -> tuple[Evidence, Network]:
    """Fits evidence and network to labelled texts (1: toxic).

    In each pass a text is taught by the window that now looks most toxic, clean texts too.
    """
    words = split_words(pa.array(texts, pa.string()))
    known = np.array(words.distinct.to_pylist(), object)
    lists = [known[words.code[a:b]].tolist() for a, b in zip(words.cuts[:-1], words.cuts[1:])]
    evidence = Evidence.of(lists, labels)
    by_label = [evidence.inputs(known.tolist(), (label, 1 - label)) for label in (0, 1)]
    label_of_word = np.repeat(labels, np.diff(words.cuts)).astype(bool)
    inputs = np.where(label_of_word[:, None], by_label[1][words.code], by_label[0][words.code])
    network, draw = Network(seed), np.random.default_rng(seed)
    mean, square = ({name: np.zeros_like(value) for name, value in network.weights.items()} for _ in range(2))
    step = 0
    for _ in range(-(-STEPS * STEP_TEXTS // len(texts))):
        _, first = network.text_logits(inputs, words.cuts)
        order = draw.permutation(len(texts))
        for start in range(0, len(order), STEP_TEXTS):
            at = order[start : start + STEP_TEXTS]
            slopes, step = network.slopes(*cut_windows(inputs, first[at], words.cuts[at + 1]), labels[at]), step + 1
            for name, d in slopes.items():
                mean[name] += 0.1 * (d - mean[name])
                square[name] += 0.001 * (d * d - square[name])
                network.weights[name] -= 0.02 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return evidence, network


def fit_on_labels(docs: DataFrame, labels: DataFrame, learn: str) -> tuple[Evidence, Network] | None:
    """Fits on at most TOXIC_TEXTS and CLEAN_TEXTS of ``docs`` that have a label and meet the condition ``learn``.

    None if there are not texts of both kinds.
    """
    chosen = []
    docs = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LEARNT_BYTES)
    for label, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS)):
        ids = labels.where(F.col("toxic") == label).where(learn).select("doc_id").distinct()
        ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"]).collect()
        chosen += [(row["doc_id"], row["text"] or "", label) for row in rows]
    chosen.sort()
    if len({label for *_, label in chosen}) < 2:
        return None
    return fit([text for _, text, _ in chosen], np.array([label for *_, label in chosen]))


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most TEXTS_AT_ONCE, none of them empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def score_texts(docs: DataFrame, model: tuple[Evidence, Network] | None) -> DataFrame:
    """Adds ``toxic_score``, from 0 to 1, which follows from ``text`` alone; it is 0 without a model.

    NULL counts as an empty text. A column of this name is replaced.
    """
    if model is None:
        return docs.withColumn("toxic_score", F.lit(0.0))
    evidence, network = model
    # Tasks need the finished weights only, not the counts behind them.
    shared = docs.sparkSession.sparkContext.broadcast((evidence.weights(), network))
    kept = docs.drop("toxic_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, network = shared.value
        for batch in cut_batches(batches):
            words: Words = split_words(batch.column("text"))
            inputs = weights.inputs(words.distinct.to_pylist())[words.code]
            scores = _sigmoid(network.text_logits(inputs, words.cuts)[0].astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxic_score"])

    return kept.mapInArrow(score, kept.withColumn("toxic_score", F.lit(None).cast("double")).schema)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a network that never sees the labels of one document in five."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    held_out = F.coalesce(F.expr("crc32(cast(doc_id AS string)) % 5 = 0"), F.lit(False))
    model = fit_on_labels(docs, labels, "crc32(cast(doc_id AS string)) % 5 != 0")
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"), (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"))
