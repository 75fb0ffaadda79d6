"""Stretches of words that repeat with a period, by internal pattern matching.

A run with period q holds a short block of words near its start that occurs again q words later.
Blocks of 4, 8, 16, ... words therefore ask where they occur next, in a window of a few times their
own length: a range successor query, answered by a wavelet tree over the suffix array of all texts
of a task. Occurrences that overlap by half form arithmetic progressions, which are read off as a
whole. Each distance found is a candidate period, kept if it extends to a long enough run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Fewest words of a run; shorter ones than 9 would need blocks under 4 words.
MIN_WORDS = 12
#: Words of texts that are searched together; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 18


class Suffixes:
    """The suffix array of ``codes``, with the ranks of all stretches of 1, 2, 4, ... codes.

    Equal stretches have equal ranks: the place in the suffix array of the first one. The last
    code must occur only once. ``repeated`` lists, for each length, where stretches start that
    occur more than once, and how often they do.
    """

    def __init__(self, codes: np.ndarray):
        self.ranks: list[np.ndarray] = []
        self.repeated: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.zeros(len(codes), np.int64)
        places, keys, step = np.arange(len(codes)), codes.astype(np.int64), 1
        while len(places):
            order = np.argsort(keys, kind="stable")
            places, keys = places[order], keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            count = np.diff(np.append(first, len(keys)))
            # Stretches that were equal so far lie together, from the place that is their rank.
            old = rank[places]
            group = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), np.arange(len(old)), 0))
            new = old + np.repeat(first, count) - group
            rank = rank.copy()
            rank[places] = new
            tied = np.repeat(count, count) > 1
            places, counts = places[tied], np.repeat(count, count)[tied]
            self.ranks.append(rank)
            self.repeated.append((places, counts))
            keys = rank[places] * len(codes) + rank[places + step]
            step *= 2
        self.array = np.empty(len(codes), np.int64)
        self.array[rank] = np.arange(len(codes))

    def common_after(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many codes from x on equal those from y on."""
        size = np.zeros(len(x), np.int64)
        for power in range(len(self.ranks) - 1, -1, -1):
            size += (self.ranks[power][x + size] == self.ranks[power][y + size]).astype(np.int64) << power
        return size

    def common_before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many codes up to x equal those up to y, both left out, for x before y."""
        size = np.zeros(len(x), np.int64)
        for power in range(len(self.ranks) - 1, -1, -1):
            a, b = x - size - (1 << power), y - size - (1 << power)
            same = (a >= 0) & (self.ranks[power][np.maximum(a, 0)] == self.ranks[power][np.maximum(b, 0)])
            size += same.astype(np.int64) << power
        return size


class WaveletTree:
    """Range successor queries on an array of whole numbers, stored bit by bit from the highest."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            zero = (values >> bit & 1) == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)])))
            values = np.concatenate([values[zero], values[~zero]])

    def _below(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than ``least``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (least >> bit & 1) == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in each range from ``low`` up to ``high``, or -1."""
        top = 1 << len(self.levels)
        index = np.where(least >= top, high - low, self._below(low, high, np.minimum(least, top - 1)))
        some = index < high - low
        value = np.zeros(len(low), np.int64)
        low, high, index = low[some], high[some], index[some]
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = index >= b - a
            found |= one.astype(np.int64) << bit
            index = np.where(one, index - (b - a), index)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        value[some], value[~some] = found, -1
        return value


def _candidates(suffixes: Suffixes, tree: WaveletTree, power: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance to an equal block) for blocks of 2^power codes, which start every half block.

    Together the powers from 2 on find all periods: a run of MIN_WORDS and of two periods holds a
    whole block, and its copy one period later, if the period is at most three blocks.
    """
    block = 1 << power
    nearest, farthest = (1 if power == 2 else 3 * block // 2 - 1), 3 * block - 2
    place, count = suffixes.repeated[power]
    asked = place % (block // 2) == 0
    place, low = place[asked], suffixes.ranks[power][place[asked]]
    high, least = low + count[asked], place + nearest
    while len(place):
        at = tree.successor(low, high, least)
        near = (at >= 0) & (at <= place + farthest)
        place, low, high, at = place[near], low[near], high[near], at[near]
        following = tree.successor(low, high, at + 1)
        step = following - at
        single = (following < 0) | (step > block // 2)
        yield place[single], (at - place)[single]
        least = at + 1
        if not single.all():
            # The block repeats itself every ``step`` codes, here up to ``last``.
            many = np.flatnonzero(~single)
            p, first, step = place[many], at[many], step[many]
            last = first + (suffixes.common_after(first, first + step) + step - block) // step * step
            joined = p + suffixes.common_after(p, p + step) + step >= first + block
            yield p[joined], step[joined]
            p, first, step, end = p[~joined], first[~joined], step[~joined], np.minimum(last, p + farthest)[~joined]
            size = (end - first) // step + 1
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield np.repeat(p, size), np.repeat(first - p, size) + nth * np.repeat(step, size)
            least[many] = last + 1


def runs_of(codes: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of ``codes``, by start and period; the last code must be unique.

    A run has its smallest period, at least two of them and MIN_WORDS codes, and cannot be
    extended to either side. Codes that occur once keep texts in one array apart.
    """
    suffixes = Suffixes(codes)
    pairs = [np.zeros((0, 2), np.int64)]
    if len(suffixes.repeated) > 2 and len(suffixes.repeated[2][0]):
        tree = WaveletTree(suffixes.array)
        for power in range(2, len(suffixes.repeated)):
            pairs += [np.column_stack(found) for found in _candidates(suffixes, tree, power)]
    place, period = np.concatenate(pairs).T
    before = suffixes.common_before(place, place + period)
    length = before + suffixes.common_after(place, place + period) + period
    whole = length >= np.maximum(MIN_WORDS, 2 * period)
    found = np.unique(np.column_stack([place - before, length, period])[whole], axis=0)
    smallest = np.ones(len(found), bool)  # a multiple of a run's period gives the same run
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """(runs, collapsed text) of each text, given as its words."""
    coded = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.arange(int(sizes.sum()) + len(texts)) + len(coded.dictionary)  # each text ends in a code of its own
    codes[np.delete(np.arange(len(codes)), starts + sizes)] = coded.indices.to_numpy()
    runs = runs_of(codes)
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    for words, start, a, b in zip(texts, starts, cuts[:-1], cuts[1:]):
        own = runs[a:b] - [start, 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        yield own, b" ".join(words)


def _in_groups(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Texts in groups of about WORDS_AT_ONCE words; only one group is held."""
    group, size = [], 0
    for words in texts:
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, the ``runs`` of its words (start, length, period) and the ``collapsed`` text.

    Words are runs of characters other than ASCII white space, numbered from 0. A collapsed text
    keeps the first period of every run and joins the kept words by single spaces. NULL counts as
    an empty text. Other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _in_groups((text or "").encode().split() for text in batch.column(1).to_pylist()):
                runs, kept = zip(*_searched(group))
                joined = np.concatenate(runs)
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, joined.T.copy())), fields=list(RUN_TYPE)))
                columns = [batch.column(0).slice(at, len(group)), lists, pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.record_batch(columns, ["__id", "runs", "collapsed"])
                at += len(group)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"__id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select(id_column, text_column).mapInArrow(search, schema).withColumnRenamed("__id", id_column)
