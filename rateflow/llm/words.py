"""Words and word shingles of Arrow arrays of texts, hashed with numpy.

Words are runs of characters other than ASCII white space; A-Z are lower-cased. The hashes
are the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits; different values stay different."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts: ``code`` indexes ``distinct``; text i has cuts[i]:cuts[i + 1]."""

    code: np.ndarray
    distinct: pa.Array
    cuts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))


def split_words(texts: pa.Array) -> Words:
    """The words of each text; NULL has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    per_text = np.add.reduceat(np.append(full.to_numpy(zero_copy_only=False), False).astype(np.int64), lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()) if len(lists) else np.zeros(0, np.int64)
    coded = flat.filter(full).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has one: all its words. A text without words has none.
    """
    words = split_words(texts)
    h = words.hashes()[words.code] if len(words.code) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * _ODD + h[k : k + len(runs)])
    sets = []
    for start, end in zip(words.cuts[:-1], words.cuts[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        else:
            short = np.full(int(end > start), end - start, np.uint64)
            for k in range(start, end):
                short = mix(short * _ODD + h[k : k + 1])
            sets.append(short)
    return sets
