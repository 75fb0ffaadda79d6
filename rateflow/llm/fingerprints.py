"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points gets a rolling hash; of each ``WINDOW`` hashes in a row the
smallest is chosen, the rightmost of equal ones. The chosen hashes and their positions are
the fingerprint. Two texts that share a run of ``GRAM + WINDOW - 1`` code points share a hash.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

GRAM = 16
#: Small enough that short texts, too, have several hashes and stay alike after an edit.
WINDOW = 16
#: Hashes looked at together; longer texts are read in overlapping pieces of so many.
PIECE = 1 << 20
#: Rows whose fingerprints a task holds together. They are larger than the texts, and Spark
#: may pass thousands of rows at once.
BATCH_ROWS = 256

_BASE = 0x9E3779B97F4A7C15
_ENTRY = np.dtype([("hash", ">u8"), ("position", ">u4")])


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Rolling polynomial hash of each run of ``gram`` (a power of two) codes, mixed to even bits."""
    h, size, power = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    while size < gram:
        h = h[:-size] * np.uint64(power) + h[size:]
        size, power = 2 * size, power * power % 2**64
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def window_minima(h: np.ndarray, window: int) -> np.ndarray:
    """The position of each window's minimum, the rightmost of equal ones."""
    places = np.uint64(len(h) - 1) - np.arange(len(h), dtype=np.uint64)
    bits = np.uint64(len(h).bit_length())
    best, size = (h >> bits << bits) | places, 1
    while size < min(window, len(h)):
        step = min(size, min(window, len(h)) - size)
        best, size = np.minimum(best[:-step], best[step:]), size + step
    return len(h) - 1 - (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def fingerprint(text: str | None, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The chosen (hash, position) pairs by position.

    NULL and empty texts have none. A text shorter than ``gram`` is one run, filled up with
    zeros; one with fewer runs than ``window`` has one window.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, _ENTRY)
    codes = np.pad(codes, (0, max(0, gram - len(codes))))
    found = []
    for start in range(0, max(1, len(codes) - gram - window + 2), PIECE):
        h = gram_hashes(codes[start : start + PIECE + gram + window - 2], gram)
        at = np.unique(window_minima(h, window))
        part = np.zeros(len(at), _ENTRY)
        part["hash"], part["position"] = h[at], at + start
        found.append(part)
    return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of the distinct hashes of two fingerprints; 1 for two empty ones."""
    x, y = np.unique(a["hash"]), np.unique(b["hash"])
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared) if len(x) or len(y) else 1.0


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fingerprint_texts(
    df: DataFrame,
    prints: Mapping[str, str],
    alike: Mapping[str, tuple[str, str]] | None = None,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Adds fingerprints as text and their likeness, in one pass without a shuffle.

    ``prints`` maps new columns to text columns, and ``alike`` new columns to two text columns
    to compare; columns in ``drop`` are left out of the result. A fingerprint column holds
    base64 of 12 bytes for each choice: the hash and its position, both big-endian.
    """
    alike = alike or {}
    kept = [f for f in df.schema.fields if f.name not in {*drop, *prints, *alike}]
    texts = list(dict.fromkeys([*prints.values(), *(c for pair in alike.values() for c in pair)]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str | None, np.ndarray] = {}
        for batch in small_batches(batches):
            out: dict[str, list] = {name: [] for name in [*prints, *alike]}
            for row in zip(*(batch.column(c) for c in texts)):
                values = [x.as_py() for x in row]
                last = {text: last[text] if text in last else fingerprint(text) for text in values}
                found = dict(zip(texts, (last[text] for text in values)))
                for name, column in prints.items():
                    out[name].append(base64.b64encode(found[column].tobytes()).decode())
                for name, (a, b) in alike.items():
                    out[name].append(likeness(found[a], found[b]))
            added = [pa.array(out[c], pa.string()) for c in prints] + [pa.array(out[c], pa.float64()) for c in alike]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *added], [*(f.name for f in kept), *out])

    schema = T.StructType([*kept, *(T.StructField(c, T.StringType()) for c in prints), *(T.StructField(c, T.DoubleType()) for c in alike)])
    return df.mapInArrow(add, schema)
