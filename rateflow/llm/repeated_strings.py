"""Removes long strings that repeat, byte by byte, by sorting suffixes in buckets.

Of the places inside each string of ``LENGTH`` bytes one is its anchor: the smallest hash of a
run of ``GRAM`` bytes. Equal strings have equal anchors, so the corpus need only be asked which
anchors stand elsewhere too, and only the suffixes around those are sorted. They are dealt to
buckets by anchor. A bucket first ranks whole surroundings, which settles long ties at once, and
sorts single suffixes to a depth of ``LENGTH`` only where surroundings of one anchor differ.

Where a common passage begins or ends, its surroundings differ in every text. The strings around
an anchor with more than ``MANY`` surroundings are dealt to buckets by their own digests instead,
each string once a chunk, so that no bucket has to hold all surroundings of one anchor.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.consult import consult, in_chunks
from rateflow.llm.fingerprints import gram_hashes, window_minima
from rateflow.llm.tables import stored
from rateflow.llm.words import mix
from rateflow.session import table_path

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
#: Suffixes sorted together, which bounds a bucket's memory.
SORTED_AT_ONCE = 1 << 17
#: Surroundings of one anchor that are sorted in one bucket at most.
MANY = SORTED_AT_ONCE // WINDOW

#: ``size`` strings that share an anchor start at ``start``; the anchor lies ``ahead`` bytes further.
PLACE = [("id", "i8"), ("chunk", "i4"), ("row", "i4"), ("start", "i8")]
AROUND = np.dtype([("key", "u8"), *PLACE, ("ahead", "u1"), ("size", "u1"), ("bytes", f"V{LENGTH + WINDOW - 1}")])
RUN = np.dtype([("chunk", "i4"), ("row", "i4"), ("start", "i8"), ("size", "i8")])
#: 31 bits of an anchor's hash and one for "twice or more in this chunk"; its different surroundings there.
QUESTION = np.dtype([("low", "u4"), ("around", "u2")])
STRING = np.dtype([("high", "u8"), ("low", "u8"), *PLACE])


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """For each anchor of a text: hash, place, first string that it stands for, and how many.

    The hashes are mixed anew, since minima are small and would nearly all be dealt to the first bucket.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    h = gram_hashes(np.frombuffer(data, np.uint8), GRAM)
    at = window_minima(h, WINDOW)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return mix(h[at[first]]), at[first], first, np.diff(first, append=len(at))


def _runs(around: np.ndarray) -> np.ndarray:
    found = np.zeros(len(around), RUN)
    for name in RUN.names:
        found[name] = around[name]
    return found


def _in_order(around: np.ndarray) -> np.ndarray:
    return around[np.lexsort([around[name] for name, _ in reversed(PLACE)])]


def first_surroundings(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Surroundings in order, the first of equal ones only, and the runs of strings in the others."""
    around = _in_order(around)
    content = np.ascontiguousarray(around[["key", "ahead", "size", "bytes"]].astype(np.dtype([(n, AROUND[n]) for n in ("key", "ahead", "size", "bytes")])))
    seen, first = set(), np.zeros(len(around), bool)
    for i, value in enumerate(content.view(f"V{content.itemsize}")):
        digest = hashlib.blake2b(value, digest_size=16).digest()
        if digest not in seen:
            seen.add(digest)
            first[i] = True
    return around[first], _runs(around[~first])


def count_surroundings(asked: np.ndarray, many: int) -> np.ndarray:
    """0 for an anchor that stands nowhere else, 1 for others, and 2 for those with more than ``many`` surroundings."""
    _, at = np.unique(asked["low"] >> np.uint32(1), return_inverse=True)
    shared = np.bincount(at, 1 + (asked["low"] & np.uint32(1))) > 1
    return (shared + (shared & (np.bincount(at, asked["around"]) > many)).astype(np.uint8))[at]


def first_strings(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of equal strings in ``around``, which is in order, by digest, and the runs of the others."""
    source = np.repeat(np.arange(len(around)), around["size"])
    step = np.arange(len(source)) - np.repeat(np.cumsum(around["size"], dtype=np.int64) - around["size"], around["size"])
    content = np.ascontiguousarray(around["bytes"]).tobytes()
    width = AROUND["bytes"].itemsize
    digests = b"".join([hashlib.blake2b(content[a : a + LENGTH], digest_size=16).digest() for a in (source * width + step).tolist()])
    strings = np.zeros(len(source), STRING)
    strings["high"], strings["low"] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    for name, _ in PLACE:
        strings[name] = around[name][source]
    strings["start"] += step
    again = _again(strings)
    return strings[~again], _single_runs(strings[again])


def _again(strings: np.ndarray) -> np.ndarray:
    """Whether each string also starts at an earlier place."""
    order = np.lexsort([*(strings[name] for name, _ in reversed(PLACE)), strings["low"], strings["high"]])
    high, low = strings["high"][order], strings["low"][order]
    again = np.zeros(len(strings), bool)
    again[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return again


def _single_runs(places: np.ndarray) -> np.ndarray:
    found = np.ones(len(places), RUN)
    for name in ("chunk", "row", "start"):
        found[name] = places[name]
    return found


def repeated_suffixes(around: np.ndarray) -> np.ndarray:
    """The runs of all strings in a bucket that also start earlier."""
    kept, copied = first_surroundings(around)
    kept = kept[np.argsort(kept["key"], kind="stable")]
    starts = np.flatnonzero(np.diff(kept["key"], prepend=~kept["key"][:1]))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(kept)))
    differ = np.bincount(group, minlength=len(starts))[group] > 1
    kept, group = kept[differ], group[differ]
    found, total = [copied], np.cumsum(kept["size"], dtype=np.int64)
    while len(kept):
        end = np.searchsorted(group, group[min(np.searchsorted(total, total[0] + SORTED_AT_ONCE), len(kept) - 1)], "left")
        end = end or np.searchsorted(group, group[0], "right")
        found.append(_sorted_suffixes(kept[:end]))
        kept, group, total = kept[end:], group[end:], total[end:]
    return np.concatenate(found)


def _sorted_suffixes(around: np.ndarray) -> np.ndarray:
    """Sorts the suffixes of some anchors to the depth of LENGTH; all but the first of equal ones repeat."""
    source = np.repeat(np.arange(len(around)), around["size"])
    step = np.arange(len(source)) - np.repeat(np.cumsum(around["size"], dtype=np.int64) - around["size"], around["size"])
    content = np.ascontiguousarray(around["bytes"]).view(np.uint8).reshape(len(around), -1)
    views = np.lib.stride_tricks.sliding_window_view(content, LENGTH, axis=1)
    suffixes = np.ascontiguousarray(views[source, step]).view(f"S{LENGTH}").ravel()
    places = np.zeros(len(source), PLACE)
    for name in places.dtype.names:
        places[name] = around[name][source]
    places["start"] += step
    order = np.lexsort([*(places[name] for name, _ in reversed(PLACE)), suffixes])
    again = np.append(False, suffixes[order][1:] == suffixes[order][:-1])
    return _single_runs(places[order[again]])


def cut(data: bytes, runs: np.ndarray) -> tuple[int, int, bytes]:
    """(removed bytes, removed spans, what is left) without the strings that ``runs`` name."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, runs["start"], 1)
    np.add.at(edges, runs["start"] + runs["size"] + LENGTH - 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    spans = int((np.diff(gone, prepend=False) & gone).sum())
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def _rows(table: pa.Table) -> list[tuple[int, str]]:
    """A chunk's (id, text) in order, so that a row's number names it in each pass."""
    return sorted(zip(table["id"].to_pylist(), table["text"].to_pylist()))


def drop_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    A byte goes if a string of LENGTH bytes that covers it also starts earlier: in a smaller id,
    or before it in the same text. NULL is the smallest id and an empty text; rows that share an
    id have an order of their own. ``kept`` may cut characters apart.
    """
    smallest = F.lit(np.iinfo(np.int64).min)
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), smallest).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    chunked, chunks = in_chunks(rows)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list]:
        texts = [(id_, data := text.encode(), anchors(data)) for id_, text in _rows(table)]
        keys, at, count = np.unique(np.concatenate([a[0] for *_, a in texts]), return_inverse=True, return_counts=True)
        again = count[at] > 1
        places = ((data, a, a + n + LENGTH - 1) for _, data, (_, _, first, size) in texts for a, n in zip(first.tolist(), size.tolist()))
        content = np.array([hash(data[a:b]) for data, a, b in compress(places, again.tolist())], np.int64)
        order = np.lexsort([content, at[again]])
        content, anchor = content[order], at[again][order]
        differs = (np.diff(content, prepend=0) != 0) | (np.diff(anchor, prepend=-1) != 0)
        records = np.zeros(len(keys), QUESTION)
        records["low"] = (keys & np.uint64(0x7FFFFFFF)).astype(np.uint32) << np.uint32(1) | (count > 1).astype(np.uint32)
        records["around"] = np.clip(np.bincount(anchor[differs], minlength=len(keys)), 1, 0xFFFF)
        return keys, records, [texts, keys]

    def use(table: pa.Table, state: list, found: np.ndarray) -> pa.Table:
        (texts, keys), held, chunk = state, [], table["chunk"][0].as_py()
        for row, (id_, data, (key, at, first, size)) in enumerate(texts):
            shared = np.flatnonzero(found[np.searchsorted(keys, key)] > 0) if len(key) else []
            part = np.zeros(len(shared), AROUND)
            if len(shared):
                part["key"], part["id"], part["chunk"], part["row"] = key[shared], id_, chunk, row
                part["start"], part["ahead"], part["size"] = first[shared], (at - first)[shared], size[shared]
                part["bytes"] = [data[a : a + n + LENGTH - 1] for a, n in zip(first[shared].tolist(), size[shared].tolist())]
            held.append(part)
        kept, copied = first_surroundings(np.concatenate(held))
        many = found[np.searchsorted(keys, kept["key"])] > 1 if len(kept) else np.zeros(0, bool)
        strings, again = first_strings(kept[many])
        buckets, data = [-1], [copied.tobytes() + again.tobytes()]
        for records, name, base in ((kept[~many], "key", 0), (strings, "high", chunks)):
            bucket = ((records[name] >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)).astype(np.int64) + base
            order = np.argsort(bucket, kind="stable")
            numbers, starts = np.unique(bucket[order], return_index=True)
            buckets += numbers.tolist()
            data += [part.tobytes() for part in np.split(records[order], starts[1:]) if len(part)]
        return pa.table({"bucket": pa.array(buckets, pa.int32()), "chunk": pa.array([chunk] * len(data), pa.int32()), "data": pa.array(data, pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        data = b"".join(table["data"].to_pylist())
        if table["bucket"][0].as_py() < chunks:
            runs = repeated_suffixes(np.frombuffer(data, AROUND))
        else:
            strings = np.frombuffer(data, STRING)
            runs = _single_runs(strings[_again(strings)])
        runs = runs[np.argsort(runs["chunk"], kind="stable")]
        targets, starts = np.unique(runs["chunk"], return_index=True)
        data = [part.tobytes() for part in np.split(runs, starts[1:]) if len(part)]
        return pa.table({"chunk": pa.array(targets, pa.int32()), "data": pa.array(data, pa.binary())})

    def finish(table: pa.Table, removed: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(removed["data"].to_pylist()), RUN)
        runs = runs[np.argsort(runs["row"], kind="stable")]
        texts = _rows(table)
        cuts = np.searchsorted(runs["row"], np.arange(len(texts) + 1))
        data = [text.encode() for _, text in texts]
        gone, spans, kept = zip(*(cut(x, runs[a:b]) for x, a, b in zip(data, cuts[:-1], cuts[1:])))
        columns = [pa.array([i for i, _ in texts], pa.int64()), *(pa.array(c, pa.int64()) for c in (map(len, data), gone, spans)), pa.array(kept, pa.binary())]
        return pa.table(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    packed = "bucket int, chunk int, data binary"
    around = stored(consult(chunked, chunks, ask, partial(count_surroundings, many=MANY), use, packed, QUESTION, np.dtype("u1")), "surroundings")
    sorted_ = around.where("bucket >= 0").groupBy("bucket").applyInArrow(settle, "chunk int, data binary")
    removed = sorted_.unionByName(around.where("bucket < 0").select("chunk", "data"))
    result = chunked.groupBy("chunk").cogroup(removed.groupBy("chunk")).applyInArrow(finish, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumn("id", F.nullif("id", smallest)).withColumnRenamed("id", id_column)


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes every document loses as repeated strings, and a digest of the rest."""
    found = drop_repeated_strings(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
