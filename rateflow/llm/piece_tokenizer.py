"""SentencePiece models run by the ``tokenizers`` library.

``read_model`` parses the model file's protobuf; ``PieceTokenizer`` rebuilds its normaliser,
white-space marker, scores and byte fallback around a ``tokenizers`` model, whose batch calls
use several threads. ``encode_texts`` and ``decode_texts`` apply it to a DataFrame.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, normalizers

from rateflow.session import table_path

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Characters of the texts whose repeated parts are encoded once.
RUN_CHARS = 1 << 21
#: Characters of one library call; a call's token objects would be the operator's largest memory.
CALL_CHARS = 1 << 17


_MARK_BYTES = np.frombuffer(MARK.encode(), np.uint8)


@dataclass
class PieceModel:
    """The parts of a SentencePiece model that encoding depends on."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one protobuf message; numbers for varints, bytes for the rest."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(data: bytes) -> PieceModel:
    """Parses a ``.model`` file: pieces are field 1, trainer settings 2, normaliser settings 3."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.add_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(model: PieceModel, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs in the order in which they merge: by the score of the piece that they form."""
    found = []
    for piece, score, kind in model.pieces:
        if kind == NORMAL:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    found.append((-score, ids[piece], cut, left, right))
    return [(left, right) for *_, left, right in sorted(found)]


class PieceTokenizer:
    """Encodes and decodes Arrow arrays of texts with a model's own ids.

    No piece of most models reaches over the place before a run of white-space marks. Texts
    are then cut there, and each distinct part of a call is encoded only once.

    Only normal and user-defined pieces are found in texts: a text that spells out a control,
    unknown or byte piece, such as ``<s>``, is read as ordinary characters.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        ids = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind != CONTROL}
        self.unknown = unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
        if model.kind == BPE:
            core = models.BPE(
                vocab={piece: i for i, (piece, _, _) in enumerate(model.pieces)}, merges=_merges(model, ids),
                unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback, cache_capacity=0,
            )
        elif model.kind == UNIGRAM:
            # White space is marked before encoding, so names with a space match no text.
            found = [(piece if kind in (NORMAL, USER_DEFINED) else f" {i}", score) for i, (piece, score, kind) in enumerate(model.pieces)]
            core = models.Unigram(found, unk_id=unknown, byte_fallback=False)
        else:
            raise ValueError(f"model type {model.kind} is neither unigram (1) nor BPE (2)")
        self.library = Tokenizer(core)
        self.library.add_tokens([AddedToken(piece, normalized=False) for piece, _, kind in model.pieces if kind == USER_DEFINED])
        #: Ids of the 256 byte pieces, where unknown characters are still to be replaced by them.
        self.byte_ids = [i for i, (_, _, kind) in enumerate(model.pieces) if kind == BYTE] if model.kind == UNIGRAM and model.byte_fallback else []
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        self.whole = any(MARK in piece.lstrip(MARK) for piece, _, kind in model.pieces if kind != CONTROL)
        self.piece_bytes = pa.array([self._bytes(*piece) for piece in model.pieces], pa.binary())

    @staticmethod
    def _bytes(piece: str, _: float, kind: int) -> bytes:
        """What a piece stands for in a decoded text."""
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return b"" if kind == CONTROL else b" \xe2\x81\x87 " if kind == UNKNOWN else piece.replace(MARK, " ").encode()

    def normal(self, text: str) -> str:
        """The text as the model's normaliser leaves it, white space marked."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).strip(" ")
        return (" " * (self.model.add_prefix and text != "") + text).replace(" ", MARK)

    def _parts(self, texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
        """The parts of all texts, and where among them each text starts and the last one ends."""
        joined = b"".join(texts)
        data, ends = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)])
        starts = np.zeros(len(data) + 3, bool)
        if not self.whole and len(data) > 2:
            marks = (data[:-2] == _MARK_BYTES[0]) & (data[1:-1] == _MARK_BYTES[1]) & (data[2:] == _MARK_BYTES[2])
            starts[: len(marks)] = marks
            starts[3 : len(marks)] &= ~marks[:-3]  # only the first mark of a run
        starts[ends] = True
        offsets = np.flatnonzero(starts[: len(data) + 1])
        parts = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined))
        return parts, np.searchsorted(offsets, ends)

    def _with_bytes(self, text: str) -> list[int]:
        """The ids of a text with unknown characters, each of which gives its UTF-8 bytes."""
        coded = self.library.encode(text, add_special_tokens=False)
        spelt = ([self.byte_ids[b] for b in text[slice(*at)].encode()] if i == self.unknown else [i] for i, at in zip(coded.ids, coded.offsets))
        return list(chain.from_iterable(spelt))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        parts, cuts = self._parts([self.normal(text).encode() for text in texts])
        coded = parts.dictionary_encode()
        ids, sizes = [np.zeros(0, np.int32)], []
        for call in _runs(coded.dictionary.to_pylist(), CALL_CHARS):
            found = [e.ids for e in self.library.encode_batch_fast(call, add_special_tokens=False)]
            if self.byte_ids:
                found = [self._with_bytes(text) if self.unknown in own else own for text, own in zip(call, found)]
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            sizes += map(len, found)
        known, size = np.concatenate(ids), np.array(sizes, np.int64)
        code = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[code])]).astype(np.int64)
        first = (np.cumsum(size) - size)[code] - ends[:-1]
        flat = known[np.repeat(first, size[code]) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[cuts], pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The UTF-8 bytes of each list of ids; a list cut inside a character gives a part of it."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.piece_bytes.take(ids.values))
        joined = pc.binary_join(pieces, b"")
        return pc.replace_substring_regex(joined, r"\A ", "") if self.model.add_prefix else joined


@lru_cache(maxsize=1)
def tokenizer_of(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model file's bytes, built once per process."""
    return PieceTokenizer(read_model(model))


def _runs(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters together; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``token_ids``, and ``restored``, true where decoding gives back the text.

    ``model`` holds the bytes of the model file, which travel with the tasks. NULL counts as
    an empty text, which has no tokens. A text that holds the white-space mark itself, or is
    read by a model that squeezes white space, is not restored. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left behind
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            at = 0
            for texts in _runs((text.as_py() or "" for text in batch.column(1)), RUN_CHARS):
                ids = tokenizer.encode(texts)
                restored = pc.equal(tokenizer.decode(ids), pa.array(texts, pa.string()).cast(pa.binary()))
                columns = [batch.column(0).slice(at, len(texts)), pc.list_value_length(ids).cast(pa.int64()), ids, restored]
                yield pa.RecordBatch.from_arrays(columns, ["__id", "n_tokens", "token_ids", "restored"])
                at += len(texts)

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column), F.col(text_column))
    return rows.mapInArrow(encode, f"__id {kind}, n_tokens bigint, token_ids array<int>, restored boolean").withColumnRenamed("__id", id_column)


def decode_texts(tokens: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """Per row: its id and ``text``, decoded from ``ids_column``; NULL lists give NULL."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            lists = pa.array(batch.column(1).to_pylist(), pa.list_(pa.int32()))
            found = tokenizer.decode(pc.fill_null(lists, pa.scalar([], lists.type)))
            texts = [None if ids is None else raw.decode(errors="replace") for ids, raw in zip(lists, found.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["__id", "text"])

    kind = tokens.schema[id_column].dataType.simpleString()
    return tokens.select(id_column, ids_column).mapInArrow(decode, f"__id {kind}, text string").withColumnRenamed("__id", id_column)


def model_bytes(folder: str | None = None) -> bytes:
    """The model file's bytes from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with a check that decoding restores its text."""
    return encode_texts(spark.read.parquet(table_path(folder, "documents")), model_bytes())
