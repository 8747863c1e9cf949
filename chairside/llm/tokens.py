"""Byte-level BPE token ids for whole texts, and back.

The vocabulary is a rank file: one base64 byte string and its rank per line. It is
serialised as a sentencepiece BPE model in which every byte stands for one letter
and a piece's score is its negative rank, so that sentencepiece merges the same
pairs in the same order. Text is first cut by a split pattern, and each piece of it
is encoded on its own; decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 1 << 17
BATCH_BYTES = 8 << 20

# One letter per byte value; none of them is white space to sentencepiece.
LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(text) for text, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of the vocabulary."""
    pieces = [_field(1, text.decode("latin-1").translate(LETTERS).encode()) + _field(2, -float(rank))
              for rank, text in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    unset = (1 << 64) - 1  # -1: the model has no such control piece
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(vocabulary))
               + b"".join(_field(number, unset) for number in (41, 42, 43)))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class PieceEncoder:
    """Encodes texts to packed little-endian 32-bit ids, remembering recent pieces."""

    def __init__(self, vocabulary: list[bytes], pattern: str) -> None:
        self._split = regex.compile(pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(vocabulary))
        self._whole = {text: struct.pack("<I", rank) for rank, text in enumerate(vocabulary)}
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        pieces = self._split(text)
        missing = {piece for piece in set(pieces) if piece not in self._known}
        if missing:
            if len(self._known) > CACHED_PIECES:
                self._known.clear()
                missing = set(pieces)
            self._learn(missing)
        return b"".join(map(self._known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        merged = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self._whole:
                self._known[piece] = self._whole[raw]
            else:
                merged.append((piece, raw.decode("latin-1").translate(LETTERS)))
        ids = self._model.encode([letters for _, letters in merged], num_threads=1)
        for (piece, _), own in zip(merged, ids, strict=True):
            self._known[piece] = struct.pack(f"<{len(own)}I", *own)


@cache
def _encoder(vocabulary: tuple[bytes, ...], pattern: str) -> PieceEncoder:
    return PieceEncoder(list(vocabulary), pattern)


def _convert(batches: Iterator[pa.RecordBatch], source: str, name: str, function) -> Iterator[pa.RecordBatch]:
    """Replace the column ``source`` by the binary column ``name``, a few megabytes at a time."""
    for batch in batches:
        column = batch.column(source)
        rest = batch.drop_columns([source])
        start, size, done = 0, 0, []
        for i in range(len(column)):
            done.append(function(column[i].as_py()))
            size += len(done[-1] or b"")
            if size > BATCH_BYTES or i == len(column) - 1:
                part = rest.slice(start, len(done))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(done, pa.binary())],
                                                 [*part.schema.names, name])
                start, size, done = i + 1, 0, []


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: tuple[bytes, ...],
                    pattern: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary, pattern)
    return _convert(batches, "text", "ids", lambda text: encoder.encode(text or ""))


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    def text_of(ids):
        return None if ids is None else b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    copied = (batch.append_column("packed", batch.column("ids")) for batch in batches)
    return _convert(copied, "packed", "bytes", text_of)


def _vocabulary(docs: DataFrame, rank_file: str):
    """The vocabulary, read where this is called, as one broadcast."""
    return docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: the text's token ids as packed
    little-endian unsigned 32-bit integers.

    A NULL or empty text has no ids. Repeated rows stay repeated and other columns are ignored.
    """
    shared = _vocabulary(docs, rank_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode_batches(batches, shared.value, pattern), "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, bytes): the byte string that the packed ``ids`` stand for.

    NULL ids give NULL. An id outside the vocabulary is an error.
    """
    shared = _vocabulary(encoded, rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode_batches(batches, shared.value), "doc_id long, ids binary, bytes binary")


def round_trip(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode(encode(docs))`` by one Python process for each task instead of two."""
    shared = _vocabulary(docs, rank_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, shared.value, pattern), shared.value),
        "doc_id long, ids binary, bytes binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return round_trip(docs, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE round trip of every document in ``folder``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)
