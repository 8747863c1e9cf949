"""Removal of every passage of 200 bytes or more that occurs more than once.

Sorting the suffixes at every position would move many times the text. A string of 200 bytes
is therefore looked up under its anchor, the piece of 48 bytes in it with the smallest hash.
Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a text has
one stretch of strings for about 80 of its bytes.

1. Sampled splitters partition the stretches by anchor and content; every partition is sorted.
   Equal neighbours are repeated as a whole.
2. Stretches that share only their anchor, and those at the edge of a sorted batch, whose
   neighbours are elsewhere, are compared string by string.
3. The repeated starts go back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.words import mix
from chairside.session import fresh_folder

LENGTH = 200
CHUNK_BYTES = 1 << 20
PACK = 20_000
"""About so many stretches are compared string by string in one task at a time."""
CROWD = 20_000
"""Stretches of an anchor with more than these are compared through a shuffle of their strings."""
BROADCAST_STRETCHES = 2_000_000
"""Up to so many stretches (24 bytes each) are sent to the texts; the texts are shuffled beyond."""
_BASE = 0xB5AD4ECEDA1CE2A9


class _Hashes:
    """Hashes of any strings within some bytes."""

    def __init__(self, data: bytes) -> None:
        raw = np.frombuffer(data, np.uint8)
        up, down = np.full(len(raw) + 1, _BASE, np.uint64), np.full(len(raw) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self._down = np.multiply.accumulate(down)
        self._total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[raw] * np.multiply.accumulate(up)[:-1], out=self._total[1:])

    def all(self, length: int) -> np.ndarray:
        """Of the strings of ``length`` bytes at every start."""
        return mix((self._total[length:] - self._total[:-length]) * self._down[:-length])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def _starts(ends: np.ndarray, length: int) -> np.ndarray:
    """Starts of all strings of ``length`` bytes that lie within one of the texts that end there."""
    starts = np.arange(ends[-1] if len(ends) else 0)
    return starts[starts + length <= np.repeat(ends, np.diff(ends, prepend=0))]


def stretches(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of strings, anchor and content hash of every stretch."""
    starts = _starts(ends, length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = _Hashes(data)
    piece = max(1, length * 6 // 25)
    pieces = hashes.all(piece)
    # The upper half of the hash decides, then the place, so the leftmost of equal pieces wins.
    least = pieces >> np.uint64(32) << np.uint64(32) | np.arange(len(pieces), dtype=np.uint64)
    width, seen = length - piece + 1, 1
    while seen < width:
        step = min(seen, width - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(starts) != 1)]))
    counts = np.diff(first, append=len(starts))
    begin = starts[first]
    return begin, counts, pieces[at[first]], hashes.of(begin, begin + counts - 1 + length)


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, key, start, strings) of every stretch of ``texts`` (key, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, first = [], 0, 0
            keys = batch.column("key").to_numpy()
            for i, text in enumerate(batch.column("text")):
                held.append(text.as_py().encode())
                size += len(held[-1])
                if size < CHUNK_BYTES and i < batch.num_rows - 1:
                    continue
                ends = np.cumsum([len(t) for t in held])
                start, strings, anchor, content = stretches(b"".join(held), ends, length)
                text_at = np.searchsorted(ends, start, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(keys[first + text_at]),
                     pa.array((start - np.concatenate([[0], ends])[text_at]).astype(np.int32)),
                     pa.array(strings.astype(np.int32))], ["anchor", "content", "key", "start", "strings"])
                held, size, first = [], 0, i + 1

    return texts.mapInArrow(run, "anchor long, content long, key long, start int, strings int")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, those repeated as a whole and, with their anchor, one of each
    content that has to be compared string by string."""
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content = batch.column("anchor").to_numpy(), batch.column("content").to_numpy()
        other_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        first = np.flatnonzero(other_anchor | np.concatenate([[True], content[1:] != content[:-1]]))
        copies = np.diff(first, append=len(anchor))
        group = np.cumsum(other_anchor[first]) - 1
        shared = (np.bincount(group)[group] > 1) | (group == 0) | (group == group[-1])
        whole, open_ = np.flatnonzero(np.repeat(copies > 1, copies)), first[shared]
        rows = batch.select(["key", "start", "strings"]).take(pa.array(np.concatenate([whole, open_])))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(np.concatenate([np.zeros(len(whole), np.int64), anchor[open_]]),
                                     mask=np.arange(rows.num_rows) < len(whole))], ["key", "start", "strings", "anchor"])


def _strings(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text key, start and hash of every string in a table of stretches (key, start, data)."""
    data = table.column("data").to_pylist()
    ends = np.cumsum([len(d) for d in data])
    at = _starts(ends, length)
    owner = np.searchsorted(ends, at, side="right")
    start = table.column("start").to_numpy()[owner] + at - np.concatenate([[0], ends])[owner]
    return table.column("key").to_numpy()[owner], start.astype(np.int32), _Hashes(b"".join(data)).all(length)[at]


def _repeated_strings(open_: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(key, start, strings): the repeated strings of stretches (key, start, strings, anchor)."""
    n_open = open_.count()
    folder = fresh_folder(texts.sparkSession, "stretches")
    (texts.join(F.broadcast(open_) if n_open <= BROADCAST_STRETCHES else open_, "key")
     .select("key", "start", "anchor", F.substring(F.col("text").cast("binary"), F.col("start") + 1,
                                                   F.col("strings") + (length - 1)).alias("data"))
     .dropDuplicates(["key", "start"]).write.parquet(folder))
    pieces = texts.sparkSession.read.parquet(folder)

    def within(table: pa.Table) -> pa.Table:
        key, start, hashes = _strings(table, length)
        _, kind, copies = np.unique(hashes, return_inverse=True, return_counts=True)
        found = copies[kind] > 1
        key, start = key[found], start[found]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(start) != 1)])[:len(key)])
        return pa.table({"key": key[first], "start": start[first],
                         "strings": np.diff(first, append=len(key)).astype(np.int32)})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key, start, hashes = _strings(batch, length)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(start), pa.array(hashes.view(np.int64))],
                                                 ["key", "start", "hash"])

    crowds = pieces.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor")
    found = (pieces.join(crowds, "anchor", "left_anti")
             .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_open // PACK + 1)).alias("pack"))
             .applyInArrow(within, "key long, start int, strings int"))
    strings = pieces.join(crowds, "anchor", "left_semi").mapInArrow(each, "key long, start int, hash long")
    copied = strings.groupBy("hash").count().filter("count > 1").select("hash")
    return found.union(strings.join(copied, "hash").select("key", "start", F.lit(1).alias("strings")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``.

    ``kept`` holds the UTF-8 bytes of the text that no repeated string of ``length`` bytes
    covers; a repeat may lie in the same text and may overlap. NULL texts are empty. Repeated
    rows repeat each other and so lose all passages long enough. Texts and strings are told
    apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    texts = docs.select("key", "text").filter(F.octet_length("text") >= length)
    folder = fresh_folder(spark, "repeats")
    order = ["anchor", "content", "key", "start"]
    (_stretch_rows(texts, length).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_compare_neighbours, "key long, start int, strings int, anchor long").write.parquet(folder))
    compared = spark.read.parquet(folder)
    open_ = compared.filter("anchor is not null")
    # Equal texts have one key. A stretch that is open twice stands in two of them, on both sides of a batch's edge.
    twice = open_.groupBy("key", "start", "strings").count().filter("count > 1")
    repeated = (compared.filter("anchor is null").select("key", "start", "strings")
                .union(twice.select("key", "start", "strings")).union(_repeated_strings(open_, texts, length)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    start, strings = (found.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + strings + (length - 1), -1)
                gone = np.cumsum(change) > 0
                rows.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]),
                             data[~gone[:-1]].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marks = repeated.groupBy("key").agg(F.collect_set(F.struct("start", "strings")).alias("found"))
    return docs.join(marks, "key", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of the documents in ``folder``."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
