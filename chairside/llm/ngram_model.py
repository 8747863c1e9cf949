"""A bigram language model in a log-frequency Bloom filter, and unigram scores.

Word and word-pair counts are merged in hash buckets, whose number grows with the text.
Every bucket fills its own segment of the filter, which holds for every n-gram the entries
(n-gram, 1) .. (n-gram, level), where the level is the rounded logarithm of its count; a
count is read back by probing levels until one is missing. A filter of up to
``max_filter_bits`` is broadcast. A larger one stays spread out: packs of texts send their
distinct n-grams to the segments and get the levels back.

The unigram score is exact. Counts of words that make up at least one in 2**20 of all
tokens (so at most 2**20 words) are broadcast, and all other words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.words import WordHasher, Words, mix
from chairside.session import work_root

END = np.uint64(0x2545F4914F6CDD1D)
BASE = 1.5
BITS_PER_ENTRY, PROBES = 10, 5
MAX_FILTER_BITS = 1 << 30
BUCKET_BYTES = 32 << 20
"""Text for which a hash bucket is made, if there are not more buckets anyway."""
PACK_BYTES = 8 << 20
"""Text that asks for the levels of its n-grams at once."""
FREQUENT_SHARE = 1 << 20
PAIR_WEIGHT = 0.2
FLUSH_TOKENS = 2 << 20


class Model(NamedTuple):
    tokens: int
    distinct: int
    frequent: tuple[np.ndarray, np.ndarray]
    """Hashes, sorted, and counts of the frequent words."""
    segments: list[np.ndarray] | None
    """Filter bits of each hash bucket, packed; None if they are too many to broadcast."""


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, an end token after each text, and the hash of each pair
    of a token and the one before it (the first follows an end)."""
    tokens = np.insert(words.hashes, np.cumsum(words.counts), END)
    return tokens, mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(0xD1342543DE82EF95) + tokens)


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


def _count_of(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, BASE ** (levels - 0.5), 0.0)


def _split(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Where each of the 2**depth buckets begins and ends in sorted hashes."""
    return np.append(np.searchsorted(hashes, np.arange(1 << depth, dtype=np.uint64) << np.uint64(64 - depth)), len(hashes))


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def _merged(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(hashes, return_inverse=True)
    return keys, np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """One row for each hash bucket: hashes and counts of its words, their number and total,
    and the filter segment of all its words and pairs. There are 2**depth buckets."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = max(4, int(np.ceil(np.log2(max(4 * partitions, _text_bytes(docs) / BUCKET_BYTES)))))

    def by_bucket(size: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
        edges = _split(hashes, depth)
        filled = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(filled), size, np.int32)), pa.array(filled.astype(np.int32)),
             pa.array([hashes[edges[b]:edges[b + 1]].tobytes() for b in filled], pa.binary()),
             pa.array([counts[edges[b]:edges[b + 1]].astype(np.uint32).tobytes() for b in filled], pa.binary())],
            ["size", "bucket", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words, pairs, held = WordHasher(), [], [], 0
        for batch in batches:
            for chunk in hasher.chunks(batch.column("text")):
                own, two = _with_ends(chunk)
                words.append(own)
                pairs.append(two)
                held += len(own)
                if held > FLUSH_TOKENS:
                    yield by_bucket(1, words)
                    yield by_bucket(2, pairs)
                    words, pairs, held = [], [], 0
        if held:
            yield by_bucket(1, words)
            yield by_bucket(2, pairs)

    def merge(table: pa.Table) -> pa.Table:
        size = table.column("size").to_numpy()
        (words, number), (pairs, pair_number) = (
            _merged(np.frombuffer(b"".join(part.column("hashes").to_pylist()), np.uint64),
                    np.frombuffer(b"".join(part.column("counts").to_pylist()), np.uint32))
            for part in (table.filter(pa.array(size == n)) for n in (1, 2)))
        segment = _segment(np.concatenate([words, pairs]), _levels(np.concatenate([number, pair_number])))
        return pa.table({"bucket": table.column("bucket")[:1], "depth": pa.array([depth], pa.int32()),
                         "hashes": [words.tobytes()], "counts": [number.tobytes()],
                         "total": [int(number.sum())], "distinct": [len(words)], "bits": [segment.tobytes()]})

    rows = docs.select("text").mapInArrow(count, "size int, bucket int, hashes binary, counts binary")
    return rows.groupBy("bucket").applyInArrow(
        merge, "bucket int, depth int, hashes binary, counts binary, total long, distinct long, bits binary")


def _places(hashes: np.ndarray, level: int | np.ndarray, sizes) -> Iterator[np.ndarray]:
    """The bit positions of the entries (hash, level) in segments of the given sizes."""
    first = mix(hashes + np.asarray(level, np.uint64) * np.uint64(0xA24BAED4963EE407))
    step = (first >> np.uint64(33)) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) % sizes).astype(np.int64)


def _segment(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The packed bits of a filter segment with all levels of the given n-grams."""
    size = max(64, int(levels.sum()) * BITS_PER_ENTRY + 7 & ~7)
    held = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(hashes[levels >= level], level, np.uint64(size)):
            held[place] = True
    return np.packbits(held)


def _held_levels(hashes: np.ndarray, bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The level of each n-gram, 0 for those not held, in the segment that starts at its
    bit of ``starts`` and has its number of ``sizes`` bits."""
    level = np.zeros(len(hashes), np.uint8)
    left = np.arange(len(hashes))
    for next_level in range(1, 200):
        held = np.ones(len(left), bool)
        for place in _places(hashes[left], next_level, sizes[left]):
            at = starts[left] + place
            held &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        left = left[held]
        if not len(left):
            break
        level[left] = next_level
    return level


def fit(counts: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> Model:
    """The model of checkpointed ``count_ngrams`` rows."""
    tokens, distinct, size, depth = (n or 0 for n in counts.agg(
        F.sum("total"), F.sum("distinct"), F.sum(F.octet_length("bits").cast("long")), F.max("depth")).first())
    floor = max(1, tokens // FREQUENT_SHARE)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, own in zip(batch.column("hashes"), batch.column("counts"), strict=True):
                number = np.frombuffer(own.as_py(), np.int64)
                kept = number >= floor
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.frombuffer(hashes.as_py(), np.uint64)[kept].tobytes()]),
                     pa.array([number[kept].tobytes()])], ["hashes", "counts"])

    common = counts.select("hashes", "counts").mapInArrow(
        frequent, "hashes binary, counts binary").collect()
    words = np.frombuffer(b"".join(row.hashes for row in common), np.uint64)
    number = np.frombuffer(b"".join(row.counts for row in common), np.int64)
    order = np.argsort(words)
    segments = None
    if size * 8 <= max_filter_bits:
        filled = {row.bucket: np.frombuffer(row.bits, np.uint8) for row in counts.select("bucket", "bits").collect()}
        segments = [filled.get(b, np.zeros(8, np.uint8)) for b in range(1 << max(4, depth))]
    return Model(tokens, distinct, (words[order], number[order]), segments)


class Reader:
    """Probes a broadcast filter for many n-grams at once."""

    def __init__(self, model: Model) -> None:
        self._sizes = np.array([8 * len(s) for s in model.segments], np.uint64)
        self._starts = np.concatenate([[0], np.cumsum(self._sizes.astype(np.int64))])
        self._bits = np.concatenate(model.segments)
        self._shift = np.uint64(64 - int(np.log2(len(model.segments))))

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The rounded count of each n-gram, 0 for those not in the filter."""
        segment = (hashes >> self._shift).astype(np.int64)
        return _count_of(_held_levels(hashes, self._bits, self._starts[segment], self._sizes[segment]))


def _distinct_ngrams(hasher: WordHasher, texts: pa.Array) -> np.ndarray:
    """Sorted hashes of all words and pairs of the texts."""
    parts = [np.unique(np.concatenate(_with_ends(chunk))) for chunk in hasher.chunks(texts)]
    return np.unique(np.concatenate(parts))


def _looked_up(packed: DataFrame, counts: DataFrame) -> DataFrame:
    """(pack, bucket, levels): the levels of the distinct n-grams of every pack of texts, in
    the order of their hashes, read in the filter segments where they lie."""
    depth = counts.agg(F.max("depth")).first()[0]

    def ask(table: pa.Table) -> pa.Table:
        hashes = _distinct_ngrams(WordHasher(), table.column("text").combine_chunks())
        edges = _split(hashes, depth)
        filled = np.flatnonzero(np.diff(edges))
        return pa.table({"pack": pa.array([table.column("pack")[0].as_py()] * len(filled), pa.int64()),
                         "bucket": pa.array(filled, pa.int32()),
                         "hashes": pa.array([hashes[edges[b]:edges[b + 1]].tobytes() for b in filled], pa.binary())})

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        bits = np.frombuffer(segment.column("bits")[0].as_py() if segment.num_rows else bytes(8), np.uint8)
        levels = []
        for row in asked.column("hashes"):
            hashes = np.frombuffer(row.as_py(), np.uint64)
            levels.append(_held_levels(hashes, bits, np.zeros(len(hashes), np.int64),
                                       np.full(len(hashes), 8 * len(bits), np.uint64)).tobytes())
        return pa.table({"pack": asked.column("pack"), "bucket": asked.column("bucket"), "levels": pa.array(levels, pa.binary())})

    asked = packed.groupBy("pack").applyInArrow(ask, "pack long, bucket int, hashes binary")
    return asked.groupBy("bucket").cogroup(counts.select("bucket", "bits").groupBy("bucket")).applyInArrow(
        answer, "pack long, bucket int, levels binary")


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text); a NULL text is an empty one.

    ``base_score`` is the exact unigram log10 probability, ``score`` the bigram model's.
    Repeated rows are scored each by itself.
    """
    work_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spread = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    floor = max(1, model.tokens // FREQUENT_SHARE)

    def rate(batches: Iterator[pa.RecordBatch], read: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        known, number = shared.value.frequent
        for batch in batches:
            for chunk in hasher.chunks(batch.column("text")):
                tokens, pairs = _with_ends(chunk)
                ends = np.cumsum(chunk.counts + 1)
                text = np.repeat(np.arange(len(ends)), chunk.counts + 1)
                words, at = np.unique(tokens, return_inverse=True)
                slot = np.searchsorted(known, words).clip(0, max(0, len(known) - 1))
                exact = np.where(known[slot] == words, number[slot], 0) if len(known) else np.zeros(len(words))
                base = np.where(exact > 0, np.log10(exact + 0.5) - spread, 0.0)[at]
                near = read(words)
                single = (near + 0.5) / 10 ** spread
                both, pair_at = np.unique(pairs, return_inverse=True)
                before = np.concatenate([near[at[ends[0] - 1:ends[0]]], near[at[:-1]]])
                follow = np.minimum(1.0, read(both)[pair_at] / np.maximum(before, 1.0))
                model_score = np.log10(np.minimum(1.0, PAIR_WEIGHT * follow + (1 - PAIR_WEIGHT) * single[at]))
                rare = exact[at] == 0
                order = np.flatnonzero(rare)
                splits = np.searchsorted(text[order], np.arange(len(ends) + 1)).astype(np.int32)
                sums = [np.bincount(text, weights=w, minlength=len(ends)) for w in (~rare, base, model_score)]
                rows = slice(chunk.first, chunk.first + len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row")[rows], batch.column("doc_id")[rows],
                     pa.array(chunk.counts + 1, pa.int64()), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(splits), pa.array(tokens[order].view(np.int64)))],
                    ["_row", "doc_id", "n_tokens", "n_frequent", "frequent_score", "score", "rare"])

    def rate_with_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rate(batches, Reader(shared.value).counts)

    def rate_pack(texts: pa.Table, answers: pa.Table) -> pa.Table:
        batch = pa.RecordBatch.from_arrays([texts.column(c).combine_chunks() for c in ("_row", "doc_id", "text")],
                                           ["_row", "doc_id", "text"])
        hashes = _distinct_ngrams(WordHasher(), batch.column("text"))
        number = _count_of(np.frombuffer(b"".join(answers.sort_by("bucket").column("levels").to_pylist()), np.uint8))
        return pa.Table.from_batches(rate([batch], lambda asked: number[np.searchsorted(hashes, asked)]))

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, own in zip(batch.column("hashes"), batch.column("counts"), strict=True):
                number = np.frombuffer(own.as_py(), np.int64)
                kept = number < floor
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(hashes.as_py(), np.int64)[kept]), pa.array(number[kept])],
                    ["word", "count"])

    columns = ("_row long, doc_id long, n_tokens long, n_frequent long, frequent_score double, score double, "
               "rare array<long>")
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    if model.segments is None:
        # The texts are read twice and must keep their row numbers.
        rows = rows.checkpoint()
        packed = rows.withColumn("pack", F.pmod(F.xxhash64("_row"), F.lit(_text_bytes(rows) // PACK_BYTES + 1)))
        rated = packed.groupBy("pack").cogroup(_looked_up(packed, counts).groupBy("pack")).applyInArrow(rate_pack, columns)
    else:
        rated = rows.mapInArrow(rate_with_filter, columns)
    rated = rated.checkpoint()
    table = counts.select("hashes", "counts").mapInArrow(rare_words, "word long, count long")
    found = (rated.select("_row", F.explode("rare").alias("word")).join(table, "word")
             .groupBy("_row").agg(F.count(F.lit(1)).alias("_known"),
                                  F.sum(F.log10(F.col("count") + 0.5) - F.log10(F.lit(0.5))).alias("_more")))
    unseen = F.size("rare") * (F.log10(F.lit(0.5)) - F.lit(float(spread)))
    return rated.join(found, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + unseen + F.coalesce("_more", F.lit(0.0))).alias("base_score"), "score")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of the counts: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document under a model of those not held out."""
    work_root(docs.sparkSession)
    counts = count_ngrams(docs.filter(~held_out())).checkpoint()
    scored = score(docs, fit(counts), counts)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document in ``folder``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
