"""Groups of documents whose word-shingle sets are similar, found by an exact prefix join.

1. Documents with the same set are one node. A node with more shingles of its own than a
   similar partner may lack is left alone; only the few others go on.
2. Their shingles are ordered by document frequency, rarest first. A node's prefix is as
   long as needed for any similar node to share a signature with it: single shingles while
   they are rare, pairs of shingles from one class once they are frequent, with the prefix
   extended by what the pairs cost. Nodes meet only in arenas of similar size.
3. Nodes connected by shared signatures form families. Families are cut into blocks, every
   two blocks are compared in one task, and only links that join groups leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.words import WordHasher, mix, shingles
from chairside.operators.components import component_roots
from chairside.session import work_root

RARE = 64
"""A shingle in at most this many nodes is indexed by itself."""
BLOCK = 1000
BROADCAST_NODES = 2_000_000
"""Up to so many nodes (16 bytes each) are sent to the texts; the texts are shuffled beyond."""
COUNTED_SHARE = 3
"""One in so many shingles, by hash, is looked at when nodes without partners are ruled out."""


def _sets(batch: pa.RecordBatch, hasher: WordHasher, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text of a batch, in order."""
    for words in hasher.chunks(batch.column("text")):
        runs, counts = shingles(words, width)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends, strict=True):
            yield np.unique(runs[start:end])


def _node(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)])
                                                                .astype(np.uint64).view(np.int64)))


def shingle_nodes(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, node) of every row: equal sets have equal nodes, empty ones none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            own = [(len(s), _node(s) if len(s) else None) for s in _sets(batch, hasher, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in own], pa.int64()),
                 pa.array([key for _, key in own], pa.int64())], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def _private_shingles(docs: DataFrame, width: int) -> DataFrame:
    """(node, n_private): how many of the looked-at shingles no other node has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found, owners = [], []
            for own in _sets(batch, hasher, width):
                part = own[own % np.uint64(COUNTED_SHARE) == 0]
                found.append(part.view(np.int64))
                owners.append(np.full(len(part), _node(own)) if len(part) else np.zeros(0, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))], ["shingle", "node"])

    return (docs.select("text").mapInArrow(run, "shingle long, node long")
            .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
            .filter("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("n_private")))


def _signatures(rows: DataFrame, percent: int) -> DataFrame:
    """(signature, node) for nodes (node, n_shingles, frequencies, shared) whose shared
    shingles are ordered by frequency and hash."""
    step = -np.log(percent / 100 - 1e-4)

    def of(n: int, frequencies: np.ndarray, shared: np.ndarray, arena: int) -> list[int]:
        needed = n * (100 - percent) // 100 + 1 - (n - len(shared))
        classes = max(1, int(np.exp(step * arena) * (100 - percent) / 400))
        held: dict[int, list[int]] = {}
        out = []
        for frequency, shingle in zip(frequencies.tolist(), shared.tolist(), strict=True):
            if needed <= 0:
                break
            if frequency <= RARE:
                out.append(shingle)
                needed -= 1
                continue
            earlier = held.setdefault(shingle % classes, [])
            out += [shingle * 3 + before * 5 & 0x7FFFFFFFFFFFFFFF for before in earlier]
            needed -= bool(earlier)
            earlier.append(shingle)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frequencies, shared = batch.column("frequencies"), batch.column("shared")
            for i, (node, n) in enumerate(zip(batch.column("node").to_pylist(), batch.column("n_shingles").to_pylist(),
                                              strict=True)):
                own = frequencies[i].values.to_numpy(), shared[i].values.to_numpy()
                arena = int(np.log(n) / step)
                found = [mix(np.array(of(n, *own, a), np.int64).view(np.uint64) + np.uint64(a * 0x9E3779B97F4A7C15
                                                                                          & 0xFFFFFFFFFFFFFFFF))
                         for a in (arena, arena + 1)]
                signatures = np.unique(np.concatenate(found)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(np.full(len(signatures), node))],
                                                 ["signature", "node"])

    return rows.select("node", "n_shingles", "frequencies", "shared").mapInArrow(run, "signature long, node long")


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Similar pairs (a, b) that connect all groups of similar nodes in the table."""
    table = table.combine_chunks()
    nodes = table.column("node").to_numpy()
    sets = table.column("shingles").combine_chunks()
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets)
    _, token = np.unique(sets.values.to_numpy()[offsets[0]:offsets[-1]], return_inverse=True)
    owner = np.repeat(np.arange(len(nodes)), sizes)
    # Postings of every shingle hold node numbers in ascending order; rank is a node's place in one.
    order = np.argsort(token, kind="stable")
    holders = owner[order]
    starts = np.searchsorted(token[order], np.arange(token.max(initial=-1) + 2))
    rank = np.empty(len(token), np.int64)
    rank[order] = np.arange(len(token)) - starts[token[order]]
    group = np.arange(len(nodes))
    out = []
    for x, (start, end) in enumerate(pairwise(offsets - offsets[0])):
        before, first = rank[start:end], starts[token[start:end]]
        at = np.repeat(first - np.cumsum(before) + before, before) + np.arange(before.sum())
        common = np.bincount(holders[at], minlength=x)[:x]
        similar = np.flatnonzero(100 * common >= percent * (sizes[x] + sizes[:x] - common))
        for y in similar:
            if group[y] != group[x]:
                out.append((nodes[y], nodes[x]))
                group[group == group[x]] = group[y]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def _similar_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of checkpointed ``sets`` (node, n_shingles, shingles)."""
    tokens = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    frequencies = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency")).filter("frequency > 1")
    shared = (tokens.join(frequencies, "shingle").groupBy("node", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("own"))
              .select("node", "n_shingles", F.col("own.frequency").alias("frequencies"),
                      F.col("own.shingle").alias("shared")))
    index = _signatures(shared, percent).checkpoint()
    heads = (index.groupBy("signature").agg(F.min("node").alias("head"), F.max("node").alias("last"))
             .filter("head < last").select("signature", "head"))
    families = component_roots(index.join(heads, "signature").select(F.col("node").alias("a"), F.col("head").alias("b")))
    members = families.union(families.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Small families share packs of about a block; each member of a large one goes to all block pairs of its block.
    packs = 1 + sets.count() // BLOCK
    block, other = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.col("other")
    placed = (members.join(sizes, "root").withColumn("block", block)
              .select("node", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(packs)))
                      .otherwise(F.col("root")).alias("pack"), "blocks", "block",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .filter((F.col("blocks") < 3) | (other != F.col("block")))
              .select("node", "pack", F.when(F.col("blocks") < 3, 0).otherwise(F.least("block", other)).alias("i"),
                      F.when(F.col("blocks") < 3, 0).otherwise(F.greatest("block", other)).alias("j")).distinct())
    return (placed.join(sets.select("node", "shingles"), "node").groupBy("pack", "i", "j")
            .applyInArrow(lambda table: _links(table, percent), "a long, b long"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two rows are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent``; ``component_id`` is the smallest doc_id that links reach. Texts
    that are NULL or have no words have no shingles and no links. Rows without an id have
    no component. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    rows = shingle_nodes(docs, width).checkpoint()
    nodes = (rows.filter("doc_id is not null and node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles")))
    # Different sets are never similar enough below the first size; the second is what a partner may lack.
    open_nodes = (nodes.filter(F.col("n_shingles") * (100 - percent) >= percent)
                  .join(_private_shingles(docs.filter("doc_id is not null"), width), "node", "left")
                  .filter(F.coalesce("n_private", F.lit(0)) <= F.floor(F.col("n_shingles") * (100 - percent) / 100))
                  .select(F.col("least_id").alias("doc_id"), F.col("node").alias("wanted")).checkpoint())
    if open_nodes.count() <= BROADCAST_NODES:
        open_nodes = F.broadcast(open_nodes)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            kept = [(wanted, own) for wanted, own in zip(batch.column("wanted").to_pylist(),
                                                         _sets(batch, hasher, width), strict=True)
                    if _node(own) == wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node for node, _ in kept], pa.int64()), pa.array([len(s) for _, s in kept], pa.int64()),
                 _lists([s for _, s in kept])], ["node", "n_shingles", "shingles"])

    sets = (docs.select("doc_id", "text").join(open_nodes, "doc_id").select("wanted", "text")
            .mapInArrow(sets_of, "node long, n_shingles long, shingles array<long>").dropDuplicates(["node"]).checkpoint())
    roots = component_roots(_similar_pairs(sets, percent))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Only nodes with a link need their group's smallest id; the others have it already.
    smallest = (grouped.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root")
                .agg(F.min("least_id").alias("group_id")))
    found = grouped.join(smallest, "root", "left").select(
        "node", F.coalesce("group_id", "least_id").alias("component_id"))
    return rows.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def run_similar_groups(spark: SparkSession, folder: str, width: int = 4, percent: int = 85) -> DataFrame:
    """Similarity groups of the documents in ``folder``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), width, percent)
