"""The best matching documents for many search items at once.

Items ask for many of the same terms. Sets of terms that several items share are mined pair
by pair: the pair found in the most items becomes a set, which can become part of larger
sets. That gives a graph in which every item is a sum of a few sets and terms. For some
documents at a time, each term's part of the score is worked out once and each set is added
up once, for all items that share it.

Documents are read twice, for statistics and for scores. Only counts per term and the best
documents of each task are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.words import text_chunks

BLOCK_ITEMS = 1000
"""About so many items are searched for in one pass over the documents."""
SHARES = 32
"""An item's candidates from all tasks are first ranked in so many shares."""
CELLS = 1 << 21
"""About so many partial sums are held at a time."""
_FOUND = "item long, item_id long, doc_id long, score long"

# ASCII letters and digits and all bytes beyond ASCII make up terms; A-Z is folded.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32
                    for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


class Sharing(NamedTuple):
    """Items as sums. Entry i is ``entries[i]``, a term and how often it counts; the entries
    after those are ``sets`` of two earlier ones each. ``items`` lists each item's entries."""

    entries: list[tuple[bytes, int]]
    sets: list[tuple[int, int]]
    items: list[list[int]]


def share_terms(texts: list[bytes]) -> Sharing:
    """The sharing graph of the items with these texts; no two entries remain shared by two items."""
    counts = [Counter(terms_of(text)) for text in texts]
    entries = sorted({pair for own in counts for pair in own.items()})
    number = {entry: i for i, entry in enumerate(entries)}
    items = [{number[pair] for pair in own.items()} for own in counts]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for item, own in enumerate(items):
        for pair in combinations(sorted(own), 2):
            holders[pair].add(item)
    queue = [(-len(held), pair) for pair, held in holders.items() if len(held) > 1]
    heapq.heapify(queue)
    sets: list[tuple[int, int]] = []
    while queue:
        size, pair = heapq.heappop(queue)
        held = holders[pair]
        if len(held) < max(2, -size):
            # Some items have used one of the two in another set since.
            if len(held) > 1:
                heapq.heappush(queue, (-len(held), pair))
            continue
        made = len(entries) + len(sets)
        sets.append(pair)
        partners = Counter()
        for item in tuple(held):
            items[item] -= set(pair)
            for other in items[item]:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(item)
                holders[other, made].add(item)
            partners.update(items[item])
            items[item].add(made)
        held.clear()
        for other, n in partners.items():
            if n > 1:
                heapq.heappush(queue, (-n, (other, made)))
    return Sharing(entries, sets, [sorted(own) for own in items])


class Best:
    """The ``k`` highest positive scores of every item so far; equal ones by document id,
    missing ids last."""

    def __init__(self, items: int, k: int) -> None:
        self._k = k
        self._least = np.ones(items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # Item, negative score, whether the id is missing, id.

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores by item and document."""
        item, at = np.nonzero(scores >= self._least[:, None])
        rows = np.concatenate([self.rows, np.stack([item, -scores[item, at], missing[at], ids[at]])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self._k]
        last = rows[:, rank == self._k - 1]
        self._least[last[0]] = -last[1]


def _statistics(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of all their terms, and for each of ``terms``
    the number of documents with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                for text in texts:
                    words = terms_of(text)
                    totals[-2:] += bool(words), len(words)
                    totals[[terms[word] for word in terms.keys() & set(words)]] += 1
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["at", "n"])

    totals = np.zeros(len(terms) + 2, np.int64)
    # One row for each of the items' terms comes back.
    for at, n in docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """(item, item_id, doc_id, score) with at least the ``k`` best documents of each of ``items``."""
    sharing = share_terms([(item.text or "").encode() for item in items])
    terms = {term: i for i, term in enumerate(sorted({term for term, _ in sharing.entries}))}
    filled, length, frequencies = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)
    term_of = np.array([terms[term] for term, _ in sharing.entries], np.int64)
    times = np.array([n for _, n in sharing.entries], np.int64)[:, None]
    width = max(1, CELLS // (len(sharing.entries) + len(sharing.sets) + len(items)))

    def scores_of(texts: list[bytes]) -> np.ndarray:
        parts = np.zeros((len(terms), len(texts)), np.int64)
        for at, text in enumerate(texts):
            words = terms_of(text)
            own = Counter(map(terms.get, words))
            own.pop(None, None)
            if own:
                term, tf = np.array(list(own)), np.array(list(own.values()))
                m = 75 + 25 * len(words) * filled // length
                parts[term, at] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        sums = np.empty((len(term_of) + len(sharing.sets), len(texts)), np.int64)
        np.multiply(parts[term_of], times, out=sums[:len(term_of)])
        for at, (a, b) in enumerate(sharing.sets, len(term_of)):
            np.add(sums[a], sums[b], out=sums[at])
        return np.stack([sums[own].sum(axis=0) for own in sharing.items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            ids = batch.column("doc_id")
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for first, texts in text_chunks(batch.column("text")):
                for at in range(0, len(texts), width):
                    part = texts[at:at + width]
                    rows = slice(first + at, first + at + len(part))
                    best.add(scores_of(part), missing[rows], ids[rows])
        item, negative, missing, ids = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([items[i].item_id for i in item.tolist()], pa.int64()),
             pa.array(ids, mask=missing == 1), pa.array(-negative)], ["item", "item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, _FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents (doc_id, text) of every item
    (item_id, text), fewer if fewer have any term of weight in common with it.

    A document's score is the sum over the item's terms, repeats included, of the term's
    weight times its saturated frequency, in whole numbers. Equal scores rank by doc_id,
    missing ids last. Terms are runs of ASCII letters, digits and characters beyond ASCII,
    with A-Z folded. Texts that are NULL or have no terms match nothing and count nowhere.
    Repeated documents rank one by one; repeated items count once, and items that share an
    id but not the text are ranked apart. Other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    blocks = math.ceil(items.count() / BLOCK_ITEMS)
    found = docs.sparkSession.createDataFrame([], f"{_FOUND}, block int")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(_search_block(docs, own, k).withColumn("block", F.lit(block)))
    best_first = F.desc("score"), F.asc_nulls_last("doc_id")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
    for keys in (["block", "item", share], ["block", "item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).filter(
            F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
