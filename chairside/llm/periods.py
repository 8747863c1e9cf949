"""Stretches of a text in which the same words come round again and again.

Short periods are found by comparing the words with themselves some places on. For longer
ones the text is looked at in growing scales. At each scale every block of words has a
hash, and the smallest hash of each window marks its place. Inside a stretch with period q
the marks repeat q words on, and no block as long as the period occurs in between. So each
two neighbouring marks with equal blocks, as far apart as the scale's periods, are a seed,
which is extended word by word in both directions.

A text is never split: tasks work through whole texts, some megabyte at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.words import mix, text_chunks

LEAST_WORDS = 24
LEAST_TURNS = 3
SCANNED_PERIODS = 12
"""Periods up to this are found by direct comparison, longer ones by marks."""

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` are equal."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        stop = min(n, at + step)
        differing = a[at:stop] != b[at:stop]
        if differing.any():
            return at + int(differing.argmax())
        at, step = stop, 2 * step
    return n


def _by_comparison(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """(start, end) of all longest stretches with the period."""
    same = np.flatnonzero(words[period:] == words[:-period])
    breaks = np.flatnonzero(np.diff(same) != 1)
    first, last = np.append(0, breaks + 1), np.append(breaks, len(same) - 1)
    if len(same):
        enough = same[last] - same[first] + 1 + period >= max(LEAST_WORDS, LEAST_TURNS * period)
        yield from zip(same[first[enough]].tolist(), (same[last[enough]] + 1 + period).tolist(), strict=True)


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value of every window of ``width`` neighbours."""
    held = 1
    while 2 * held <= width:
        values = choose(values[:-held], values[held:])
        held *= 2
    rest = width - held
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def _seeds(blocks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold the smallest block of some window, each with the distance to the
    next such place with an equal block."""
    if len(blocks) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.zeros(len(blocks) + window - 1, np.uint64)
    least[window - 1:len(blocks)] = _over_windows(np.minimum, blocks, window)
    marks = np.flatnonzero(_over_windows(np.maximum, least, window) == blocks)
    marks = marks[np.argsort(blocks[marks], kind="stable")]
    equal = blocks[marks[1:]] == blocks[marks[:-1]]
    return marks[:-1][equal], np.diff(marks)[equal]


def _by_marks(words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of stretches with longer periods, which ascend by scale.

    ``begins`` are the first words of texts that follow each other by ascending length.
    """
    lengths = np.diff(np.append(begins, len(words)))
    hashes, held, cut = mix(words.view(np.uint64) + np.uint64(1)), 1, 0
    below = SCANNED_PERIODS
    while True:
        long_enough = begins[lengths > LEAST_TURNS * (below + 1)]
        if not len(long_enough):
            return
        hashes, cut = hashes[long_enough[0] - cut:], int(long_enough[0])
        size = below + below // 2
        while 2 * held <= size:
            hashes = mix(hashes[:-held] * np.uint64(0x9E3779B97F4A7C15) + hashes[held:])
            held *= 2
        rest = size - held
        blocks = mix(hashes[:len(hashes) - rest] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[rest:])
        # A block and a window, seen twice one period apart, fit into the turns of any run of this scale.
        places, periods = _seeds(blocks, (LEAST_TURNS - 1) * (below + 1) - size + 1)
        wanted = (periods > below) & (periods <= size)
        places, periods = places[wanted] + cut, periods[wanted]
        order = np.lexsort((places, periods))
        covered = (0, 0)
        for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if covered[0] == period and place < covered[1]:
                continue
            start = place - _agreement(words[:place][::-1], words[:place + period][::-1])
            end = place + period + _agreement(words[place:], words[place + period:])
            covered = period, end - period
            if end - start >= max(LEAST_WORDS, LEAST_TURNS * period):
                yield start, end, period
        below = size


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, all its runs (start, length, period) by start and
    period.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_TURNS`` turns of its smallest
    period, and no neighbouring word continues it. Runs may overlap.
    """
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    numbers = defaultdict(count().__next__)
    parts, begins, at = [], [], 0
    for i in order:
        begins.append(at)
        # Each text ends with a number of its own, which no run can hold.
        parts.append(np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i])))
        parts.append(np.array([-1 - i]))
        at += len(texts[i]) + 1
    words, begins = np.concatenate([*parts, np.zeros(0, np.int64)]), np.array(begins, np.int64)
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SCANNED_PERIODS, len(words) - 1) + 1):
        for stretch in _by_comparison(words, period):
            found.setdefault(stretch, period)
    # A multiple of a run's period gives the same stretch again, always later.
    for start, end, period in _by_marks(words, begins):
        found.setdefault((start, end), period)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in found.items():
        text = int(np.searchsorted(begins, start, side="right")) - 1
        runs[order[text]].append((start - int(begins[text]), end - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run only repeats, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``: the periodic runs of its text and
    the text with only the first turn of each.

    Words are maximal runs of characters other than the space and the control characters
    tab to carriage return, and are compared exactly. A NULL or empty text has no runs and
    collapses to an empty one. Repeated rows stay repeated and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words = [text.split() for text in texts]
                runs = find_runs(words)
                collapsed = [_collapse(*pair) for pair in zip(words, runs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(runs, _RUNS),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with the most turns (the first of
    equals; NULLs without any), and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    most = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("most.start").alias("start"),
        F.col("most.length").alias("length"), F.col("most.period").alias("period"),
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
