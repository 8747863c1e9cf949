"""Ordered replay of change rows per key, for decisions that depend on running state.

A redemption is refused when the balance *at that point* is too low, and a
refusal leaves the balance alone, so a later smaller request may still pass.
That is not a running sum: every key's rows must be replayed in ``seq`` order.

The rows are hash-partitioned by key and sorted by (key, seq) inside each
partition (a secondary sort); ``mapInPandas`` then streams each partition in
Arrow batches, carrying the current key's state across batch boundaries. Memory
per task is one batch plus one key's state, whatever the size of a key's
history, and everything that does not depend on the state (field checks, code
lookups, pair checks) is decided beforehand by column expressions.

Within a batch each key's run of rows is processed with numpy rather than row by
row: only accepted rows change the state, and the next accepted row is the first
later row whose value is at most a threshold that only ever falls (a balance
that only shrinks). :class:`ForwardSearch` finds each next acceptance by scanning
block minima forward without revisiting a block, so a run costs about one pass
over its rows plus a little per acceptance.

A key with very many rows is cut into pieces by ``seq``, which are replayed at the
same time, each from a guessed opening state. A piece also tells how far its opening
balance may be off without changing any decision. So the pieces can be chained
afterwards, and only those whose guess was too far off are replayed again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.session import work_root

NEVER = np.iinfo(np.int64).max

HOT_ROWS = 1_000_000
"""Rows of one key beyond which its replay is spread over several tasks."""


class ForwardSearch:
    """First index at or after a moving start whose value is at most a threshold,
    for thresholds that never rise and starts that never move back."""

    def __init__(self, values: np.ndarray, block: int = 512):
        self.values = values
        self.block = block
        self.n = len(values)
        self.mins = (np.minimum.reduceat(values, np.arange(0, self.n, block)) if self.n
                     else np.empty(0, dtype=values.dtype))
        self.skip = 0  # blocks before this one hold no value at or under any later threshold

    def next(self, start: int, threshold: int) -> int:
        if start >= self.n:
            return -1
        first = start // self.block
        end = min((first + 1) * self.block, self.n)
        hit = np.flatnonzero(self.values[start:end] <= threshold)
        if hit.size:
            return start + int(hit[0])
        b = max(first + 1, self.skip)
        width = 64
        while b < len(self.mins):
            window = self.mins[b:b + width]
            found = np.flatnonzero(window <= threshold)
            if found.size:
                b += int(found[0])
                self.skip = b
                lo = b * self.block
                seg = self.values[lo:min(lo + self.block, self.n)]
                return lo + int(np.flatnonzero(seg <= threshold)[0])
            b += len(window)
            width *= 2
        self.skip = len(self.mins)
        return -1


class Machine:
    """Replay logic for one kind of key, working on numpy arrays of a whole batch.

    ``prepare`` turns a batch into named arrays once; ``start`` gives the opening
    state of the key whose first row is at index ``i``; ``process`` replays the rows
    ``lo:hi`` of one key, writing into the output arrays made by ``outputs``, and
    returns the new state; ``finish`` turns the output arrays into a DataFrame.
    Short runs go through a plain loop, long ones through vectorised code.

    A state is a tuple; its number at index ``balance`` decides about refusals. ``room``
    tells by how much that number could have been lower and higher before the rows
    ``lo:hi`` with every decision the same.
    """

    short_run = 32
    balance = 0
    repeats = False  # whether rows of one key may be equal in the order

    def prepare(self, pdf: pd.DataFrame) -> dict:
        raise NotImplementedError

    def outputs(self, n: int) -> dict:
        raise NotImplementedError

    def start(self, cols: dict, i: int) -> object:
        raise NotImplementedError

    def process(self, state, cols: dict, lo: int, hi: int, out: dict) -> object:
        raise NotImplementedError

    def room(self, state, cols: dict, lo: int, hi: int, out: dict) -> tuple[int, int]:
        raise NotImplementedError

    def finish(self, cols: dict, out: dict) -> pd.DataFrame:
        raise NotImplementedError


def replay(df: DataFrame, key: str, order: str, machine: Machine, schema: str,
           partitions: int | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Replay ``df`` per ``key`` in ``order`` through ``machine``; one output row per input row.

    Keys with more than ``hot_rows`` rows are replayed in pieces, with the same result.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cols, out, _ in _replayed(batches, key, order, machine):
            yield machine.finish(cols, out)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.repartition(n, key).sortWithinPartitions(key, order).mapInPandas(run, schema)

    work_root(df.sparkSession)
    hot = df.groupBy(key).count().filter(F.col("count") > hot_rows).select(key).checkpoint()
    if hot.isEmpty():
        return whole(df)
    # At most one key in ``hot_rows`` rows is hot, so the list of them is short.
    pieces = (df.join(F.broadcast(hot), key).repartitionByRange(n, key, order).sortWithinPartitions(key, order)
              .withColumn("_piece", F.spark_partition_id()).checkpoint())
    opened = pieces.join(F.broadcast(_openings(pieces, key, order, machine)), [key, "_piece"])
    return whole(df.join(F.broadcast(hot), key, "left_anti")).unionByName(opened.mapInPandas(run, schema))


def _replayed(batches: Iterator[pd.DataFrame], key: str, order: str, machine: Machine) -> Iterator[tuple]:
    """Replay sorted batches. Yields per batch its arrays, its outputs and its runs of rows
    with one key: (key, first row, end, state before, state after).

    A key opens with the state that ``machine`` finds in its first row, or with the one
    written in the column ``_start``, if there is one.
    """
    current = state = last = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[key].to_numpy()
        seqs = pdf[order].to_numpy()
        same = keys[1:] == keys[:-1]
        ok = (keys[1:] > keys[:-1]) | (same & (seqs[1:] > seqs[:-1]))
        first = last is None or (keys[0], seqs[0]) > last
        if machine.repeats:
            ok, first = ok | (same & (seqs[1:] == seqs[:-1])), first or (keys[0], seqs[0]) == last
        if not (ok.all() and first):
            raise RuntimeError(f"replay input out of order by {key}, {order}")
        last = (keys[-1], seqs[-1])
        cols = machine.prepare(pdf)
        out = machine.outputs(len(pdf))
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(pdf)]))
        runs = []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if keys[lo] != current:
                current = keys[lo]
                state = tuple(json.loads(pdf["_start"].iloc[lo])) if "_start" in pdf else machine.start(cols, lo)
            before, state = state, machine.process(state, cols, lo, hi, out)
            runs.append((current, lo, hi, before, state))
        yield cols, out, runs


def _openings(pieces: DataFrame, key: str, order: str, machine: Machine) -> DataFrame:
    """(key, _piece, _start): the state in which each piece of a key's rows begins.

    Every round settles at least the first piece that was not settled before. Most guesses
    hold at once, as a refusal depends on the balance only within narrow limits.
    """
    key_type = f"`{key}` {pieces.schema[key].dataType.simpleString()}"
    results = f"{key_type}, _piece int, _open string, _close string, _down long, _up long"

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, found = None, {}

        def watched():
            nonlocal number
            for pdf in batches:
                if len(pdf):
                    number = int(pdf["_piece"].iloc[0])
                yield pdf

        for cols, out, runs in _replayed(watched(), key, order, machine):
            for name, lo, hi, before, after in runs:
                down, up = machine.room(before, cols, lo, hi, out)
                begun, _, least_down, least_up = found.get(name, (before, None, NEVER, NEVER))
                found[name] = begun, after, min(down, least_down), min(up, least_up)
        if not found:
            return
        yield pd.DataFrame([(name, number, json.dumps(begun), json.dumps(after), down, up)
                            for name, (begun, after, down, up) in found.items()],
                           columns=[key, "_piece", "_open", "_close", "_down", "_up"])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_piece", ignore_index=True)
        state, starts, again = None, [], []
        for begun, after, down, up in zip(pdf["_open"], pdf["_close"], pdf["_down"], pdf["_up"]):
            begun, after = json.loads(begun), json.loads(after)
            state = begun if state is None else state
            off = state[machine.balance] - begun[machine.balance]
            holds = -down <= off <= up and all(a == b for a, b in zip(state, begun) if not isinstance(a, int))
            starts.append(json.dumps(state))
            again.append(not holds)
            moved = [end + now - then if isinstance(end, int) else end for end, now, then in zip(after, state, begun)]
            # Without a result that holds, the state is a guess: moved as before, or left alone.
            state = moved if holds or moved[machine.balance] >= 0 else state
        return pdf.assign(_start=starts, _again=again)

    known = pieces.mapInPandas(measure, results)
    while True:
        chained = known.groupBy(key).applyInPandas(chain, f"{results}, _start string, _again boolean").checkpoint()
        wrong = chained.filter("_again").select(key, "_piece", "_start")
        if wrong.isEmpty():
            return chained.select(key, "_piece", "_start")
        known = (chained.filter("not _again").drop("_start", "_again")
                 .unionByName(pieces.join(F.broadcast(wrong), [key, "_piece"]).mapInPandas(measure, results)))


def cents(col) -> Column:
    """Money as a whole number of cents (exact for decimal(18,2))."""
    return (F.col(col) * 100).cast("long") if isinstance(col, str) else (col * 100).cast("long")


def from_cents(col: str) -> Column:
    return (F.col(col).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def after_each(n: int, steps: list[int], values: list[int], start: int) -> np.ndarray:
    """Per row of a run, the value set by the last step at or before it (``start`` before any)."""
    if not steps:
        return np.full(n, start, dtype=np.int64)
    table = np.concatenate(([start], np.asarray(values, dtype=np.int64)))
    return table[np.searchsorted(np.asarray(steps), np.arange(n), side="right")]


def nullable(values: np.ndarray, missing: np.ndarray) -> pd.arrays.IntegerArray:
    """A nullable 64-bit integer column from values and a mask of missing entries."""
    return pd.arrays.IntegerArray(values.astype(np.int64), missing.astype(bool))
