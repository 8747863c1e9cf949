"""Hashing of the words of whole Arrow text columns with numpy.

A word is a maximal run of bytes other than the space and the control characters
tab to carriage return; A-Z is folded to lower case. Every word gets a 64-bit hash
that depends on its bytes only, so all tasks agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of the texts ``first .. first + len(counts) - 1`` of a batch, in order.

    ``kinds`` tells for each word which kinds of characters it has, as a set of bits:
    capitals, small letters, digits, bytes beyond ASCII, and each punctuation mark.
    """

    first: int
    hashes: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts of a string column as UTF-8 (NULL as empty), some megabyte at a time,
    each time with the number of the first."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    texts = texts.fill_null("").cast(pa.large_binary())
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, texts.slice(at, end - at).to_pylist()
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit output (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KIND = np.zeros(256, np.uint64)
_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_KIND[_MARKS] = np.uint64(1) << np.arange(4, 4 + len(_MARKS), dtype=np.uint64)
for _bit, _bytes in enumerate((range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1),
                               range(ord("0"), ord("9") + 1), range(0x80, 0x100))):
    _KIND[_bytes] = 1 << _bit


class WordHasher:
    """Reusable tables for hashing the words of text batches."""

    def __init__(self) -> None:
        self._grow(CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        self._up = _powers(_BASE, n + 1)
        self._down = _powers(pow(_BASE, -1, 1 << 64), n + 1)

    def chunks(self, texts: pa.Array) -> Iterator[Words]:
        """Words of a string column (NULL as empty), some megabyte of whole texts at a time."""
        texts = texts.fill_null("").cast(pa.large_string())
        n = len(texts)
        if not n:
            return
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
            yield self._hash(at, raw[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
            at = end

    def _hash(self, first: int, raw: np.ndarray, bounds: np.ndarray) -> Words:
        if len(raw) >= len(self._up):
            self._grow(len(raw))
        inside = np.zeros(len(raw) + 2, bool)
        np.logical_not(_SPACE[raw], out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(raw))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * self._up[:len(raw)], out=total[1:])
        hashes = mix((total[stop] - total[start]) * self._down[start])
        counts = np.diff(np.searchsorted(start, bounds))
        kinds = np.bitwise_or.reduceat(_KIND[raw], start) if len(start) else np.zeros(0, np.uint64)
        return Words(first, hashes, counts, kinds)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    hashes, counts = words.hashes, words.counts
    last = np.repeat(np.cumsum(counts), counts)
    index = np.arange(len(hashes))
    runs = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for i in range(width):
        part = padded[i:i + len(hashes)] * np.uint64((_BASE * (2 * i + 3) ** 9) & _MASK | 1)
        runs += part if i == 0 else np.where(index + i < last, part, np.uint64(0))
    first = last - np.repeat(counts, counts)
    keep = (index + width <= last) | (index == first)
    per_text = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    return mix(runs[keep]), per_text
