"""Periodic runs against a search of every stretch, on random word sequences."""

import hashlib
import random

import pytest

from chairside.llm import periods


def brute_force(words):
    """All runs by their definition, one period after the other."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng):
    """Made-up words with parts that repeat, some with a flaw, some nested."""
    words = []
    while len(words) < rng.choice([0, 30, 200, 900]):
        part = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 13, 19, 40, 101]))]
        if rng.random() < 0.3:
            part = part * rng.randrange(2, 6) + part[:1]
        part = part * rng.randrange(1, 7) + part[:rng.randrange(len(part))]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = b"flaw"
        words += part
    return words


@pytest.mark.parametrize("seed", range(12))
def test_random_sequences(seed):
    rng = random.Random(seed)
    texts = [looping(rng) for _ in range(60)]
    found = periods.find_runs(texts)
    assert found == [brute_force(words) for words in texts]
    assert sum(map(len, found)) > 40


@pytest.mark.parametrize("period", [11, 12, 13, 17, 18, 19, 27, 28, 333, 5000])
def test_exactly_three_turns(period):
    part = [b"%d" % i for i in range(period)]
    text = [b"x", *part * 3, b"y"]
    assert periods.find_runs([text, text[:-2], []]) == [[(1, 3 * period, period)], [], []]


def test_digests_and_odd_rows(spark):
    turns = "a B\n" * 12
    rows = [(1, None), (2, ""), (3, " \t"), (4, turns + "c"), (4, turns + "c"), (None, "x  y"), (5, "é " * 300_000),
            (6, "a b " * 11 + "a B")]
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, runs string")
    got = sorted(map(tuple, periods.run_digests(docs).collect()), key=str)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    nothing = (0, None, None, None, None, digest(""))
    looped = (4, 1, 0, 24, 2, 12000, digest("0,24,2\n"), digest("a B c"))
    expected = [(1, *nothing, digest("")), (2, *nothing, digest("")), (3, *nothing, digest("")), looped, looped,
                (None, *nothing, digest("x y")), (6, *nothing, digest("a b " * 11 + "a B")),
                (5, 1, 0, 300_000, 1, 300_000_000, digest("0,300000,1\n"), digest("é"))]
    assert got == sorted(expected, key=str)
    assert periods.run_digests(docs.limit(0)).count() == 0
