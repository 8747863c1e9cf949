"""Similarity groups against a comparison of all pairs, on random texts with edited copies."""

import random
import re

import pytest

from chairside.llm import similar


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
                  for i in range(len(rows)))


@pytest.mark.parametrize(("width", "percent", "rare", "block"), [(4, 85, 64, 1000), (5, 80, 3, 12), (2, 70, 1, 7)])
def test_random_copies(spark, monkeypatch, width, percent, rare, block):
    monkeypatch.setattr(similar, "RARE", rare)
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = random.Random(percent)
    bases = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.choice([5, 12, 60, 200]))]
             for _ in range(12)]
    rows = []
    for i in range(260):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice(["X", "y", "new"])
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, "one two"), (4, "One  two\n"), (5, " \t "), (6, "z " * 30000), (6, "z " * 30000)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, node string")
    got = similar.similar_groups(docs, width, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, width, percent)


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in similar.similar_groups(docs).collect()} == {(None, 1, None), (7, 1, 7)}
    assert similar.similar_groups(docs.limit(0)).count() == 0
