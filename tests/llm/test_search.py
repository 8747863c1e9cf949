"""Searches against scores worked out one by one, on small made-up texts."""

import math
import random
import re
from collections import Counter

from chairside.llm import search


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, k):
    own = [Counter(terms(text)) for _, text in docs]
    filled, length = sum(map(bool, own)), sum(c.total() for c in own)
    out = []
    for item_id, text in sorted(set(items), key=str):
        scored = []
        for (doc_id, _), counts in zip(docs, own, strict=True):
            score = 0
            for term in terms(text):
                if tf := counts[term]:
                    df = sum(term in c for c in own)
                    m = 75 + 25 * counts.total() * filled // length
                    score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored, key=lambda r: r[:3])[:k], 1)]
    return sorted(out, key=str)


def made_up(rng, n):
    words = ["Of", "the", "x1", "ÉTÉ", "été", "北京", "a_b", "don't", "rare%d" % rng.randrange(30), "\x7f", "12"]
    return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))


def test_scores_and_ties(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i, made_up(rng, rng.choice([0, 1, 5, 40, 300]))) for i in range(150)]
    docs += [(7, docs[3][1]), (None, docs[3][1]), (900, None), (-4, "x1 " * 50_000)]
    items = [(i, made_up(rng, rng.choice([0, 3, 12]))) for i in range(25)]
    items += [items[4], (4, "the other text"), (None, "rare1 rare2 rare2"), (99, None)]
    monkeypatch.setattr(search, "CELLS", 5000)
    for block in (1000, 6):
        monkeypatch.setattr(search, "BLOCK_ITEMS", block)
        rows = search.search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
                             spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, item int"), 6)
        assert sorted(map(tuple, rows.collect()), key=str) == brute_force(docs, items, 6)


def test_shared_sets_add_up_to_their_items():
    rng = random.Random(2)
    texts = [made_up(rng, rng.randrange(12)).encode() for _ in range(80)]
    sharing = search.share_terms(texts)
    sums = [Counter({term: n}) for term, n in sharing.entries]
    for a, b in sharing.sets:
        sums.append(sums[a] + sums[b])
    assert [sum((sums[i] for i in own), Counter()) for own in sharing.items] == [Counter(search.terms_of(t)) for t in texts]
    pairs = Counter((a, b) for own in sharing.items for a in own for b in own if a < b)
    assert sharing.sets and max(pairs.values()) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.search(docs, items).collect()] == [(1, 1, 1)]
