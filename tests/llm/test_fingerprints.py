"""Edits, likeness and the radius search against plain Python on small texts."""

import hashlib
import random

from chairside.llm import fingerprints


def test_edited_texts_and_likeness(spark):
    rng = random.Random(1)
    rows = {i * 7: " ".join("".join(rng.choices("abcdé", k=4)) for _ in range(rng.randint(80, 300))) for i in range(40)}
    rows |= {1: "", 2: "ab", 3: "é" * 9, 4: "word " * 40000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows.items()] + [(5, None, 0), (7, rows[7], 0), (None, "a b c d", 0)],
                                 "doc_id long, text string, position int")
    rows[5] = ""
    order = sorted(rows)
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    assert set(got) == {*rows, None}
    for at, i in enumerate(order):
        text, other = rows[i], rows[order[(at + 1) % len(order)]]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [got[i] for i in rows if len(rows[i]) > 400 and i != 4]
    assert min(r.near_edited for r in long) > 0.55
    assert sum(r.near_edited for r in long) / len(long) > 0.7 > 0.56 > sum(r.near_next for r in long) / len(long)
    assert fingerprints.compare_edits(docs.limit(0)).count() == 0


def test_radius_search_finds_all(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(12)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.fingerprint: r.n_near for r in fingerprints.close_documents(frame, frame).collect()}
    assert got == {s: sum((p ^ q).bit_count() <= 3 for q in prints) for s, p in zip(signed, prints, strict=True)}
