"""Removed bytes against a direct search for every repeated string, on random texts."""

import random
from collections import Counter

import pytest

from chairside.llm import passages


@pytest.mark.parametrize("crowd", [passages.CROWD, 1])
def test_random_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(3)
    pieces = ["".join(rng.choices("abé ", k=rng.randint(3, 40))) for _ in range(12)]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 6))) + str(rng.random())) for i in range(90)]
    rows += [(100, None), (101, ""), (102, "a" * 50), (None, "x" * 19), (103, "same text, twice given"), (103, "same text, twice given")]
    length = 20
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p:p + length] for _, t in data for p in range(len(t) - length + 1))
    expected = []
    for i, text in data:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = b"\x01" * length
        expected.append((str(i), len(text), sum(gone), (b"\x00" + bytes(gone)).count(b"\x00\x01"),
                         bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, data binary")
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(docs, length).collect()]
    assert sorted(got) == sorted(expected)


def test_copies_on_both_sides_of_a_batch(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    docs = spark.createDataFrame([(i, f"text {i // 2} occurs exactly twice") for i in range(20)], "doc_id long, text string")
    spark.conf.set(size, "1")
    try:
        assert all(r.n_removed == r.n_bytes for r in passages.remove_repeats(docs, 25).collect())
    finally:
        spark.conf.set(size, before)


def test_no_documents_and_a_long_one(spark):
    docs = spark.createDataFrame([(1, "ab" * 2_000_000)], "doc_id long, text string")
    assert passages.remove_repeats(docs).first()[1:4] == (4_000_000, 4_000_000, 1)
    assert passages.remove_repeats(docs.limit(0)).count() == 0
