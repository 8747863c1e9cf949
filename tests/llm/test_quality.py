"""Held-out accuracy of the quality classifier, and odd rows."""

import random

from chairside.llm import quality


def made_up(i: int) -> tuple[str, int]:
    """Invented prose, or invented junk: one word repeated, or words with symbol noise."""
    rng = random.Random(i)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)]
    if i % 6:
        return " ".join(words), 1
    return (" ".join([words[0]] * 60), 0) if i % 12 else (" ".join(f"{w}###" for w in words), 0)


def test_held_out_accuracy(spark):
    rows = [(i, *made_up(i)) for i in range(600)]
    docs = spark.createDataFrame([(i, text, "a") for i, text, _ in rows], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, label, "b") for i, _, label in rows], "doc_id long, quality int, text string")
    got = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    held = [(got[i].predicted, label) for i, _, label in rows if got[i].held_out]
    assert len(got) == len(rows) and len(held) > 90
    assert sum(a == b for a, b in held) / len(held) > 0.97


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "word " * 50000), (2, "word " * 50000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = quality.rate_documents(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert quality.rate_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_an_existing_score_column_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "old", [1])], "doc_id long, text string, score string, tags array<int>")
    row = quality.score(docs, quality.Learner().weights()).first()
    assert row.score == 0.5 and row.tags == [1] and row.text == "a b"
