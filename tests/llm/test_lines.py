"""Repeated line runs against a brute-force deletion, on small random line sequences."""

import random

import pytest

from chairside.llm import lines


def brute_force(rows, least):
    first, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    for i in order:
        own = [x for x in rows[i][1].split("\n") if x.strip(" ")]
        gone = set()
        for at in range(len(own) - least + 1):
            if first.setdefault(tuple(own[at:at + least]), (i, at)) != (i, at):
                gone |= set(range(at, at + least))
        text = "\n".join(x for at, x in enumerate(own) if at not in gone) if gone else rows[i][1]
        out.append((rows[i][0], text, len(own), len(gone)))
    return out


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_random_sequences(spark, least):
    rng = random.Random(least)
    rows = [(i, "\n".join(rng.choices(["a", "b", "cc", "", "d e", " "], k=rng.randint(1, 25)))) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, _id string, n_lines int")
    got = [(r.doc_id, r.text, r.n_lines, r.n_deleted) for r in lines.delete_repeated_runs(docs, least).collect()]
    assert sorted(got) == brute_force(rows, least)


def test_odd_rows(spark):
    long = "\n".join(f"line {i}" for i in range(20000))
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "x\ny"), (4, "x\ny"), (None, "p\nq"), (5, "p\nq\nr"), (6, long), (7, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text, r.n_deleted) for r in lines.delete_repeated_runs(docs).collect()), key=str)
    assert got == sorted([(1, None, 0), (2, "", 0), (3, "\n\n", 0), (4, "x\ny", 0), (4, "x\ny", 0), (0, "p\nq", 0),
                          (5, "r", 2), (6, long, 0), (7, "", 20000)], key=str)
    assert lines.delete_repeated_runs(docs.limit(0)).count() == 0


def test_long_single_lines(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd"), (3, passage), (4, "short\nx"), (5, "short\ny"), (6, "short")]
    got = lines.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_deleted) for r in got) == [
        (1, rows[0][1], 0), (2, "c\nd", 1), (3, "", 1), (4, "short\nx", 0), (5, "short\ny", 0), (6, "short", 0)]
