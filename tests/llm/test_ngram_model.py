"""The exact unigram score against a plain count, and the bigram model on held-out text."""

import math
import re
import zlib
from collections import Counter

from chairside.llm import ngram_model

ROWS = [(i, ("the cat sat on the mat and the dog sat on the rug " * (1 + i % 3)) + f"word{i}") for i in range(40)]
ODD = [(100, None), (101, ""), (102, " \t\x0b "), (103, "THE Cat"), (104, "Ünïcode  the cat"), (104, "the"),
       (None, "the cat"), (105, "new " * 70000)]


def test_unigram_score_is_exact(spark):
    rows = ROWS + ODD
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")

    def tokens(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", folded) + [None]

    def out(i):
        return i is not None and zlib.crc32(str(i).encode()) % 5 == 1

    seen = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    total = sum(seen.values())
    expected = sorted((str(i), out(i), len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total,
                       round(sum(math.log10((seen[w] + .5) / (total + .5 * (len(seen) + 1))) for w in tokens(t)), 4))
                      for i, t in rows)
    got = ngram_model.score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
                  for r in got) == expected
    assert all(r.score < 0 for r in got)
    kept = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 100]
    assert kept and sum(r.score for r in kept) > sum(r.base_score for r in kept)


def test_counts_are_read_back_within_one_level(spark):
    words = [f"w{i}" for i in range(200) for _ in range(2 + i)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    counts = ngram_model.count_ngrams(docs).checkpoint()
    model = ngram_model.fit(counts)
    frequent, number = model.frequent
    read = ngram_model.Reader(model).counts(frequent[number > 1])
    ratio = read / number[number > 1]
    assert (ratio > 0.6).all() and (abs(ratio - 1) < 0.6).mean() > 0.95


def test_ngrams_seen_once_count(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(3000)))], "doc_id long, text string")
    counts = ngram_model.count_ngrams(docs).checkpoint()
    model = ngram_model.fit(counts)
    assert (ngram_model.Reader(model).counts(model.frequent[0]) > 0).all()
    asked = spark.createDataFrame([(1, "w7 w8 w9 w10"), (2, "w7 w10 w9 w8")], "doc_id long, text string")
    in_order, mixed = (r.score for r in ngram_model.score(asked, model, counts).orderBy("doc_id").collect())
    assert in_order > mixed + 4


def test_filter_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "PACK_BYTES", 500)
    docs = spark.createDataFrame(ROWS + ODD, "doc_id long, text string")
    counts = ngram_model.count_ngrams(docs.filter("doc_id % 2 = 0")).checkpoint()
    whole, spread = ngram_model.fit(counts), ngram_model.fit(counts, max_filter_bits=64)
    assert whole.segments and spread.segments is None
    first, second = (sorted(map(str, ngram_model.score(docs, m, counts).collect())) for m in (whole, spread))
    assert first == second


def test_no_documents(spark):
    assert ngram_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
