"""The round trip and the ids against the tiktoken library, on small made-up texts."""

import hashlib
import os

import pytest
import tiktoken

from chairside.llm import tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)


@pytest.fixture(scope="module")
def reference():
    ranks = {text: rank for rank, text in enumerate(tokens.read_ranks(RANKS))}
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_split_and_merges_agree_on_every_character(reference):
    encoder = tokens.PieceEncoder(tokens.read_ranks(RANKS), tokens.SPLIT_PATTERN)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0)]
    for start in range(0, len(characters), 500):
        text = "".join(f"a{c} {c}1{c}{c}\n" for c in characters[start:start + 500])
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(text))


def test_documents(spark, reference):
    texts = [None, "", " ", "Hello, hello world's  end\n\n\n x", "Köln 北京 🎉🎉 ß\x00\x07", "a" * 5000, "the " * 30000,
             "<|endoftext|>    x\x1f y\x85", "same", "same", " \t\n  \r\n ", "1234567 12 ١٢٣ ½ Ⅷ don't I'LL"]
    docs = spark.createDataFrame([(i if i != 9 else 8, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    rows = tokens.token_digests(docs, RANKS).collect()
    assert len(rows) == len(texts)
    expected = []
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        expected.append((i if i != 9 else 8, len(ids), hashlib.sha256(packed).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, rows)) == sorted(expected)
    apart = tokens.decode(tokens.encode(docs, RANKS), RANKS)
    assert sorted(map(tuple, apart.collect())) == sorted(map(tuple, tokens.round_trip(docs, RANKS).collect()))


def test_no_documents_and_no_id(spark):
    schema = "doc_id long, text string"
    assert tokens.token_digests(spark.createDataFrame([], schema), RANKS).count() == 0
    assert tokens.token_digests(spark.createDataFrame([(None, "x")], schema), RANKS).first().n_tokens == 1
