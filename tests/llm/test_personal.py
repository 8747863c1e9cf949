"""Strict spans against Python's own matching, and learned spans. All personal data is made up."""

import hashlib
import random
import re

from chairside.llm import personal

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = [int(d) for d in found if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                                               for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def strict(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_strict_spans_in_random_text(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "x_y@d-e.fr", "_", "@", ".", "1.2.3.4", "0300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+49 (0)30 1234567",
             "+1", " ", "é🎉", "7", "-", "word", "\n", "255.255.255.255", "+", "00"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "1 " * 30000), (1003, "a" * 60000 + "@" + "b." * 20000 + "c"), (None, "a@b.c")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in personal.find_personal_data(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        spans = strict(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text[:200], listed[:200], got[i].spans[:200])
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))


def test_learned_spans(spark):
    rng = random.Random(6)
    number = lambda: f"030 {rng.randint(1000, 9999)} {rng.randint(1000, 9999)}"
    rows = [(i, f"Please call tel {number()} soon") for i in range(80)]
    rows += [(100 + i, f"total of ${rng.randint(10 ** 8, 10 ** 9)} paid") for i in range(80)]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == "phone:16:29" for i in range(80)) and not any(found[100 + i] for i in range(80))
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
