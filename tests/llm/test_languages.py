"""Language identification: automata and phrases against plain string search, and held-out accuracy."""

import random

from chairside.llm import languages


def phrases(sample, text):
    """Longest matches one after the other, by searching for ever longer strings."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start:end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_automaton_reads_exactly_the_substrings():
    rng = random.Random(1)
    for _ in range(40):
        text = bytes(rng.choices(range(rng.randint(1, 4)), k=rng.randrange(30)))
        moves, read = languages.suffix_automaton(text), set()
        paths = [(b"", 0)]
        while paths:
            path, state = paths.pop()
            read.add(path)
            paths += [(path + bytes([symbol]), int(moves[state, symbol])) for symbol in range(4) if moves[state, symbol] >= 0]
        assert read == {text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)}
        assert len(moves) <= max(2, 2 * len(text))


def test_phrases():
    rng = random.Random(2)
    samples = tuple(bytes(rng.choices(range(6), k=300)) for _ in range(3))
    texts = ["".join(rng.choices("abc dÉé,", k=rng.choice([0, 1, 30, 700]))).encode() for _ in range(50)]
    found, lengths = languages.count_phrases(samples, texts)
    for text, own, n in zip(texts, found.tolist(), lengths.tolist(), strict=True):
        symbols = languages._symbols([text])[0].tobytes()
        assert n == len(symbols)
        cut = [symbols[i:i + languages.STRETCH] for i in range(0, n, languages.STRETCH)]
        assert own == [sum(phrases(sample, part) for part in cut) for sample in samples]


def made_up(i):
    """Invented texts in four invented languages, which share their letters but not their syllables."""
    lang, rng = i % 4, random.Random(i)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    own = random.Random(1000 + lang).sample(syllables, 25)
    return " ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(rng.randint(8, 80))), f"l{lang}"


def test_held_out_accuracy(spark):
    rows = [(i, *made_up(i)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = languages.learn(docs.filter(~languages.held_out()))
    got = languages.identify(docs, samples).withColumn("held_out", languages.held_out()).collect()
    held = [row.lang_pred == rows[row.doc_id][2] for row in got if row.held_out]
    assert len(got) == 800 and len(held) > 150
    assert sum(held) / len(held) > 0.97
    assert all(0 <= row.score <= 1 for row in got)


def test_odd_rows(spark):
    rows = [(1, "la le lu " * 40, "x"), (1, "la le lu " * 40, "x"), (2, "ku ki ko " * 40, "y"), (None, "ku", "z"), (3, None, "z"),
            (4, "", "z"), (5, "12 .. 7", "z"), (6, "LE, LA! " * 60_000, None), (7, "北京", None)]
    docs = spark.createDataFrame([(*row, "n") for row in rows], "doc_id long, text string, lang string, score string")
    samples = languages.learn(docs)
    assert set(samples) == {"x", "y"}
    got = {row.doc_id: row.lang_pred for row in languages.identify(docs, samples).collect()}
    assert got == {1: "x", 2: "y", None: "y", 3: "und", 4: "und", 5: "und", 6: "x", 7: got[7]} and got[7] in "xy"
    assert {row.lang_pred for row in languages.identify(docs, {}).collect()} == {"und"}
    assert languages.learn(docs.limit(0)) == {} and languages.identify(docs.limit(0), samples).count() == 0
    assert all(row.score == 1 for row in languages.identify(docs.limit(2), {"x": samples["x"]}).collect())
