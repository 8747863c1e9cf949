"""The language of a text, by how well texts of known languages describe it.

For each language, a suffix automaton holds all substrings of some labelled text. A text is
read along it: each phrase is the longest match from where the last one ended. The fewer
phrases a text needs, the closer it is to the language. A phrase costs the logarithm of the
labelled text's length, as it points to a place there. The costs by letter are the
cross-parsing entropies, and the least one wins.

The automata are laid out as tables, so that numpy reads many stretches of text along all of
them at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.words import text_chunks

SAMPLE_TEXTS = 200
"""At most so many labelled texts of a language are learned from, shorter ones first."""
SHORT_TEXT = 4000
SAMPLE_LETTERS = 1 << 15
"""An automaton holds at most so many letters and gaps of them, ..."""
MODEL_LETTERS = 1 << 18
"""... and all automata together so many."""
STRETCH = 256
"""Long texts are read in stretches of so many letters side by side; phrases end with them."""
UNKNOWN = "und"

_CLASSES = 64
_GAP, _FILL = 0, _CLASSES - 1


@cache
def _letter_classes() -> np.ndarray:
    """The class of every character: one for all but letters, the rest for folded letters,
    so that neighbours in an alphabet differ."""
    characters = np.arange(0x110000, dtype=np.uint32)
    characters[0xD800:0xE000] = 0
    letters = characters.view("U1")
    folded = np.char.lower(letters).view(np.uint32)
    return np.where(np.char.isalpha(letters), 1 + folded % (_CLASSES - 2), _GAP).astype(np.uint8)


def _symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of all texts, each with one gap before, between and after its words,
    and the number of symbols of each text."""
    decoded = [f" {text.decode()} " for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    classes = _letter_classes()[codes]
    ends = np.cumsum([len(text) for text in decoded])
    kept = np.append(True, (classes[1:] != _GAP) | (classes[:-1] != _GAP)) if len(classes) else np.zeros(0, bool)
    kept[ends[:-1]] = True
    return classes[kept], np.diff(np.append(0, np.cumsum(kept))[ends], prepend=0)


def suffix_automaton(symbols: bytes) -> np.ndarray:
    """The next state for each state and symbol, -1 without one: from state 0, exactly the
    substrings of ``symbols`` can be read."""
    nowhere = array("i", [-1] * _CLASSES)
    moves, links, longest = array("i", nowhere), [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(links)
        moves.extend(nowhere)
        links.append(0)
        longest.append(longest[last] + 1)
        at, last = last, new
        while at >= 0 and moves[at * _CLASSES + symbol] < 0:
            moves[at * _CLASSES + symbol] = new
            at = links[at]
        if at < 0:
            continue
        target = moves[at * _CLASSES + symbol]
        if longest[target] > longest[at] + 1:
            # Shorter strings that end in the target get a state of their own.
            split = len(links)
            moves.extend(moves[target * _CLASSES:(target + 1) * _CLASSES])
            links.append(links[target])
            longest.append(longest[at] + 1)
            links[target] = split
            while at >= 0 and moves[at * _CLASSES + symbol] == target:
                moves[at * _CLASSES + symbol] = split
                at = links[at]
            target = split
        links[new] = target
    return np.frombuffer(moves, np.int32).reshape(-1, _CLASSES)


@cache
def _reader(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """One table for the automata of all samples, and for each the state between phrases.

    Entry ``state + symbol`` is the next state; states are multiples of ``_CLASSES``. It is
    odd where the symbol begins a new phrase.
    """
    tables, starts, at = [], [], 0
    for sample in samples:
        moves = suffix_automaton(sample)
        between = len(moves)
        begun = np.where(moves[0] < 0, between, moves[0]) * _CLASSES + 1
        table = np.where(moves < 0, begun, moves * _CLASSES)
        table[:, _FILL] = np.arange(between) * _CLASSES
        begun[_FILL] = between * _CLASSES
        tables.append((np.vstack([table, begun]) + at).astype(np.int32).ravel())
        starts.append(at + between * _CLASSES)
        at += tables[-1].size
    return np.concatenate(tables), np.array(starts, np.int32)


def count_phrases(samples: tuple[bytes, ...], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text and sample the number of phrases, and each text's number of symbols."""
    table, starts = _reader(samples)
    symbols, lengths = _symbols(texts)
    stretches = -(-lengths // STRETCH)
    first = np.cumsum(stretches) - stretches
    grid = np.full(int(stretches.sum()) * STRETCH, _FILL, np.int32)
    grid[np.arange(len(symbols)) + np.repeat(first * STRETCH - (np.cumsum(lengths) - lengths), lengths)] = symbols
    state = np.repeat(starts[:, None], len(grid) // STRETCH, axis=1)
    phrases = np.zeros(state.shape, np.int32)
    for column in np.ascontiguousarray(grid.reshape(-1, STRETCH).T):
        state = table[(state & -2) + column]
        phrases += state & 1
    return np.add.reduceat(phrases, first, axis=1).T, lengths


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in four, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> dict[str, bytes]:
    """The letter classes of some labelled text for every value of ``lang`` in ``docs``
    (doc_id, text, lang).

    Rows without an id, language or letters teach nothing. Which texts are taken depends on
    a hash of their ids. Only their ids are sorted and sent to the tasks; the size of what
    comes back is bounded by ``SAMPLE_TEXTS`` for each language.
    """
    by_length = Window.partitionBy("lang").orderBy(F.col("letters") > SHORT_TEXT, F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("doc_id", "lang", F.char_length("text").alias("letters"))
              .withColumn("place", F.row_number().over(by_length)).filter(F.col("place") <= SAMPLE_TEXTS)
              .select("doc_id", "lang", "place"))
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .orderBy("lang", "place", "text").select("lang", "text"))
    samples: dict[str, bytes] = {}
    for lang, text in rows.collect():
        if len(samples.get(lang, b"")) < SAMPLE_LETTERS:
            samples[lang] = samples.get(lang, b"") + _symbols([text.encode()])[0].tobytes()
    held = min(SAMPLE_LETTERS, MODEL_LETTERS // max(1, len(samples)))
    return {lang: sample[:held] for lang, sample in samples.items()}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``.

    ``score`` is how much less the language costs than the second best, as a share (1 if only
    one is known). Texts that are NULL or have no letter, and all texts if no language is
    known, are ``UNKNOWN`` with score 0. The first by name wins a tie. Repeated rows stay
    repeated and other columns are ignored.
    """
    if not samples:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(samples[name] for name in names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = shared.value
        cost = np.log2([len(sample) + 1 for sample in samples])
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                phrases, lengths = count_phrases(samples, texts)
                entropy = np.column_stack([phrases * cost / lengths[:, None], np.full(len(texts), np.inf)])
                best = entropy[:, :-1].argmin(axis=1)
                least, second = np.partition(entropy, 1, axis=1)[:, :2].T
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(first, len(texts)) for column in (batch.column("doc_id"), batch.column("lettered"))),
                     pa.array([names[i] for i in best.tolist()]), pa.array(1 - least / second)],
                    ["doc_id", "lettered", "lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lettered boolean, lang string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``folder``, learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, learn(docs.filter(~held_out()))).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score")
