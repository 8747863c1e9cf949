"""Text quality by logistic regression on hashed word n-grams.

Features of a text are its words, pairs of neighbouring words, and runs of one to three
word forms (which kinds of characters a word has), each hashed to a slot; a slot's value
is its share of the text's features, scaled. The weights are learned in one pass with
follow-the-regularised-leader updates, so slots that never help stay exactly zero, and a
text's score is the sparse dot product of its features with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chairside.llm.words import WordHasher, Words, mix

SLOT_BITS = 18
SCALE = 40.0
TRAINING_TEXTS = 12_000
REJECT_BELOW = 0.3

ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.1


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts, word after word, and the feature count of each text.

    A pair is hashed by the difference of its words, which sends every immediate
    repetition, of whatever word, to one slot. Runs do not cross texts.
    """
    n = len(words.hashes)
    begins = np.zeros(n, bool)
    filled = words.counts > 0
    begins[(np.cumsum(words.counts) - words.counts)[filled]] = True
    before = np.roll(words.hashes, 1)
    before[begins] = 1
    kinds = mix(words.kinds + np.uint64(11))
    one = np.roll(kinds, 1)
    one[begins] = 2
    two = np.roll(one, 1)
    two[begins] = 3
    salts = (np.uint64(0x51ED270B) * np.arange(1, 5, dtype=np.uint64)) << np.uint64(20)
    features = np.stack([words.hashes, mix(words.hashes - before + salts[0]), kinds + salts[1],
                         mix(kinds + one * np.uint64(3) + salts[2]),
                         mix(kinds + one * np.uint64(3) + two * np.uint64(5) + salts[3])], axis=1)
    return (features.ravel() >> np.uint64(64 - SLOT_BITS)).astype(np.int32), words.counts * features.shape[1]


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


class Learner:
    """Per-coordinate follow-the-regularised-leader for the logistic loss; slot 0 of the
    extra last position is the intercept."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << SLOT_BITS) + 1)
        self.n = np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, label: int) -> None:
        at, counts = np.unique(slots, return_counts=True)
        at = np.append(at, 1 << SLOT_BITS)
        x = np.append(counts * (SCALE / max(1, len(slots))), 1.0)
        w = self.weights(at)
        g = (_logistic(w @ x) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] += g * g


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from ``labelled`` (doc_id, text, quality 0 or 1).

    At most ``texts`` rows may be given: one task learns from them in the order of a
    hash of their ids, and only the weights (two megabytes) come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, learner = WordHasher(), Learner()
        for batch in batches:
            labels = batch.column("quality").to_pylist()
            for words in hasher.chunks(batch.column("text")):
                slots, counts = _slots(words)
                ends = np.cumsum(counts)
                for i, (start, end) in enumerate(zip(ends - counts, ends, strict=True)):
                    learner.learn(slots[start:end], labels[words.first + i])
        yield pa.RecordBatch.from_arrays([pa.array([learner.weights().tobytes()])], ["weights"])

    ordered = (labelled.select("doc_id", "text", "quality").repartition(1)
               .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text"))
    learned = ordered.mapInArrow(run, "weights binary").first()
    return np.frombuffer(learned.weights) if learned else Learner().weights()


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A function that makes the score of a text column: 0 to 1, how likely the text is of
    good quality. Texts that are NULL or have no words get the intercept's score.

    Only the texts go to Python, and only the scores come back.
    """
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf(DoubleType())
    def rate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, weights = WordHasher(), shared.value
        for texts in columns:
            scores = np.zeros(len(texts))
            for words in hasher.chunks(texts):
                slots, counts = _slots(words)
                total = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
                ends = np.cumsum(counts)
                scores[words.first:words.first + len(counts)] = (
                    (total[ends] - total[ends - counts]) * SCALE / np.maximum(1, counts))
            yield pa.array(_logistic(scores + weights[-1]))

    return rate


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of ``docs`` with all its columns and its text's ``score``. A column of that
    name is replaced."""
    return docs.drop("score").withColumn("score", scorer(docs.sparkSession, weights)("text"))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Up to ``texts`` labelled documents that are not held out, chosen by a hash of the id.

    Only the chosen labels (a few bytes each, so their size is bounded by ``texts``) are
    broadcast; no text is shuffled. Ids with contradicting labels or none are left out.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
              .filter("quality = _other").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document by a model trained on ``labels``: ``score`` and the
    decision ``predicted`` (0: reject)."""
    scored = score(docs.select("doc_id", "text"), train(training_rows(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))


def run_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document in ``folder``."""
    return rate_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
