"""Turns raw documents into deduplicated, decontaminated token sequences.

    documents -> quality -> repeated lines -> near copies -> benchmark leaks -> token ids

``STAGES`` lists the steps. Each takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again as the next step's ``docs``. All but the last return the
columns of ``documents``; ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import leaks, lines, quality, similar, tokens
from chairside.session import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Texts that are NULL or empty
    are judged like any other."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = quality.scorer(spark, quality.train(quality.training_rows(docs, labels)))
    return docs.filter(score("text") >= quality.REJECT_BELOW)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs seen before; those that were nothing else go. ``n_chars``,
    if there is such a column, is counted anew for texts that changed."""
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    cleaned = lines.delete_repeated_runs(docs.select("doc_id", "text", others))
    changed = F.col("n_deleted") > 0
    columns = {name: F.col("others")[name] for name in docs.columns if name != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return cleaned.filter(~changed | (F.col("text") != "")).select(*(columns[name].alias(name) for name in docs.columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, under a ``key`` of id and text, as ids may be missing or repeat."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies, that with the smallest id; a missing id comes
    last. Rows with the same id and text are copies even without any words."""
    keyed = _keyed(docs)
    groups = similar.similar_groups(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    kept = (keyed.select("key", "row.doc_id").distinct().join(groups, "key").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")))
    return keyed.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark question, not even with other values."""
    keyed = _keyed(docs)
    found = leaks.find_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    decoded = tokens.round_trip(docs, path)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", delete_repeated_lines),
    ("near_copies", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last one's rows.

    Each stage's result stays in a new folder under the shared work folder.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
