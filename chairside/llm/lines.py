"""Deletion of line runs that repeat an earlier document or an earlier place.

Lines are compared by hash. Starting from single lines, blocks are named by doubling:
the name of a block of lines is the hash of the names of its two (overlapping) halves.
Suffixes of the line sequences that share their first ``least`` lines have equal names,
so each group of equal names is an interval of the suffix array with a common prefix of
at least that length, and overlapping blocks of one occurrence add up to the maximal
repeated run. Only the first occurrence of a block keeps its lines. A long line is a
block by itself, as it is a passage of its own; short lines recur by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_LINES = 2
LONG_LINE = 100
"""Characters from which a single line counts as a run."""


def _block_name(lines: Column, at: Column, length: int) -> Column:
    """Name of the block of ``length`` lines that starts at index ``at``."""
    if length == 1:
        return F.xxhash64(F.get(lines, at))
    half = 1 << (length - 1).bit_length() - 1
    return F.xxhash64(_block_name(lines, at, half), _block_name(lines, at + (length - half), half))


def delete_repeated_runs(docs: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """Every row and column of ``docs``, its ``text`` without the lines of later copies.

    A run is ``least`` or more consecutive lines, blank lines aside, or one line of at least
    ``LONG_LINE`` characters, that also occur elsewhere in that order. Of its occurrences, ordered by doc_id, then by a hash of the
    text, then by place, the first keeps the lines. ``n_lines`` counts the lines that are
    not blank and ``n_deleted`` those deleted (columns of these names are replaced). A text
    without deletions stays as it is, with its blank lines; NULL stays NULL; a wholly
    repeated text becomes empty. Identical rows get identical results, as one document.
    """
    docs = docs.drop("n_lines", "n_deleted")

    def filled(text: Column) -> Column:
        return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")

    def blocks_at(line: Column, at: Column) -> Column:
        def block(length: int) -> Column:
            return F.struct(at.alias("at"), F.lit(length).alias("length"), _block_name(F.col("_lines"), at, length).alias("name"))

        return F.array(F.when(at + least <= F.size("_lines"), block(least)),
                       F.when(F.char_length(F.trim(line)) >= LONG_LINE, block(1)))

    # Blocks are named inside the array of lines, so that no row made from a text carries it.
    blocks = (docs.select("doc_id", F.xxhash64("text").alias("_text"), filled(F.col("text")).alias("_lines"))
              .select("doc_id", "_text", F.explode(F.flatten(F.transform("_lines", blocks_at))).alias("_block"))
              .filter(F.col("_block").isNotNull())
              .select(F.col("_block.name").alias("_name"), F.col("_block.length").alias("_length"),
                      F.struct("doc_id", "_text", F.col("_block.at").alias("_at")).alias("_place")))
    firsts = (blocks.groupBy("_name").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
              .filter("_first < _last").select("_name", "_first"))
    later = (blocks.join(firsts, "_name").filter("_place > _first")
             .groupBy(F.col("_place.doc_id").alias("_id"), F.col("_place._text").alias("_copy"))
             .agg(F.collect_set(F.struct(F.col("_place._at").alias("at"), F.col("_length").alias("length"))).alias("_blocks")))

    covered = F.sort_array(F.array_distinct(F.flatten(
        F.transform("_blocks", lambda b: F.sequence(b["at"], b["at"] + b["length"] - 1)))))
    # Kept stretches lie between neighbouring deleted lines, with one edge before and one after the text.
    edges = F.concat(F.array(F.lit(-1)), "_deleted", F.array(F.size("_lines")))
    stretches = F.filter(
        F.zip_with(F.slice("_edges", 1, F.size("_edges") - 1), F.slice("_edges", 2, F.size("_edges") - 1),
                   lambda a, b: F.struct((a + 2).alias("start"), (b - a - 1).alias("length"))),
        lambda s: s["length"] > 0)
    kept = F.flatten(F.transform(stretches, lambda s: F.slice("_lines", s["start"], s["length"])))
    # The row travels as one struct, so its column names cannot clash with those made here.
    keyed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"),
                        F.xxhash64("text").alias("_hash"))
    joined = keyed.join(later, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_copy") == F.col("_hash")), "left")
    text = F.when(F.col("_deleted").isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    return (joined.withColumn("_lines", filled(F.col("_row.text"))).withColumn("_deleted", covered).withColumn("_edges", edges)
            .select(*((text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns),
                    F.greatest(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
                    F.greatest(F.size("_deleted"), F.lit(0)).cast("long").alias("n_deleted")))


def run_delete_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of all documents in ``folder`` without repeated line runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return delete_repeated_runs(docs.select("doc_id", "text"))
