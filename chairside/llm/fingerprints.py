"""SimHash fingerprints of texts and the search for close ones.

Terms are runs of five words, weighted by how often they occur. Each term's 64-bit hash
votes for or against every bit of the fingerprint. Fingerprints within a Hamming radius
are found in block tables: 64 bits in six blocks, one table for every three of them, so
two fingerprints that differ in at most three bits agree on all blocks of some table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.ordering import with_position

WORDS = 5
RADIUS = 3
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
QUERY_EVERY = 50


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, fingerprint long) of every distinct row of ``texts`` (keys, text).

    A text of fewer than five words is one term; so is one without words, or NULL.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+")
    terms = (texts.select(*keys, words.alias("_words")).select(*keys, "_words", F.posexplode("_words").alias("_at", "_"))
             .filter((F.col("_at") == 0) | (F.col("_at") + WORDS <= F.size("_words")))
             .select(*keys, F.xxhash64(*(F.get("_words", F.col("_at") + i) for i in range(WORDS))).alias("_term")))
    # One sum counts the votes for two bits, each in its own half of a long.
    lanes = 1 << 32 | 1
    votes = terms.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(lanes))).alias(f"_v{i}") for i in range(32)))
    low = F.lit((1 << 32) - 1)
    bits = [F.when((F.col(f"_v{i}").bitwiseAND(low) if half == 0 else F.shiftrightunsigned(f"_v{i}", 32)) * 2 > F.col("_n"),
                   F.lit(_signed(1 << i + 32 * half))).otherwise(F.lit(0).cast("long")) for half in (0, 1) for i in range(32)]
    return votes.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / 64


def close_documents(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """(fingerprint, n_near): for every distinct fingerprint of ``queries``, how many rows
    of ``prints`` lie within the radius of three bits, equal ones included."""
    masks = [_signed(sum((1 << size) - 1 << start for start, size in chosen)) for chosen in combinations(BLOCKS, 3)]

    def tabled(rows: DataFrame) -> DataFrame:
        keys = F.array(*(F.col("_print").bitwiseAND(F.lit(m)) for m in masks))
        return rows.select("*", F.posexplode(keys).alias("_table", "_key"))

    known = prints.groupBy(F.col("fingerprint").alias("_print")).agg(F.count(F.lit(1)).alias("_rows"))
    asked = queries.select(F.col("fingerprint").alias("_print")).distinct()
    pairs = (tabled(asked).withColumnRenamed("_print", "fingerprint").join(tabled(known), ["_table", "_key"])
             .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_print"))) <= RADIUS)
             .select("fingerprint", "_print", "_rows").distinct())
    return pairs.groupBy("fingerprint").agg(F.sum("_rows").alias("n_near"))


def following(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id) in ascending order of the distinct ids; the last is followed by the first."""
    ids = with_position(docs.select("doc_id").filter("doc_id is not null").distinct(), ["doc_id"], total="_all")
    return ids.select("doc_id", (F.col("position") % F.col("_all") + 1).alias("_next")).join(
        ids.select(F.col("doc_id").alias("next_id"), F.col("position").alias("_next")), "_next").drop("_next")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them.

    An edited text has its last quarter replaced by the beginning of the next document. NULL
    texts are empty. Rows with the same id and text are one document; of different texts
    under one id, the smallest counts as the next document. A document without an id has no
    next one: its last quarter is only cut off, and ``near_next`` is NULL. ``n_near`` counts
    other documents within three bits, for ids divisible by 50; it is NULL for the others.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The same rows and columns meet both joins below, so whole texts are shuffled once.
    texts = every.filter("doc_id is not null")
    order = following(docs)
    takes = (texts.select("doc_id", F.char_length("text").alias("_n")).groupBy("doc_id").agg(F.floor(F.max("_n") / 4).cast("int").alias("_take"))
             .join(order, "doc_id").select(F.col("doc_id").alias("_before"), F.col("next_id").alias("doc_id"), "_take"))
    heads = (texts.join(takes, "doc_id").groupBy(F.col("_before").alias("doc_id"))
             .agg(F.min(F.expr("left(text, _take)")).alias("_head")))
    joined = texts.join(heads, "doc_id", "left").unionByName(every.filter("doc_id is null"), allowMissingColumns=True)
    edited = joined.withColumn("n_chars", F.char_length("text")).select(
        "doc_id", "text", "n_chars", F.expr("concat(left(text, n_chars - n_chars div 4), "
                                            "coalesce(left(_head, cast(n_chars div 4 as int)), ''))").alias("_edited"))
    both = edited.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.xxhash64("text").alias("_own"),
                         F.sha2("_edited", 256).alias("edited_sha256"),
                         F.posexplode(F.array("text", "_edited")).alias("_version", "text"))
    keys = ["doc_id", "n_chars", "_own", "edited_sha256"]
    prints = (fingerprints(both, [*keys, "_version"]).groupBy(*keys)
              .agg(F.max(F.when(F.col("_version") == 0, F.col("fingerprint"))).alias("fingerprint"),
                   F.max(F.when(F.col("_version") == 1, F.col("fingerprint"))).alias("_edited")).checkpoint())
    follower = (order.join(prints.select(F.col("doc_id").alias("next_id"), "fingerprint"), "next_id")
                .groupBy("doc_id").agg(F.min("fingerprint").alias("_next")))
    asked = F.col("doc_id") % QUERY_EVERY == 0
    near = close_documents(prints, prints.filter(asked))
    text_form = "lower(lpad(hex({}), 16, '0'))"
    return prints.join(follower, "doc_id", "left").join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.expr(text_form.format("fingerprint")).alias("fingerprint"),
        F.expr(text_form.format("_edited")).alias("edited_fingerprint"), likeness("fingerprint", "_edited").alias("near_edited"),
        likeness("fingerprint", "_next").alias("near_next"), F.when(asked, F.col("n_near") - 1).alias("n_near"))


def run_compare_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents in ``folder`` and of edited versions of them."""
    return compare_edits(spark.read.parquet(f"{folder}/documents.parquet"))
