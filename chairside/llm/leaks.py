"""Benchmark questions that documents repeat, also with other numbers, names or units.

Texts become word sequences in which numbers, capitalised words and units of measure
carry a mark of their type. Windows of five words are compared with marked words reduced
to their mark, so a question matches its re-parameterised copies. A capital that begins a
sentence may or may not be a name, and a copy may be in another letter case, so windows
are also compared with such words, and with all words, as they are in lower case.
A copy must also fill its slots consistently: what stood for one value of the question
must stand for it everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
LEAST_SHARE = 0.8
BROADCAST_WINDOWS = 500_000

# Private-use characters mark the type of a slot and cannot be part of a word.
NUMBER, NAME, UNIT, START = "\ue000", "\ue001", "\ue002", "\ue003"
# Stands for a point or comma within a number.
JOINT = "\ue004"
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months "
         "years meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres "
         "dollars euros cents percent degrees")


def template_words(text: Column) -> Column:
    """Lower-case words of a text, with a mark before each number, name, unit and other
    capitalised word, such as the first of a sentence."""
    text = F.regexp_replace(text, r"[.,](?<=\p{N}.)(?=\p{N})", JOINT)
    text = F.regexp_replace(text, rf"(\p{{N}}[\p{{N}}{JOINT}]*)", NUMBER + "$1")
    text = F.regexp_replace(text, rf"({NUMBER}[\p{{N}}{JOINT}]+ ?)((?i:{'|'.join(UNITS.split())}))(?!\p{{L}})", f"$1 {UNIT}$2")
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{Ll}\p{N},;] )(\p{Lu}\p{L}*)", NAME + "$1")
    text = F.regexp_replace(text, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}{NUMBER}-{JOINT}])(\p{{Lu}}\p{{Ll}}*)(?!\p{{L}})", START + "$1")
    text = F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{NUMBER}-{JOINT}]+", " ")
    return F.split(F.trim(text), " ")


def _is_marked(word: Column) -> Column:
    # Of all words, only those that begin with a mark sort from the first mark to before the joint.
    return (word >= NUMBER) & (word < JOINT)


def _plain(word: Column) -> Column:
    return F.xxhash64(F.when(_is_marked(word), F.substring(word, 2, 1 << 30)).otherwise(word))


def _template(word: Column) -> Column:
    """A word with every mark taken for a slot."""
    mark = F.when(word >= START, F.lit(NAME)).otherwise(F.substring(word, 1, 1))
    return F.xxhash64(F.when(_is_marked(word), mark).otherwise(word))


def _sure(word: Column) -> Column:
    """A word with a capital that may just begin a sentence left as a word."""
    return F.when(_is_marked(word) & (word >= START), _plain(word)).otherwise(_template(word))


def _windows(texts: DataFrame, key: str, *more: str) -> DataFrame:
    """(key, at, word, template, plain, more): every window of a text in its readings, with
    the hash of its first word; ``more`` may name "sure", which adds ``slot``, the hash of a
    first word that is a value.

    Windows are hashed inside the text's arrays, so that no row made from a text carries it.
    Short texts get no windows rather than a filter, which would split every text twice.
    """
    readings = {"template": _template, "plain": _plain, "sure": _sure}
    names = ["template", "plain", *more]
    split = (texts.select(key, template_words(F.col("text")).alias("words"))
             .select(key, "words", *(F.transform("words", readings[n]).alias(n) for n in names)))

    def window(at: Column) -> Column:
        word = F.get("plain", at)
        known = F.exists("words", lambda w: w.startswith(NAME) & (_plain(w) == word))
        slot = [F.when((F.get("sure", at) != word) | known, word).alias("slot")] if more else []
        return F.struct(word.alias("word"), *slot, *(
            F.xxhash64(*(F.get(n, at + i) for i in range(WINDOW))).alias(n) for n in names))

    windows = F.transform(F.sequence(F.lit(0), F.size("plain") - WINDOW), window)
    return split.select(key, F.posexplode(F.when(F.size("plain") >= WINDOW, windows)).alias("at", "found")).select(
        key, "at", "found.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, share, consistency): the benchmark items that documents contain.

    ``share`` is the part of the item's distinct template windows found in the document,
    ``consistency`` the part of its slot values with one counterpart (1 without slots);
    both must reach ``least``. Texts that are NULL or have under five words match nothing,
    nor do rows without an id. Rows that share an id are taken as parts of one text.
    """
    # A question may begin a sentence in a document even if it does not do so by itself.
    asked = benchmark.filter(F.col("item_id").isNotNull()).select(
        "item_id", F.concat(F.upper(F.substring("text", 1, 1)), F.expr("substring(text, 2)")).alias("text"))
    items = _windows(asked, "item_id", "sure").select(
        "item_id", F.col("at").alias("item_at"), F.col("slot").alias("item_slot"), "template",
        F.explode(F.array_distinct(F.array("template", "sure", "plain"))).alias("window"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("template").alias("n_windows"))
    few = items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    found = (_windows(docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()), "doc_id")
             .select("doc_id", "at", "word", F.explode(F.when(F.col("template") == F.col("plain"), F.array("plain"))
                                                       .otherwise(F.array("template", "plain"))).alias("window"))
             .join(F.broadcast(items) if few else items, "window"))
    # Words at one distance from the item's belong to one copy of it.
    copy = F.when(F.col("item_slot").isNotNull(), F.col("at") - F.col("item_at"))
    values = (found.groupBy("doc_id", "item_id", "template", "item_slot", copy.alias("copy"))
              .agg(F.min("word").alias("low"), F.max("word").alias("high"))
              .groupBy("doc_id", "item_id", "item_slot", "copy")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_set("template").alias("windows")))
    pairs = values.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("n_found"),
        F.count("item_slot").alias("n_slots"),
        F.count(F.when(F.col("item_slot").isNotNull() & (F.col("low") == F.col("high")), 1)).alias("n_consistent"))
    return (pairs.join(F.broadcast(sizes) if few else sizes, "item_id")
            .select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"),
                    F.when(F.col("n_slots") == 0, 1.0)
                    .otherwise(F.col("n_consistent") / F.greatest("n_slots", F.lit(1))).alias("consistency"))
            .filter((F.col("share") >= least) & (F.col("consistency") >= least)))


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in the documents of ``folder``."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
