"""Spans of personal data: strict patterns plus spans learned by weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by
strict patterns. Looser candidates (national phone numbers, spelled-out e-mail addresses) get
votes from three labelers: a regular expression for the usual formats, a word list for what is
said before them, and the characters around them. Expectation-maximisation estimates from the
agreement of the votes how reliable each labeler is, and the resulting probabilities train the
final classifier on the span's own shape. Candidates it accepts are added to the strict spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# A match starts where its run of characters starts or where the last match ended, which keeps
# long runs linear; possessive loops keep them off the stack.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?: at |\[at\]|\(at\)) ?[A-Za-z0-9-]++"
              r"(?: ?(?: dot |\[dot\]|\(dot\)|\.) ?[A-Za-z0-9-]++)++"),
    "phone": r"(?<![0-9+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![0-9])",
}
CONTEXT_WORDS = ("tel phone telephone telefon telefono teléfono téléphone mobile mobil móvil portable handy fax call "
                 "contact kontakt contacto mail email e-mail correo courriel write reach")
USUAL_FORMAT = (r"^\(?0?[0-9]{2,4}[) .-]{1,2}[0-9]{3,4}[ .-]?[0-9]{3,7}$|"
                r"^[A-Za-z0-9._%+-]+ ?[\[( ]at[\]) ] ?[A-Za-z0-9-]+ ?[\[( ]dot[\]) ] ?[a-z]{2,6}$")
ROUNDS = 50
ACCEPT = 0.9


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn test."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    parts = F.transform(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | (F.length(part) == 3) & (part <= "255"))
    return (F.when(kind == "ip", small).when(kind == "card", n.between(16, 19) & F.when(n.between(16, 19), _luhn(digits)))
            .when(kind == "phone", n.between(8, 15)).otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """(doc_id, _text, strict, kind, found, before, after, start, end) of every match."""
    searches = F.array(*(
        F.when(F.col("text").rlike(pattern), F.struct(
            F.lit(strict).alias("strict"), F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
            F.split("text", pattern, -1).alias("gaps")))
        for strict, patterns in ((True, STRICT), (False, LOOSE)) for kind, pattern in patterns.items()))
    rows = (texts.select("doc_id", F.xxhash64("text").alias("_text"), F.explode(searches).alias("s"))
            .filter("s is not null")
            .select("doc_id", "_text", "s.strict", "s.kind", F.posexplode(F.zip_with(
                "s.found", F.slice("s.gaps", 1, F.size("s.found")), lambda found, gap: F.struct(
                    found.alias("found"), F.length(gap).alias("gap"), F.lower(F.right(gap, F.lit(24))).alias("before"))))
                .alias("at", "m")).distinct())
    so_far = Window.partitionBy("doc_id", "_text", "strict", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.found")).over(so_far)
    return rows.select("doc_id", "_text", "strict", "kind", "m.found", "m.before", end.alias("end")).withColumn(
        "start", F.col("end") - F.length("found"))


def estimate(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of each vote pattern (rows of 0 and 1) to mark personal data.

    Two-class expectation-maximisation with independent labelers, started from the share of
    positive votes; a labeler is taken to be right more often than not at the start.
    """
    belief = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(ROUNDS):
        yes, no = counts * belief, counts * (1 - belief)
        share = (yes.sum() + 1) / (counts.sum() + 2)
        hit = (votes.T @ yes + 1) / (yes.sum() + 2)
        false = (votes.T @ no + 1) / (no.sum() + 2)
        odds = (np.log(share / (1 - share)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _accepted(loose: DataFrame) -> DataFrame:
    """The candidates that the span classifier takes for personal data."""
    words = "|".join(CONTEXT_WORDS.split())
    labelers = [F.col("found").rlike(USUAL_FORMAT), F.col("before").rlike(rf"(?<!\p{{L}})({words})(?!\p{{L}})"),
                ~F.col("before").rlike(r"[$€£#%/=\p{N}]\s?$|[.,]$")]
    # A shape has few forms: digits in groups (at most 15), letters and marks reduced to one each.
    shape = F.concat_ws(" ", "kind", F.regexp_replace(F.regexp_replace("found", r"[A-Za-z_%+]+[A-Za-z0-9_%+]*", "a"), "[0-9]", "9"))
    rated = loose.withColumn("votes", F.array(*(v.cast("int") for v in labelers))).withColumn("shape", F.substring(shape, 1, 24))
    patterns = rated.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    if not patterns:
        return loose
    belief = estimate(np.array([p.votes for p in patterns], float), np.array([p.n for p in patterns], float))
    table = F.create_map(*(x for p, b in zip(patterns, belief, strict=True)
                           for x in (F.concat_ws("", F.array(*map(F.lit, map(str, p.votes)))), F.lit(float(b)))))
    believed = rated.withColumn("belief", table[F.concat_ws("", F.col("votes").cast("array<string>"))])
    # The classifier blends what is believed of a span with what holds for its shape.
    shapes = believed.groupBy("shape").agg(((F.sum("belief") + 0.5) / (F.count(F.lit(1)) + 1)).alias("typical"))
    odds = sum(F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9))) for p in (F.col("belief"), F.col("typical")))
    return believed.join(shapes, "shape").filter(odds / 2 >= float(np.log(ACCEPT / (1 - ACCEPT)))).select(loose.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    ``n_email`` to ``n_phone`` count the strict spans, ``base_sha256`` is the digest of their
    list ``kind:start:end`` (by kind, then start; in characters, end exclusive), and ``spans``
    lists them with the learned ones, which never overlap a strict span. Texts that are NULL
    are empty. Rows with the same id and text are one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = _matches(texts).filter(~F.col("strict") | _valid(F.col("kind"), F.col("found"))).checkpoint()
    strict = F.col("strict")
    row = Window.partitionBy("doc_id", "_text").orderBy("start", "end")
    free = (matches.withColumn("_left", F.max(F.when(strict, F.col("end"))).over(row))
            .withColumn("_right", F.min(F.when(strict, F.col("start"))).over(row.rowsBetween(0, Window.unboundedFollowing)))
            .filter(~strict & (F.coalesce("_left", F.lit(0)) <= F.col("start"))
                    & (F.coalesce("_right", F.col("end")) >= F.col("end"))).select(matches.columns))
    spans = matches.filter(strict).union(_accepted(free))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = spans.groupBy("doc_id", "_text").agg(
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "strict"))).alias("_all"))

    def text_of(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter(F.coalesce("_all", F.array().cast(listed.schema["_all"].dataType)), lambda s: s["strict"])

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    joined = (texts.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_own")).distinct()
              .join(listed, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_own") == F.col("_text")), "left"))
    return joined.select(
        F.col("_doc").alias("doc_id"),
        *(number_of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(text_of(base), 256).alias("base_sha256"), F.coalesce(text_of(F.col("_all")), F.lit("")).alias("spans"))


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents of ``folder``."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
