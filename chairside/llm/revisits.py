"""Full responses for web-archive revisit records that only say "not modified"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update; all others stay those of the full response.
UPDATED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or "www."; "/" as empty path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(head) + 1)
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://[^/]*):80$|^(https://[^/]*):443$", "$1$2"), r"://www\.", "://")
    return F.concat(head, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of ``records`` with the response it stands for.

    ``records`` has record_id, kind ("response" or "revisit"), url, fetched (timestamp) and
    headers (map with lower-case names). A revisit takes the latest response of its
    canonical URL fetched before it (of several at one time, the one with the largest
    record_id), provided that no validator (etag, last-modified) of both differs.
    ``outcome`` is "resolved", "changed" (a validator differs; no response is given) or
    "missing". ``headers`` are the response's, updated by those a 304 may change. Records
    without URL or time are "missing"; repeated rows are kept, other columns ignored.
    """
    # A much visited URL is split by day; only each day's last response passes on to later days.
    day = F.floor(F.unix_seconds("fetched") / SPAN_SECONDS)
    rows = records.select("record_id", "kind", F.col("url"), canonical_url(F.col("url")).alias("_url"), "fetched", "headers",
                          day.alias("_day"))
    known = F.col("_url").isNotNull() & F.col("fetched").isNotNull()
    full = F.struct("fetched", "record_id", F.map_entries("headers").alias("entries"))
    responses = rows.filter(known & (F.col("kind") == "response")).select("_url", "_day", full.alias("_full"))
    daily = responses.groupBy("_url", "_day").agg(F.max(F.struct("_full.fetched", "_full.record_id")).alias("_last"))
    visits = rows.filter(F.col("kind") == "revisit")
    days = (daily.unionByName(visits.filter(known).select("_url", "_day").distinct(), allowMissingColumns=True)
            .groupBy("_url", "_day").agg(F.max("_last").alias("_last")))
    before = Window.partitionBy("_url").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_url", "_day", F.max("_last").over(before).alias("_carried"))
    # Within its day a revisit looks at earlier responses through one ordered pass.
    marked = (visits.filter(known).select("_url", "_day", "fetched", "record_id", F.lit(0).alias("_order"),
                                          F.lit(None).cast(daily.schema["_last"].dataType).alias("_seen")).distinct()
              .unionByName(responses.select("_url", "_day", "_full.fetched", "_full.record_id", F.lit(1).alias("_order"),
                                            F.struct("_full.fetched", "_full.record_id").alias("_seen"))))
    earlier = Window.partitionBy("_url", "_day").orderBy("fetched", "_order").rowsBetween(Window.unboundedPreceding, 0)
    latest = (marked.withColumn("_seen", F.max("_seen").over(earlier)).filter("_order = 0")
              .join(carried, ["_url", "_day"], "left")
              .select("_url", "fetched", "record_id", F.coalesce("_seen", "_carried").alias("_found"))
              .select("_url", "fetched", "record_id", F.col("_found.record_id").alias("response_id"),
                      F.col("_found.fetched").alias("_at")))
    bodies = responses.select("_url", F.col("_full.record_id").alias("response_id"), F.col("_full.fetched").alias("_at"),
                              F.col("_full.entries").alias("_entries")).dropDuplicates(["_url", "response_id", "_at"])
    found = (visits.select("record_id", "url", "_url", "fetched", "headers")
             .join(latest, ["_url", "fetched", "record_id"], "left").join(bodies, ["_url", "response_id", "_at"], "left")
             .withColumn("_old", F.map_from_entries("_entries")))
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    differs = F.lit(False)
    for name in ("etag", "last-modified"):
        old, new = F.try_element_at("_old", F.lit(name)), F.try_element_at("headers", F.lit(name))
        differs |= F.coalesce(F.regexp_replace(old, "^W/", "") != F.regexp_replace(new, "^W/", ""), F.lit(False))
    updates = F.map_filter(own, lambda name, _: name.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("_old", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    outcome = F.when(F.col("response_id").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("response_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
