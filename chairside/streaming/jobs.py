"""Structured Streaming forms of the change-driven jobs.

Each stream reads a change table as files arriving in a folder, keeps its state in
Spark's checkpointed state store, and writes every micro-batch's output to a sink
folder partitioned by batch id with dynamic partition overwrite, so a batch that is
re-run after a failure replaces its own output instead of adding to it. The final
result is read back from the sink: the latest row per key, or every decided row.

* Status patches are collected per booking by a streaming aggregation: the state
  keeps the booking's valid patches, so a patch that arrives late (lower seq than one
  already seen) takes its place when the list is ordered, and the booking's current
  status, payment and completions are derived from the ordered list.
* Ratings are running sums and counts per service and staff member (a streaming
  aggregation in update mode).
* Gift-card and loyalty requests are decided by the batch replay. Each batch reads the
  balances that earlier batches wrote for its keys, and writes those it changes.
* The access-log audit keeps the distinct log rows in a table by day. Each batch counts
  the windows it touches anew, at the finest window any limit uses, so late and repeated
  rows only correct counts. Longer windows are rolled up when read.

Files are read in the order of their modification times; those of equal age have no order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from math import gcd

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.functions.clock import utc_date
from chairside.functions.rules import BOOKING_STATUSES, RATE_LIMITS
from chairside.functions.tiers import threshold_tier
from chairside.operators.changes import booking_facts
from chairside.operators.fold import Machine, cents, replay
from chairside.plans.gift_cards import REDEMPTION_SCHEMA, CardMachine
from chairside.plans.rewards import BALANCES, LEDGER_SCHEMA, PointsMachine, checked_points_requests
from chairside.plans.traffic import window_start
from chairside.session import fresh_folder
from chairside.sources.tables import SCHEMAS_DDL, Tables, schema_of
from chairside.sources.versions import latest, overlay, read_batches, write_batch


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` (a ``name.parquet`` file, or a
    ``name.parquet`` folder that new files keep arriving in)."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def _write_batches(sink: str, then: Callable[[DataFrame, int], None] | None = None):
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))
        if then:
            # The rows as written, so that no state is touched twice.
            written = read_batches(df.sparkSession, sink, df.schema.toDDL()).filter(F.col("batch_id") == batch_id)
            then(written.drop("batch_id"), batch_id)
    return write


def _run(stream: DataFrame, work: str, mode: str, then: Callable[[DataFrame, int], None] | None = None):
    """Start a stream whose batches are written to ``work``; ``then`` derives further tables
    from each batch as written."""
    return (stream.writeStream.foreachBatch(_write_batches(f"{work}/sink", then))
            .option("checkpointLocation", f"{work}/checkpoint")
            .outputMode(mode).trigger(availableNow=True).start())


def _read_sink(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Rows written to sink folders so far (none yet when no batch has run)."""
    found = []
    for path in paths:
        try:
            found.append(spark.read.schema(schema).parquet(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not found:
        return spark.createDataFrame([], schema)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _latest(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """Latest emitted row per key from a sink of update-mode batches: the newest
    snapshot (see :func:`snapshot_sink`) plus the batches written after it."""
    batches = _read_sink(spark, f"{schema}, batch_id long", sink)
    snaps = _read_sink(spark, f"{schema}, batch_id long, upto long", f"{sink}-snapshots")
    newest = snaps.agg(F.max("upto").alias("newest"))  # one row
    base = snaps.join(F.broadcast(newest), F.col("upto") == F.col("newest")).drop("upto", "newest")
    later = (batches.crossJoin(F.broadcast(newest))
             .filter(F.col("batch_id") > F.coalesce(F.col("newest"), F.lit(-1))).drop("newest"))
    rows = base.unionByName(later)
    cols = [f.name for f in StructType.fromDDL(schema).fields if f.name not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols, "batch_id"), "batch_id").alias("r"))
            .select(*keys, "r.*"))


def snapshot_sink(spark: SparkSession, work: str, schema: str, keys: list[str]) -> None:
    """Append the latest row per key of a stream's sink as a snapshot partition named
    for the last batch it covers (``upto=<batch id>``), so later reads start from it
    and skip the batches before. Nothing is deleted; writing the same snapshot twice
    only repeats identical rows, which reads resolve to one."""
    sink = f"{work}/sink"
    rows = _latest(spark, sink, schema, keys)
    upto = rows.agg(F.max("batch_id").alias("upto"))  # one row
    (rows.crossJoin(F.broadcast(upto)).write.mode("append").partitionBy("upto")
     .parquet(f"{sink}-snapshots"))


def _static(spark: SparkSession, work: str, name: str, build) -> DataFrame:
    """The static side of a stream-static join, written at every start of the stream so
    that micro-batches read a finished table instead of recomputing it, and a restarted
    stream knows the rows added since."""
    path = f"{work}/static/{name}-{uuid.uuid4().hex[:12]}"
    build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


WHOLE_EVERY = 50
"""Every so many micro-batches the state of all keys is written, so no batch reads more of them."""


def _decide_batch(rows: DataFrame, work: str, batch: int, key: str, machine: Machine, schema: str, state: str,
                  opening: dict[str, str]) -> DataFrame:
    """Decide a micro-batch's ``rows`` in seq order per ``key`` and return the decisions as written.

    Every key goes on from the columns in ``state`` as earlier batches left them; ``opening``
    names the column in which ``machine`` looks for each. Rows older than the last applied seq
    of their key are 'late' and change nothing. Rows without a key come with their ``decision``.
    """
    spark, names = rows.sparkSession, StructType.fromDDL(state).names
    kept = read_batches(spark, f"{work}/state", f"{key} long, {state}, last_seq long", batch)
    before = latest(kept.filter(F.col("batch_id") >= (batch - 1) // WHOLE_EVERY * WHOLE_EVERY), key)
    # Read several times, so written once to the checkpoint folder.
    opened = rows.join(before, key, "left").checkpoint()
    late = F.coalesce(F.col("seq") < F.col("last_seq"), F.lit(False))
    fresh = opened.filter(F.col(key).isNotNull() & ~late)
    for name, column in opening.items():
        stored = F.col(column) if column in rows.columns else F.lit(0)
        fresh = fresh.withColumn(column, F.when(F.col("last_seq").isNotNull(), F.col(name)).otherwise(stored))
    machine.repeats = True
    decided = replay(fresh, key, "seq", machine, schema).withColumn("step", F.monotonically_increasing_id())
    undecided = opened.filter(F.col(key).isNull() | late).withColumn("decision", F.when(late, "late").otherwise(F.col("decision")))
    write_batch(decided.unionByName(undecided.select("seq", key, "decision", *names), allowMissingColumns=True),
                f"{work}/decisions", batch)

    written = read_batches(spark, f"{work}/decisions", f"{schema}, step long", batch + 1).filter(F.col("batch_id") == batch)
    after = written.filter("step is not null").groupBy(key).agg(
        F.max_by(F.struct(*names), "step").alias("row"), F.max("seq").alias("last_seq")).select(key, "row.*", "last_seq")
    write_batch(overlay(before, after, key) if batch % WHOLE_EVERY == 0 else after, f"{work}/state", batch)
    return written


# Booking status patches ---------------------------------------------------------------

HISTORY_SCHEMA = ("booking_id long, exported_status string, "
                  "changes array<struct<seq:long,status:string,final_price:decimal(18,2),ts_us:long>>")


def valid_change_stream(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid patches of known bookings (stream-static join against the booking facts:
    de-duplicated booking id and exported status)."""
    return (changes.filter(F.col("status").isin(*BOOKING_STATUSES)
                           & ~((F.col("status") == "completed") & F.col("final_price").isNull()))
            .join(facts, "booking_id")
            .select("booking_id", "seq", "status", "final_price", F.unix_micros("ts").alias("ts_us"),
                    "exported_status"))


def start_booking_histories(spark: SparkSession, source_base: str, tables_base: str, work: str,
                            max_files: int | None = None, then: Callable[[DataFrame, int], None] | None = None):
    """Start (or resume from ``work``) the per-booking history stream; returns the query.

    A streaming aggregation keeps each booking's valid patches in the state store
    and, in update mode, emits the full list of every booking a batch touched; a
    patch arriving late simply joins its booking's list, which is put in seq order
    when read.
    """
    changes = read_stream(spark, source_base, "status_changes", max_files)
    facts = _static(spark, work, "booking_facts", lambda: booking_facts(Tables(spark, tables_base).bookings)
                    .select("booking_id", "exported_status"))
    valid = valid_change_stream(changes, facts)
    lists = valid.groupBy("booking_id").agg(
        F.first("exported_status").alias("exported_status"),
        F.collect_list(F.struct("seq", "status", "final_price", "ts_us")).alias("changes"))
    return _run(lists, work, "update", then)


def booking_histories(spark: SparkSession, work: str) -> DataFrame:
    """Per booking: patches in seq order, current status, payment and completions."""
    lists = _latest(spark, f"{work}/sink", HISTORY_SCHEMA, ["booking_id"])
    ordered = lists.withColumn("changes", F.array_sort(F.array_distinct("changes")))
    n = F.size("changes")
    idx = F.sequence(F.lit(0), n - 1)
    with_prev = F.transform(idx, lambda i: F.struct(
        F.element_at("changes", i + 1).alias("c"),
        F.when(i == 0, F.col("exported_status")).otherwise(F.element_at("changes", i)["status"]).alias("prev")))
    done = F.filter("changes", lambda c: c["status"] == "completed")
    return ordered.select(
        "booking_id",
        F.try_element_at("changes", F.lit(-1))["status"].alias("status"),
        F.try_element_at(done, F.lit(-1)).alias("paid"),
        n.cast("long").alias("changes_n"),
        F.exists("changes", lambda c: c["status"] != "confirmed").alias("moved"),
        F.filter(with_prev, lambda x: (x["c"]["status"] == "completed") & (x["prev"] != "completed")).alias("done"))


def _history_completions(hist: DataFrame) -> DataFrame:
    return hist.select("booking_id", F.explode("done").alias("d")).select(
        "booking_id", F.col("d.c.seq").alias("seq"), F.timestamp_micros(F.col("d.c.ts_us")).alias("ts"),
        F.col("d.c.final_price").alias("final_price"))


def booking_status_result(spark: SparkSession, work: str, tables_base: str) -> DataFrame:
    """Current status per booking, as ``booking_status_apply`` computes it in batch."""
    hist = booking_histories(spark, work)
    facts = booking_facts(Tables(spark, tables_base).bookings)
    return (facts.join(hist, "booking_id", "left")
            .select("booking_id", F.coalesce("status", "exported_status").alias("status"),
                    F.when(F.col("paid").isNotNull(), F.col("paid.final_price"))
                    .otherwise(F.col("exported_final_price")).alias("final_price"),
                    F.when(F.col("paid").isNotNull(), F.timestamp_micros(F.col("paid.ts_us")))
                    .otherwise(F.col("exported_paid_at")).alias("paid_at"),
                    F.coalesce("changes_n", F.lit(0)).cast("bigint").alias("changes")))


ROLLUP_SCHEMA = f"{SCHEMAS_DDL['customers']}, completions long"


def start_customer_rollup(spark: SparkSession, source_base: str, tables_base: str, work: str, max_files: int | None = None):
    """Keep the customers table current as completions arrive: every batch writes the rows of
    the customers whose bookings it touches, with counters worked out from all completions so
    far. So a batch that runs again, or a late patch, can't count anything twice."""
    customers = Tables(spark, tables_base).customers
    facts = _static(spark, work, "customer_bookings", lambda: booking_facts(Tables(spark, tables_base).bookings)
                    .filter("customer_id is not null").select("booking_id", "customer_id", "price", "booking_date"))

    def upsert(histories: DataFrame, batch: int) -> None:
        touched = facts.join(histories.select("booking_id"), "booking_id").select("customer_id").distinct()
        own = facts.join(touched, "customer_id", "left_semi")
        done = _history_completions(booking_histories(spark, work)).join(own, "booking_id")
        per = done.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("completions"), F.sum("price").alias("spent"), F.sum("final_price").alias("paid"),
            F.max_by("booking_date", "seq").alias("visited"))
        rows = customers.join(touched, "customer_id", "left_semi").join(per, "customer_id", "left").fillna(0, ["completions"])
        visits = F.coalesce("visit_count", F.lit(0)) + F.col("completions")
        spent = (F.coalesce("total_spent", F.lit(0)) + F.coalesce("spent", F.lit(0))).cast("decimal(18,2)")
        paid = (F.coalesce("total_paid", F.lit(0)) + F.coalesce("paid", F.lit(0))).cast("decimal(18,2)")
        fresh = {"visit_count": visits, "total_spent": spent, "total_paid": paid, "last_visit": F.coalesce("visited", "last_visit"),
                 "tier": F.when(F.col("completions") > 0, threshold_tier(visits, spent)).otherwise(F.col("tier"))}
        write_batch(rows.select(*(fresh.get(name, F.col(name)).alias(name) for name in customers.columns), "completions"),
                    f"{work}/customers", batch)

    return start_booking_histories(spark, source_base, tables_base, work, max_files, upsert)


def rolled_up_customers(spark: SparkSession, work: str, tables_base: str) -> DataFrame:
    """The customers table as the batches so far left it."""
    changed = latest(read_batches(spark, f"{work}/customers", ROLLUP_SCHEMA), "customer_id")
    return overlay(Tables(spark, tables_base).customers, changed, "customer_id")


def customer_rollup_result(spark: SparkSession, work: str) -> DataFrame:
    """Visits, spend, last visit and threshold tier of customers with a completion."""
    changed = latest(read_batches(spark, f"{work}/customers", ROLLUP_SCHEMA), "customer_id")
    return changed.filter("completions > 0").select("customer_id", "visit_count", "total_spent", "last_visit", "tier")


STREAM_CUSTOMER_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, price, booking_date, status AS exported_status FROM bookings),
v AS (SELECT c.seq, c.booking_id, c.status, b.customer_id, b.price, b.booking_date, b.exported_status
      FROM status_changes c JOIN b USING (booking_id)
      WHERE c.status IN ('confirmed', 'completed', 'cancelled', 'no-show') AND NOT (c.status = 'completed' AND c.final_price IS NULL)),
t AS (SELECT *, COALESCE(LAG(status) OVER (PARTITION BY booking_id ORDER BY seq), exported_status) AS prev_status FROM v),
s AS (SELECT customer_id, COUNT(*) AS n, SUM(price) AS spent, arg_max(booking_date, seq) AS last_visit
      FROM t WHERE status = 'completed' AND prev_status <> 'completed' AND customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT s.customer_id, CAST(COALESCE(c.visit_count, 0) + s.n AS BIGINT) AS visit_count,
             CAST(COALESCE(c.total_spent, 0) + s.spent AS DECIMAL(18,2)) AS total_spent, s.last_visit
      FROM s JOIN customers c USING (customer_id))
SELECT customer_id, visit_count, total_spent, last_visit,
       CASE WHEN visit_count >= 10 OR total_spent >= 500 THEN 'VIP' WHEN visit_count >= 5 OR total_spent >= 200 THEN 'Loyal'
            WHEN visit_count >= 1 OR total_spent > 0 THEN 'Regular' ELSE 'New' END AS tier
FROM r
"""


def revenue_ledger_result(spark: SparkSession, work: str, tables_base: str) -> DataFrame:
    """Projected entries for confirmed bookings never moved, actual entries per completion."""
    hist = booking_histories(spark, work)
    facts = booking_facts(Tables(spark, tables_base).bookings)
    moved = hist.filter(F.col("moved")).select("booking_id")
    projected = (facts.filter(F.col("exported_status") == "confirmed").join(moved, "booking_id", "left_anti")
                 .select("booking_id", F.lit("projected").alias("type"), F.col("price").alias("amount"),
                         F.col("created_at").alias("recorded_at"), F.lit(None).cast("bigint").alias("entry_seq")))
    actual = _history_completions(hist).select("booking_id", F.lit("actual").alias("type"),
                                               F.col("final_price").alias("amount"), F.col("ts").alias("recorded_at"),
                                               F.col("seq").alias("entry_seq"))
    return projected.unionByName(actual)


# Ratings -------------------------------------------------------------------------

SCORES = ["rating", "service_rating", "atmosphere_rating", "staff_rating"]
RATINGS_SCHEMA = ("by string, id long, reviews long, " + ", ".join(f"sum_{s} long, n_{s} long" for s in SCORES))


def start_ratings(spark: SparkSession, source_base: str, tables_base: str, work: str, max_files: int | None = None):
    """Running counts and score sums per service and per staff member over approved reviews."""
    reviews = read_stream(spark, source_base, "reviews", max_files).filter(F.col("status") == "approved")
    links = _static(spark, work, "booking_links", lambda: booking_facts(Tables(spark, tables_base).bookings)
                    .select("booking_id", "service_id", "staff_id"))
    joined = reviews.join(links, "booking_id")
    tagged = joined.select(F.explode(F.array(
        F.struct(F.lit("service").alias("by"), F.col("service_id").alias("id")),
        F.struct(F.lit("staff").alias("by"), F.col("staff_id").alias("id")))).alias("k"), *SCORES)
    agg = tagged.groupBy(F.col("k.by").alias("by"), F.col("k.id").alias("id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        *[x for s in SCORES for x in (F.sum(s).cast("long").alias(f"sum_{s}"), F.count(s).alias(f"n_{s}"))])
    return _run(agg, work, "update")


def ratings_result(spark: SparkSession, work: str) -> DataFrame:
    sums = _latest(spark, f"{work}/sink", RATINGS_SCHEMA, ["by", "id"])
    return sums.select("by", "id", "reviews", *[
        (F.col(f"sum_{s}").cast("double") / F.when(F.col(f"n_{s}") > 0, F.col(f"n_{s}"))).alias(f"avg_{s}")
        for s in SCORES])


STREAM_RATINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, staff_id FROM bookings),
r AS (SELECT b.service_id, b.staff_id, rating, service_rating, atmosphere_rating, staff_rating
      FROM reviews JOIN b USING (booking_id) WHERE status = 'approved'),
k AS (SELECT 'service' AS "by", service_id AS id, * EXCLUDE (service_id, staff_id) FROM r
      UNION ALL SELECT 'staff', staff_id, * EXCLUDE (service_id, staff_id) FROM r)
SELECT "by", id, CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(SUM(rating) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS avg_rating,
       CAST(SUM(service_rating) AS DOUBLE) / NULLIF(COUNT(service_rating), 0) AS avg_service_rating,
       CAST(SUM(atmosphere_rating) AS DOUBLE) / NULLIF(COUNT(atmosphere_rating), 0) AS avg_atmosphere_rating,
       CAST(SUM(staff_rating) AS DOUBLE) / NULLIF(COUNT(staff_rating), 0) AS avg_staff_rating
FROM k GROUP BY "by", id
"""


# Gift-card redemptions -----------------------------------------------------------------

CARD_STATE = "balance_cents long, status_after string"
USAGE = "usage_id long, card_id long, booking_id long, amount_used decimal(18,2), used_at timestamp"


def start_gift_card_balances(spark: SparkSession, source_base: str, tables_base: str, work: str,
                             max_files: int | None = None):
    """Decide redemption requests as they arrive, per card, with balances carried across batches."""
    requests = read_stream(spark, source_base, "gift_card_requests", max_files)
    cards = _static(spark, work, "cards", lambda: Tables(spark, tables_base).gift_cards.select(
        "code", "card_id", (F.col("balance") * 100).cast("long").alias("balance0"),
        F.col("status").alias("status0"), "expires_on"))
    missing = (F.col("code").isNull() | (F.col("code") == "") | F.col("booking_id").isNull()
               | F.col("amount").isNull() | (F.col("amount") == 0))
    pre = F.when(missing, "missing_field").when(F.col("amount") < 0, "invalid_amount")
    checked = requests.join(cards, "code", "left").select(
        "seq", "card_id", pre.alias("pre_reason"), F.coalesce(pre, F.lit("unknown_code")).alias("decision"),
        "balance0", "status0", F.coalesce(cents("amount"), F.lit(0)).alias("amount_cents"),
        F.coalesce(F.col("expires_on") < utc_date(F.col("ts")), F.lit(False)).alias("expired"), "booking_id", "amount", "ts")

    def decide(rows: DataFrame, batch: int) -> None:
        decided = _decide_batch(rows.drop("booking_id", "amount", "ts"), work, batch, "card_id", CardMachine(), REDEMPTION_SCHEMA,
                                CARD_STATE, {"balance_cents": "balance0", "status_after": "status0"})
        write_batch(decided.filter("decision = 'accepted'").select("seq", "card_id")
                    .join(rows.select("seq", "booking_id", "amount", "ts"), "seq")
                    .select(F.col("seq").alias("usage_id"), "card_id", "booking_id", F.col("amount").alias("amount_used"),
                            F.col("ts").alias("used_at")), f"{work}/usage", batch)

    return (checked.writeStream.foreachBatch(decide).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).start())


def gift_card_usage(spark: SparkSession, work: str) -> DataFrame:
    """The usage log: one row per redemption accepted so far."""
    return read_batches(spark, f"{work}/usage", USAGE).drop("batch_id")


def gift_card_balances_result(spark: SparkSession, work: str) -> DataFrame:
    rows = read_batches(spark, f"{work}/decisions", REDEMPTION_SCHEMA)
    return rows.select("seq", "card_id", "decision",
                       (F.col("balance_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("balance_after"),
                       "status_after")


# Loyalty points ---------------------------------------------------------------------

POINTS_STATE = ", ".join(f"{name} long" for name in BALANCES)


def start_points_ledger(spark: SparkSession, source_base: str, work: str, max_files: int | None = None):
    """Decide loyalty requests as they arrive, per customer, with balances carried across batches."""
    rows = checked_points_requests(read_stream(spark, source_base, "points_requests", max_files)).select(
        "seq", "customer_id", "kind", "points", "pre_reason", F.lit("missing_field").alias("decision"))

    def decide(requests: DataFrame, batch: int) -> None:
        _decide_batch(requests, work, batch, "customer_id", PointsMachine(), LEDGER_SCHEMA, POINTS_STATE,
                      {name: name for name in BALANCES})

    return (rows.writeStream.foreachBatch(decide).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).start())


def points_ledger_result(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/decisions", LEDGER_SCHEMA).drop("batch_id")


# Access-log rate limits ----------------------------------------------------------------

AUDIT_SCHEMA = "scope string, client string, window_start timestamp, requests long"


def _base_window(limits: dict) -> int:
    """The largest window length (seconds) that divides every scope's window."""
    return reduce(gcd, [seconds for _prefix, seconds, _limit in limits.values()])


def start_rate_limit_audit(spark: SparkSession, source_base: str, work: str, max_files: int | None = None,
                           limits: dict | None = None):
    """Count requests per scope, client and base window (one minute for the default limits).

    Every batch adds its distinct rows to a table by day, then counts the windows it touches
    anew from all rows there, so a row counts once however often and however late it arrives.
    A batch reads only the days it has rows of."""
    limits = limits or RATE_LIMITS
    base = _base_window(limits)
    columns = schema_of("request_log").names
    tags = [F.when(F.lit(True) if prefix is None else F.coalesce(F.col("path").startswith(prefix), F.lit(False)),
                   F.lit(scope)) for scope, (prefix, _s, _l) in limits.items()]
    window = ["day", "client", "window_start"]

    def count(log: DataFrame, batch: int) -> None:
        rows = log.dropDuplicates().withColumn("day", utc_date(F.col("ts")))
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{work}/rows/batch_id={batch}")
        kept = (read_batches(spark, f"{work}/rows", f"{SCHEMAS_DDL['request_log']}, day date", batch + 1)
                .withColumn("window_start", window_start(F.col("ts"), base)))
        touched = kept.filter(F.col("batch_id") == batch).select(window).distinct()
        tagged = (kept.join(touched, window, "left_semi").select(*columns, "window_start").dropDuplicates(columns)
                  .select("client", "window_start", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("scope")))
        write_batch(tagged.groupBy("scope", "client", "window_start").agg(F.count(F.lit(1)).alias("requests")),
                    f"{work}/counts", batch)

    return (read_stream(spark, source_base, "request_log", max_files).writeStream.foreachBatch(count)
            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def rate_limit_audit_result(spark: SparkSession, work: str, limits: dict | None = None) -> DataFrame:
    limits = limits or RATE_LIMITS
    counts = latest(read_batches(spark, f"{work}/counts", AUDIT_SCHEMA), "scope", "client", "window_start")
    out = None
    for scope, (_prefix, seconds, limit) in limits.items():
        rows = (counts.filter(F.col("scope") == scope)
                .groupBy("scope", "client", window_start(F.col("window_start"), seconds).alias("window_start"))
                .agg(F.sum("requests").cast("bigint").alias("requests"))
                .withColumn("excess", F.greatest(F.col("requests") - F.lit(limit), F.lit(0)).cast("bigint")))
        out = rows if out is None else out.unionByName(rows)
    return out


# Entry points: run each stream over a folder of exports until all files are processed.

def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def run_stream_booking_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status and payment per booking, kept up to date as status patches stream in."""
    work = fresh_folder(spark, "stream-booking-status")
    _await(start_booking_histories(spark, base, base, work))
    return booking_status_result(spark, work, base)


def run_stream_customer_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Visit counts, spend, last visit and tier per customer, kept current as completions stream in."""
    work = fresh_folder(spark, "stream-customer-rollup")
    _await(start_customer_rollup(spark, base, base, work))
    return customer_rollup_result(spark, work)


def run_stream_revenue_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The projected and actual revenue ledger, maintained as status patches stream in."""
    work = fresh_folder(spark, "stream-revenue-ledger")
    _await(start_booking_histories(spark, base, base, work))
    return revenue_ledger_result(spark, work, base)


def run_stream_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per-service and per-staff rating counts and averages, kept current as approved reviews stream in."""
    work = fresh_folder(spark, "stream-ratings")
    _await(start_ratings(spark, base, base, work))
    return ratings_result(spark, work)


def run_stream_gift_card_balances(spark: SparkSession, base: str) -> DataFrame:
    """Gift-card redemptions decided as they stream in, with balances carried across micro-batches."""
    work = fresh_folder(spark, "stream-gift-cards")
    _await(start_gift_card_balances(spark, base, base, work))
    return gift_card_balances_result(spark, work)


def run_stream_points_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Loyalty earn and redeem requests decided as they stream in, with balances carried across micro-batches."""
    work = fresh_folder(spark, "stream-points")
    _await(start_points_ledger(spark, base, work))
    return points_ledger_result(spark, work)


def run_stream_rate_limit_audit(spark: SparkSession, base: str) -> DataFrame:
    """Requests per client and clock-aligned window from the streamed access log, with the excess over the limit."""
    work = fresh_folder(spark, "stream-rate-limits")
    _await(start_rate_limit_audit(spark, base, work))
    return rate_limit_audit_result(spark, work)
