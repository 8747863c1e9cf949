"""Closing the business day: all waiting requests are applied to the stored tables at once.

The tables live in a store. Every close writes a whole new version of them, and the requests
it applied, next to the old one; the last step adds the version to the list of commits, which
is what makes it count. So a close that stops half-way leaves the old tables as they were,
and a request that a committed close has applied is never applied again. Old versions stay.
Run one close at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.changes import judged_changes
from chairside.plans.gift_cards import redemption_outputs
from chairside.plans.intake import SLOT_KEY, intake_outputs
from chairside.plans.ledgers import updated_bookings, updated_customers
from chairside.plans.rewards import ledger_outputs
from chairside.session import fresh_folder, work_root
from chairside.sources.tables import SCHEMAS_DDL, Tables
from chairside.sources.versions import overlay

SOURCES = ["status_changes", "booking_requests", "gift_card_requests", "points_requests"]
BALANCES = "customer_id long, total_points long, available_points long, redeemed_points long"
APPLIED = "source string, seq long, decision string"


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """A table that is known to be empty when a query is planned, so joins with it fall away."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def _commits(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        commits = spark.read.schema("version string").parquet(f"{store}/commits")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return None if commits.isEmpty() else commits


def stored_table(spark: SparkSession, store: str, name: str, before: DataFrame, schema: str | None = None) -> DataFrame:
    """Table ``name`` as the last committed close left it, or ``before`` if there was none."""
    commits = _commits(spark, store)
    if commits is None:
        return before
    rows = spark.read.schema(f"{schema or SCHEMAS_DDL[name]}, version string").parquet(f"{store}/{name}")
    newest = commits.agg(F.max("version"))
    return rows.filter(F.col("version") == newest.scalar()).drop("version")


def applied_requests(spark: SparkSession, store: str) -> DataFrame:
    """(source, seq, decision) of every request that a committed close has applied."""
    commits = _commits(spark, store)
    if commits is None:
        return _no_rows(spark, APPLIED)
    rows = spark.read.schema(f"{APPLIED}, version string").parquet(f"{store}/applied")
    return rows.join(F.broadcast(commits), "version", "left_semi").drop("version")


def _commit(spark: SparkSession, store: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{store}/commits")


def _freed(slots: DataFrame, trans: DataFrame) -> DataFrame:
    """The calendar with the slots of all bookings free that some change cancels."""
    freed = trans.filter("status = 'cancelled'").select(
        "staff_id", F.col("booking_date").alias("slot_date"), F.col("booking_time").alias("slot_time")).distinct()
    return (slots.join(freed.withColumn("_freed", F.lit(True)), SLOT_KEY, "left")
            .withColumn("is_booked", F.col("is_booked") & F.col("_freed").isNull()).select(*slots.columns))


def close_day(tables: Tables, store: str) -> DataFrame:
    """Apply the waiting status changes, then the booking, gift card and points requests, each
    in seq order, and return how many of each source had which decision.

    ``tables`` has the change tables, the services, and the other tables as they were before
    the first close. The new version in ``store`` has bookings, slots, customers, gift_cards
    and points_balances, this close's card usage, points history and discount codes, and the
    refused rows of each source with their reason. Without waiting requests nothing changes
    and the result is empty.
    """
    spark = tables.spark
    work_root(spark)
    applied = applied_requests(spark, store)

    waiting = {source: getattr(tables, source).join(applied.filter(F.col("source") == source), "seq", "left_anti")
               for source in SOURCES}
    if all(requests.isEmpty() for requests in waiting.values()):
        return spark.createDataFrame([], "source string, decision string, requests long")

    bookings, slots, customers, cards = (stored_table(spark, store, name, getattr(tables, name))
                                         for name in ("bookings", "slots", "customers", "gift_cards"))
    balances = stored_table(spark, store, "points_balances", _no_rows(spark, BALANCES), BALANCES)

    changes = waiting["status_changes"]
    # Several outputs read these; they are worked out once and written to the checkpoint folder.
    judged = judged_changes(bookings, changes).drop(
        "service_id", "created_at", "exported_final_price", "exported_paid_at").checkpoint(eager=True)
    refused = F.when(F.col("reject_reason") == "missing_final_price", "missing_price").otherwise(F.col("reject_reason"))
    trans = judged.filter(F.col("reject_reason").isNull())
    intake = intake_outputs(waiting["booking_requests"], _freed(slots, trans),
                            updated_customers(customers, bookings, changes, trans), bookings, tables.services)
    redeemed = redemption_outputs(cards, waiting["gift_card_requests"])
    points = ledger_outputs(waiting["points_requests"], balances)

    decisions = {"status_changes": judged.select("seq", F.coalesce(refused, F.lit("accepted")).alias("decision")),
                 "booking_requests": intake["decisions"], "gift_card_requests": redeemed["decisions"],
                 "points_requests": points["decisions"]}
    done = spark.createDataFrame([], APPLIED)
    for source, rows in decisions.items():
        done = done.union(rows.select(F.lit(source), "seq", "decision"))
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    outputs = {
        "bookings": updated_bookings(bookings, changes, trans).unionByName(intake["bookings"].drop("slot_id"), True),
        "slots": intake["slots"], "customers": intake["customers"],
        "gift_cards": redeemed["cards"], "gift_card_usage": redeemed["usage"],
        "points_balances": overlay(balances, points["balances"], "customer_id"),
        "points_history": points["history"], "discount_codes": points["codes"],
        "refused_status_changes": judged.filter(refused.isNotNull()).select(
            "booking_id", *(name for name in changes.columns if name != "booking_id"), refused.alias("reject_reason")),
        "refused_booking_requests": intake["rejects"], "refused_gift_card_requests": redeemed["rejects"],
        "refused_points_requests": points["rejects"], "applied": done}
    for name, rows in outputs.items():
        rows.write.mode("errorifexists").parquet(f"{store}/{name}/version={version}")
    _commit(spark, store, version)
    return spark.read.parquet(f"{store}/applied/version={version}").groupBy("source", "decision").agg(F.count(F.lit(1)).alias("requests"))


DAY_CLOSE_SQL = """
WITH known AS (SELECT DISTINCT booking_id, staff_id, booking_date, booking_time FROM bookings),
sc AS (SELECT c.seq, c.status, k.staff_id, k.booking_date, k.booking_time,
         CASE WHEN c.status IS NULL OR c.status NOT IN ('confirmed', 'cancelled', 'completed', 'no-show') THEN 'unknown_status'
              WHEN k.booking_id IS NULL THEN 'unknown_booking'
              WHEN c.status = 'completed' AND c.final_price IS NULL THEN 'missing_price' ELSE 'accepted' END AS decision
       FROM status_changes c LEFT JOIN known k USING (booking_id)),
freed AS (SELECT DISTINCT staff_id, booking_date, booking_time FROM sc WHERE status = 'cancelled' AND decision = 'accepted'),
cal AS (SELECT s.slot_id, s.staff_id, s.slot_date, s.slot_time, s.is_booked AND f.staff_id IS NULL AS is_booked
        FROM slots s LEFT JOIN freed f ON f.staff_id = s.staff_id AND f.booking_date = s.slot_date AND f.booking_time = s.slot_time),
r AS (SELECT r.seq, c.slot_id, c.is_booked,
             (r.staff_id IS NULL OR r.service_id IS NULL OR r.booking_date IS NULL OR coalesce(r.booking_time, '') = ''
              OR coalesce(r.customer_first, '') = '' OR coalesce(r.customer_phone, '') = '') AS missing
      FROM booking_requests r LEFT JOIN cal c
        ON c.staff_id = r.staff_id AND c.slot_date = r.booking_date AND c.slot_time = r.booking_time),
br AS (SELECT CASE WHEN missing THEN 'missing_field' WHEN slot_id IS NULL THEN 'unknown_slot'
                   WHEN NOT is_booked AND seq = min(CASE WHEN NOT missing THEN seq END) OVER (PARTITION BY slot_id) THEN 'accepted'
                   ELSE 'slot_taken' END AS decision FROM r)
SELECT source, decision, count(*) AS requests
FROM (SELECT 'status_changes' AS source, decision FROM sc UNION ALL SELECT 'booking_requests', decision FROM br)
GROUP BY source, decision
"""


def run_day_close(spark: SparkSession, base: str) -> DataFrame:
    """Close the day over the tables in ``base``, with the results in a new store."""
    return close_day(Tables(spark, base), fresh_folder(spark, "day-close"))
