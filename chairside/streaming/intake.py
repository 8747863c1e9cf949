"""Web booking requests admitted or refused as they arrive.

A request competes for a slot and may bring a new customer, so the state has two keys: slots
and phones. It lies in tables, not in a state store: each micro-batch reads the calendar and
the customers as the batches before it left them, decides its requests in seq order and
writes what changed, decisions and refusals included. Decisions stand. A request that comes
after one with a higher seq is decided when it comes.

A batch that is run again after a failure reads the same earlier batches and replaces its own
output, so no request is admitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.plans.intake import intake_changes
from chairside.session import fresh_folder
from chairside.sources.tables import SCHEMAS_DDL, Tables
from chairside.sources.versions import latest, overlay, read_batches, write_batch
from chairside.streaming.jobs import read_stream

DECISIONS = ("seq long, decision string, slot_id long, new_customer boolean, booking_id long, "
             "booking_ref string")


def _current(spark: SparkSession, work: str, tables: Tables, name: str, key: str, before: int | None = None) -> DataFrame:
    changed = read_batches(spark, f"{work}/{name}", SCHEMAS_DDL[name], before)
    return overlay(getattr(tables, name), latest(changed, key), key)


def current_slots(spark: SparkSession, work: str, tables_base: str) -> DataFrame:
    """The slot calendar with all slots taken so far."""
    return _current(spark, work, Tables(spark, tables_base), "slots", "slot_id")


def current_customers(spark: SparkSession, work: str, tables_base: str) -> DataFrame:
    """The customers table with everybody who booked so far."""
    return _current(spark, work, Tables(spark, tables_base), "customers", "customer_id")


def start_booking_intake(spark: SparkSession, source_base: str, tables_base: str, work: str,
                         max_files: int | None = None):
    """Start the stream, or resume it from ``work``; returns the query.

    ``work`` gets a folder for each of ``decisions``, ``rejects``, ``bookings``, ``slots`` and
    ``customers`` with the rows each batch added or changed.
    """
    tables = Tables(spark, tables_base)

    def decide(requests: DataFrame, batch: int) -> None:
        ids = read_batches(spark, f"{work}/bookings", "booking_id long", batch).select("booking_id")
        changes = intake_changes(
            requests, _current(spark, work, tables, "slots", "slot_id", batch),
            _current(spark, work, tables, "customers", "customer_id", batch),
            tables.bookings.select("booking_id").union(ids), tables.services)
        for name, rows in changes.items():
            write_batch(rows, f"{work}/{name}", batch)

    return (read_stream(spark, source_base, "booking_requests", max_files).writeStream.foreachBatch(decide)
            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def booking_intake_result(spark: SparkSession, work: str) -> DataFrame:
    """The decisions of all batches so far."""
    return read_batches(spark, f"{work}/decisions", DECISIONS).drop("batch_id")


def run_stream_booking_intake(spark: SparkSession, base: str) -> DataFrame:
    """Booking requests admitted or refused as they stream in, with taken slots and known phones kept."""
    work = fresh_folder(spark, "stream-booking-intake")
    start_booking_intake(spark, base, base, work).awaitTermination()
    return booking_intake_result(spark, work)
