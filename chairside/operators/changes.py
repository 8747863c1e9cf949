"""Booking status patches: validation, transitions and completions.

A patch is refused, in this order, when its status is not exactly one of the
four booking statuses, when its booking is unknown, or when it completes a
booking without a final price. Valid patches of one booking, taken in ``seq``
order, form its transitions; each carries the status it moves from (the
previous valid patch's status, or the exported status for the first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.rules import BOOKING_STATUSES
from chairside.sources.tables import unique_bookings_by_key

BOOKING_FACTS = ["booking_id", "customer_id", "staff_id", "service_id", "booking_date", "booking_time",
                 "price", "status", "final_price", "paid_at", "created_at"]


def booking_facts(bookings: DataFrame) -> DataFrame:
    """De-duplicated bookings with the columns the change jobs need; the exported
    status, final price and payment time are renamed so patches can carry their own."""
    return (unique_bookings_by_key(bookings.select(*BOOKING_FACTS))
            .withColumnRenamed("status", "exported_status")
            .withColumnRenamed("final_price", "exported_final_price")
            .withColumnRenamed("paid_at", "exported_paid_at"))


def checked_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every patch with ``reject_reason`` (NULL when valid) and its booking's facts."""
    known = facts.withColumn("_known", F.lit(True))
    joined = changes.join(known, "booking_id", "left")
    reason = (F.when(~F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False)), "unknown_status")
              .when(F.col("_known").isNull(), "unknown_booking")
              .when((F.col("status") == "completed") & F.col("final_price").isNull(), "missing_final_price"))
    return joined.withColumn("reject_reason", reason).drop("_known")


def status_change_rejects(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Refused patches with their reason, for quarantine."""
    return (checked_changes(booking_facts(bookings).select("booking_id"), changes)
            .filter(F.col("reject_reason").isNotNull())
            .select(*changes.columns, "reject_reason"))


def transitions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid patches with ``prev_status`` and the booking's facts, one row per patch.

    The window is partitioned by booking, so each task sorts only the patches of
    its bookings; the lag looks one valid patch back.
    """
    facts = booking_facts(bookings)
    valid = checked_changes(facts, changes.select("seq", "ts", "booking_id", "status", "final_price")) \
        .filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return _with_previous(valid, "booking_id")


def judged_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every patch, refused ones included, with ``reject_reason``, its booking's facts and
    ``prev_status``. The valid ones are the rows of :func:`transitions`."""
    checked = checked_changes(booking_facts(bookings), changes)
    return _with_previous(checked, "booking_id", F.col("reject_reason").isNull())


def _with_previous(patches: DataFrame, *keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("seq")
    return patches.withColumn("prev_status", F.coalesce(F.lag("status").over(w), F.col("exported_status")))


def completions(trans: DataFrame) -> DataFrame:
    """Transitions into 'completed' from another status; repeats of completed are not counted."""
    return trans.filter((F.col("status") == "completed") & (F.col("prev_status") != "completed"))

