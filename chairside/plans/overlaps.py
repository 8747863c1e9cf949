"""Appointments that overlap for the same staff member.

Pairs are never formed. A booking from s to e overlaps all bookings of its staff member that
start before e, less those that end by s, less itself. Both numbers are running totals over
the minutes at which somebody starts or ends, so a staff member has at most as many rows
there as the calendar has minutes, however many bookings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.sources.tables import Tables, unique_bookings_by_key

DEFAULT_MINUTES = 30


def time_in_minutes(time: Column) -> Column:
    """Minutes since midnight of an 'H:MM' or 'HH:MM' text; NULL for any other."""
    valid = time.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z")
    parts = F.split(F.when(valid, time), ":")
    return F.get(parts, F.lit(0)).cast("int") * 60 + F.get(parts, F.lit(1)).cast("int")


def occupied_times(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """(booking_id, staff_id, start, end) of bookings that are not cancelled and have a time,
    in minutes since 1970 (UTC). Unknown services and durations count as half an hour."""
    duration = F.when(F.col("duration") > 0, F.col("duration")).otherwise(DEFAULT_MINUTES)
    start = F.unix_date("booking_date").cast("long") * 1440 + time_in_minutes(F.col("booking_time"))
    kept = bookings.select("booking_id", "staff_id", "service_id", "booking_date", "booking_time", "status")
    return (unique_bookings_by_key(kept).filter(~F.col("status").eqNullSafe("cancelled"))
            .join(services.select("service_id", "duration"), "service_id", "left")
            .select("booking_id", "staff_id", start.alias("start"), (start + duration).alias("end"))
            .filter("start is not null and staff_id is not null"))


def booking_overlaps(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Bookings that share more than an instant with another of the same staff member: their
    times, the number of such others, and how many of those start together with them."""
    times = occupied_times(bookings, services)
    # From here to the last join, rows are distinct times of a staff member, not bookings.
    spans = times.groupBy("staff_id", "start", "end").agg(F.count(F.lit(1)).alias("n"))
    edges = (spans.select("staff_id", "end", F.explode(F.array(
        F.struct(F.col("start").alias("minute"), F.col("n").alias("started"), F.lit(0).cast("long").alias("ended")),
        F.struct(F.col("end").alias("minute"), F.lit(0).cast("long").alias("started"), F.col("n").alias("ended")))).alias("edge"))
        .groupBy("staff_id", "edge.minute").agg(F.sum("edge.started").alias("started"), F.sum("edge.ended").alias("ended")))
    so_far = Window.partitionBy("staff_id").orderBy("minute")
    totals = edges.select("staff_id", "minute", "started", F.sum("ended").over(so_far).alias("ended_by"),
                          (F.sum("started").over(so_far) - F.col("started")).alias("started_before"))
    at_start = totals.select("staff_id", F.col("minute").alias("start"), "ended_by", (F.col("started") - 1).alias("same_start"))
    at_end = totals.select("staff_id", F.col("minute").alias("end"), "started_before")
    clashing = (spans.join(at_start, ["staff_id", "start"]).join(at_end, ["staff_id", "end"])
                .select("staff_id", "start", "end", (F.col("started_before") - F.col("ended_by") - 1).alias("clashes"), "same_start")
                .filter("clashes > 0"))
    return times.join(clashing, ["staff_id", "start", "end"]).select(
        "booking_id", "staff_id", F.timestamp_seconds(F.col("start") * 60).alias("starts_at"),
        F.timestamp_seconds(F.col("end") * 60).alias("ends_at"), "clashes", "same_start")


BOOKING_OVERLAPS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id, service_id, booking_date, booking_time FROM bookings
           WHERE status IS DISTINCT FROM 'cancelled' AND regexp_full_match(booking_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
t AS (SELECT booking_id, staff_id, CAST(booking_date AS TIMESTAMP) + to_minutes(CAST(split_part(booking_time, ':', 1) AS BIGINT) * 60
               + CAST(split_part(booking_time, ':', 2) AS BIGINT)) AS s,
             CASE WHEN duration > 0 THEN duration ELSE 30 END AS minutes FROM b LEFT JOIN services USING (service_id)),
i AS (SELECT booking_id, staff_id, s, s + to_minutes(CAST(minutes AS BIGINT)) AS e FROM t)
SELECT a.booking_id, a.staff_id, a.s AS starts_at, a.e AS ends_at, count(*) AS clashes, count(*) FILTER (b.s = a.s) AS same_start
FROM i a JOIN i b ON a.staff_id = b.staff_id AND a.s < b.e AND b.s < a.e AND a.booking_id <> b.booking_id
GROUP BY a.booking_id, a.staff_id, a.s, a.e
"""


def run_booking_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Appointments that overlap with others of the same staff member."""
    t = Tables(spark, base)
    return booking_overlaps(t.bookings, t.services)
