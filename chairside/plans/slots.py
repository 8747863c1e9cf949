"""The slot calendar: listings, free dates, generated opening hours and slot upkeep."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.clock import date_lit, today, weekday_sunday0
from chairside.operators.ordering import with_position
from chairside.sources.tables import Tables

SLOT_KEY = ["staff_id", "slot_date", "slot_time"]


def slot_list(slots: DataFrame, staff_id: int | None = None, date=None) -> DataFrame:
    """Slots, booked ones included, numbered by date, time text, staff and id."""
    rows = slots
    if staff_id is not None:
        rows = rows.filter(F.col("staff_id") == staff_id)
    if date is not None:
        rows = rows.filter(F.col("slot_date") == F.lit(date))
    shown = ["slot_id", "staff_id", "slot_date", "slot_time", "is_booked"]
    ordered = with_position(rows.select(shown), ["slot_date", "slot_time", "staff_id", "slot_id"])
    return ordered.select("position", *shown)


SLOT_LIST_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY slot_date, slot_time, staff_id, slot_id) AS position,
       slot_id, staff_id, slot_date, slot_time, is_booked
FROM slots
"""


def available_dates(slots: DataFrame, as_of=None, staff_id: int | None = None) -> DataFrame:
    """Distinct (staff, date) from today on with at least one free slot."""
    rows = slots.filter((F.col("slot_date") >= date_lit(today(as_of))) & ~F.col("is_booked"))
    if staff_id is not None:
        rows = rows.filter(F.col("staff_id") == staff_id)
    return rows.select("staff_id", "slot_date").distinct()


AVAILABLE_DATES_SQL = """
SELECT DISTINCT staff_id, slot_date FROM slots WHERE slot_date >= DATE '2024-01-19' AND NOT is_booked
"""


def day_times(start_hour: int = 9, end_hour: int = 18, step_minutes: int = 30) -> list[str]:
    """'HH:MM' texts from start_hour up to (not including) end_hour every step_minutes."""
    return [f"{m // 60:02d}:{m % 60:02d}" for m in range(start_hour * 60, end_hour * 60, step_minutes)]


def slot_grid(staff: DataFrame, as_of=None, days: int = 30, start: int = 9, end: int = 18,
              step: int = 30) -> DataFrame:
    """Opening-hours calendar: every staff member (any status) for ``days`` days from
    today, Sundays skipped, every ``step`` minutes from ``start`` to before ``end``."""
    first = today(as_of)
    last = first + timedelta(days=days - 1)
    times = F.array(*[F.lit(t) for t in day_times(start, end, step)])
    dates = staff.select("staff_id", F.explode(F.sequence(date_lit(first), date_lit(last))).alias("slot_date"))
    return (dates.filter(weekday_sunday0(F.col("slot_date")) != 0)
            .select("staff_id", "slot_date", F.explode(times).alias("slot_time"), F.lit(False).alias("is_booked")))


SLOT_GRID_SQL = """
WITH d AS (SELECT CAST(DATE '2024-01-19' + INTERVAL (i) DAY AS DATE) AS slot_date FROM range(30) t(i)),
tm AS (SELECT lpad(CAST(9 + i // 2 AS VARCHAR), 2, '0') || CASE WHEN i % 2 = 0 THEN ':00' ELSE ':30' END AS slot_time FROM range(18) t(i))
SELECT s.staff_id, d.slot_date, tm.slot_time, false AS is_booked
FROM staff s, d, tm WHERE dayofweek(d.slot_date) <> 0
"""


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """(staff_id, from_date, to_date, times, skip_sunday) -> distinct (staff_id, slot_date, slot_time).

    Every date in [from_date, to_date] (none when from_date > to_date), Sundays
    skipped unless skip_sunday is exactly false, once per distinct listed time.
    """
    valid = ranges.filter(F.col("from_date") <= F.col("to_date"))
    dates = valid.select("staff_id", "times", "skip_sunday",
                         F.explode(F.sequence("from_date", "to_date")).alias("slot_date"))
    keep = (F.col("skip_sunday").eqNullSafe(F.lit(False))) | (weekday_sunday0(F.col("slot_date")) != 0)
    return (dates.filter(keep)
            .select("staff_id", "slot_date", F.explode(F.array_distinct("times")).alias("slot_time"))
            .dropDuplicates(SLOT_KEY))


def generate_slots(slots: DataFrame, ranges: DataFrame) -> DataFrame:
    """Slots the ranges ask for that the calendar does not have yet, free."""
    wanted = expand_ranges(ranges)
    return (wanted.join(slots.select(*SLOT_KEY), SLOT_KEY, "left_anti")
            .withColumn("is_booked", F.lit(False)))


def assign_slot_ids(new_slots: DataFrame, slots: DataFrame) -> DataFrame:
    """Give new slots ids above the current maximum, numbered in (staff, date, time)
    order so that a re-run assigns the same ids."""
    top = slots.agg(F.coalesce(F.max("slot_id"), F.lit(0)).alias("_top"))
    numbered = with_position(new_slots, SLOT_KEY, name="_n")
    return (numbered.crossJoin(F.broadcast(top))
            .withColumn("slot_id", F.col("_top") + F.col("_n")).drop("_top", "_n"))


def remove_free_slots(slots: DataFrame, requests: DataFrame) -> DataFrame:
    """The calendar after removing free slots named by id or by (staff, date).

    ``requests`` has columns slot_id, staff_id, slot_date; a row names either one
    slot (slot_id set) or all slots of a staff member on a date. Booked slots stay.
    """
    by_id = requests.filter(F.col("slot_id").isNotNull()).select("slot_id").distinct()
    by_day = (requests.filter(F.col("slot_id").isNull() & F.col("staff_id").isNotNull()
                              & F.col("slot_date").isNotNull())
              .select("staff_id", "slot_date").distinct())
    booked = slots.filter(F.col("is_booked"))
    free = (slots.filter(~F.col("is_booked"))
            .join(by_id, "slot_id", "left_anti")
            .join(by_day, ["staff_id", "slot_date"], "left_anti"))
    return booked.unionByName(free)


def run_slot_list(spark: SparkSession, base: str) -> DataFrame:
    return slot_list(Tables(spark, base).slots)


def run_available_dates(spark: SparkSession, base: str) -> DataFrame:
    return available_dates(Tables(spark, base).slots)


def run_slot_grid(spark: SparkSession, base: str) -> DataFrame:
    return slot_grid(Tables(spark, base).staff)
