"""Smart pricing: off-peak and last-minute rates, stacked price quotes, their
discount lines, slot deals and price-history snapshots.

The rules are compiled to Column expressions (a ``when`` chain per rule table), so
scoring a whole table of slots or quotes is one projection with no shuffle. Money
stays decimal: each ``1 - rate`` factor is a decimal(3,2), so a price times four
factors is an exact decimal(34,10) before the final rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.clock import micros, minute_of_day, weekday_sunday0
from chairside.functions.rules import BULK_DISCOUNTS, LAST_MINUTE_BANDS, TIER_DISCOUNTS, off_peak_rules
from chairside.sources.tables import Tables, unique_bookings

RATE = "decimal(3,2)"
MICROS_PER_HOUR = 3_600_000_000


def _rate(value) -> Column:
    return F.lit(Decimal(value)).cast(RATE)


def off_peak_rate(day: Column, hhmm: Column, as_declared: bool = False) -> Column:
    """Off-peak rate of a slot by weekday and minute of day (both range ends inclusive);
    0 when no rule matches or the time is not 'HH:MM'."""
    weekday = weekday_sunday0(day)
    minute = minute_of_day(hhmm)
    expr = None
    for wd, lo, hi, rate in off_peak_rules(as_declared):
        cond = (weekday == wd) & minute.between(lo, hi)
        expr = F.when(cond, _rate(rate)) if expr is None else expr.when(cond, _rate(rate))
    return _rate(0) if expr is None else F.coalesce(expr.otherwise(_rate(0)), _rate(0))


def micros_ahead(day: Column, hhmm: Column, as_of=None) -> Column:
    """Microseconds from ``as_of`` to the slot start (date and time read as UTC)."""
    start = F.unix_date(day).cast("long") * F.lit(86_400_000_000) + minute_of_day(hhmm).cast("long") * F.lit(60_000_000)
    return start - F.lit(micros(as_of))


def last_minute_rate(day: Column, hhmm: Column, as_of=None) -> Column:
    """Last-minute rate by hours ahead: [0, 2] 25%, (2, 6] 20%, (6, 12] 15%, (12, 24] 10%;
    past slots, later slots and unreadable times get 0."""
    ahead = micros_ahead(day, hhmm, as_of)
    expr = None
    for i, (lo, hi, rate) in enumerate(LAST_MINUTE_BANDS):
        low_ok = ahead >= 0 if i == 0 else ahead > lo * MICROS_PER_HOUR
        cond = low_ok & (ahead <= hi * MICROS_PER_HOUR)
        expr = F.when(cond, _rate(rate)) if expr is None else expr.when(cond, _rate(rate))
    return F.coalesce(expr.otherwise(_rate(0)), _rate(0))


def off_peak_discounts(slots: DataFrame, as_declared: bool = False) -> DataFrame:
    """Off-peak rate of every slot."""
    return slots.select("slot_id", off_peak_rate(F.col("slot_date"), F.col("slot_time"), as_declared).alias("rate"))


OFF_PEAK_DISCOUNTS_SQL = """
WITH s AS (SELECT slot_id, dayofweek(slot_date) AS wd,
                  CASE WHEN regexp_matches(slot_time, '^[0-9]{2}:[0-9]{2}$')
                       THEN CAST(substr(slot_time, 1, 2) AS INTEGER) * 60 + CAST(substr(slot_time, 4, 2) AS INTEGER) END AS m
           FROM slots)
SELECT slot_id, CAST(CASE WHEN wd = 5 AND m BETWEEN 540 AND 660 THEN 0.10
                          WHEN wd = 5 AND m BETWEEN 840 AND 960 THEN 0.15
                          WHEN wd = 6 AND m BETWEEN 540 AND 600 THEN 0.05 ELSE 0 END AS DECIMAL(3,2)) AS rate
FROM s
"""


def last_minute_discounts(slots: DataFrame, as_of=None) -> DataFrame:
    """Hours between ``as_of`` and every slot's start, and its last-minute rate."""
    ahead = micros_ahead(F.col("slot_date"), F.col("slot_time"), as_of)
    return slots.select("slot_id", (ahead.cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("hours_ahead"),
                        last_minute_rate(F.col("slot_date"), F.col("slot_time"), as_of).alias("rate"))


LAST_MINUTE_DISCOUNTS_SQL = """
WITH s AS (SELECT slot_id,
                  (date_diff('day', DATE '1970-01-01', slot_date) * 86400000000
                   + CASE WHEN regexp_matches(slot_time, '^[0-9]{2}:[0-9]{2}$')
                          THEN (CAST(substr(slot_time, 1, 2) AS BIGINT) * 60 + CAST(substr(slot_time, 4, 2) AS BIGINT)) * 60000000 END)
                  - 1705654800000000 AS us
           FROM slots)
SELECT slot_id, CAST(us AS DOUBLE) / 3600000000.0 AS hours_ahead,
       CAST(CASE WHEN us >= 0 AND us <= 7200000000 THEN 0.25
                 WHEN us > 7200000000 AND us <= 21600000000 THEN 0.20
                 WHEN us > 21600000000 AND us <= 43200000000 THEN 0.15
                 WHEN us > 43200000000 AND us <= 86400000000 THEN 0.10 ELSE 0 END AS DECIMAL(3,2)) AS rate
FROM s
"""


def tier_rate(tier: Column) -> Column:
    expr = None
    for name, rate in TIER_DISCOUNTS.items():
        expr = F.when(tier == name, _rate(rate)) if expr is None else expr.when(tier == name, _rate(rate))
    return F.coalesce(expr.otherwise(_rate(0)), _rate(0))


def bulk_rate(count: Column, as_declared: bool = False) -> Column:
    """As coded the thresholds are tried from the lowest and the first met wins (any
    count of 3 or more gets 5%); as declared the highest threshold met wins."""
    thresholds = sorted(BULK_DISCOUNTS, reverse=as_declared)
    expr = None
    for t in thresholds:
        expr = F.when(count >= t, _rate(BULK_DISCOUNTS[t])) if expr is None else \
            expr.when(count >= t, _rate(BULK_DISCOUNTS[t]))
    return F.coalesce(expr.otherwise(_rate(0)), _rate(0))


DISCOUNT_TYPES = ["off_peak", "last_minute", "tier", "bulk"]


def _priced(quotes: DataFrame, services: DataFrame, as_of=None, as_declared: bool = False) -> DataFrame:
    """Quotes with base price and the four rates, in the order they are applied."""
    q = quotes.join(services.select("service_id", F.col("price").alias("base_price")), "service_id")
    return q.select(
        "seq", "base_price",
        off_peak_rate(F.col("slot_date"), F.col("slot_time"), as_declared).alias("r_off_peak"),
        last_minute_rate(F.col("slot_date"), F.col("slot_time"), as_of).alias("r_last_minute"),
        tier_rate(F.col("tier")).alias("r_tier"),
        bulk_rate(F.coalesce(F.col("service_count"), F.lit(1)), as_declared).alias("r_bulk"))


def _factor(rate: str) -> Column:
    return (F.lit(Decimal(1)).cast(RATE) - F.col(rate)).cast(RATE)


def price_quotes(quotes: DataFrame, services: DataFrame, as_of=None, as_declared: bool = False) -> DataFrame:
    """Quote per request (seq, service_id, slot_date, slot_time, tier, service_count):
    the list price times (1 - rate) for off-peak, last-minute, tier and bulk
    discounts, floored at half the list price and rounded half up to cents, with the
    savings and the savings as a whole percentage of the list price."""
    p = _priced(quotes, services, as_of, as_declared)
    product = F.col("base_price") * _factor("r_off_peak") * _factor("r_last_minute") * _factor("r_tier") \
        * _factor("r_bulk")
    floor = F.col("base_price") / F.lit(2)
    unrounded = F.greatest(product, floor.cast("decimal(34,10)"))
    final = F.round(unrounded, 2).cast("decimal(18,2)")
    pct = F.round(F.try_divide((F.col("base_price") - unrounded) * 100, F.col("base_price")), 0).cast("int")
    return p.select("seq", "base_price", final.alias("final_price"),
                    (F.col("base_price") - final).cast("decimal(18,2)").alias("savings"),
                    F.coalesce(pct, F.lit(0)).alias("savings_pct"))


def quote_discount_lines(quotes: DataFrame, services: DataFrame, as_of=None, as_declared: bool = False) -> DataFrame:
    """One row per non-zero discount of each quote, in the order applied, with the
    unrounded amount it takes off the running price (the floor changes no line)."""
    p = _priced(quotes, services, as_of, as_declared)
    # Each product keeps its natural width (18,2 -> 22,4 -> 26,6 -> 30,8), so every
    # running price and amount is exact; only the result is widened to (38,10).
    running = F.col("base_price")
    lines = []
    for kind in DISCOUNT_TYPES:
        rate = F.col(f"r_{kind}")
        lines.append(F.struct(F.lit(kind).alias("type"), rate.alias("rate"),
                              (running * rate).cast("decimal(38,10)").alias("amount")))
        running = running * _factor(f"r_{kind}")
    nonzero = F.filter(F.array(*lines), lambda x: x["rate"] > 0)
    return (p.select("seq", F.posexplode(nonzero).alias("pos", "l"))
            .select("seq", (F.col("pos") + 1).cast("int").alias("line"), F.col("l.type").alias("type"),
                    (F.col("l.rate") * 100).cast("int").alias("percentage"), F.col("l.amount").alias("amount")))


def slot_deals(slots: DataFrame, as_of=None) -> DataFrame:
    """Offers per free slot date and time: an off-peak and a last-minute row where
    the rate is positive, headlined by the larger of the two rates (not compounded)."""
    free = slots.filter(~F.col("is_booked")).select("slot_date", "slot_time").distinct()
    rated = free.select("slot_date", "slot_time",
                        off_peak_rate(F.col("slot_date"), F.col("slot_time")).alias("off_peak"),
                        last_minute_rate(F.col("slot_date"), F.col("slot_time"), as_of).alias("last_minute"))
    offers = F.filter(F.array(
        F.struct(F.lit("off_peak").alias("type"), F.col("off_peak").alias("rate")),
        F.struct(F.lit("last_minute").alias("type"), F.col("last_minute").alias("rate"))), lambda x: x["rate"] > 0)
    return (rated.select("slot_date", "slot_time", F.greatest("off_peak", "last_minute").alias("max_discount"),
                         F.explode(offers).alias("o"))
            .select("slot_date", "slot_time", F.col("o.type").alias("type"), F.col("o.rate").alias("rate"),
                    "max_discount",
                    F.format_string("%d%% off %s at %s", (F.col("o.rate") * 100).cast("int"),
                                    F.date_format("slot_date", "EEEE"), F.col("slot_time")).alias("title")))


SLOT_DEALS_SQL = """
WITH f AS (SELECT DISTINCT slot_date, slot_time FROM slots WHERE NOT is_booked),
s AS (SELECT slot_date, slot_time, dayofweek(slot_date) AS wd,
             CASE WHEN regexp_matches(slot_time, '^[0-9]{2}:[0-9]{2}$')
                  THEN CAST(substr(slot_time, 1, 2) AS BIGINT) * 60 + CAST(substr(slot_time, 4, 2) AS BIGINT) END AS m
      FROM f),
r AS (SELECT slot_date, slot_time,
             CAST(CASE WHEN wd = 5 AND m BETWEEN 540 AND 660 THEN 0.10 WHEN wd = 5 AND m BETWEEN 840 AND 960 THEN 0.15
                       WHEN wd = 6 AND m BETWEEN 540 AND 600 THEN 0.05 ELSE 0 END AS DECIMAL(3,2)) AS off_peak,
             date_diff('day', DATE '1970-01-01', slot_date) * 86400000000 + m * 60000000 - 1705654800000000 AS us
      FROM s),
q AS (SELECT *, CAST(CASE WHEN us >= 0 AND us <= 7200000000 THEN 0.25 WHEN us > 7200000000 AND us <= 21600000000 THEN 0.20
                          WHEN us > 21600000000 AND us <= 43200000000 THEN 0.15 WHEN us > 43200000000 AND us <= 86400000000 THEN 0.10
                          ELSE 0 END AS DECIMAL(3,2)) AS last_minute FROM r),
o AS (SELECT slot_date, slot_time, 'off_peak' AS type, off_peak AS rate, greatest(off_peak, last_minute) AS max_discount FROM q WHERE off_peak > 0
      UNION ALL
      SELECT slot_date, slot_time, 'last_minute', last_minute, greatest(off_peak, last_minute) FROM q WHERE last_minute > 0)
SELECT slot_date, slot_time, type, rate, max_discount,
       printf('%d%% off %s at %s', CAST(rate * 100 AS INTEGER), dayname(slot_date), slot_time) AS title
FROM o
"""


def pricing_snapshots(bookings: DataFrame) -> DataFrame:
    """Price-history row per new booking: original and final price both set to its
    price, no discount and an empty discount list."""
    empty = F.array().cast("array<struct<type:string,percentage:int,amount:decimal(18,2)>>")
    b = unique_bookings(bookings.select("booking_id", "price", "created_at"))
    return b.select("booking_id", F.col("price").alias("original_price"), F.col("price").alias("final_price"),
                    F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("total_discount"),
                    empty.alias("discounts_applied"), "created_at")


def run_off_peak_discounts(spark: SparkSession, base: str) -> DataFrame:
    return off_peak_discounts(Tables(spark, base).slots)


def run_last_minute_discounts(spark: SparkSession, base: str) -> DataFrame:
    return last_minute_discounts(Tables(spark, base).slots)


def run_slot_deals(spark: SparkSession, base: str) -> DataFrame:
    return slot_deals(Tables(spark, base).slots)


def run_pricing_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return pricing_snapshots(Tables(spark, base).bookings)
