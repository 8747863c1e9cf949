"""Booking listings and lookups enriched with staff and service details.

Staff and services are dimension tables; joins to them are plain equi-joins so
that Spark broadcasts them while their measured size is under the broadcast
threshold and falls back to a shuffle join (with skew splitting) beyond it.
Counts per service or staff member are aggregated before joining names, so a
popular service reaches the join as one pre-counted row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.clock import today
from chairside.operators.ordering import page, rank_within, with_position
from chairside.sources.layout import on_day, on_or_after
from chairside.sources.tables import Tables, unique_bookings


def _staff_names(staff: DataFrame) -> DataFrame:
    return staff.select("staff_id", F.col("name").alias("staff_name"))


def _service_names(services: DataFrame) -> DataFrame:
    return services.select("service_id", F.col("name").alias("service_name"))


def booking_lookup(bookings: DataFrame, staff: DataFrame, services: DataFrame, refs: DataFrame) -> DataFrame:
    """Bookings whose reference is in ``refs`` (exact text) with staff name and emoji and
    service name, list price and duration."""
    wanted = refs.select(F.col(refs.columns[0]).alias("booking_ref")).distinct()
    found = unique_bookings(bookings.select("booking_id", "booking_ref", "staff_id", "service_id", "status",
                                            "booking_date", "booking_time", "price")
                            .join(wanted, "booking_ref", "left_semi"))
    return (found.join(staff.select("staff_id", F.col("name").alias("staff_name"), F.col("emoji").alias("staff_emoji")),
                       "staff_id")
            .join(services.select("service_id", F.col("name").alias("service_name"),
                                  F.col("price").alias("list_price"), "duration"), "service_id")
            .select("booking_id", "booking_ref", "status", "booking_date", "booking_time", "price",
                    "staff_name", "staff_emoji", "service_name", "list_price", "duration"))


def booking_list(bookings: DataFrame, staff: DataFrame, services: DataFrame, date=None,
                 staff_id: int | None = None, status: str | None = None, limit: int = 100,
                 offset: int = 0) -> DataFrame:
    """One page of bookings, newest first, with staff and service names."""
    rows = bookings
    if date is not None:
        rows = rows.filter(F.col("booking_date") == F.lit(date))
    if staff_id is not None:
        rows = rows.filter(F.col("staff_id") == staff_id)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    b = unique_bookings(rows.select("booking_id", "staff_id", "service_id", "booking_date", "booking_time",
                                    "status", "price"))
    enriched = b.join(_staff_names(staff), "staff_id").join(_service_names(services), "service_id")
    top = page(enriched, [F.desc("booking_date"), F.desc("booking_time"), F.desc("booking_id")], offset, limit)
    return top.select("position", "booking_id", "booking_date", "booking_time", "status", "staff_name",
                      "service_name", "price")


BOOKING_LIST_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id, service_id, booking_date, booking_time, status, price FROM bookings)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY b.booking_date DESC, b.booking_time DESC, b.booking_id DESC) AS INTEGER) AS position,
       b.booking_id, b.booking_date, b.booking_time, b.status, st.name AS staff_name, sv.name AS service_name, b.price
FROM b JOIN staff st USING (staff_id) JOIN services sv USING (service_id)
ORDER BY b.booking_date DESC, b.booking_time DESC, b.booking_id DESC LIMIT 100
"""


def day_schedule(bookings: DataFrame, staff: DataFrame, services: DataFrame, as_of=None) -> DataFrame:
    """Today's bookings except cancellations, by time, with staff, service and duration."""
    day = bookings.filter(on_day(bookings, "booking_date", today(as_of)) & (F.col("status") != "cancelled"))
    b = unique_bookings(day.select("booking_id", "staff_id", "service_id", "booking_time", "status",
                                   "customer_first", "customer_last"))
    enriched = (b.join(_staff_names(staff), "staff_id")
                .join(services.select("service_id", F.col("name").alias("service_name"), "duration"), "service_id"))
    ordered = with_position(enriched, ["booking_time", "booking_id"])
    return ordered.select(F.col("position").cast("int"), "booking_id", "booking_time", "status", "customer_first",
                          "customer_last", "staff_name", "service_name", "duration")


DAY_SCHEDULE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id, service_id, booking_time, status, customer_first, customer_last
           FROM bookings WHERE booking_date = DATE '2024-01-19' AND status <> 'cancelled')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY b.booking_time, b.booking_id) AS INTEGER) AS position,
       b.booking_id, b.booking_time, b.status, b.customer_first, b.customer_last,
       st.name AS staff_name, sv.name AS service_name, sv.duration
FROM b JOIN staff st USING (staff_id) JOIN services sv USING (service_id)
"""


def staff_booking_counts(staff: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every staff member, inactive too, with the number of non-cancelled bookings."""
    counts = (unique_bookings(bookings.filter(F.col("status") != "cancelled").select("booking_id", "staff_id"))
              .groupBy("staff_id").agg(F.count(F.lit(1)).alias("bookings")))
    return (staff.select("staff_id", "name", "status").join(counts, "staff_id", "left")
            .select("staff_id", "name", "status", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")))


STAFF_BOOKING_COUNTS_SQL = """
WITH c AS (SELECT staff_id, COUNT(*) AS n FROM (SELECT DISTINCT booking_id, staff_id FROM bookings WHERE status <> 'cancelled') GROUP BY staff_id)
SELECT s.staff_id, s.name, s.status, CAST(COALESCE(c.n, 0) AS BIGINT) AS bookings
FROM staff s LEFT JOIN c USING (staff_id)
"""


def top_services(bookings: DataFrame, services: DataFrame, k: int = 5) -> DataFrame:
    """Most-booked service names, over completed bookings (completed_only true) and over
    all bookings (false); services sharing a name are counted together."""
    per_service = (unique_bookings(bookings.select("booking_id", "service_id", "status"))
                   .groupBy("service_id")
                   .agg(F.count(F.lit(1)).alias("all_n"),
                        F.count(F.when(F.col("status") == "completed", 1)).alias("done_n")))
    per_name = (per_service.join(services.select("service_id", "name"), "service_id")
                .groupBy("name").agg(F.sum("all_n").alias("all_n"), F.sum("done_n").alias("done_n")))
    both = per_name.select("name", F.explode(F.array(
        F.struct(F.lit(True).alias("completed_only"), F.col("done_n").alias("bookings")),
        F.struct(F.lit(False).alias("completed_only"), F.col("all_n").alias("bookings")))).alias("r"))
    flat = both.select("r.completed_only", "name", F.col("r.bookings").cast("bigint").alias("bookings")) \
        .filter(F.col("bookings") > 0)
    ranked = rank_within(flat, ["completed_only"], [F.desc("bookings"), F.asc("name")], last=k)
    return ranked.select("completed_only", F.col("rank").cast("int"), "name", "bookings")


TOP_SERVICES_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, status FROM bookings),
n AS (SELECT s.name, COUNT(*) AS all_n, COUNT(*) FILTER (WHERE b.status = 'completed') AS done_n
      FROM b JOIN services s USING (service_id) GROUP BY s.name),
f AS (SELECT true AS completed_only, name, CAST(done_n AS BIGINT) AS bookings FROM n WHERE done_n > 0
      UNION ALL SELECT false, name, CAST(all_n AS BIGINT) FROM n),
r AS (SELECT completed_only, CAST(ROW_NUMBER() OVER (PARTITION BY completed_only ORDER BY bookings DESC, name) AS INTEGER) AS rank, name, bookings FROM f)
SELECT * FROM r WHERE rank <= 5
"""


def top_staff(bookings: DataFrame, staff: DataFrame, k: int = 5) -> DataFrame:
    """Staff names with the most completed bookings; namesakes are counted together."""
    per_staff = (unique_bookings(bookings.filter(F.col("status") == "completed").select("booking_id", "staff_id"))
                 .groupBy("staff_id").agg(F.count(F.lit(1)).alias("n")))
    per_name = (per_staff.join(staff.select("staff_id", "name"), "staff_id")
                .groupBy("name").agg(F.sum("n").cast("bigint").alias("bookings")))
    top = page(per_name, [F.desc("bookings"), F.asc("name")], 0, k, name="rank")
    return top.select("rank", "name", "bookings")


TOP_STAFF_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id FROM bookings WHERE status = 'completed'),
n AS (SELECT s.name, CAST(COUNT(*) AS BIGINT) AS bookings FROM b JOIN staff s USING (staff_id) GROUP BY s.name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY bookings DESC, name) AS INTEGER) AS rank, name, bookings
FROM n ORDER BY bookings DESC, name LIMIT 5
"""


def priced_bookings(bookings: DataFrame, services: DataFrame, customers: DataFrame, as_of=None,
                    days: int = 30) -> DataFrame:
    """Bookings of the last ``days`` days with charged and original price, service name,
    stored customer tier and the total number of such rows, newest first."""
    start = today(as_of) - timedelta(days=days)
    b = unique_bookings(bookings.filter(on_or_after(bookings, "booking_date", start))
                        .select("booking_id", "service_id", "customer_id", "booking_date", "booking_time",
                                "price", "original_price"))
    rows = (b.join(_service_names(services), "service_id")
            .join(customers.select("customer_id", "tier"), "customer_id"))
    ordered = with_position(rows, [F.desc("booking_date"), F.desc("booking_time"), F.desc("booking_id")],
                            total="total")
    return ordered.select("position", "booking_id", "price", "original_price", "service_name", "tier", "total")


PRICED_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, customer_id, booking_date, booking_time, price, original_price
           FROM bookings WHERE booking_date >= DATE '2023-12-20'),
r AS (SELECT b.*, s.name AS service_name, c.tier FROM b JOIN services s USING (service_id) JOIN customers c USING (customer_id))
SELECT ROW_NUMBER() OVER (ORDER BY booking_date DESC, booking_time DESC, booking_id DESC) AS position,
       booking_id, price, original_price, service_name, tier, COUNT(*) OVER () AS total
FROM r
"""


def customer_booking_history(bookings: DataFrame, staff: DataFrame, services: DataFrame, k: int = 20) -> DataFrame:
    """Each customer's latest ``k`` bookings of any status with staff and service names."""
    b = unique_bookings(bookings.filter(F.col("customer_id").isNotNull())
                        .select("booking_id", "customer_id", "staff_id", "service_id", "booking_date",
                                "booking_time", "status", "price"))
    enriched = b.join(_staff_names(staff), "staff_id").join(_service_names(services), "service_id")
    ranked = rank_within(enriched, ["customer_id"],
                         [F.desc("booking_date"), F.desc("booking_time"), F.desc("booking_id")], last=k)
    return ranked.select("customer_id", "rank", "booking_id", "booking_date", "booking_time", "status", "price",
                         "staff_name", "service_name")


CUSTOMER_BOOKING_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, staff_id, service_id, booking_date, booking_time, status, price
           FROM bookings WHERE customer_id IS NOT NULL),
r AS (SELECT b.customer_id,
             CAST(ROW_NUMBER() OVER (PARTITION BY b.customer_id ORDER BY b.booking_date DESC, b.booking_time DESC, b.booking_id DESC) AS INTEGER) AS rank,
             b.booking_id, b.booking_date, b.booking_time, b.status, b.price, st.name AS staff_name, sv.name AS service_name
      FROM b JOIN staff st USING (staff_id) JOIN services sv USING (service_id))
SELECT * FROM r WHERE rank <= 20
"""


def resolve_booking_customers(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach a customer to bookings without one by exact phone text (smallest matching id).

    Only the bookings lacking a customer are shuffled by phone; the rest pass through.
    """
    b = unique_bookings(bookings.select("booking_id", "customer_id", "customer_phone"))
    given = b.filter(F.col("customer_id").isNotNull()).select("booking_id", "customer_id", F.lit("given").alias("method"))
    by_phone = (customers.filter(F.col("phone").isNotNull())
                .groupBy(F.col("phone").alias("customer_phone")).agg(F.min("customer_id").alias("match_id")))
    missing = (b.filter(F.col("customer_id").isNull()).join(by_phone, "customer_phone", "left")
               .select("booking_id", F.col("match_id").alias("customer_id"),
                       F.when(F.col("match_id").isNotNull(), "phone").otherwise("unmatched").alias("method")))
    return given.unionByName(missing)


RESOLVE_BOOKING_CUSTOMERS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, customer_phone FROM bookings),
p AS (SELECT phone, MIN(customer_id) AS match_id FROM customers WHERE phone IS NOT NULL GROUP BY phone)
SELECT b.booking_id, COALESCE(b.customer_id, p.match_id) AS customer_id,
       CASE WHEN b.customer_id IS NOT NULL THEN 'given' WHEN p.match_id IS NOT NULL THEN 'phone' ELSE 'unmatched' END AS method
FROM b LEFT JOIN p ON b.customer_id IS NULL AND p.phone = b.customer_phone
"""


def run_booking_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return booking_list(t.bookings, t.staff, t.services)


def run_day_schedule(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return day_schedule(t.bookings, t.staff, t.services)


def run_staff_booking_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return staff_booking_counts(t.staff, t.bookings)


def run_top_services(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_services(t.bookings, t.services)


def run_top_staff(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_staff(t.bookings, t.staff)


def run_priced_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return priced_bookings(t.bookings, t.services, t.customers)


def run_customer_booking_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_booking_history(t.bookings, t.staff, t.services)


def run_resolve_booking_customers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return resolve_booking_customers(t.bookings, t.customers)
