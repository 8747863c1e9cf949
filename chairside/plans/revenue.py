"""Revenue and booking KPIs over the bookings table.

Every report de-duplicates repeated export rows first (on the booking key, so the
shuffle carries only the columns the report needs), then computes all of its
figures in one conditional aggregate: one scan, partial aggregation map-side,
and a one-row or per-group final aggregate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.agg import count_if, exact_mean, money_sum, money_sum_if, safe_ratio
from chairside.functions.clock import date_lit, month_key, months_before, today, utc_date
from chairside.sources.layout import on_or_after
from chairside.sources.tables import Tables, unique_bookings


def _status(value: str):
    return F.col("status") == value


def _bookings(bookings: DataFrame, *cols: str) -> DataFrame:
    return unique_bookings(bookings.select("booking_id", *cols))


def revenue_monthly(bookings: DataFrame, as_of=None) -> DataFrame:
    """Actual (completed) and projected (confirmed) revenue per 'yyyy-MM' of booking
    date, for bookings dated from today minus twelve months onward."""
    start = months_before(today(as_of), 12)
    b = _bookings(bookings.filter(on_or_after(bookings, "booking_date", start)),
                  "booking_date", "status", "price")
    return (b.groupBy(month_key(F.col("booking_date")).alias("month"))
            .agg(money_sum_if(_status("completed"), F.col("price")).alias("actual"),
                 money_sum_if(_status("confirmed"), F.col("price")).alias("projected")))


REVENUE_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_date, status, price FROM bookings
           WHERE booking_date >= DATE '2023-01-19')
SELECT strftime(booking_date, '%Y-%m') AS month,
       CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN price END), 0) AS DECIMAL(18,2)) AS actual,
       CAST(COALESCE(SUM(CASE WHEN status = 'confirmed' THEN price END), 0) AS DECIMAL(18,2)) AS projected
FROM b GROUP BY 1
"""


def revenue_summary(bookings: DataFrame, as_of=None) -> DataFrame:
    """Completed revenue dated up to today and confirmed revenue dated from today on."""
    d = date_lit(today(as_of))
    b = _bookings(bookings.filter(F.col("status").isin("completed", "confirmed")),
                  "booking_date", "status", "price")
    return b.agg(money_sum_if(_status("completed") & (F.col("booking_date") <= d), F.col("price")).alias("actual"),
                 money_sum_if(_status("confirmed") & (F.col("booking_date") >= d), F.col("price")).alias("projected"))


REVENUE_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_date, status, price FROM bookings)
SELECT CAST(COALESCE(SUM(CASE WHEN status = 'completed' AND booking_date <= DATE '2024-01-19' THEN price END), 0) AS DECIMAL(18,2)) AS actual,
       CAST(COALESCE(SUM(CASE WHEN status = 'confirmed' AND booking_date >= DATE '2024-01-19' THEN price END), 0) AS DECIMAL(18,2)) AS projected
FROM b
"""


def revenue_last_7_days(bookings: DataFrame, as_of=None) -> DataFrame:
    """Completed revenue for each of the seven days ending today; missing days are 0."""
    spark = bookings.sparkSession
    end = today(as_of)
    start = end - timedelta(days=6)
    days = spark.range(7).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("day"))
    recent = on_or_after(bookings, "booking_date", start) & (F.col("booking_date") <= date_lit(end))
    daily = (_bookings(bookings.filter(_status("completed") & recent),
                       "booking_date", "price")
             .groupBy(F.col("booking_date").alias("day")).agg(money_sum(F.col("price")).alias("revenue")))
    # Seven calendar rows on the left, at most seven aggregate rows on the right.
    return (days.join(F.broadcast(daily), "day", "left")
            .select("day", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue")))


REVENUE_LAST_7_DAYS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_date, status, price FROM bookings),
days AS (SELECT CAST(DATE '2024-01-13' + INTERVAL (i) DAY AS DATE) AS day FROM range(7) t(i))
SELECT d.day, CAST(COALESCE(SUM(b.price), 0) AS DECIMAL(18,2)) AS revenue
FROM days d LEFT JOIN b ON b.booking_date = d.day AND b.status = 'completed'
GROUP BY d.day
"""


def booking_stats(bookings: DataFrame, services: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Front-desk KPIs: today's and this month's confirmed or completed bookings, list
    value of confirmed bookings from today on, completed payments this month, the
    customer count and confirmed bookings after today."""
    d = date_lit(today(as_of))
    month_start = F.trunc(d, "MM")
    b = _bookings(bookings, "service_id", "booking_date", "status", "final_price", "paid_at")
    priced = b.join(services.select("service_id", F.col("price").alias("list_price")), "service_id", "left")
    open_or_done = F.col("status").isin("confirmed", "completed")
    kpis = priced.agg(
        count_if(open_or_done & (F.col("booking_date") == d)).alias("today_bookings"),
        count_if(open_or_done & (F.col("booking_date") >= month_start)).alias("month_bookings"),
        money_sum_if(_status("confirmed") & (F.col("booking_date") >= d), F.col("list_price")).alias("pending_value"),
        money_sum_if(_status("completed") & (utc_date(F.col("paid_at")) >= month_start), F.col("final_price")).alias("month_paid"),
        count_if(_status("confirmed") & (F.col("booking_date") > d)).alias("upcoming"))
    people = customers.agg(F.count(F.lit(1)).alias("customers"))
    return (kpis.crossJoin(F.broadcast(people))
            .select("today_bookings", "month_bookings", "pending_value", "month_paid", "customers", "upcoming"))


BOOKING_STATS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, booking_date, status, final_price, paid_at FROM bookings),
p AS (SELECT b.*, s.price AS list_price FROM b LEFT JOIN services s USING (service_id))
SELECT CAST(COUNT(*) FILTER (WHERE status IN ('confirmed','completed') AND booking_date = DATE '2024-01-19') AS BIGINT) AS today_bookings,
       CAST(COUNT(*) FILTER (WHERE status IN ('confirmed','completed') AND booking_date >= DATE '2024-01-01') AS BIGINT) AS month_bookings,
       CAST(COALESCE(SUM(list_price) FILTER (WHERE status = 'confirmed' AND booking_date >= DATE '2024-01-19'), 0) AS DECIMAL(18,2)) AS pending_value,
       CAST(COALESCE(SUM(final_price) FILTER (WHERE status = 'completed' AND CAST(timezone('UTC', paid_at) AS DATE) >= DATE '2024-01-01'), 0) AS DECIMAL(18,2)) AS month_paid,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customers) AS customers,
       CAST(COUNT(*) FILTER (WHERE status = 'confirmed' AND booking_date > DATE '2024-01-19') AS BIGINT) AS upcoming
FROM p
"""


def dashboard_overview(bookings: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Owner dashboard: today's bookings of any status, this calendar month's completed
    count and revenue, the customer count and confirmed bookings from today on."""
    d = date_lit(today(as_of))
    in_month = (F.col("booking_date") >= F.trunc(d, "MM")) & (F.col("booking_date") < F.add_months(F.trunc(d, "MM"), 1))
    b = _bookings(bookings, "booking_date", "status", "price")
    kpis = b.agg(
        count_if(F.col("booking_date") == d).alias("today_bookings"),
        count_if(_status("completed") & in_month).alias("month_completed"),
        money_sum_if(_status("completed") & in_month, F.col("price")).alias("month_revenue"),
        count_if(_status("confirmed") & (F.col("booking_date") >= d)).alias("upcoming"))
    people = customers.agg(F.count(F.lit(1)).alias("customers"))
    return (kpis.crossJoin(F.broadcast(people))
            .select("today_bookings", "month_completed", "month_revenue", "customers", "upcoming"))


DASHBOARD_OVERVIEW_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_date, status, price FROM bookings)
SELECT CAST(COUNT(*) FILTER (WHERE booking_date = DATE '2024-01-19') AS BIGINT) AS today_bookings,
       CAST(COUNT(*) FILTER (WHERE status = 'completed' AND booking_date >= DATE '2024-01-01' AND booking_date < DATE '2024-02-01') AS BIGINT) AS month_completed,
       CAST(COALESCE(SUM(price) FILTER (WHERE status = 'completed' AND booking_date >= DATE '2024-01-01' AND booking_date < DATE '2024-02-01'), 0) AS DECIMAL(18,2)) AS month_revenue,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customers) AS customers,
       CAST(COUNT(*) FILTER (WHERE status = 'confirmed' AND booking_date >= DATE '2024-01-19') AS BIGINT) AS upcoming
FROM b
"""


def lifetime_totals(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time completed revenue, distinct bookings and customers with more than one booking."""
    b = _bookings(bookings, "status", "price")
    totals = b.agg(money_sum_if(_status("completed"), F.col("price")).alias("revenue"),
                   F.count(F.lit(1)).alias("bookings"))
    repeat = customers.agg(count_if(F.col("total_bookings") > 1).alias("repeat_customers"))
    return totals.crossJoin(F.broadcast(repeat)).select("revenue", "bookings", "repeat_customers")


LIFETIME_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, status, price FROM bookings)
SELECT CAST(COALESCE(SUM(price) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS bookings,
       (SELECT CAST(COUNT(*) FILTER (WHERE total_bookings > 1) AS BIGINT) FROM customers) AS repeat_customers
FROM b
"""


def discount_summary(bookings: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Discounts over bookings dated within the last ``days`` days: revenue against the
    original (pre-discount) revenue, the total and average discount and its share."""
    start = today(as_of) - timedelta(days=days)
    b = _bookings(bookings.filter(on_or_after(bookings, "booking_date", start)), "price", "original_price")
    original = F.when(F.col("original_price").isNull() | (F.col("original_price") == 0), F.col("price")) \
        .otherwise(F.col("original_price"))
    sums = b.agg(F.count(F.lit(1)).alias("bookings"), money_sum(F.col("price")).alias("revenue"),
                 money_sum(original).alias("original_revenue"))
    total = (F.col("original_revenue") - F.col("revenue")).cast("decimal(18,2)")
    return sums.select(
        "bookings", "revenue", "original_revenue", total.alias("total_discount"),
        safe_ratio(total, F.col("bookings")).alias("avg_discount"),
        (F.lit(100.0) * safe_ratio(total, F.col("original_revenue"))).alias("discount_pct"))


DISCOUNT_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, price, original_price FROM bookings WHERE booking_date >= DATE '2023-12-20'),
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS bookings,
             CAST(COALESCE(SUM(price), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(COALESCE(SUM(CASE WHEN original_price IS NULL OR original_price = 0 THEN price ELSE original_price END), 0) AS DECIMAL(18,2)) AS original_revenue
      FROM b)
SELECT bookings, revenue, original_revenue, CAST(original_revenue - revenue AS DECIMAL(18,2)) AS total_discount,
       CASE WHEN bookings = 0 THEN 0.0 ELSE CAST(original_revenue - revenue AS DOUBLE) / bookings END AS avg_discount,
       CASE WHEN original_revenue = 0 THEN 0.0 ELSE 100.0 * (CAST(original_revenue - revenue AS DOUBLE) / CAST(original_revenue AS DOUBLE)) END AS discount_pct
FROM s
"""


def top_deal_times(bookings: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """Times of day whose discounted bookings in the last ``days`` days had the largest
    average discount (original price minus charged price)."""
    start = today(as_of) - timedelta(days=days)
    b = _bookings(bookings.filter(on_or_after(bookings, "booking_date", start)
                                  & (F.col("original_price") > F.col("price"))),
                  "booking_time", "price", "original_price")
    per_time = b.groupBy("booking_time").agg(
        F.count(F.lit(1)).alias("deals"),
        exact_mean(F.col("original_price") - F.col("price")).alias("avg_discount"))
    top = per_time.orderBy(F.desc("avg_discount"), F.asc("booking_time")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("avg_discount"), F.asc("booking_time"))
    return top.select(F.row_number().over(w).alias("rank"), "booking_time", "deals", "avg_discount")


TOP_DEAL_TIMES_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_time, price, original_price FROM bookings
           WHERE booking_date >= DATE '2023-12-20' AND original_price > price),
t AS (SELECT booking_time, CAST(COUNT(*) AS BIGINT) AS deals,
             CAST(SUM(original_price - price) AS DOUBLE) / COUNT(*) AS avg_discount
      FROM b GROUP BY booking_time)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_discount DESC, booking_time) AS INTEGER) AS rank, booking_time, deals, avg_discount
FROM t ORDER BY avg_discount DESC, booking_time LIMIT 10
"""


def staff_performance_monthly(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per staff member and booking month: completed bookings and their revenue,
    no-shows, cancellations and the mean rating of approved reviews."""
    b = _bookings(bookings, "staff_id", "booking_date", "status", "price") \
        .withColumn("month", month_key(F.col("booking_date")))
    perf = b.groupBy("staff_id", "month").agg(
        count_if(_status("completed")).alias("completed"),
        money_sum_if(_status("completed"), F.col("price")).alias("revenue"),
        count_if(F.col("status") == "no-show").alias("no_shows"),
        count_if(F.col("status") == "cancelled").alias("cancelled"))
    rated = (reviews.filter(F.col("status") == "approved").select("booking_id", "rating")
             .join(b.select("booking_id", "staff_id", "month"), "booking_id")
             .groupBy("staff_id", "month").agg(exact_mean(F.col("rating")).alias("avg_rating")))
    return perf.join(rated, ["staff_id", "month"], "left") \
        .select("staff_id", "month", "completed", "revenue", "no_shows", "cancelled", "avg_rating")


STAFF_PERFORMANCE_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id, booking_date, status, price FROM bookings),
p AS (SELECT staff_id, strftime(booking_date, '%Y-%m') AS month,
             CAST(COUNT(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
             CAST(COALESCE(SUM(price) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(COUNT(*) FILTER (WHERE status = 'no-show') AS BIGINT) AS no_shows,
             CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled
      FROM b GROUP BY 1, 2),
r AS (SELECT b.staff_id, strftime(b.booking_date, '%Y-%m') AS month, CAST(SUM(r.rating) AS DOUBLE) / COUNT(r.rating) AS avg_rating
      FROM reviews r JOIN b USING (booking_id) WHERE r.status = 'approved' GROUP BY 1, 2)
SELECT p.staff_id, p.month, p.completed, p.revenue, p.no_shows, p.cancelled, r.avg_rating
FROM p LEFT JOIN r ON p.staff_id = r.staff_id AND p.month = r.month
"""


def service_performance(bookings: DataFrame, reviews: DataFrame, services: DataFrame) -> DataFrame:
    """Per service: bookings of any status, completed count and revenue, mean discount
    amount and the mean approved rating."""
    b = _bookings(bookings, "service_id", "status", "price", "discount_amount")
    perf = b.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(_status("completed")).alias("completed"),
        money_sum_if(_status("completed"), F.col("price")).alias("revenue"),
        exact_mean(F.col("discount_amount")).alias("avg_discount"))
    rated = (reviews.filter(F.col("status") == "approved").select("booking_id", "rating")
             .join(b.select("booking_id", "service_id"), "booking_id")
             .groupBy("service_id").agg(exact_mean(F.col("rating")).alias("avg_rating")))
    return (services.select("service_id", "name")
            .join(perf, "service_id", "left").join(rated, "service_id", "left")
            .select("service_id", "name",
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                    "avg_discount", "avg_rating"))


SERVICE_PERFORMANCE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, status, price, discount_amount FROM bookings),
p AS (SELECT service_id, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'completed') AS completed,
             SUM(price) FILTER (WHERE status = 'completed') AS revenue,
             CAST(SUM(discount_amount) AS DOUBLE) / COUNT(discount_amount) AS avg_discount
      FROM b GROUP BY service_id),
r AS (SELECT b.service_id, CAST(SUM(r.rating) AS DOUBLE) / COUNT(r.rating) AS avg_rating
      FROM reviews r JOIN b USING (booking_id) WHERE r.status = 'approved' GROUP BY 1)
SELECT s.service_id, s.name, CAST(COALESCE(p.bookings, 0) AS BIGINT) AS bookings,
       CAST(COALESCE(p.completed, 0) AS BIGINT) AS completed,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(18,2)) AS revenue, p.avg_discount, r.avg_rating
FROM services s LEFT JOIN p USING (service_id) LEFT JOIN r USING (service_id)
"""


# Entry points: load the tables from a folder of exports and run with defaults.

def run_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    return revenue_monthly(Tables(spark, base).bookings)


def run_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    return revenue_summary(Tables(spark, base).bookings)


def run_revenue_last_7_days(spark: SparkSession, base: str) -> DataFrame:
    return revenue_last_7_days(Tables(spark, base).bookings)


def run_booking_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return booking_stats(t.bookings, t.services, t.customers)


def run_dashboard_overview(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dashboard_overview(t.bookings, t.customers)


def run_lifetime_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lifetime_totals(t.bookings, t.customers)


def run_discount_summary(spark: SparkSession, base: str) -> DataFrame:
    return discount_summary(Tables(spark, base).bookings)


def run_top_deal_times(spark: SparkSession, base: str) -> DataFrame:
    return top_deal_times(Tables(spark, base).bookings)


def run_staff_performance_monthly(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return staff_performance_monthly(t.bookings, t.reviews)


def run_service_performance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return service_performance(t.bookings, t.reviews, t.services)
