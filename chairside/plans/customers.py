"""Customer lists, tiers, segments, birthdays and customer-base summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.agg import count_if, exact_mean
from chairside.functions.clock import date_lit, month_key, months_before, today, utc_date
from chairside.functions.tiers import (differs, lifetime_segment, recency_tier, threshold_tier,
                                       tier_rank)
from chairside.operators.ordering import page, with_position
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables, unique_bookings

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_fold(col):
    """Lower-case ASCII letters only; other letters (such as Ü) keep their case."""
    return F.translate(col, UPPER, LOWER)


def contains_pattern(text: str) -> str:
    """LIKE pattern for a substring search where '%' and '_' in the text stay wildcards."""
    return "%" + text.translate(str.maketrans(UPPER, LOWER)).replace("\\", "\\\\") + "%"


def customer_search(customers: DataFrame, staff: DataFrame, text: str, limit: int = 100,
                    offset: int = 0) -> DataFrame:
    """One page of customers whose first or last name, phone or e-mail contains ``text``
    (ASCII case folded), most bookings first, with the preferred staff member's name."""
    pattern = contains_pattern(text)
    hit = None
    for field in ("first_name", "last_name", "phone", "email"):
        cond = F.coalesce(ascii_fold(F.col(field)).like(pattern), F.lit(False))
        hit = cond if hit is None else hit | cond
    found = customers.filter(hit).select("customer_id", "first_name", "last_name", "phone", "email",
                                         "preferred_staff_id", "total_bookings", "created_at")
    top = page(found, [F.desc_nulls_last("total_bookings"), F.desc_nulls_last("created_at"),
                       F.asc("customer_id")], offset, limit)
    names = staff.select(F.col("staff_id").alias("preferred_staff_id"), F.col("name").alias("staff_name"))
    return (top.join(names, "preferred_staff_id", "left")
            .select("position", "customer_id", "first_name", "last_name", "phone", "email", "staff_name"))


SEARCH_TEXT = "ma"

CUSTOMER_SEARCH_SQL = """
WITH f AS (SELECT * FROM customers WHERE
    translate(first_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ma%'
    OR translate(last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ma%'
    OR translate(phone, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ma%'
    OR translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ma%'),
p AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_bookings DESC NULLS LAST, created_at DESC NULLS LAST, customer_id) AS INTEGER) AS position, *
      FROM f ORDER BY total_bookings DESC NULLS LAST, created_at DESC NULLS LAST, customer_id LIMIT 100)
SELECT p.position, p.customer_id, p.first_name, p.last_name, p.phone, p.email, s.name AS staff_name
FROM p LEFT JOIN staff s ON s.staff_id = p.preferred_staff_id
"""


def customer_profiles(customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Every customer with the name of their preferred staff member (NULL if none or unknown)."""
    names = staff.select(F.col("staff_id").alias("preferred_staff_id"), F.col("name").alias("staff_name"))
    return (customers.select("customer_id", "first_name", "last_name", "tier", "preferred_staff_id")
            .join(names, "preferred_staff_id", "left")
            .select("customer_id", "first_name", "last_name", "tier", "staff_name"))


CUSTOMER_PROFILES_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.tier, s.name AS staff_name
FROM customers c LEFT JOIN staff s ON s.staff_id = c.preferred_staff_id
"""


def next_birthday(birthday, day):
    """First anniversary of ``birthday`` on or after ``day``; 29 February falls on
    28 February in other years (add_months clamps to the month end)."""
    this_year = F.add_months(birthday, (F.year(day) - F.year(birthday)) * 12)
    next_year = F.add_months(birthday, (F.year(day) + 1 - F.year(birthday)) * 12)
    return F.when(this_year >= day, this_year).otherwise(next_year)


def upcoming_birthdays(customers: DataFrame, as_of=None, days: int = 7, k: int = 10) -> DataFrame:
    """Customers whose next birthday is 0..``days`` days away, soonest first, first ``k``."""
    d = date_lit(today(as_of))
    nb = customers.filter(F.col("birthday").isNotNull()).select(
        "customer_id", "birthday", next_birthday(F.col("birthday"), d).alias("next_birthday"))
    near = nb.withColumn("days_until", F.datediff("next_birthday", d)).filter(F.col("days_until").between(0, days))
    return (page(near, ["days_until", "customer_id"], 0, k, name="_p")
            .select("customer_id", "birthday", "next_birthday", "days_until"))


UPCOMING_BIRTHDAYS_SQL = """
WITH n AS (SELECT customer_id, birthday,
                  CASE WHEN CAST(birthday + to_years(2024 - year(birthday)) AS DATE) >= DATE '2024-01-19'
                       THEN CAST(birthday + to_years(2024 - year(birthday)) AS DATE)
                       ELSE CAST(birthday + to_years(2025 - year(birthday)) AS DATE) END AS next_birthday
           FROM customers WHERE birthday IS NOT NULL)
SELECT customer_id, birthday, next_birthday, CAST(next_birthday - DATE '2024-01-19' AS INTEGER) AS days_until
FROM n WHERE next_birthday - DATE '2024-01-19' BETWEEN 0 AND 7
ORDER BY days_until, customer_id LIMIT 10
"""


def next_appointments(customers: DataFrame, bookings: DataFrame, as_of=None) -> DataFrame:
    """Each customer's earliest confirmed booking date after today, or NULL."""
    d = date_lit(today(as_of))
    nxt = (bookings.filter((F.col("status") == "confirmed") & (F.col("booking_date") > d)
                           & F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.min("booking_date").alias("next_appointment")))
    return customers.select("customer_id").join(nxt, "customer_id", "left")


NEXT_APPOINTMENTS_SQL = """
SELECT c.customer_id, n.next_appointment FROM customers c LEFT JOIN
  (SELECT customer_id, MIN(booking_date) AS next_appointment FROM bookings
   WHERE status = 'confirmed' AND booking_date > DATE '2024-01-19' GROUP BY customer_id) n USING (customer_id)
"""


def tier_refresh(customers: DataFrame, as_of=None) -> DataFrame:
    """Recency tier of every customer as of ``as_of`` against the stored tier."""
    days = F.datediff(date_lit(today(as_of)), F.col("last_visit"))
    new = recency_tier(F.col("visit_count"), F.col("total_spent"), days)
    return customers.select("customer_id", F.col("tier").alias("old_tier"), new.alias("new_tier")) \
        .withColumn("changed", differs(F.col("old_tier"), F.col("new_tier")))


TIER_REFRESH_SQL = """
WITH t AS (SELECT customer_id, tier AS old_tier,
  CASE WHEN (COALESCE(visit_count,0) >= 10 OR COALESCE(total_spent,0) >= 500) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 30 THEN 'VIP'
       WHEN (COALESCE(visit_count,0) >= 5 OR COALESCE(total_spent,0) >= 200) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 60 THEN 'Loyal'
       WHEN (COALESCE(visit_count,0) >= 1 OR COALESCE(total_spent,0) > 0) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 90 THEN 'Regular'
       ELSE 'New' END AS new_tier FROM customers)
SELECT customer_id, old_tier, new_tier, old_tier IS DISTINCT FROM new_tier AS changed FROM t
"""


def with_new_tiers(customers: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The customers table with tiers replaced by a refresh result (customer_id, new_tier)."""
    return (customers.join(refreshed.select("customer_id", "new_tier"), "customer_id", "left")
            .withColumn("tier", F.coalesce("new_tier", "tier")).drop("new_tier")
            .select(*customers.columns))


def customers_by_tier(customers: DataFrame, as_of=None) -> DataFrame:
    """All customers with refreshed recency tiers, VIP first, then by spend."""
    tiers = tier_refresh(customers, as_of).select("customer_id", F.col("new_tier").alias("tier"))
    rows = tiers.join(customers.select("customer_id", "total_spent"), "customer_id")
    ordered = with_position(rows, [tier_rank(F.col("tier")), F.desc_nulls_last("total_spent"), "customer_id"])
    return ordered.select("position", "customer_id", "tier", "total_spent")


CUSTOMERS_BY_TIER_SQL = """
WITH t AS (SELECT customer_id, total_spent,
  CASE WHEN (COALESCE(visit_count,0) >= 10 OR COALESCE(total_spent,0) >= 500) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 30 THEN 'VIP'
       WHEN (COALESCE(visit_count,0) >= 5 OR COALESCE(total_spent,0) >= 200) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 60 THEN 'Loyal'
       WHEN (COALESCE(visit_count,0) >= 1 OR COALESCE(total_spent,0) > 0) AND COALESCE(DATE '2024-01-19' - last_visit, 999) <= 90 THEN 'Regular'
       ELSE 'New' END AS tier FROM customers)
SELECT ROW_NUMBER() OVER (ORDER BY CASE tier WHEN 'VIP' THEN 0 WHEN 'Loyal' THEN 1 WHEN 'Regular' THEN 2 ELSE 3 END,
                                   total_spent DESC NULLS LAST, customer_id) AS position, customer_id, tier, total_spent
FROM t
"""


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending customers with stored tier and visits."""
    top = page(customers.select("customer_id", "total_spent", "tier", "visit_count"),
               [F.desc_nulls_last("total_spent"), "customer_id"], 0, k, name="rank")
    return top.select("rank", "customer_id", "total_spent", "tier", "visit_count")


TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, total_spent, tier, visit_count
FROM customers ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10
"""


def backfill_tiers(customers: DataFrame) -> DataFrame:
    """Threshold tiers for customers without a stored tier (NULL or ''); others unchanged."""
    missing = F.col("tier").isNull() | (F.col("tier") == "")
    return customers.select(
        "customer_id",
        F.when(missing, threshold_tier(F.col("visit_count"), F.col("total_spent"))).otherwise(F.col("tier")).alias("tier"),
        missing.alias("filled"))


BACKFILL_TIERS_SQL = """
SELECT customer_id,
  CASE WHEN tier IS NULL OR tier = '' THEN
    CASE WHEN COALESCE(visit_count,0) >= 10 OR COALESCE(total_spent,0) >= 500 THEN 'VIP'
         WHEN COALESCE(visit_count,0) >= 5 OR COALESCE(total_spent,0) >= 200 THEN 'Loyal'
         WHEN COALESCE(visit_count,0) >= 1 OR COALESCE(total_spent,0) > 0 THEN 'Regular' ELSE 'New' END
  ELSE tier END AS tier,
  (tier IS NULL OR tier = '') AS filled
FROM customers
"""


def lifetime_segments(customers: DataFrame, bookings: DataFrame | None = None) -> DataFrame:
    """Lifetime segment from completed bookings and their payments, against the stored
    one; without bookings, from the stored total_bookings and total_paid counters."""
    if bookings is None:
        n = F.coalesce("total_bookings", F.lit(0)).cast("bigint")
        paid = F.coalesce("total_paid", F.lit(0)).cast("decimal(18,2)")
        seg = lifetime_segment(n, paid)
        return customers.select("customer_id", n.alias("completed"), paid.alias("paid"), seg.alias("segment"),
                                differs(seg, F.col("segment")).alias("changed"))
    done = (unique_bookings(bookings.filter((F.col("status") == "completed") & F.col("customer_id").isNotNull())
                            .select("booking_id", "customer_id", "final_price"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("completed"), F.sum("final_price").alias("paid")))
    rows = customers.select("customer_id", F.col("segment").alias("stored")).join(done, "customer_id", "left")
    n = F.coalesce("completed", F.lit(0)).cast("bigint")
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(18,2)")
    seg = lifetime_segment(n, paid)
    return rows.select("customer_id", n.alias("completed"), paid.alias("paid"), seg.alias("segment"),
                       differs(seg, F.col("stored")).alias("changed"))


LIFETIME_SEGMENTS_SQL = """
WITH d AS (SELECT customer_id, COUNT(*) AS n, SUM(final_price) AS paid FROM
  (SELECT DISTINCT booking_id, customer_id, final_price FROM bookings WHERE status = 'completed' AND customer_id IS NOT NULL)
  GROUP BY customer_id),
r AS (SELECT c.customer_id, c.segment AS stored, CAST(COALESCE(d.n, 0) AS BIGINT) AS completed,
             CAST(COALESCE(d.paid, 0) AS DECIMAL(18,2)) AS paid FROM customers c LEFT JOIN d USING (customer_id)),
s AS (SELECT *, CASE WHEN completed >= 15 OR paid >= 1000 THEN 'vip' WHEN completed >= 8 OR paid >= 500 THEN 'stamm'
                     WHEN completed >= 3 THEN 'regular' ELSE 'new' END AS segment FROM r)
SELECT customer_id, completed, paid, segment, segment IS DISTINCT FROM stored AS changed FROM s
"""


def customer_summary(customers: DataFrame) -> DataFrame:
    """Customer count, counts per stored tier (exact text), mean and maximum spend, mean visits."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("tier") == "VIP").alias("vip"),
        count_if(F.col("tier") == "Loyal").alias("loyal"),
        count_if(F.col("tier") == "Regular").alias("regular"),
        count_if(F.col("tier") == "New").alias("new"),
        exact_mean(F.col("total_spent")).alias("avg_spent"),
        F.max("total_spent").alias("max_spent"),
        exact_mean(F.col("visit_count")).alias("avg_visits"))


CUSTOMER_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE tier = 'VIP') AS BIGINT) AS vip,
       CAST(COUNT(*) FILTER (WHERE tier = 'Loyal') AS BIGINT) AS loyal,
       CAST(COUNT(*) FILTER (WHERE tier = 'Regular') AS BIGINT) AS regular,
       CAST(COUNT(*) FILTER (WHERE tier = 'New') AS BIGINT) AS new,
       CAST(SUM(total_spent) AS DOUBLE) / COUNT(total_spent) AS avg_spent,
       MAX(total_spent) AS max_spent,
       CAST(SUM(visit_count) AS DOUBLE) / COUNT(visit_count) AS avg_visits
FROM customers
"""


def segment_counts(customers: DataFrame) -> DataFrame:
    """One row: customers per stored lifetime segment label (exact lower-case text)."""
    return customers.agg(*[count_if(F.col("segment") == s).alias(s) for s in ("vip", "stamm", "regular", "new")])


SEGMENT_COUNTS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE segment = 'vip') AS BIGINT) AS vip,
       CAST(COUNT(*) FILTER (WHERE segment = 'stamm') AS BIGINT) AS stamm,
       CAST(COUNT(*) FILTER (WHERE segment = 'regular') AS BIGINT) AS regular,
       CAST(COUNT(*) FILTER (WHERE segment = 'new') AS BIGINT) AS new
FROM customers
"""


def customer_growth_monthly(customers: DataFrame, as_of=None) -> DataFrame:
    """New customer registrations per month from today minus twelve months on."""
    start = months_before(today(as_of), 12)
    day = utc_date(F.col("created_at"))
    return (customers.filter(day >= date_lit(start))
            .groupBy(month_key(day).alias("month")).agg(F.count(F.lit(1)).alias("new_customers")))


CUSTOMER_GROWTH_MONTHLY_SQL = """
SELECT strftime(CAST(timezone('UTC', created_at) AS DATE), '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS new_customers
FROM customers WHERE CAST(timezone('UTC', created_at) AS DATE) >= DATE '2023-01-19' GROUP BY 1
"""


def active_customers_monthly_approx(bookings: DataFrame, exact_below: int = 1500,
                                    relative_sd: float = 0.02) -> DataFrame:
    """Distinct customers with a completed booking per month.

    A HyperLogLog sketch per month (about 2% standard error, so an error above 5% is
    a 2.5-sigma event) is merged map-side; months whose estimate is small are then
    counted exactly from
    the distinct (month, customer) pairs of those months only, so small months are
    exact while large months never need a full distinct shuffle.
    """
    done = (bookings.filter((F.col("status") == "completed") & F.col("customer_id").isNotNull())
            .select(month_key(F.col("booking_date")).alias("month"), "customer_id"))
    est = done.groupBy("month").agg(F.approx_count_distinct("customer_id", relative_sd).alias("estimate"))
    small = est.filter(F.col("estimate") <= exact_below).select("month")
    # One row per month: bounded by the number of calendar months in the data.
    exact = (done.join(F.broadcast(small), "month", "left_semi").distinct()
             .groupBy("month").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "month", "left")
            .select("month", F.coalesce("exact", "estimate").cast("bigint").alias("customers")))


ACTIVE_CUSTOMERS_MONTHLY_EXACT_SQL = """
SELECT strftime(booking_date, '%Y-%m') AS month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM bookings WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1
"""


def run_customer_search(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_search(t.customers, t.staff, SEARCH_TEXT)


def run_customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_profiles(t.customers, t.staff)


def run_upcoming_birthdays(spark: SparkSession, base: str) -> DataFrame:
    return upcoming_birthdays(Tables(spark, base).customers)


def run_next_appointments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return next_appointments(t.customers, t.bookings)


def run_tier_refresh(spark: SparkSession, base: str) -> DataFrame:
    """New recency tiers; the customers table with them is written too."""
    customers = Tables(spark, base).customers
    refreshed = tier_refresh(customers)
    return save_outputs(spark, "tier-refresh", {"tiers": refreshed, "customers": with_new_tiers(customers, refreshed)}, "tiers")


def run_customers_by_tier(spark: SparkSession, base: str) -> DataFrame:
    return customers_by_tier(Tables(spark, base).customers)


def run_top_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(Tables(spark, base).customers)


def run_backfill_tiers(spark: SparkSession, base: str) -> DataFrame:
    return backfill_tiers(Tables(spark, base).customers)


def run_lifetime_segments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lifetime_segments(t.customers, t.bookings)


def run_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_summary(Tables(spark, base).customers)


def run_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    return segment_counts(Tables(spark, base).customers)


def run_customer_growth_monthly(spark: SparkSession, base: str) -> DataFrame:
    return customer_growth_monthly(Tables(spark, base).customers)


def run_active_customers_monthly_approx(spark: SparkSession, base: str) -> DataFrame:
    return active_customers_monthly_approx(Tables(spark, base).bookings)
