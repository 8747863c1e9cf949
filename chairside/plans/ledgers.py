"""Jobs that apply the ordered booking status patches.

They replace the application's per-request transactions and database triggers:
the current booking table, the revenue ledger, the visit log, customer counters
and payments, earned loyalty points and slot occupancy. Each aggregates the
valid transitions per booking or customer first and joins the result back, so
every shuffle is keyed by booking or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.rules import AWARD_DEFAULT_BONUS, AWARD_TIER_BONUS
from chairside.functions.tiers import threshold_tier
from chairside.operators.changes import booking_facts, completions, status_change_rejects, transitions
from chairside.session import work_root
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables, unique_bookings_by_key

COUNTERS = ["visit_count", "total_spent", "total_paid", "last_visit", "tier"]

# Shared prefix of the DuckDB SQL below: de-duplicated bookings, valid patches,
# transitions with their previous status, and completions.
TRANSITIONS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, staff_id, service_id, booking_date, booking_time, price,
             status AS exported_status, final_price AS exported_final_price, paid_at AS exported_paid_at, created_at
      FROM bookings),
v AS (SELECT c.seq, c.ts, c.booking_id, c.status, c.final_price, b.* EXCLUDE (booking_id)
      FROM status_changes c JOIN b USING (booking_id)
      WHERE c.status IN ('confirmed', 'completed', 'cancelled', 'no-show')
        AND NOT (c.status = 'completed' AND c.final_price IS NULL)),
t AS (SELECT *, COALESCE(LAG(status) OVER (PARTITION BY booking_id ORDER BY seq), exported_status) AS prev_status FROM v),
done AS (SELECT * FROM t WHERE status = 'completed' AND prev_status <> 'completed')
"""


def booking_status_apply(bookings: DataFrame, changes: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    """Current status of every booking after its valid patches, with final price and
    payment time from its latest completing patch, and the number of valid patches.

    Here and below, ``trans`` may hold the transitions of ``changes`` worked out before."""
    facts = booking_facts(bookings).select("booking_id", F.col("exported_status").alias("status"),
                                           F.col("exported_final_price").alias("final_price"),
                                           F.col("exported_paid_at").alias("paid_at"))
    return _patched(facts, trans or transitions(bookings, changes))


def _patched(bookings: DataFrame, trans: DataFrame) -> DataFrame:
    """``bookings``, one row each, with status, final price and payment time as their patches
    leave them, and the number of ``changes``."""
    per_booking = trans.groupBy("booking_id").agg(
        F.max_by("status", "seq").alias("last_status"),
        F.max_by(F.when(F.col("status") == "completed", F.struct(F.col("final_price").alias("fp"),
                                                                  F.col("ts").alias("at"))),
                 F.when(F.col("status") == "completed", F.col("seq"))).alias("paid"),
        F.count(F.lit(1)).alias("changes"))
    fresh = {"status": F.coalesce("last_status", "status"),
             "final_price": F.when(F.col("paid").isNotNull(), F.col("paid.fp")).otherwise(F.col("final_price")),
             "paid_at": F.when(F.col("paid").isNotNull(), F.col("paid.at")).otherwise(F.col("paid_at"))}
    return (bookings.join(per_booking, "booking_id", "left")
            .select(*(fresh.get(name, F.col(name)).alias(name) for name in bookings.columns),
                    F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")))


BOOKING_STATUS_APPLY_SQL = TRANSITIONS_SQL + """,
last AS (SELECT booking_id, arg_max(status, seq) AS last_status, COUNT(*) AS n FROM t GROUP BY booking_id),
paid AS (SELECT booking_id, arg_max(final_price, seq) AS fp, arg_max(ts, seq) AS at FROM t WHERE status = 'completed' GROUP BY booking_id)
SELECT b.booking_id, COALESCE(last.last_status, b.exported_status) AS status,
       CASE WHEN paid.booking_id IS NOT NULL THEN paid.fp ELSE b.exported_final_price END AS final_price,
       CASE WHEN paid.booking_id IS NOT NULL THEN paid.at ELSE b.exported_paid_at END AS paid_at,
       CAST(COALESCE(last.n, 0) AS BIGINT) AS changes
FROM b LEFT JOIN last USING (booking_id) LEFT JOIN paid USING (booking_id)
"""


def updated_bookings(bookings: DataFrame, changes: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    """The bookings table (one row per booking) with status, final price and payment time applied."""
    return _patched(unique_bookings_by_key(bookings), trans or transitions(bookings, changes)).drop("changes")


def revenue_ledger(bookings: DataFrame, changes: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    """Projected entries for confirmed bookings that no valid patch moves to another
    status, and an actual entry for every completion."""
    trans = trans or transitions(bookings, changes)
    moved = trans.filter(F.col("status") != "confirmed").select("booking_id").distinct()
    projected = (booking_facts(bookings).filter(F.col("exported_status") == "confirmed")
                 .join(moved, "booking_id", "left_anti")
                 .select("booking_id", F.lit("projected").alias("type"), F.col("price").alias("amount"),
                         F.col("created_at").alias("recorded_at"), F.lit(None).cast("bigint").alias("entry_seq")))
    actual = completions(trans).select("booking_id", F.lit("actual").alias("type"),
                                       F.col("final_price").alias("amount"), F.col("ts").alias("recorded_at"),
                                       F.col("seq").alias("entry_seq"))
    return projected.unionByName(actual)


REVENUE_LEDGER_SQL = TRANSITIONS_SQL + """
SELECT booking_id, 'projected' AS type, price AS amount, created_at AS recorded_at, CAST(NULL AS BIGINT) AS entry_seq
FROM b WHERE exported_status = 'confirmed'
  AND booking_id NOT IN (SELECT booking_id FROM t WHERE status <> 'confirmed')
UNION ALL
SELECT booking_id, 'actual', final_price, ts, seq FROM done
"""


def visit_interactions(bookings: DataFrame, changes: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    """One 'visit' contact-log row per completion, valued at the booking's price."""
    return completions(trans or transitions(bookings, changes)).select(
        "seq", "customer_id", "staff_id", F.lit("visit").alias("type"), F.col("price").alias("value"),
        F.col("booking_date").alias("interaction_date"))


VISIT_INTERACTIONS_SQL = TRANSITIONS_SQL + """
SELECT seq, customer_id, staff_id, 'visit' AS type, price AS value, booking_date AS interaction_date FROM done
"""


def _completion_totals(bookings: DataFrame, changes: DataFrame, trans: DataFrame | None = None) -> DataFrame:
    done = completions(trans or transitions(bookings, changes)).filter(F.col("customer_id").isNotNull())
    return done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("price").alias("spent"),
        F.sum("final_price").alias("paid"),
        F.max_by("booking_date", "seq").alias("last_visit_date"))


def customer_payments(customers: DataFrame, bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored total paid plus the final price of each completion of the customer's bookings."""
    totals = _completion_totals(bookings, changes).select("customer_id", "paid")
    return (customers.select("customer_id", "total_paid").join(totals, "customer_id", "left")
            .select("customer_id", (F.coalesce("total_paid", F.lit(0)) + F.coalesce("paid", F.lit(0)))
                    .cast("decimal(18,2)").alias("total_paid")))


CUSTOMER_PAYMENTS_SQL = TRANSITIONS_SQL + """,
s AS (SELECT customer_id, SUM(final_price) AS paid FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(c.total_paid, 0) + COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS total_paid
FROM customers c LEFT JOIN s USING (customer_id)
"""


def customer_counters_refresh(customers: DataFrame, bookings: DataFrame, changes: DataFrame,
                              trans: DataFrame | None = None) -> DataFrame:
    """Stored visit, spend and payment counters plus completions; last visit from the
    latest completion; threshold tier recomputed for customers with a completion."""
    return updated_customers(customers.select("customer_id", *COUNTERS), bookings, changes, trans)


def updated_customers(customers: DataFrame, bookings: DataFrame, changes: DataFrame,
                      trans: DataFrame | None = None) -> DataFrame:
    """The whole customers table with refreshed counters, payments, last visit and tier;
    completions only ever add, so re-applying the same patches to the original table gives
    the same result."""
    rows = customers.join(_completion_totals(bookings, changes, trans), "customer_id", "left")
    visits = (F.coalesce("visit_count", F.lit(0)) + F.coalesce("visits", F.lit(0))).cast("bigint")
    spent = (F.coalesce("total_spent", F.lit(0)) + F.coalesce("spent", F.lit(0))).cast("decimal(18,2)")
    paid = (F.coalesce("total_paid", F.lit(0)) + F.coalesce("paid", F.lit(0))).cast("decimal(18,2)")
    fresh = {"visit_count": visits, "total_spent": spent, "total_paid": paid,
             "last_visit": F.coalesce("last_visit_date", "last_visit"),
             "tier": F.when(F.col("visits").isNotNull(), threshold_tier(visits, spent)).otherwise(F.col("tier"))}
    return rows.select(*(fresh.get(name, F.col(name)).alias(name) for name in customers.columns))


CUSTOMER_COUNTERS_REFRESH_SQL = TRANSITIONS_SQL + """,
s AS (SELECT customer_id, COUNT(*) AS visits, SUM(price) AS spent, SUM(final_price) AS paid,
             arg_max(booking_date, seq) AS last_visit_date
      FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT c.customer_id, CAST(COALESCE(c.visit_count, 0) + COALESCE(s.visits, 0) AS BIGINT) AS visit_count,
             CAST(COALESCE(c.total_spent, 0) + COALESCE(s.spent, 0) AS DECIMAL(18,2)) AS total_spent,
             CAST(COALESCE(c.total_paid, 0) + COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS total_paid,
             COALESCE(s.last_visit_date, c.last_visit) AS last_visit, c.tier, s.visits
      FROM customers c LEFT JOIN s USING (customer_id))
SELECT customer_id, visit_count, total_spent, total_paid, last_visit,
       CASE WHEN visits IS NULL THEN tier
            WHEN visit_count >= 10 OR total_spent >= 500 THEN 'VIP'
            WHEN visit_count >= 5 OR total_spent >= 200 THEN 'Loyal'
            WHEN visit_count >= 1 OR total_spent > 0 THEN 'Regular' ELSE 'New' END AS tier
FROM r
"""


def with_counters(customers: DataFrame, fresh: DataFrame) -> DataFrame:
    """The whole customers table with the counters of :func:`customer_counters_refresh` written in."""
    return (customers.drop(*COUNTERS).join(fresh, "customer_id")
            .select(*customers.columns))


def status_outputs(bookings: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Everything applying the status patches writes: the current status of each booking, the
    updated bookings table, the revenue ledger, the visit log and the quarantined refusals."""
    # Written once to the checkpoint folder, so every output reads the same transitions.
    trans = transitions(bookings, changes).checkpoint(eager=True)
    return {"result": booking_status_apply(bookings, changes, trans), "bookings": updated_bookings(bookings, changes, trans),
            "revenue_ledger": revenue_ledger(bookings, changes, trans),
            "visit_log": visit_interactions(bookings, changes, trans), "rejects": status_change_rejects(bookings, changes)}


def award_points(bookings: DataFrame, changes: DataFrame, customers: DataFrame, services: DataFrame) -> DataFrame:
    """One earned-points entry per completion: floor(price x 10) plus a bonus for the
    tier the customer had before that visit (the stored tier before the first
    completion, then the threshold tier of stored counters plus earlier completions)."""
    done = completions(transitions(bookings, changes)).filter(F.col("customer_id").isNotNull()) \
        .select("seq", "customer_id", "booking_id", "service_id", "price")
    before = Window.partitionBy("customer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = done.withColumn("earlier_n", F.count(F.lit(1)).over(before)) \
        .withColumn("earlier_spent", F.coalesce(F.sum("price").over(before), F.lit(0)))
    stored = customers.select("customer_id", "tier", "visit_count", "total_spent")
    rows = running.join(stored, "customer_id", "left").join(
        services.select("service_id", F.col("name").alias("service_name")), "service_id", "left")
    tier_before = F.when(F.col("earlier_n") == 0, F.col("tier")).otherwise(
        threshold_tier(F.coalesce("visit_count", F.lit(0)) + F.col("earlier_n"),
                       F.coalesce("total_spent", F.lit(0)) + F.col("earlier_spent")))
    bonus = F.lit(AWARD_DEFAULT_BONUS)
    for tier, points in reversed(list(AWARD_TIER_BONUS.items())):
        bonus = F.when(tier_before == tier, F.lit(points)).otherwise(bonus)
    points = (F.floor(F.col("price") * 10) + bonus).cast("bigint")
    return rows.select("seq", "customer_id", "booking_id", points.alias("points"),
                       F.concat(F.lit("Visit completed: "), F.coalesce("service_name", F.lit("service")))
                       .alias("description"))


AWARD_POINTS_SQL = TRANSITIONS_SQL + """,
d AS (SELECT seq, customer_id, booking_id, service_id, price,
             COUNT(*) OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_n,
             COALESCE(SUM(price) OVER (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_spent
      FROM done WHERE customer_id IS NOT NULL),
x AS (SELECT d.*, CASE WHEN earlier_n = 0 THEN c.tier
             WHEN COALESCE(c.visit_count,0) + earlier_n >= 10 OR COALESCE(c.total_spent,0) + earlier_spent >= 500 THEN 'VIP'
             WHEN COALESCE(c.visit_count,0) + earlier_n >= 5 OR COALESCE(c.total_spent,0) + earlier_spent >= 200 THEN 'Loyal'
             WHEN COALESCE(c.visit_count,0) + earlier_n >= 1 OR COALESCE(c.total_spent,0) + earlier_spent > 0 THEN 'Regular'
             ELSE 'New' END AS tier_before, s.name AS service_name
      FROM d LEFT JOIN customers c USING (customer_id) LEFT JOIN services s USING (service_id))
SELECT seq, customer_id, booking_id,
       CAST(floor(price * 10) + CASE tier_before WHEN 'VIP' THEN 50 WHEN 'Loyal' THEN 25 WHEN 'Regular' THEN 10 ELSE 5 END AS BIGINT) AS points,
       'Visit completed: ' || COALESCE(service_name, 'service') AS description
FROM x
"""


def slot_occupancy(slots: DataFrame, bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Taken flag of every slot after bookings and cancellations.

    A confirmed booking that no valid patch moves to another status holds its slot
    (same staff, date and time text); a valid cancellation frees its booking's
    slot; re-confirming does not retake it, no-shows and completions keep it.
    Holds precede every patch, so a slot with a cancellation ends free, else a held
    slot ends taken, else it keeps its stored flag.
    """
    # One pass over the transitions: per booking, whether any valid patch moved it off
    # 'confirmed' and whether any cancelled it; joined to the booking facts (both sides
    # keyed by booking), then folded per slot.
    flags = transitions(bookings, changes).groupBy("booking_id").agg(
        F.max((F.col("status") != "confirmed").cast("int")).alias("moved"),
        F.max((F.col("status") == "cancelled").cast("int")).alias("cancelled"))
    per_booking = booking_facts(bookings).join(flags, "booking_id", "left").select(
        "staff_id", F.col("booking_date").alias("slot_date"), F.col("booking_time").alias("slot_time"),
        ((F.col("exported_status") == "confirmed") & F.coalesce(F.col("moved") == 0, F.lit(True)))
        .cast("int").alias("hold"),
        F.coalesce("cancelled", F.lit(0)).alias("freed"))
    events = (per_booking.filter((F.col("hold") == 1) | (F.col("freed") == 1))
              .groupBy("staff_id", "slot_date", "slot_time")
              .agg(F.max("hold").alias("held"), F.max("freed").alias("freed")))
    return (slots.select("slot_id", "staff_id", "slot_date", "slot_time", "is_booked")
            .join(events, ["staff_id", "slot_date", "slot_time"], "left")
            .select("slot_id", F.when(F.col("freed") == 1, F.lit(False))
                    .when(F.col("held") == 1, F.lit(True)).otherwise(F.col("is_booked")).alias("is_booked")))


SLOT_OCCUPANCY_SQL = TRANSITIONS_SQL + """,
holds AS (SELECT DISTINCT staff_id, booking_date, booking_time FROM b WHERE exported_status = 'confirmed'
          AND booking_id NOT IN (SELECT booking_id FROM t WHERE status <> 'confirmed')),
frees AS (SELECT DISTINCT staff_id, booking_date, booking_time FROM t WHERE status = 'cancelled')
SELECT s.slot_id,
       CASE WHEN f.staff_id IS NOT NULL THEN false WHEN h.staff_id IS NOT NULL THEN true ELSE s.is_booked END AS is_booked
FROM slots s
LEFT JOIN frees f ON f.staff_id = s.staff_id AND f.booking_date = s.slot_date AND f.booking_time = s.slot_time
LEFT JOIN holds h ON h.staff_id = s.staff_id AND h.booking_date = s.slot_date AND h.booking_time = s.slot_time
"""


def status_transitions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every valid status patch with the status it moves from, in seq order per booking."""
    return transitions(bookings, changes).select("seq", "ts", "booking_id", "prev_status", "status", "final_price")


STATUS_TRANSITIONS_SQL = TRANSITIONS_SQL + """
SELECT seq, ts, booking_id, prev_status, status, final_price FROM t
"""


def run_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return status_transitions(t.bookings, t.status_changes)


def run_booking_status_apply(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    work_root(spark)
    return save_outputs(spark, "booking-status", status_outputs(t.bookings, t.status_changes), "result")


def run_status_change_rejects(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return status_change_rejects(t.bookings, t.status_changes)


def run_revenue_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_ledger(t.bookings, t.status_changes)


def run_visit_interactions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return visit_interactions(t.bookings, t.status_changes)


def run_customer_payments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_payments(t.customers, t.bookings, t.status_changes)


def run_customer_counters_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    work_root(spark)
    counters = customer_counters_refresh(t.customers, t.bookings, t.status_changes).checkpoint(eager=True)
    outputs = {"counters": counters, "customers": with_counters(t.customers, counters)}
    return save_outputs(spark, "customer-counters", outputs, "counters")


def run_award_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return award_points(t.bookings, t.status_changes, t.customers, t.services)


def run_slot_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return slot_occupancy(t.slots, t.bookings, t.status_changes)
