"""Web booking intake: admit or refuse booking requests against the slot calendar.

Requests are handled in ``seq`` order. Nothing frees a slot during intake, so for
each slot the earliest valid request wins if the slot started free and every other
request for it finds the slot taken. That makes the replay a grouped minimum per
slot rather than a sequential fold: one aggregation keyed by slot and one join
back keyed by the unique ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import work_root
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables

SLOT_KEY = ["staff_id", "slot_date", "slot_time"]


def _blank(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def booking_ref(booking_id: Column) -> Column:
    """'BK' + the booking id in base 36, upper case, zero-padded to 11 characters: unique
    because ids are, and unlike any imported reference, which has 10 characters there."""
    return F.concat(F.lit("BK"), F.lpad(F.upper(F.conv(booking_id.cast("string"), 10, 36)), 11, "0"))


def _decide(requests: DataFrame, slots: DataFrame) -> DataFrame:
    missing = (F.col("staff_id").isNull() | F.col("service_id").isNull() | F.col("booking_date").isNull()
               | _blank("booking_time") | _blank("customer_first") | _blank("customer_phone"))
    checked = requests.withColumn("_missing", missing)
    cal = slots.select("slot_id", "is_booked", *SLOT_KEY)
    wanted = checked.filter(~F.col("_missing")).select(
        "seq", "staff_id", F.col("booking_date").alias("slot_date"), F.col("booking_time").alias("slot_time"))
    # Read three times below, so written once to the checkpoint folder.
    work_root(requests.sparkSession)
    matched = wanted.join(cal, SLOT_KEY).select("seq", "slot_id", "is_booked").checkpoint()
    winners = (matched.groupBy("slot_id", "is_booked").agg(F.min("seq").alias("seq"))
               .filter(~F.col("is_booked")).select("seq", F.lit(True).alias("_won")))
    decided = (checked.join(matched, "seq", "left").join(winners, "seq", "left")
               .withColumn("decision", F.when(F.col("_missing"), "missing_field")
                           .when(F.col("slot_id").isNull(), "unknown_slot")
                           .when(F.col("_won"), "accepted").otherwise("slot_taken")))
    return decided, winners


def booking_intake(requests: DataFrame, slots: DataFrame, customers: DataFrame,
                   bookings: DataFrame | None = None) -> DataFrame:
    """Decision per booking request with the matched slot, whether an accepted request
    brings a new customer (its phone text matches no stored customer and no earlier
    accepted request), and the new booking's id and reference.

    Refusals, first that applies: a required field missing (staff, service, date,
    time, first name, phone; '' counts as missing, blanks do not), no slot with the
    same staff, date and time text, the slot already taken. New booking ids continue
    from the largest id in ``bookings`` (when given) plus the request's seq, so a
    re-run assigns the same ids.
    """
    ok = F.col("decision") == "accepted"
    decided, winners = _decide(requests, slots)
    # The first accepted request per phone: a grouped minimum over the accepted
    # requests (partially aggregated, so one phone sending many requests cannot
    # load one task), minus phones already stored; joined back on the unique seq.
    stored = customers.filter(F.col("phone").isNotNull()).select(F.col("phone").alias("customer_phone")).distinct()
    new_people = (winners.join(requests.select("seq", "customer_phone"), "seq")
                  .groupBy("customer_phone").agg(F.min("seq").alias("seq"))
                  .join(stored, "customer_phone", "left_anti").select("seq", F.lit(True).alias("_new")))
    top = (bookings.agg(F.coalesce(F.max("booking_id"), F.lit(0)).alias("_top")) if bookings is not None
           else decided.sparkSession.range(1).select(F.lit(0).cast("long").alias("_top")))
    new_id = F.when(ok, F.col("_top") + F.col("seq"))
    return (decided.join(new_people, "seq", "left").crossJoin(F.broadcast(top))
            .select("seq", "decision", "slot_id", F.when(ok, F.coalesce("_new", F.lit(False))).alias("new_customer"),
                    new_id.alias("booking_id"), F.when(ok, booking_ref(new_id)).alias("booking_ref")))


BOOKING_INTAKE_SQL = """
WITH r AS (SELECT *, (staff_id IS NULL OR service_id IS NULL OR booking_date IS NULL OR booking_time IS NULL OR booking_time = ''
                      OR customer_first IS NULL OR customer_first = '' OR customer_phone IS NULL OR customer_phone = '') AS missing
           FROM booking_requests),
m AS (SELECT r.seq, s.slot_id, s.is_booked FROM r JOIN slots s
      ON s.staff_id = r.staff_id AND s.slot_date = r.booking_date AND s.slot_time = r.booking_time WHERE NOT r.missing),
w AS (SELECT MIN(seq) AS seq FROM m WHERE NOT is_booked GROUP BY slot_id),
d AS (SELECT r.seq, r.customer_phone, m.slot_id,
             CASE WHEN r.missing THEN 'missing_field' WHEN m.slot_id IS NULL THEN 'unknown_slot'
                  WHEN w.seq IS NOT NULL THEN 'accepted' ELSE 'slot_taken' END AS decision
      FROM r LEFT JOIN m USING (seq) LEFT JOIN w USING (seq)),
f AS (SELECT MIN(seq) AS seq FROM d WHERE decision = 'accepted'
      AND customer_phone NOT IN (SELECT phone FROM customers WHERE phone IS NOT NULL) GROUP BY customer_phone),
top AS (SELECT COALESCE(MAX(booking_id), 0) AS top FROM bookings)
SELECT d.seq, d.decision, d.slot_id,
       CASE WHEN d.decision = 'accepted' THEN f.seq IS NOT NULL END AS new_customer,
       CASE WHEN d.decision = 'accepted' THEN top.top + d.seq END AS booking_id,
       CASE WHEN d.decision = 'accepted' THEN 'BK' || lpad(upper(to_base(top.top + d.seq, 36)), 11, '0') END AS booking_ref
FROM d LEFT JOIN f USING (seq) CROSS JOIN top
"""


def intake_changes(requests: DataFrame, slots: DataFrame, customers: DataFrame, bookings: DataFrame,
                   services: DataFrame, whole: bool = False) -> dict[str, DataFrame]:
    """The decisions and all rows that they add or change: refused requests with their
    reason, new confirmed bookings (list price of the service), taken slots marked booked,
    and customers by phone (latest accepted request's name and e-mail, total_bookings raised
    by the accepted count, new phones with fresh ids). With ``whole``, slots and customers
    also have the rows that stay as they are."""
    kept = "left" if whole else "inner"
    # Written once to the checkpoint folder, so every output reads the same decisions.
    decisions = booking_intake(requests, slots, customers, bookings).checkpoint(eager=True)
    full = decisions.join(requests, "seq")
    rejects = full.filter(F.col("decision") != "accepted").withColumnRenamed("decision", "reject_reason")
    acc = full.filter(F.col("decision") == "accepted")
    new_bookings = (acc.join(services.select("service_id", "price"), "service_id", "left")
                    .select("booking_id", "booking_ref", F.lit(None).cast("long").alias("customer_id"), "staff_id",
                            "service_id", "slot_id", "booking_date", "booking_time", "customer_first",
                            "customer_last", "customer_phone", "customer_email", "price",
                            F.lit("confirmed").alias("status"), "note", F.col("ts").alias("created_at")))
    won = decisions.filter("decision = 'accepted'").select("slot_id", F.lit(True).alias("_won")).distinct()
    taken = (slots.join(won, "slot_id", kept).withColumn("is_booked", F.coalesce("_won", "is_booked"))
             .select(*slots.columns))
    per_phone = acc.groupBy(F.col("customer_phone").alias("phone")).agg(
        F.max_by(F.struct("customer_first", "customer_last", "customer_email"), "seq").alias("last"),
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.min("ts").alias("first_ts"))
    top = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_top"))
    # Of people registered twice under one phone, the smallest id takes the bookings.
    known = customers.groupBy("phone").agg(F.min("customer_id").alias("customer_id"))
    people = per_phone.join(known, "phone", "left").checkpoint()
    takers = people.filter("customer_id is not null").select("customer_id", "last", "n")
    booked = F.col("n").isNotNull()
    updated = (customers.join(takers, "customer_id", kept)
               .withColumn("first_name", F.coalesce("last.customer_first", "first_name"))
               .withColumn("last_name", F.when(booked, F.col("last.customer_last")).otherwise(F.col("last_name")))
               .withColumn("email", F.when(booked, F.col("last.customer_email")).otherwise(F.col("email")))
               .withColumn("total_bookings", F.when(booked, F.coalesce("total_bookings", F.lit(0)) + F.col("n"))
                           .otherwise(F.col("total_bookings")))
               .select(*customers.columns))
    inserted = (people.filter("customer_id is null").crossJoin(F.broadcast(top))
                .select((F.col("_top") + F.col("first_seq")).alias("customer_id"),
                        F.col("last.customer_first").alias("first_name"), F.col("last.customer_last").alias("last_name"),
                        "phone", F.col("last.customer_email").alias("email"),
                        F.col("n").cast("long").alias("total_bookings"), F.lit("new").alias("segment"),
                        F.col("first_ts").alias("created_at")))
    return {"decisions": decisions, "rejects": rejects, "bookings": new_bookings, "slots": taken,
            "customers": updated.unionByName(inserted, allowMissingColumns=True)}


def intake_outputs(requests: DataFrame, slots: DataFrame, customers: DataFrame, bookings: DataFrame,
                   services: DataFrame) -> dict[str, DataFrame]:
    """As :func:`intake_changes`, with the whole slot calendar and customers table after it."""
    return intake_changes(requests, slots, customers, bookings, services, whole=True)


def run_booking_intake(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    outputs = intake_outputs(t.booking_requests, t.slots, t.customers, t.bookings, t.services)
    return save_outputs(spark, "booking-intake", outputs, "decisions")


def run_upsert_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customers table after intake: accepted requests upserted by phone."""
    t = Tables(spark, base)
    return intake_outputs(t.booking_requests, t.slots, t.customers, t.bookings, t.services)["customers"]
