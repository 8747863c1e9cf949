"""Birthday campaign mailings and e-mail statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.agg import count_if
from chairside.functions.clock import MICROS_PER_DAY, date_lit, month_key, today, utc_date
from chairside.functions.rules import BIRTHDAY_CODE_PREFIX, BIRTHDAY_PERCENT, BIRTHDAY_VALID_DAYS
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables

SEND_HOUR = 9


def _has_email() -> Column:
    return F.col("email").isNotNull() & (F.col("email") != "")


def _message(day: Column) -> list[Column]:
    code = F.concat(F.lit(BIRTHDAY_CODE_PREFIX), F.col("customer_id").cast("string"))
    valid_until = F.date_add(day, BIRTHDAY_VALID_DAYS)
    subject = F.format_string("Happy birthday, %s! %d%% off your next visit", F.coalesce("first_name", F.lit("")),
                              F.lit(BIRTHDAY_PERCENT))
    body = F.format_string(
        "Dear %s, happy birthday! Enjoy %d%% off your next appointment with code %s, valid until %s.",
        F.coalesce("first_name", F.lit("")), F.lit(BIRTHDAY_PERCENT), code, F.date_format(valid_until, "yyyy-MM-dd"))
    return [code.alias("discount_code"), F.lit(BIRTHDAY_PERCENT).alias("percent"), valid_until.alias("valid_until"),
            F.lit("birthday").alias("type"), subject.alias("subject"), body.alias("body")]


def birthday_campaign(customers: DataFrame, as_of=None, require_consent: bool = False) -> DataFrame:
    """Today's birthday customers with an e-mail address, one offer message each.

    The birthday's month and day must equal today's, so 29 February birthdays are
    mailed only on 29 February. Consent flags are consulted only when
    ``require_consent`` is set."""
    d = date_lit(today(as_of))
    chosen = customers.filter((F.month("birthday") == F.month(d)) & (F.dayofmonth("birthday") == F.dayofmonth(d))
                              & _has_email())
    if require_consent:
        chosen = chosen.filter(F.coalesce(F.col("email_consent"), F.lit(False)))
    return chosen.select("customer_id", "email", "first_name", *_message(d))


BIRTHDAY_CAMPAIGN_SQL = """
SELECT customer_id, email, first_name, 'BIRTHDAY' || CAST(customer_id AS VARCHAR) AS discount_code,
       CAST(20 AS INTEGER) AS percent, DATE '2024-02-18' AS valid_until, 'birthday' AS type,
       printf('Happy birthday, %s! %d%% off your next visit', COALESCE(first_name, ''), 20) AS subject,
       printf('Dear %s, happy birthday! Enjoy %d%% off your next appointment with code %s, valid until %s.',
              COALESCE(first_name, ''), 20, 'BIRTHDAY' || CAST(customer_id AS VARCHAR), '2024-02-18') AS body
FROM customers
WHERE month(birthday) = 1 AND day(birthday) = 19 AND email IS NOT NULL AND email <> ''
"""


def birthday_log(outbox: DataFrame, as_of=None) -> DataFrame:
    """E-mail log rows for an outbox: one 'sent' row per message at the send time."""
    sent_at = F.timestamp_micros(F.unix_date(date_lit(today(as_of))).cast("long") * F.lit(MICROS_PER_DAY)
                                 + F.lit(SEND_HOUR * 3_600_000_000))
    return outbox.select("customer_id", "type", "subject", F.col("body").alias("content"),
                         F.lit("sent").alias("status"), sent_at.alias("sent_at"))


def mail_conversions(email_logs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings and revenue that followed within thirty days of a mail, per type and month.

    A booking is credited to the latest mail that its customer got before it (of several
    at one instant, the one with the largest log_id); bounced mails do not count. Mails and
    bookings meet in one ordered pass per customer instead of pairing all of them.
    """
    mails = email_logs.filter(F.coalesce(F.col("status") != "bounced", F.lit(True)))
    mail = F.struct("sent_at", "log_id")
    booked = bookings.filter("customer_id is not null and created_at is not null").select(
        "booking_id", "customer_id", "created_at", "status", "price").dropDuplicates(["booking_id"])
    events = (mails.filter("customer_id is not null").select("customer_id", F.col("sent_at").alias("at"), F.lit(0).alias("after"),
                                                             mail.alias("mail"))
              .unionByName(booked.select("customer_id", F.col("created_at").alias("at"), F.lit(1).alias("after"), "status",
                                         "price"), allowMissingColumns=True))
    so_far = Window.partitionBy("customer_id").orderBy("at", "after").rowsBetween(Window.unboundedPreceding, 0)
    credited = (events.withColumn("mail", F.max("mail").over(so_far))
                .filter((F.col("after") == 1) & (F.col("at") < F.col("mail.sent_at") + F.expr("INTERVAL 720 HOURS")))
                .groupBy(F.col("mail.log_id").alias("log_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("status") == "completed", F.col("price"))).alias("paid")))
    return (mails.join(credited, "log_id", "left").groupBy("type", month_key(utc_date(F.col("sent_at"))).alias("month"))
            .agg(F.count(F.lit(1)).alias("mails"), F.count("n").alias("booked"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("bookings"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))


MAIL_CONVERSIONS_SQL = """
WITH m AS (SELECT * FROM email_logs WHERE status IS DISTINCT FROM 'bounced'),
b AS (SELECT DISTINCT booking_id, customer_id, created_at, status, price FROM bookings),
c AS (
  SELECT b.booking_id, arg_max(m.log_id, (m.sent_at, m.log_id)) AS log_id, any_value(b.status) AS status, any_value(b.price) AS price
  FROM b JOIN m ON m.customer_id = b.customer_id AND m.sent_at <= b.created_at AND b.created_at < m.sent_at + INTERVAL 720 HOUR
  GROUP BY b.booking_id),
p AS (SELECT log_id, count(*) AS n, sum(CASE WHEN status = 'completed' THEN price END) AS paid FROM c GROUP BY log_id)
SELECT m.type, strftime(m.sent_at, '%Y-%m') AS month, count(*) AS mails, count(p.n) AS booked,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS bookings, CAST(coalesce(sum(p.paid), 0) AS DECIMAL(18,2)) AS revenue
FROM m LEFT JOIN p USING (log_id) GROUP BY 1, 2
"""


def email_stats(email_logs: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per e-mail type and send day over the last ``days`` days: rows sent, and rows
    whose current status is sent ('delivered'), opened or clicked; newest day first.
    The status counts are exclusive, not a funnel."""
    d = today(as_of)
    day = utc_date(F.col("sent_at"))
    rows = email_logs.filter(day >= date_lit(d - timedelta(days=days)))
    return (rows.groupBy("type", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("sent"),
                 count_if(F.col("status") == "sent").alias("delivered"),
                 count_if(F.col("status") == "opened").alias("opened"),
                 count_if(F.col("status") == "clicked").alias("clicked")))


def run_birthday_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Today's birthday messages; the outbox and its log rows are written too."""
    outbox = birthday_campaign(Tables(spark, base).customers)
    return save_outputs(spark, "birthday-campaign", {"outbox": outbox, "email_logs": birthday_log(outbox)}, "outbox")


def run_email_stats(spark: SparkSession, base: str) -> DataFrame:
    """E-mail statistics over the mail log of the last thirty days."""
    return email_stats(Tables(spark, base).email_logs)


def run_mail_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Which mailings bring bookings and revenue."""
    t = Tables(spark, base)
    return mail_conversions(t.email_logs, t.bookings)


def run_birthday_outbox(spark: SparkSession, base: str) -> DataFrame:
    """The e-mail log rows of today's birthday mailing."""
    return birthday_log(birthday_campaign(Tables(spark, base).customers))
