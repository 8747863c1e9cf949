"""Fixed schemas of the raw exports and a loader for a folder of Parquet files.

Money is decimal(18,2), timestamps are UTC instants, times of day are 'HH:MM'
text. Change tables (status_changes, booking_requests, gift_card_requests,
points_requests) carry a unique ``seq`` giving the order the application saw
them in and a ``ts`` giving when the event happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.sources.text import read_text, typed_rows

SCHEMAS_DDL = {
    "services": (
        "service_id BIGINT, name STRING, description STRING, price DECIMAL(18,2), duration INT, "
        "category STRING, icon STRING, status STRING, is_popular BOOLEAN, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"),
    "staff": (
        "staff_id BIGINT, name STRING, specialty STRING, bio STRING, emoji STRING, color STRING, "
        "phone STRING, email STRING, notes STRING, status STRING, created_at TIMESTAMP"),
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, phone STRING, email STRING, "
        "birthday DATE, preferred_staff_id BIGINT, preferred_services STRING, allergies STRING, "
        "notes STRING, tier STRING, segment STRING, total_bookings BIGINT, visit_count BIGINT, "
        "total_spent DECIMAL(18,2), total_paid DECIMAL(18,2), last_visit DATE, email_consent BOOLEAN, "
        "sms_consent BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "slots": (
        "slot_id BIGINT, staff_id BIGINT, slot_date DATE, slot_time STRING, is_booked BOOLEAN, "
        "created_at TIMESTAMP"),
    "bookings": (
        "booking_id BIGINT, booking_ref STRING, customer_id BIGINT, staff_id BIGINT, service_id BIGINT, "
        "booking_date DATE, booking_time STRING, customer_first STRING, customer_last STRING, "
        "customer_phone STRING, customer_email STRING, price DECIMAL(18,2), original_price DECIMAL(18,2), "
        "discount_amount DECIMAL(18,2), discount_reason STRING, final_price DECIMAL(18,2), status STRING, "
        "note STRING, paid_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "status_changes": (
        "seq BIGINT, ts TIMESTAMP, booking_id BIGINT, status STRING, final_price DECIMAL(18,2)"),
    "booking_requests": (
        "seq BIGINT, ts TIMESTAMP, staff_id BIGINT, service_id BIGINT, booking_date DATE, "
        "booking_time STRING, customer_first STRING, customer_last STRING, customer_phone STRING, "
        "customer_email STRING, note STRING"),
    "reviews": (
        "review_id BIGINT, customer_id BIGINT, booking_id BIGINT, rating INT, service_rating INT, "
        "atmosphere_rating INT, staff_rating INT, comment STRING, response STRING, status STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"),
    "gift_cards": (
        "card_id BIGINT, code STRING, balance DECIMAL(18,2), original_amount DECIMAL(18,2), status STRING, "
        "purchaser_name STRING, purchaser_email STRING, recipient_name STRING, recipient_email STRING, "
        "message STRING, delivery_method STRING, expires_on DATE, last_used_at TIMESTAMP, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"),
    "gift_card_requests": (
        "seq BIGINT, ts TIMESTAMP, code STRING, booking_id BIGINT, amount DECIMAL(18,2)"),
    "points_requests": (
        "seq BIGINT, ts TIMESTAMP, customer_id BIGINT, kind STRING, points BIGINT, "
        "discount_amount DECIMAL(18,2), booking_id BIGINT, description STRING"),
    "points_accounts": (
        "account_id BIGINT, customer_id BIGINT, total_points BIGINT, redeemed_points BIGINT, "
        "available_points BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "points_entries": (
        "entry_id BIGINT, customer_id BIGINT, type STRING, points BIGINT, description STRING, "
        "booking_id BIGINT, created_at TIMESTAMP"),
    "email_logs": (
        "log_id BIGINT, customer_id BIGINT, type STRING, subject STRING, sent_at TIMESTAMP, status STRING, "
        "opened_at TIMESTAMP, clicked_at TIMESTAMP"),
    "request_log": (
        "ts TIMESTAMP, client STRING, method STRING, path STRING, status INT, bytes BIGINT, "
        "user_agent STRING"),
}

# The key column of each table; the bookings export may repeat a row, and
# rows equal in booking_id are copies of each other.
KEYS = {
    "services": "service_id", "staff": "staff_id", "customers": "customer_id", "slots": "slot_id",
    "bookings": "booking_id", "status_changes": "seq", "booking_requests": "seq",
    "reviews": "review_id", "gift_cards": "card_id", "gift_card_requests": "seq",
    "points_requests": "seq",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table under its fixed schema (Parquet by default; CSV or JSON too).
    Unreadable values of a CSV file are NULL; ``text.load_outputs`` reports them."""
    path = f"{base.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return typed_rows(read_text(spark, path, schema_of(name).names), schema_of(name)).drop("bad_columns")
    return spark.read.schema(schema_of(name)).format(fmt).load(path)


def unique_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with repeated export rows removed.

    Copies agree on every column, so a distinct over whatever columns the caller
    kept (the key among them) leaves exactly one row per booking. It runs as a hash
    aggregate that drops copies map-side before the shuffle; callers prune columns
    first so that only those columns are shuffled.
    """
    return bookings.dropDuplicates()


def unique_bookings_by_key(bookings: DataFrame) -> DataFrame:
    """Bookings with repeated export rows removed, partitioned by booking_id.

    Use this form when the next step joins or groups on booking_id: the rows come
    out hash-partitioned by the key, so that step reuses the partitioning instead
    of shuffling again. The first row of each key is kept by rank, as an aggregation
    would sort whole rows twice and copy them column by column.
    """
    first = F.row_number().over(Window.partitionBy("booking_id").orderBy("booking_id"))
    return bookings.withColumn("_copy", first).filter("_copy = 1").drop("_copy")


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, base).bookings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS_DDL:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    @property
    def unique_bookings(self) -> DataFrame:
        return unique_bookings(read_table(self.spark, self.base, "bookings"))
