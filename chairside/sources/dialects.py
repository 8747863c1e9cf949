"""Exports of older or other schemas brought into the canonical schema.

The application wrote two table dialects into one database: a snake_case one
(bookings know the customer only by phone; the service price is ``price_from``)
and a camelCase one (bookings carry ``customerId`` and their own prices). Later
versions also added columns. These jobs map any of them onto the canonical
columns of :mod:`chairside.sources.tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.sources.tables import schema_of

# Columns added by later versions, with the value older rows get.
LATER_COLUMNS = {
    "bookings": [("final_price", "decimal(18,2)", None), ("paid_at", "timestamp", None)],
    "customers": [("birthday", "date", None), ("total_spent", "decimal(18,2)", 0), ("total_paid", "decimal(18,2)", 0)],
}


def evolve_schema(df: DataFrame, table: str) -> DataFrame:
    """Add the later columns an older export lacks; existing columns are never touched."""
    out = df
    for col, kind, default in LATER_COLUMNS.get(table, []):
        if col not in df.columns:
            out = out.withColumn(col, F.lit(default).cast(kind))
    return out


# Snake_case dialect: canonical name -> exported name.
SNAKE_BOOKINGS = {"booking_id": "id", "booking_ref": "booking_ref", "staff_id": "nailer_id",
                  "service_id": "service_id", "booking_date": "date", "booking_time": "time",
                  "customer_first": "customer_first", "customer_last": "customer_last",
                  "customer_phone": "customer_phone", "customer_email": "customer_email", "note": "note",
                  "status": "status", "created_at": "created_at", "final_price": "final_price",
                  "paid_at": "paid_at"}
# CamelCase dialect: canonical name -> exported name.
CAMEL_BOOKINGS = {"booking_id": "id", "customer_id": "customerId", "staff_id": "nailerId",
                  "service_id": "serviceId", "booking_date": "date", "booking_time": "time", "price": "price",
                  "original_price": "originalPrice", "discount_amount": "discountAmount",
                  "discount_reason": "discountReason", "final_price": "finalPrice",
                  "paid_at": "paidAt", "status": "status",
                  "note": "notes", "created_at": "createdAt", "updated_at": "updatedAt"}


def _canonical(df: DataFrame, mapping: dict[str, str], table: str) -> DataFrame:
    schema = {f.name: f.dataType for f in schema_of(table).fields}
    return df.select(*[F.col(src).cast(schema[dst]).alias(dst) for dst, src in mapping.items() if src in df.columns])


def conform_schemas(snake: DataFrame, camel: DataFrame, customers: DataFrame, services: DataFrame) -> DataFrame:
    """Union snake_case and camelCase booking exports in the canonical schema.

    Snake_case bookings get their customer by exact phone text (the smallest
    matching customer id) and the service's list price; ``source`` says which
    dialect a row came from.
    """
    by_phone = (customers.filter(F.col("phone").isNotNull())
                .groupBy(F.col("phone").alias("customer_phone")).agg(F.min("customer_id").alias("customer_id")))
    a = (_canonical(snake, SNAKE_BOOKINGS, "bookings").join(by_phone, "customer_phone", "left")
         .join(services.select("service_id", "price"), "service_id", "left")
         .withColumn("source", F.lit("snake_case")))
    b = _canonical(camel, CAMEL_BOOKINGS, "bookings").withColumn("source", F.lit("camel_case"))
    columns = [f.name for f in schema_of("bookings").fields]
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select(*[c for c in columns if c in out.columns], "source")
