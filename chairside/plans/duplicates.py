"""People who are registered several times, merged into one customer each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.components import component_roots
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables

SUMS = ["total_bookings", "visit_count", "total_spent", "total_paid"]


def phone_digits(phone: Column) -> Column:
    """A phone number as its digits, '+999' read as '0'; NULL without any."""
    national = F.regexp_replace(F.regexp_replace(phone, r"\s", ""), r"^\+999", "0")
    return F.nullif(F.regexp_replace(national, "[^0-9]", ""), F.lit(""))


def mail_address(email: Column) -> Column:
    """An e-mail address in lower case without outer white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"^\s+|\s+$", "")), F.lit(""))


def customer_masters(customers: DataFrame) -> DataFrame:
    """(customer_id, master_id) of every customer; the smallest id of a person is the master.

    Customers are one person if they share a phone number or an e-mail address, directly or
    through others. Each is linked only to the smallest id with the same number and the
    smallest with the same address, so a number shared by many makes as many links.
    """
    contacts = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), phone_digits(F.col("phone")).alias("value")),
        F.struct(F.lit("email").alias("kind"), mail_address(F.col("email")).alias("value")))).alias("contact")) \
        .filter("contact.value is not null")
    shared = (contacts.groupBy("contact").agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("last"))
              .filter("least < last").select("contact", "least"))
    roots = component_roots(contacts.join(shared, "contact").select(F.col("customer_id").alias("a"), F.col("least").alias("b")))
    return (customers.select("customer_id").join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("root", "customer_id").alias("master_id")))


def merged_customers(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per person under the master's id. Counters add up, the last visit is the
    latest one, and other columns come from the smallest id that has a value."""
    def merged(name: str) -> Column:
        if name in SUMS:
            return F.sum(name).cast(customers.schema[name].dataType)
        if name in ("last_visit", "updated_at"):
            return F.max(name)
        filled = F.col(name).isNotNull() & (F.col(name).cast("string") != "")
        return F.coalesce(F.min_by(name, F.when(filled, F.col("customer_id"))), F.min(name))

    return (customers.join(masters, "customer_id").groupBy("master_id")
            .agg(*(merged(name).alias(name) for name in customers.columns if name != "customer_id"))
            .withColumnRenamed("master_id", "customer_id").select(*customers.columns))


def with_masters(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """A table with a customer_id, each replaced by its master; ids nobody has stay."""
    merged = masters.filter("master_id < customer_id")
    return (rows.join(merged, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(*rows.columns))


def merge_outputs(customers: DataFrame, dependent: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The master, size and summed counters of every customer's person, the merged customers,
    and the ``dependent`` tables with master ids."""
    masters = customer_masters(customers).checkpoint(eager=True)
    total = (customers.select("customer_id", "visit_count", "total_spent").join(masters, "customer_id").groupBy("master_id")
             .agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("visit_count"), F.lit(0)).cast("long").alias("visit_count"),
                  F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent")))
    result = masters.join(total, "master_id").select("customer_id", "master_id", "members", "visit_count", "total_spent")
    return ({"result": result, "customers": merged_customers(customers, masters)}
            | {name: with_masters(rows, masters) for name, rows in dependent.items()})


def run_merge_duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    """Every customer with the one they are merged into; merged tables are written beside it."""
    t = Tables(spark, base)
    dependent = {name: getattr(t, name) for name in ("bookings", "reviews", "points_requests")}
    return save_outputs(spark, "merged-customers", merge_outputs(t.customers, dependent), "result")
