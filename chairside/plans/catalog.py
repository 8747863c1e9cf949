"""Service catalogue, staff directory, key lookups and table maintenance.

Table maintenance jobs never modify a table in place: each returns the new
snapshot of the table, computed from the old one and an ordered change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.ordering import with_position
from chairside.sources.tables import Tables


def service_catalog(services: DataFrame, include_inactive: bool = False) -> DataFrame:
    """Active (or all) services numbered by category (NULL first), name and id."""
    rows = services if include_inactive else services.filter(F.col("status") == "active")
    ordered = with_position(rows.select("service_id", "name", "category", "price", "duration"), [F.col("category").asc_nulls_first(), "name", "service_id"])
    return ordered.select(F.col("position").cast("int"), "service_id", "name", "category", "price", "duration")


SERVICE_CATALOG_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY category ASC NULLS FIRST, name, service_id) AS INTEGER) AS position,
       service_id, name, category, price, duration
FROM services WHERE status = 'active'
"""


def staff_directory(staff: DataFrame) -> DataFrame:
    """Active staff numbered by name then id, without phone, e-mail or notes."""
    rows = staff.filter(F.col("status") == "active")
    shown = ["staff_id", "name", "specialty", "bio", "emoji", "color"]
    ordered = with_position(rows.select(shown), ["name", "staff_id"])
    return ordered.select(F.col("position").cast("int"), *shown)


STAFF_DIRECTORY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, staff_id) AS INTEGER) AS position,
       staff_id, name, specialty, bio, emoji, color
FROM staff WHERE status = 'active'
"""


def lookup_by_key(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Stored rows whose key is in ``keys`` (a one-column table of ids; repeats ignored).

    A left-semi join emits each stored row at most once and never widens it. Repeated
    ids are dropped before the shuffle, so one frequent id cannot load one task.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return table.join(wanted, key, "left_semi")


def table_counts(customers: DataFrame, staff: DataFrame, services: DataFrame) -> DataFrame:
    """Row counts after a load, flagging an empty table (an empty customer table means
    the load failed)."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in (("customers", customers), ("staff", staff), ("services", services))]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return out.select("table", "rows", (F.col("rows") == 0).alias("empty"))


TABLE_COUNTS_SQL = """
SELECT 'customers' AS "table", CAST(COUNT(*) AS BIGINT) AS rows, COUNT(*) = 0 AS empty FROM customers
UNION ALL SELECT 'staff', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0 FROM staff
UNION ALL SELECT 'services', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0 FROM services
"""


def run_service_catalog(spark: SparkSession, base: str) -> DataFrame:
    return service_catalog(Tables(spark, base).services)


def run_staff_directory(spark: SparkSession, base: str) -> DataFrame:
    return staff_directory(Tables(spark, base).staff)


def run_table_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return table_counts(t.customers, t.staff, t.services)
