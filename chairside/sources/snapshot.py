"""Dated snapshots: write a table partitioned by snapshot date, replacing only that
date's partition, and read the written copy back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from chairside.session import fresh_folder
from chairside.sources.tables import Tables

SNAPSHOT_DATE = date(2024, 1, 19)


def export_snapshot(df: DataFrame, path: str, snapshot_date: date = SNAPSHOT_DATE, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` under ``path`` as partition snapshot_date=<date> and return that
    partition read back.

    Dynamic partition overwrite replaces only the given date, so a re-run for the
    same date leaves one copy and other dates stay. Every row is kept, repeated rows
    included.
    """
    (df.withColumn("snapshot_date", F.lit(snapshot_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").format(fmt).save(path))
    schema = StructType(list(df.schema.fields) + [StructField("snapshot_date", DateType())])
    back = df.sparkSession.read.schema(schema).format(fmt).load(path)
    return back.filter(F.col("snapshot_date") == F.lit(snapshot_date))


def run_snapshot_export(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot the bookings export into a new folder under the work root."""
    out = export_snapshot(Tables(spark, base).bookings, fresh_folder(spark, "bookings-snapshots"))
    return out.select("booking_id", "status", "price", "booking_date", "snapshot_date")


def write_tables(outputs: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write each named output of a job (new snapshots, logs, quarantined rows) to
    ``root/<name>`` and return them read back. A path that already exists is an
    error: a job writes new snapshots and never replaces one it did not make."""
    back = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("errorifexists").format(fmt).save(path)
        back[name] = df.sparkSession.read.format(fmt).load(path)
    return back


def save_outputs(spark: SparkSession, purpose: str, outputs: dict[str, DataFrame], result: str) -> DataFrame:
    """Write all tables that a job changes or adds to one new folder under the work root,
    and return the one named ``result``, read back."""
    return write_tables(outputs, fresh_folder(spark, purpose))[result]
