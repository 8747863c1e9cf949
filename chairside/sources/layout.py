"""Storage layout for large fact tables: month partitions with sorted row groups.

Writing bookings (or any dated table) partitioned by the month of its date lets
a report on the last months read only those partitions, and sorting each
partition by the date keeps Parquet row-group statistics tight for the rest.
A date filter written with :func:`on_or_after` also filters the month column
when the table has one, so Spark prunes partitions before reading any file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.clock import month_key


def month_column(date_col: str) -> str:
    return f"{date_col}_month"


def write_by_month(df: DataFrame, path: str, date_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` partitioned by 'yyyy-MM' of ``date_col``, each
    partition's files sorted by that date. The path must not exist yet."""
    part = month_column(date_col)
    (df.withColumn(part, month_key(F.col(date_col)))
     .repartition(part).sortWithinPartitions(date_col)
     .write.mode("errorifexists").partitionBy(part).format(fmt).save(path))


def on_or_after(df: DataFrame, date_col: str, start: date) -> Column:
    """``date_col >= start``, plus the matching month-partition predicate when ``df``
    is stored by month."""
    cond = F.col(date_col) >= F.lit(start)
    part = month_column(date_col)
    if part in df.columns:
        cond = cond & (F.col(part) >= F.lit(f"{start.year:04d}-{start.month:02d}"))
    return cond


def on_day(df: DataFrame, date_col: str, day: date) -> Column:
    """``date_col == day``, plus the month-partition predicate when stored by month."""
    cond = F.col(date_col) == F.lit(day)
    part = month_column(date_col)
    if part in df.columns:
        cond = cond & (F.col(part) == F.lit(f"{day.year:04d}-{day.month:02d}"))
    return cond
