"""Aggregate expressions with the exact money and mean semantics the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Exact decimal sum as money, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def money_sum_if(cond: Column, col: Column) -> Column:
    return money_sum(F.when(cond, col))


def exact_mean(col: Column) -> Column:
    """Mean over non-NULL values as a double from the exact sum; NULL when none."""
    return F.sum(col).cast("double") / F.count(col)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 on a zero or NULL base."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
