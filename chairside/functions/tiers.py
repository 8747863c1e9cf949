"""Customer tier and segment rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit and spend thresholds of the loyalty tiers, highest first.
TIER_THRESHOLDS = [("VIP", 10, 500), ("Loyal", 5, 200)]
# Days since the last visit that each tier allows in the recency rule.
RECENCY_DAYS = {"VIP": 30, "Loyal": 60, "Regular": 90}
NO_VISIT_DAYS = 999
TIER_ORDER = ["VIP", "Loyal", "Regular", "New"]


def threshold_tier(visits: Column, spent: Column) -> Column:
    """VIP: >= 10 visits or >= 500 spent; Loyal: >= 5 or >= 200; Regular: >= 1 or > 0; else New.
    NULL counters count as 0."""
    v = F.coalesce(visits, F.lit(0))
    s = F.coalesce(spent, F.lit(0))
    return (F.when((v >= 10) | (s >= 500), "VIP")
            .when((v >= 5) | (s >= 200), "Loyal")
            .when((v >= 1) | (s > 0), "Regular")
            .otherwise("New"))


def recency_tier(visits: Column, spent: Column, days_since: Column) -> Column:
    """Threshold tiers that also require a recent visit: 30, 60 and 90 days."""
    v = F.coalesce(visits, F.lit(0))
    s = F.coalesce(spent, F.lit(0))
    d = F.coalesce(days_since, F.lit(NO_VISIT_DAYS))
    return (F.when(((v >= 10) | (s >= 500)) & (d <= 30), "VIP")
            .when(((v >= 5) | (s >= 200)) & (d <= 60), "Loyal")
            .when(((v >= 1) | (s > 0)) & (d <= 90), "Regular")
            .otherwise("New"))


def lifetime_segment(completed: Column, paid: Column) -> Column:
    """vip: >= 15 completed bookings or >= 1000 paid; stamm: >= 8 or >= 500; regular: >= 3; else new."""
    return (F.when((completed >= 15) | (paid >= 1000), "vip")
            .when((completed >= 8) | (paid >= 500), "stamm")
            .when(completed >= 3, "regular")
            .otherwise("new"))


def tier_rank(tier: Column) -> Column:
    """Sort key VIP, Loyal, Regular, New; anything else last."""
    expr = F.when(tier == "VIP", 0).when(tier == "Loyal", 1).when(tier == "Regular", 2)
    return expr.when(tier == "New", 3).otherwise(4)


def differs(a: Column, b: Column) -> Column:
    """True when two texts differ, NULL differing from any value and NULL equal to NULL."""
    return ~a.eqNullSafe(b)
