"""Raw-load audit: rule violations per table and rule, with the offending rows.

The rules restate the application's table constraints (NOT NULL, UNIQUE, CHECK,
FOREIGN KEY) plus the request-body checks of the change tables. The rows that
break a rule are written with the rules they break, and the counts come from
these written rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.clock import minute_of_day
from chairside.functions.rules import BOOKING_STATUSES
from chairside.session import fresh_folder
from chairside.sources.snapshot import write_tables
from chairside.sources.tables import SCHEMAS_DDL, Tables


def _in(col: str, values: list[str]) -> Column:
    return F.col(col).isin(*values)


def _score(col: str) -> Column:
    return F.col(col).isNull() | F.col(col).between(1, 5)


def _present(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


# Per table: columns that must be present, keys that must be unique, row checks
# (rule name -> condition that must hold, NULL counting as a pass) and foreign
# keys (column -> (parent table, parent key)).
RULES = {
    "services": {
        "not_null": ["service_id", "name", "price", "duration", "status"],
        "unique": [["service_id"]],
        "check": {"status_enum": lambda: _in("status", ["active", "inactive"]),
                  "price_not_negative": lambda: F.col("price") >= 0},
        "fk": {},
    },
    "staff": {
        "not_null": ["staff_id", "name", "status"],
        "unique": [["staff_id"]],
        "check": {"status_enum": lambda: _in("status", ["active", "inactive"])},
        "fk": {},
    },
    "customers": {
        "not_null": ["customer_id", "first_name", "phone", "created_at"],
        "unique": [["customer_id"], ["phone"]],
        "check": {"tier_enum": lambda: _in("tier", ["VIP", "Loyal", "Regular", "New"]),
                  "segment_enum": lambda: _in("segment", ["vip", "stamm", "regular", "new"])},
        "fk": {"preferred_staff_id": ("staff", "staff_id")},
    },
    "slots": {
        "not_null": ["slot_id", "staff_id", "slot_date", "slot_time", "is_booked"],
        "unique": [["slot_id"], ["staff_id", "slot_date", "slot_time"]],
        "check": {"time_format": lambda: minute_of_day(F.col("slot_time")).isNotNull()},
        "fk": {"staff_id": ("staff", "staff_id")},
    },
    "bookings": {
        "not_null": ["booking_id", "booking_ref", "staff_id", "service_id", "booking_date", "booking_time",
                     "customer_first", "customer_phone", "price", "status"],
        "unique": [["booking_id"], ["booking_ref"]],
        "check": {"status_enum": lambda: _in("status", BOOKING_STATUSES),
                  "time_format": lambda: minute_of_day(F.col("booking_time")).isNotNull()},
        "fk": {"staff_id": ("staff", "staff_id"), "service_id": ("services", "service_id"),
               "customer_id": ("customers", "customer_id")},
    },
    "status_changes": {
        "not_null": ["seq", "ts", "booking_id", "status"],
        "unique": [["seq"]],
        "check": {"status_enum": lambda: _in("status", BOOKING_STATUSES),
                  "final_price_for_completion": lambda: (F.col("status") != "completed") | F.col("final_price").isNotNull()},
        "fk": {"booking_id": ("bookings", "booking_id")},
    },
    "booking_requests": {
        "not_null": ["seq", "ts", "staff_id", "service_id", "booking_date"],
        "unique": [["seq"]],
        "check": {"time_present": lambda: _present("booking_time"),
                  "first_name_present": lambda: _present("customer_first"),
                  "phone_present": lambda: _present("customer_phone")},
        "fk": {"staff_id": ("staff", "staff_id"), "service_id": ("services", "service_id")},
    },
    "reviews": {
        "not_null": ["review_id", "customer_id", "booking_id", "rating", "status"],
        "unique": [["review_id"], ["booking_id"]],
        "check": {"rating_range": lambda: _score("rating") & _score("service_rating") & _score("atmosphere_rating")
                  & _score("staff_rating"),
                  "status_enum": lambda: _in("status", ["approved", "pending", "rejected"])},
        "fk": {"booking_id": ("bookings", "booking_id"), "customer_id": ("customers", "customer_id")},
    },
    "gift_cards": {
        "not_null": ["card_id", "code", "balance", "original_amount", "status", "purchaser_name",
                     "purchaser_email", "recipient_name", "recipient_email", "expires_on"],
        "unique": [["card_id"], ["code"]],
        "check": {"status_enum": lambda: _in("status", ["active", "used", "expired", "suspended"]),
                  "balance_range": lambda: (F.col("balance") >= 0) & (F.col("balance") <= F.col("original_amount"))},
        "fk": {},
    },
    "gift_card_requests": {
        "not_null": ["seq", "ts", "code", "booking_id", "amount"],
        "unique": [["seq"]],
        "check": {"amount_positive": lambda: F.col("amount") > 0},
        "fk": {"code": ("gift_cards", "code")},
    },
    "points_requests": {
        "not_null": ["seq", "ts", "customer_id", "kind", "points"],
        "unique": [["seq"]],
        "check": {"kind_enum": lambda: _in("kind", ["earn", "redeem"])},
        "fk": {"customer_id": ("customers", "customer_id")},
    },
}


def _row_rules(name: str) -> list[tuple[str, Column]]:
    """(rule, condition that flags a violation) for the row-level rules of a table."""
    rules = RULES[name]
    out = [(f"not_null:{c}", F.col(c).isNull()) for c in rules["not_null"]]
    out += [(f"check:{r}", ~F.coalesce(cond(), F.lit(True))) for r, cond in rules["check"].items()]
    return out


def rule_names(name: str) -> list[str]:
    """All rules of a table: on single rows, on repeated keys and on references."""
    return ([rule for rule, _ in _row_rules(name)] + [f"unique:{'+'.join(key)}" for key in RULES[name]["unique"]]
            + [f"foreign_key:{col}" for col in RULES[name]["fk"]])


def quarantine(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of one table that break at least one rule, with ``violations``, the names of
    the rules they break.

    Repeated keys and references to nothing are found from their columns alone. Only these
    offending values meet the rows, so they can be broadcast when they are few.
    """
    df, rules = tables[name], RULES[name]
    flags = [F.when(cond, F.lit(rule)) for rule, cond in _row_rules(name)]
    rows = df
    for i, key in enumerate(rules["unique"]):
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        repeated = df.select(*key).filter(present).groupBy(*key).count().filter("count > 1")
        rows = rows.join(repeated.select(*key, F.lit(True).alias(f"_repeated{i}")), key, "left")
        flags.append(F.when(F.col(f"_repeated{i}"), F.lit(f"unique:{'+'.join(key)}")))
    for i, (col, (parent, pkey)) in enumerate(rules["fk"].items()):
        missing = (df.select(col).filter(F.col(col).isNotNull()).distinct()
                   .join(tables[parent].select(F.col(pkey).alias(col)), col, "left_anti"))
        rows = rows.join(missing.withColumn(f"_missing{i}", F.lit(True)), col, "left")
        flags.append(F.when(F.col(f"_missing{i}"), F.lit(f"foreign_key:{col}")))
    return (rows.withColumn("violations", F.filter(F.array(*flags), lambda x: x.isNotNull()))
            .filter(F.size("violations") > 0).select(*df.columns, "violations"))


def raw_load_audit(quarantined: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, violations), zero counts included, from the offending rows of each table."""
    broken = reduce(lambda a, b: a.unionByName(b), [
        rows.select(F.lit(name).alias("table"), F.explode("violations").alias("rule")) for name, rows in quarantined.items()])
    rules = broken.sparkSession.createDataFrame(
        [(name, rule) for name in quarantined for rule in rule_names(name)], "table string, rule string")
    counts = broken.groupBy("table", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return rules.join(counts, ["table", "rule"], "left").fillna(0, ["violations"])


def load_all(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: getattr(t, name) for name in SCHEMAS_DDL}


def run_raw_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations of all raw tables; the offending rows are written to a new folder."""
    tables = load_all(spark, base)
    return raw_load_audit(write_tables({name: quarantine(tables, name) for name in RULES}, fresh_folder(spark, "quarantine")))
