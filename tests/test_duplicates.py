"""Merged customers against a plain union-find over the same rows."""

import re
from decimal import Decimal

import pytest

from chairside.plans import duplicates
from chairside.sources.tables import Tables
from tests.support import data_dir


def brute_force(rows):
    """(customer_id, phone, email, visit_count, total_spent) rows to their expected results."""
    parent = {row[0]: row[0] for row in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for customer, phone, email, *_ in rows:
        digits = re.sub(r"[^0-9]", "", re.sub(r"^\+999", "0", re.sub(r"\s", "", phone or "")))
        for key in (("phone", digits), ("email", (email or "").strip().lower())):
            if key[1]:
                a, b = sorted((find(customer), find(seen.setdefault(key, customer))))
                parent[b] = a
    groups = {}
    for row in rows:
        groups.setdefault(find(row[0]), []).append(row)
    return sorted((row[0], master, len(own), sum(r[3] or 0 for r in own), sum((r[4] or Decimal(0) for r in own), Decimal(0)))
                  for master, own in groups.items() for row in own)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_union_find(spark, folder):
    customers = Tables(spark, data_dir(folder)).customers
    rows = [tuple(r) for r in customers.select("customer_id", "phone", "email", "visit_count", "total_spent").collect()]
    got = sorted(map(tuple, duplicates.run_merge_duplicate_customers(spark, data_dir(folder)).collect()))
    assert got == brute_force(rows) and any(row[2] > 1 for row in got)


def test_chains_and_a_shared_number(spark):
    # Made-up people: a chain of 40 through phones and addresses in turn, and 500 with one number.
    rows = [(i, f"+999 55 {(i + 1) // 2}", f" M{i // 2}@x.de ", i, Decimal(i)) for i in range(1, 41)]
    rows += [(i, "(01) 23", None, None, None) for i in range(1000, 1500)]
    rows += [(2000, "--", " ", 1, None), (2001, "--", " ", 1, None)]
    customers = (spark.createDataFrame(rows, "customer_id long, phone string, email string, visit_count long, total_spent decimal(18,2)")
                 .selectExpr("*", "'x' as first_name", "date'2024-01-01' + cast(customer_id % 7 as int) as last_visit"))
    bookings = spark.createDataFrame([(1, 40), (2, None), (3, 1499), (4, 77)], "booking_id long, customer_id long")
    outputs = duplicates.merge_outputs(customers, {"bookings": bookings})
    got = sorted(map(tuple, outputs["result"].collect()))
    assert got == brute_force(rows)
    assert {row[1] for row in got if row[0] <= 40} == {1}
    merged = {r.customer_id: r for r in outputs["customers"].collect()}
    assert set(merged) == {1, 1000, 2000, 2001} and merged[1].visit_count == 820 and merged[1].last_visit.day == 7
    assert {r.booking_id: r.customer_id for r in outputs["bookings"].collect()} == {1: 1, 2: None, 3: 1000, 4: 77}
