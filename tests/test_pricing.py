from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from chairside.plans import pricing as p
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (p.run_off_peak_discounts, p.OFF_PEAK_DISCOUNTS_SQL),
    (p.run_last_minute_discounts, p.LAST_MINUTE_DISCOUNTS_SQL),
    (p.run_slot_deals, p.SLOT_DEALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


FRI = datetime(2024, 1, 19, 9, 0, tzinfo=timezone.utc)
MON = datetime(2024, 1, 22, 14, 0, tzinfo=timezone.utc)
QUOTES = [  # (as_of, slot date, slot time, tier, count, as coded, as declared)
    (FRI, date(2024, 1, 19), "10:00", "VIP", 8, "57.71", "51.64"),
    (FRI, date(2024, 1, 19), "11:00", "New", 1, "67.50", "67.50"),
    (FRI, date(2024, 1, 20), "09:00", "New", 1, "85.50", "85.50"),
    (FRI, date(2024, 1, 22), "15:00", "New", 1, "100.00", "80.00"),
    (MON, date(2024, 1, 22), "15:00", "VIP", 8, "64.13", "50.00"),
]


@pytest.mark.parametrize("case", QUOTES)
def test_hand_worked_quotes(spark, case):
    as_of, day, time, tier, count, coded, declared = case
    services = spark.createDataFrame([(1, Decimal("100.00"))], "service_id long, price decimal(18,2)")
    quotes = spark.createDataFrame([(1, 1, day, time, tier, count)],
                                   "seq long, service_id long, slot_date date, slot_time string, tier string, "
                                   "service_count int")
    got = p.price_quotes(quotes, services, as_of).collect()[0]
    assert got.final_price == Decimal(coded)
    assert got.savings == Decimal("100.00") - Decimal(coded)
    assert p.price_quotes(quotes, services, as_of, as_declared=True).collect()[0].final_price == Decimal(declared)


def test_discount_lines_follow_running_price(spark):
    services = spark.createDataFrame([(1, Decimal("100.00"))], "service_id long, price decimal(18,2)")
    quotes = spark.createDataFrame([(7, 1, date(2024, 1, 19), "10:00", "VIP", 8)],
                                   "seq long, service_id long, slot_date date, slot_time string, tier string, "
                                   "service_count int")
    lines = [(r.line, r.type, r.percentage, r.amount) for r in
             p.quote_discount_lines(quotes, services, FRI).orderBy("line").collect()]
    assert lines == [(1, "off_peak", 10, Decimal("10")), (2, "last_minute", 25, Decimal("22.5")),
                     (3, "tier", 10, Decimal("6.75")), (4, "bulk", 5, Decimal("3.0375"))]


def test_price_snapshots_have_no_discount(spark):
    out = p.run_pricing_snapshots(spark, data_dir("odd"))
    row = out.first()
    assert row.original_price == row.final_price and row.total_discount == 0 and row.discounts_applied == []
    assert out.count() == out.select("booking_id").distinct().count()


def test_discount_line_amounts_are_exact(spark):
    services = spark.createDataFrame([(1, Decimal("99.99"))], "service_id long, price decimal(18,2)")
    quotes = spark.createDataFrame([(7, 1, date(2024, 1, 19), "10:00", "VIP", 8)],
                                   "seq long, service_id long, slot_date date, slot_time string, tier string, "
                                   "service_count int")
    amounts = [r.amount for r in p.quote_discount_lines(quotes, services, FRI).orderBy("line").collect()]
    assert amounts == [Decimal("9.999"), Decimal("22.49775"), Decimal("6.749325"), Decimal("3.03719625")]
