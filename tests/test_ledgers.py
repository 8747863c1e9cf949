from datetime import date, datetime
from decimal import Decimal

import pytest

from chairside.plans import ledgers as g
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (g.run_booking_status_apply, g.BOOKING_STATUS_APPLY_SQL),
    (g.run_revenue_ledger, g.REVENUE_LEDGER_SQL),
    (g.run_visit_interactions, g.VISIT_INTERACTIONS_SQL),
    (g.run_customer_payments, g.CUSTOMER_PAYMENTS_SQL),
    (g.run_customer_counters_refresh, g.CUSTOMER_COUNTERS_REFRESH_SQL),
    (g.run_award_points, g.AWARD_POINTS_SQL),
    (g.run_slot_occupancy, g.SLOT_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


BOOKING_COLS = ("booking_id long, customer_id long, staff_id long, service_id long, booking_date date, "
                "booking_time string, price decimal(18,2), status string, final_price decimal(18,2), "
                "paid_at timestamp, created_at timestamp")
CHANGE_COLS = "seq long, ts timestamp, booking_id long, status string, final_price decimal(18,2)"


def _frames(spark):
    t0 = datetime(2024, 1, 1, 10)
    bookings = spark.createDataFrame([
        (1, 10, 1, 1, date(2024, 1, 5), "10:00", Decimal("50.00"), "confirmed", None, None, t0),
        (1, 10, 1, 1, date(2024, 1, 5), "10:00", Decimal("50.00"), "confirmed", None, None, t0),
        (2, 10, 1, 1, date(2024, 1, 6), "11:00", Decimal("30.00"), "confirmed", None, None, t0),
        (3, None, 2, 1, date(2024, 1, 7), "09:00", Decimal("20.00"), "completed", Decimal("20.00"), t0, t0),
    ], BOOKING_COLS)
    changes = spark.createDataFrame([
        (1, datetime(2024, 1, 5, 11), 1, "completed", Decimal("45.00")),
        (2, datetime(2024, 1, 5, 12), 1, "completed", Decimal("44.00")),   # repeat: not a new completion
        (3, datetime(2024, 1, 5, 13), 1, "Completed", Decimal("1.00")),    # unknown status
        (4, datetime(2024, 1, 5, 9), 2, "cancelled", None),                # late row, applied by seq
        (5, datetime(2024, 1, 6, 9), 2, "confirmed", None),
        (6, datetime(2024, 1, 6, 9), 2, "completed", None),                # no final price
        (7, datetime(2024, 1, 6, 9), 99, "completed", Decimal("1.00")),    # unknown booking
        (8, datetime(2024, 1, 8, 9), 3, "cancelled", None),
    ], CHANGE_COLS)
    return bookings, changes


def test_status_apply_hand_worked(spark):
    bookings, changes = _frames(spark)
    out = {r.booking_id: tuple(r)[1:] for r in g.booking_status_apply(bookings, changes).collect()}
    assert out[1] == ("completed", Decimal("44.00"), datetime(2024, 1, 5, 12), 2)
    assert out[2] == ("confirmed", None, None, 2)
    assert out[3] == ("cancelled", Decimal("20.00"), datetime(2024, 1, 1, 10), 1)
    reasons = {r.seq: r.reject_reason for r in g.status_change_rejects(bookings, changes).collect()}
    assert reasons == {3: "unknown_status", 6: "missing_final_price", 7: "unknown_booking"}


def test_ledger_and_visits_count_first_completion_only(spark):
    bookings, changes = _frames(spark)
    ledger = sorted((r.booking_id, r.type, r.amount, r.entry_seq) for r in g.revenue_ledger(bookings, changes).collect())
    assert ledger == [(1, "actual", Decimal("45.00"), 1)]
    visits = [(r.seq, r.customer_id, r.value) for r in g.visit_interactions(bookings, changes).collect()]
    assert visits == [(1, 10, Decimal("50.00"))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_transitions_sql(spark, folder):
    base = data_dir(folder)
    assert_same_result(g.run_status_transitions(spark, base), duck(base), g.STATUS_TRANSITIONS_SQL)


def test_status_outputs_and_updated_customers_keep_shapes(spark):
    from chairside.sources.tables import Tables
    t = Tables(spark, data_dir("odd"))
    out = g.status_outputs(t.bookings, t.status_changes)
    assert out["bookings"].columns == t.bookings.columns
    assert out["bookings"].count() == t.bookings.select("booking_id").distinct().count()
    assert out["rejects"].count() > 0
    cust = g.updated_customers(t.customers, t.bookings, t.status_changes)
    assert cust.columns == t.customers.columns and cust.count() == t.customers.count()
    before = {r.customer_id: r.visit_count or 0 for r in t.customers.collect()}
    assert all((r.visit_count or 0) >= before[r.customer_id] for r in cust.collect())
