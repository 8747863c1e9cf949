import pytest

from chairside.plans import revenue as r
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (r.run_revenue_monthly, r.REVENUE_MONTHLY_SQL),
    (r.run_revenue_summary, r.REVENUE_SUMMARY_SQL),
    (r.run_revenue_last_7_days, r.REVENUE_LAST_7_DAYS_SQL),
    (r.run_booking_stats, r.BOOKING_STATS_SQL),
    (r.run_dashboard_overview, r.DASHBOARD_OVERVIEW_SQL),
    (r.run_lifetime_totals, r.LIFETIME_TOTALS_SQL),
    (r.run_discount_summary, r.DISCOUNT_SUMMARY_SQL),
    (r.run_top_deal_times, r.TOP_DEAL_TIMES_SQL),
    (r.run_staff_performance_monthly, r.STAFF_PERFORMANCE_MONTHLY_SQL),
    (r.run_service_performance, r.SERVICE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


def test_revenue_monthly_counts_repeated_rows_once(spark):
    from datetime import date
    from decimal import Decimal
    rows = [(1, date(2024, 1, 5), "completed", Decimal("10.00")),
            (1, date(2024, 1, 5), "completed", Decimal("10.00")),
            (2, date(2024, 1, 25), "confirmed", Decimal("7.50")),
            (3, date(2024, 1, 26), "cancelled", Decimal("99.00")),
            (4, date(2023, 1, 18), "completed", Decimal("5.00")),
            (5, date(2023, 2, 1), "no-show", Decimal("5.00"))]
    df = spark.createDataFrame(rows, "booking_id bigint, booking_date date, status string, price decimal(18,2)")
    out = {row.month: (row.actual, row.projected) for row in r.revenue_monthly(df).collect()}
    assert out == {"2024-01": (Decimal("10.00"), Decimal("7.50")), "2023-02": (Decimal("0.00"), Decimal("0.00"))}
