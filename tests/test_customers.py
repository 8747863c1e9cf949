from datetime import date

import pytest

from chairside.plans import customers as c
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (c.run_customer_search, c.CUSTOMER_SEARCH_SQL),
    (c.run_customer_profiles, c.CUSTOMER_PROFILES_SQL),
    (c.run_upcoming_birthdays, c.UPCOMING_BIRTHDAYS_SQL),
    (c.run_next_appointments, c.NEXT_APPOINTMENTS_SQL),
    (c.run_tier_refresh, c.TIER_REFRESH_SQL),
    (c.run_customers_by_tier, c.CUSTOMERS_BY_TIER_SQL),
    (c.run_top_customers, c.TOP_CUSTOMERS_SQL),
    (c.run_backfill_tiers, c.BACKFILL_TIERS_SQL),
    (c.run_lifetime_segments, c.LIFETIME_SEGMENTS_SQL),
    (c.run_customer_summary, c.CUSTOMER_SUMMARY_SQL),
    (c.run_segment_counts, c.SEGMENT_COUNTS_SQL),
    (c.run_customer_growth_monthly, c.CUSTOMER_GROWTH_MONTHLY_SQL),
    (c.run_active_customers_monthly_approx, c.ACTIVE_CUSTOMERS_MONTHLY_EXACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


def test_search_folds_ascii_only_and_keeps_wildcards(spark):
    # Made-up customers for the test.
    rows = [(1, "Ülla", "Maier", "0555", "u@x.de"), (2, "üLLA", "x", "1", None),
            (3, "Anna", "Smith", "+999 555", "ANNA@X.DE"), (4, "Bo", "a_b", None, None)]
    people = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, phone string, "
                                         "email string").selectExpr(
        "*", "CAST(NULL AS BIGINT) AS preferred_staff_id", "CAST(NULL AS BIGINT) AS total_bookings",
        "CAST(NULL AS TIMESTAMP) AS created_at")
    staff = spark.createDataFrame([(1, "Kim")], "staff_id long, name string")
    ids = lambda text: sorted(r.customer_id for r in c.customer_search(people, staff, text).collect())
    assert ids("Ülla") == [1]
    assert ids("ülla") == [2]
    assert ids("anna@") == [3]
    assert ids("a_b") == [4]
    assert ids("5%5") == [1, 3]


def test_birthday_rules_across_year_end_and_leap_day(spark):
    rows = [(1, date(1990, 1, 25)), (2, date(1988, 2, 29)), (3, date(1991, 1, 1)), (4, None)]
    df = spark.createDataFrame(rows, "customer_id long, birthday date")
    out = {r.customer_id: (r.next_birthday, r.days_until)
           for r in c.upcoming_birthdays(df, as_of="2023-12-28T00:00:00").collect()}
    assert out == {3: (date(2024, 1, 1), 4)}
    out = {r.customer_id: r.next_birthday for r in c.upcoming_birthdays(df, as_of="2023-02-25T10:00:00").collect()}
    assert out == {2: date(2023, 2, 28)}


def test_tier_refresh_boundaries(spark):
    rows = [(1, "VIP", 10, "0", date(2023, 12, 20)), (2, None, 10, "0", date(2023, 12, 19)),
            (3, "Loyal", 0, "200", date(2023, 11, 20)), (4, "New", 0, "0.01", date(2023, 10, 21)),
            (5, "Regular", None, None, None), (6, "Regular", 1, "0", date(2023, 10, 20))]
    df = spark.createDataFrame(rows, "customer_id long, tier string, visit_count long, total_spent string, "
                                     "last_visit date").selectExpr("*", "CAST(total_spent AS DECIMAL(18,2)) AS ts") \
        .drop("total_spent").withColumnRenamed("ts", "total_spent")
    out = {r.customer_id: (r.new_tier, r.changed) for r in c.tier_refresh(df).collect()}
    assert out == {1: ("VIP", False), 2: ("Loyal", True), 3: ("Loyal", False), 4: ("Regular", True),
                   5: ("New", True), 6: ("New", True)}


def test_active_customers_estimates_within_five_percent(spark):
    import os

    import pandas as pd
    base = data_dir("sf0.1")
    b = pd.read_parquet(os.path.join(base, "bookings.parquet"), columns=["customer_id", "booking_date", "status"])
    b = b[(b.status == "completed") & b.customer_id.notna()]
    exact = b.groupby(pd.to_datetime(b.booking_date).dt.strftime("%Y-%m")).customer_id.nunique().to_dict()
    got = {r.month: r.customers for r in c.run_active_customers_monthly_approx(spark, base).collect()}
    assert set(got) == set(exact)
    assert any(v > 1500 for v in exact.values())
    for month, n in exact.items():
        if n <= 1000:
            assert got[month] == n
        assert abs(got[month] - n) <= 0.05 * n
