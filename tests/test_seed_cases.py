"""Hand-worked cases on the application's demo data, with today = 2024-12-10.

The people, phones and e-mail addresses below are made up for the test.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from chairside.plans import campaigns, customers, ledgers, revenue, reviews, rewards

AS_OF = datetime(2024, 12, 10, 9, 0, tzinfo=timezone.utc)
D = Decimal

SERVICES = [(1, "Manicure", D("35"), 45, "standard"), (2, "Gel Set", D("55"), 60, "premium"),
            (3, "Nail Art", D("85"), 90, "premium"), (4, "Extensions", D("95"), 120, "premium"),
            (5, "Pedicure", D("45"), 60, "standard"), (6, "Quick Polish", D("25"), 30, "express"),
            (7, "Spa", D("40"), 50, "premium"), (8, "Repair", D("15"), 30, "service")]
CUSTOMERS = [(1, "Ada", date(1990, 5, 15), "VIP", 12, D("650"), "ada@example.test"),
             (2, "Ben", date(1985, 8, 22), "Loyal", 6, D("280"), "ben@example.test"),
             (3, "Cleo", date(1992, 12, 10), "Regular", 3, D("120"), "cleo@example.test"),
             (4, "Dov", date(1988, 3, 18), "New", 1, D("35"), "")]
BOOKINGS = [(1, 1, 1, 2, date(2024, 12, 1), "14:00", D("55"), "completed"),
            (2, 1, 2, 5, date(2024, 12, 15), "10:00", D("45"), "confirmed"),
            (3, 2, 1, 1, date(2024, 12, 8), "16:00", D("35"), "completed"),
            (4, 3, 3, 4, date(2024, 12, 20), "11:00", D("95"), "confirmed")]


@pytest.fixture()
def seed(spark):
    services = spark.createDataFrame(SERVICES, "service_id long, name string, price decimal(18,2), duration int, "
                                               "category string")
    people = spark.createDataFrame(CUSTOMERS, "customer_id long, first_name string, birthday date, tier string, "
                                              "visit_count long, total_spent decimal(18,2), email string") \
        .selectExpr("*", "DATE '2024-12-03' AS last_visit", "CAST(NULL AS STRING) AS segment",
                    "CAST(NULL AS BIGINT) AS total_bookings", "CAST(NULL AS DECIMAL(18,2)) AS total_paid")
    bookings = spark.createDataFrame(BOOKINGS, "booking_id long, customer_id long, staff_id long, service_id long, "
                                               "booking_date date, booking_time string, price decimal(18,2), "
                                               "status string")
    reviews_df = spark.createDataFrame([(1, 1, 1, 5, 5, 5, 5, "approved"), (2, 2, 3, 4, 4, 4, 4, "approved")],
                                       "review_id long, customer_id long, booking_id long, rating int, "
                                       "service_rating int, atmosphere_rating int, staff_rating int, status string")
    staff = spark.createDataFrame([(1,), (2,), (3,)], "staff_id long")
    return {"services": services, "customers": people, "bookings": bookings, "reviews": reviews_df, "staff": staff}


def test_revenue(seed):
    s = revenue.revenue_summary(seed["bookings"], AS_OF).collect()[0]
    assert (s.actual, s.projected) == (D("90.00"), D("140.00"))
    assert [tuple(r) for r in revenue.revenue_monthly(seed["bookings"], AS_OF).collect()] == \
        [("2024-12", D("90.00"), D("140.00"))]
    days = {r.day: r.revenue for r in revenue.revenue_last_7_days(seed["bookings"], AS_OF).collect()}
    assert len(days) == 7 and days.pop(date(2024, 12, 8)) == D("35.00") and set(days.values()) == {D("0.00")}


def test_customer_summary_and_tiers(seed):
    s = customers.customer_summary(seed["customers"]).collect()[0]
    assert (s.customers, s.vip, s.loyal, s.regular, s.new) == (4, 1, 1, 1, 1)
    assert (s.avg_spent, s.max_spent, s.avg_visits) == (271.25, D("650.00"), 5.5)
    tiers = {r.customer_id: (r.new_tier, r.changed) for r in customers.tier_refresh(seed["customers"], AS_OF).collect()}
    assert tiers == {1: ("VIP", False), 2: ("Loyal", False), 3: ("Regular", False), 4: ("Regular", True)}


def test_birthday_and_next_appointments(seed):
    assert [r.customer_id for r in campaigns.birthday_campaign(seed["customers"], AS_OF).collect()] == [3]
    nxt = {r.customer_id: r.next_appointment
           for r in customers.next_appointments(seed["customers"], seed["bookings"], AS_OF).collect()}
    assert nxt == {1: date(2024, 12, 15), 2: None, 3: date(2024, 12, 20), 4: None}


def test_staff_ratings(seed):
    out = {r.staff_id: (r.reviews, r.avg_rating)
           for r in reviews.staff_ratings(seed["staff"], seed["reviews"], seed["bookings"]).collect()}
    assert out == {1: (2, 4.5), 2: (0, 0.0), 3: (0, 0.0)}


def test_points_for_a_visit(spark):
    bookings = spark.createDataFrame([(9, 2, 1, 2, date(2024, 12, 1), "10:00", D("35.59"), "confirmed", None, None,
                                       datetime(2024, 11, 1))],
                                     "booking_id long, customer_id long, staff_id long, service_id long, "
                                     "booking_date date, booking_time string, price decimal(18,2), status string, "
                                     "final_price decimal(18,2), paid_at timestamp, created_at timestamp")
    changes = spark.createDataFrame([(1, datetime(2024, 12, 1, 11), 9, "completed", D("35.59"))],
                                    "seq long, ts timestamp, booking_id long, status string, final_price decimal(18,2)")
    people = spark.createDataFrame([(2, "Loyal", 6, D("280"))], "customer_id long, tier string, visit_count long, "
                                                                "total_spent decimal(18,2)")
    services = spark.createDataFrame([(2, "Gel Set", "premium")], "service_id long, name string, category string")
    award = ledgers.award_points(bookings, changes, people, services).collect()
    assert [(r.points, "Gel Set" in r.description) for r in award] == [(380, True)]
    assert [r.points for r in rewards.estimate_points(bookings, people, services).collect()] == [401]


def test_points_redemption_sequence(spark):
    rows = [(1, datetime(2024, 12, 1), 1, "earn", 200, None), (2, datetime(2024, 12, 2), 1, "redeem", 500, D("35")),
            (3, datetime(2024, 12, 3), 1, "redeem", 200, D("5")), (4, datetime(2024, 12, 4), 1, "redeem", 200, D("12"))]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, customer_id long, kind string, points long, "
                                     "discount_amount decimal(18,2)")
    out = {r.seq: (r.decision, r.available_points) for r in rewards.points_ledger(df).collect()}
    assert out == {1: ("accepted", 200), 2: ("insufficient_points", 200), 3: ("invalid_pair", 200),
                   4: ("accepted", 0)}
