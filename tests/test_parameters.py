"""Optional filters, paging and rule options, checked against plain pandas."""

import os
from datetime import date

import pandas as pd

from chairside.plans import bookings, campaigns, customers, gift_cards, slots
from chairside.sources.tables import Tables
from tests.support import data_dir


def _frame(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_booking_list_filters_and_offset(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    b = _frame(base, "bookings").drop_duplicates("booking_id")
    staff_ids, service_ids = set(_frame(base, "staff").staff_id), set(_frame(base, "services").service_id)
    b = b[b.staff_id.isin(staff_ids) & b.service_id.isin(service_ids) & (b.status == "completed")]
    b = b.sort_values(["booking_date", "booking_time", "booking_id"], ascending=False)
    want = list(b.booking_id)[5:15]
    got = bookings.booking_list(t.bookings, t.staff, t.services, status="completed", limit=10, offset=5).collect()
    assert [r.booking_id for r in sorted(got, key=lambda r: r.position)] == want
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(6, 16))


def test_slot_list_for_one_staff_member_and_day(spark):
    base = data_dir("sf0.01")
    s = _frame(base, "slots")
    staff_id, day = int(s.staff_id.iloc[0]), s.slot_date.iloc[0]
    want = s[(s.staff_id == staff_id) & (s.slot_date == day)].sort_values(["slot_time", "slot_id"])
    got = slots.slot_list(Tables(spark, base).slots, staff_id=staff_id, date=day).orderBy("position").collect()
    assert [r.slot_id for r in got] == list(want.slot_id)
    assert [r.position for r in got] == list(range(1, len(want) + 1))


def test_birthday_consent_option(spark):
    # Made-up customers for the test.
    rows = [(1, date(1990, 1, 19), "a@example.test", "Al", True), (2, date(1991, 1, 19), "b@example.test", "Bo", False),
            (3, date(1992, 1, 19), "c@example.test", "Cy", None)]
    df = spark.createDataFrame(rows, "customer_id long, birthday date, email string, first_name string, "
                                     "email_consent boolean")
    assert sorted(r.customer_id for r in campaigns.birthday_campaign(df).collect()) == [1, 2, 3]
    assert [r.customer_id for r in campaigns.birthday_campaign(df, require_consent=True).collect()] == [1]


def test_segments_from_stored_counters(spark):
    base = data_dir("odd")
    c = _frame(base, "customers")
    got = {r.customer_id: r.segment for r in customers.lifetime_segments(Tables(spark, base).customers).collect()}
    for row in c.itertuples():
        n = 0 if pd.isna(row.total_bookings) else row.total_bookings
        paid = 0 if row.total_paid is None or pd.isna(row.total_paid) else float(row.total_paid)
        want = ("vip" if n >= 15 or paid >= 1000 else "stamm" if n >= 8 or paid >= 500
                else "regular" if n >= 3 else "new")
        assert got[row.customer_id] == want


def test_gift_cards_for_one_address(spark):
    base = data_dir("sf0.01")
    g = _frame(base, "gift_cards")
    email = g.recipient_email.iloc[0]
    want = set(g[(g.purchaser_email == email) | (g.recipient_email == email)].card_id)
    got = {r.card_id for r in gift_cards.gift_cards_by_email(Tables(spark, base).gift_cards, email=email).collect()}
    assert got == want and got


def test_gift_card_page_two_with_status(spark):
    base = data_dir("sf0.01")
    g = _frame(base, "gift_cards")
    act = g[g.status == "active"].sort_values(["created_at", "card_id"], ascending=False)
    got = gift_cards.gift_card_page(Tables(spark, base).gift_cards, status="active", page_no=2, limit=20)
    rows = sorted(got.collect(), key=lambda r: r.position)
    assert [r.card_id for r in rows] == list(act.card_id)[20:40]
    assert {(r.total, r.pages) for r in rows} == {(len(g), -(-len(g) // 20))}


def test_customer_search_second_page(spark):
    base = data_dir("sf0.01")
    c = _frame(base, "customers")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hit = c[[any(isinstance(v, str) and "an" in v.translate(fold) for v in (r.first_name, r.last_name, r.phone, r.email))
             for r in c.itertuples()]].copy()
    hit["tb"] = hit.total_bookings.fillna(-1)
    hit["ca"] = hit.created_at.fillna(pd.Timestamp.min.tz_localize("UTC"))
    hit = hit.sort_values(["tb", "ca", "customer_id"], ascending=[False, False, True])
    t = Tables(spark, base)
    got = sorted(customers.customer_search(t.customers, t.staff, "an", limit=7, offset=3).collect(),
                 key=lambda r: r.position)
    assert [r.customer_id for r in got] == list(hit.customer_id)[3:10]


def test_review_queue_rating_filter_keeps_status_total(spark):
    from chairside.plans import reviews
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    out = reviews.review_queue(t.reviews, t.customers, t.bookings, t.services, t.staff, rating=5, limit=10).collect()
    unfiltered = reviews.review_queue(t.reviews, t.customers, t.bookings, t.services, t.staff, limit=10).collect()
    assert out and all(r.rating == 5 for r in out)
    assert {r.total for r in out} == {r.total for r in unfiltered}
    assert sorted(r.position for r in out) == list(range(1, len(out) + 1))


def test_issued_cards_expire_twelve_months_on_with_spill(spark):
    from datetime import datetime
    from decimal import Decimal
    cards = spark.createDataFrame([(5, "GIFTX")], "card_id long, code string")
    # Made-up orders for the test.
    orders = spark.createDataFrame(
        [(1, datetime(2024, 2, 29, 10), Decimal("50"), "Al", "a@example.test", "Bo", "b@example.test", None, None),
         (2, datetime(2024, 3, 31, 10), Decimal("30"), "Al", "a@example.test", "Bo", "b@example.test", None, "print"),
         (3, datetime(2024, 3, 31, 10), Decimal("25"), "", "a@example.test", "Bo", "b@example.test", None, None)],
        "seq long, ts timestamp, amount decimal(18,2), purchaser_name string, purchaser_email string, "
        "recipient_name string, recipient_email string, message string, delivery_method string")
    out = {r.seq: r for r in gift_cards.issue_gift_cards(cards, orders, "s").collect()}
    assert out[1].expires_on == date(2025, 3, 1) and out[1].card_id == 6 and out[1].delivery_method == "email"
    assert out[2].reject_reason == "invalid_amount" and out[2].code is None
    assert out[3].reject_reason == "missing_field"
    assert out[1].code.startswith("GIFT") and len(out[1].code) == 12


def test_taken_codes_are_tried_again(spark):
    from pyspark.sql import functions as F
    orders = spark.createDataFrame([(1,), (2,), (3,)], "seq long")
    stored = spark.createDataFrame([("A1",)], "code string")

    def code(attempt):
        return F.concat(F.lit("A"), F.greatest(F.col("seq") - 1, F.lit(1)).cast("string") if not attempt
                        else (F.col("seq") + attempt * 10).cast("string"))

    assert {r.seq: r.code for r in gift_cards.unique_codes(orders, stored, code).collect()} == {1: "A11", 2: "A12", 3: "A2"}


def test_month_arithmetic_agrees_in_python_and_spark(spark):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from chairside.functions.clock import add_months_spill, months_before
    days = [date(2023, 1, 1) + timedelta(days=i * 7) for i in range(120)] + [date(2024, 2, 29), date(2024, 3, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (1, 12, 13):
        got = {r.d: r.e for r in df.select("d", add_months_spill(F.col("d"), -n).alias("e")).collect()}
        assert all(got[d] == months_before(d, n) for d in days)
    assert months_before(date(2024, 2, 29), 12) == date(2023, 3, 1)
    assert months_before(date(2024, 3, 31), 1) == date(2024, 3, 2)


def test_upcoming_birthdays_at_year_end_match_python(spark):
    import calendar
    base = data_dir("odd")
    today = date(2023, 12, 28)

    def anniversary(b, year):
        day = 28 if (b.month, b.day) == (2, 29) and not calendar.isleap(year) else b.day
        return date(year, b.month, day)

    c = _frame(base, "customers").dropna(subset=["birthday"])
    rows = []
    for r in c.itertuples():
        nxt = anniversary(r.birthday, today.year)
        if nxt < today:
            nxt = anniversary(r.birthday, today.year + 1)
        gap = (nxt - today).days
        if 0 <= gap <= 7:
            rows.append((gap, r.customer_id, nxt))
    want = [(cid, nxt) for _, cid, nxt in sorted(rows)[:10]]
    got = customers.upcoming_birthdays(Tables(spark, base).customers, as_of="2023-12-28T08:00:00").collect()
    assert [(r.customer_id, r.next_birthday) for r in sorted(got, key=lambda r: (r.days_until, r.customer_id))] == want


def test_slot_grid_with_other_hours(spark):
    from datetime import timedelta
    staff = spark.createDataFrame([(1,), (2,)], "staff_id long")
    got = {(r.staff_id, r.slot_date, r.slot_time)
           for r in slots.slot_grid(staff, as_of="2024-01-19T09:00:00", days=9, start=10, end=12, step=45).collect()}
    days = [date(2024, 1, 19) + timedelta(days=i) for i in range(9)]
    times = ["10:00", "10:45", "11:30"]
    want = {(s, d, t) for s in (1, 2) for d in days if d.weekday() != 6 for t in times}
    assert got == want


def test_available_dates_for_one_staff_member(spark):
    base = data_dir("sf0.01")
    s = _frame(base, "slots")
    staff_id = int(s.staff_id.iloc[0])
    free = s[(s.staff_id == staff_id) & (s.slot_date >= date(2024, 1, 19)) & ~s.is_booked]
    got = {r.slot_date for r in slots.available_dates(Tables(spark, base).slots, staff_id=staff_id).collect()}
    assert got == set(free.slot_date) and got
