"""Invariants checked on generated inputs."""

import contextlib
import io
import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chairside.plans import bookings, customers, gift_cards, ledgers, pricing, revenue, rewards, reviews
from tests.support import data_dir, spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

CARD_COLS = "card_id long, code string, balance decimal(18,2), status string, expires_on date"
REQ_COLS = "seq long, ts timestamp, code string, booking_id long, amount decimal(18,2)"

requests_strategy = st.lists(
    st.tuples(st.sampled_from(["GIFTA", "GIFTB", "GIFTX", None]), st.integers(-500, 6000),
              st.integers(0, 40), st.booleans()),
    min_size=1, max_size=40)


@SETTINGS
@given(reqs=requests_strategy, balance_a=st.integers(0, 20000), balance_b=st.integers(0, 20000))
def test_redemptions_never_overdraw_and_keep_face_value(spark, reqs, balance_a, balance_b):
    # Made-up cards and codes for the test.
    cards = spark.createDataFrame(
        [(1, "GIFTA", Decimal(balance_a) / 100, "active", date(2024, 1, 20)),
         (2, "GIFTB", Decimal(balance_b) / 100, "suspended" if balance_b % 7 == 0 else "active", date(2024, 3, 1))],
        CARD_COLS)
    rows = [(i + 1, datetime(2024, 1, 1) + timedelta(days=day), code, None if no_booking else 7, Decimal(cents) / 100)
            for i, (code, cents, day, no_booking) in enumerate(reqs)]
    out = gift_cards.gift_card_redemption(cards, spark.createDataFrame(rows, REQ_COLS)).collect()
    assert sorted(r.seq for r in out) == list(range(1, len(rows) + 1))
    start = {1: Decimal(balance_a) / 100, 2: Decimal(balance_b) / 100}
    amounts = {r[0]: r[4] for r in rows}
    for card in (1, 2):
        mine = sorted((r for r in out if r.card_id == card), key=lambda r: r.seq)
        used = sum((amounts[r.seq] for r in mine if r.decision == "accepted"), Decimal(0))
        assert all(r.balance_after >= 0 for r in mine)
        if mine:
            assert mine[-1].balance_after == start[card] - used


points_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["earn", "redeem", "Earn"]),
              st.sampled_from([0, 5, 100, 200, 500, 1000, -20, 150]), st.sampled_from(["5.00", "12.00", "35.00", "80.00"])),
    min_size=1, max_size=40)


@SETTINGS
@given(reqs=points_strategy)
def test_points_total_is_available_plus_redeemed(spark, reqs):
    rows = [(i + 1, datetime(2024, 1, 1), cid, kind, pts, Decimal(disc)) for i, (cid, kind, pts, disc) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, customer_id long, kind string, points long, "
                                     "discount_amount decimal(18,2)")
    out = rewards.points_ledger(df).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.customer_id is not None:
            assert r.total_points == r.available_points + r.redeemed_points
            assert r.redeemed_points >= 0


@SETTINGS
@given(base=st.integers(100, 100000), tier=st.sampled_from(["VIP", "Loyal", "New", None]),
       count=st.integers(0, 12), day=st.integers(0, 6), minute=st.integers(0, 47), declared=st.booleans())
def test_quote_between_half_and_full_price(spark, base, tier, count, day, minute, declared):
    services = spark.createDataFrame([(1, Decimal(base) / 100)], "service_id long, price decimal(18,2)")
    slot_time = f"{(minute * 30) // 60:02d}:{(minute * 30) % 60:02d}"
    quotes = spark.createDataFrame([(1, 1, date(2024, 1, 19) + timedelta(days=day), slot_time, tier, count)],
                                   "seq long, service_id long, slot_date date, slot_time string, tier string, "
                                   "service_count int")
    q = pricing.price_quotes(quotes, services, as_declared=declared).collect()[0]
    price = Decimal(base) / 100
    assert (price / 2).quantize(Decimal("0.01")) <= q.final_price <= price
    assert q.savings == price - q.final_price and 0 <= q.savings_pct <= 50


def test_results_ignore_row_order_and_partitioning(spark):
    base = data_dir("odd")
    from chairside.sources.tables import Tables
    t = Tables(spark, base)
    shuffled = t.bookings.repartition(13).sortWithinPartitions("price")
    for job in (revenue.revenue_monthly, lambda b: bookings.top_services(b, t.services),
                lambda b: ledgers.booking_status_apply(b, t.status_changes),
                lambda b: customers.lifetime_segments(t.customers, b)):
        assert sorted(spark_rows(job(t.bookings))) == sorted(spark_rows(job(shuffled)))


LIBRARY = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "chairside")


def test_library_never_pulls_rows_to_the_driver():
    for folder, subfolders, files in os.walk(LIBRARY):
        if "llm" in subfolders:
            subfolders.remove("llm")  # Its own tests name the small results it may fetch.
        for name in files:
            if name.endswith(".py"):
                text = open(os.path.join(folder, name), encoding="utf-8").read()
                for call in (".collect(", ".toPandas(", ".toLocalIterator(", ".rdd", ".first()", ".take(", ".head("):
                    assert call not in text, f"{name} uses {call}"


def _batch_jobs():
    import importlib
    import pkgutil

    import chairside.plans as plans
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"chairside.plans.{info.name}")
        for name in sorted(dir(module)):
            if name.startswith("run_"):
                yield f"{info.name}.{name}", getattr(module, name)


def test_batch_plans_have_no_row_at_a_time_python(spark):
    base = data_dir("sf0.001")
    checked = 0
    for label, job in _batch_jobs():
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, base).explain()
        plan = buf.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, label
        checked += 1
    assert checked > 80


def test_ranked_jobs_limit_each_group_before_the_shuffle(spark):
    base = data_dir("sf0.001")
    for job in (bookings.run_customer_booking_history, reviews.run_service_review_pages,
                reviews.run_staff_review_pages, rewards.run_recent_points_history, bookings.run_top_services):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, base).explain()
        plan = buf.getvalue()
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__
