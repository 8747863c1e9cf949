from datetime import date, datetime

import pytest

from chairside.plans import campaigns as c
from chairside.plans import intake as i
from chairside.plans import maintenance as m
from chairside.plans import traffic as t
from chairside.sources.tables import Tables
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (c.run_birthday_campaign, c.BIRTHDAY_CAMPAIGN_SQL),
    (t.run_rate_limit_audit, t.RATE_LIMIT_AUDIT_SQL),
    (i.run_booking_intake, i.BOOKING_INTAKE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


def test_intake_has_every_decision_at_scale(spark):
    rows = i.run_booking_intake(spark, data_dir("sf0.01")).collect()
    assert {r.decision for r in rows} == {"accepted", "missing_field", "unknown_slot", "slot_taken"}
    refs = [r.booking_ref for r in rows if r.decision == "accepted"]
    stored = {r.booking_ref for r in Tables(spark, data_dir("sf0.01")).bookings.select("booking_ref").collect()}
    assert len(refs) == len(set(refs)) and stored.isdisjoint(refs)


def test_email_stats_read_the_mail_log(spark):
    stats = c.run_email_stats(spark, data_dir("sf0.01")).collect()
    assert sum(s.opened for s in stats) and all(s.sent >= s.delivered + s.opened + s.clicked for s in stats)
    assert all(date(2023, 12, 20) <= s.day <= date(2024, 1, 19) for s in stats)


def test_leap_day_birthday_only_on_leap_day(spark):
    # Made-up customers for the test.
    df = spark.createDataFrame([(1, date(1992, 2, 29), "a@x.de", "Al"), (2, date(1990, 2, 28), "", "Bo")],
                               "customer_id long, birthday date, email string, first_name string")
    assert c.birthday_campaign(df, "2023-02-28T09:00:00").count() == 0
    assert [r.customer_id for r in c.birthday_campaign(df, "2024-02-29T09:00:00").collect()] == [1]


def test_apply_updates_last_write_wins_and_null_overwrites(spark):
    table = spark.createDataFrame([(1, "Gel", "active"), (2, "Lash", "active")], "service_id long, name string, status string")
    changes = spark.createDataFrame([(1, 1, "Gel X", "inactive"), (2, 1, None, "active"), (3, 9, "Ghost", "active")],
                                    "seq long, service_id long, name string, status string")
    out = sorted(tuple(r) for r in m.apply_updates(table, "service_id", changes, ["name", "status"]).collect())
    assert out == [(1, None, "active"), (2, "Lash", "active")]
    assert [r.service_id for r in m.update_rejects(table, "service_id", changes).collect()] == [9]


def test_soft_delete_and_insert_if_absent(spark):
    # Made-up customers and phones for the test.
    table = spark.createDataFrame([(1, "+1", "active"), (2, "+2", "active")], "customer_id long, phone string, status string")
    ids = spark.createDataFrame([(2,), (2,), (5,)], "id long")
    assert sorted(tuple(r) for r in m.soft_delete(table, "customer_id", ids).collect()) == \
        [(1, "+1", "active"), (2, "+2", "inactive")]
    rows = spark.createDataFrame([(1, 7, "+2", "new"), (2, 8, "+3", "first"), (3, 9, "+3", "second")],
                                 "seq long, customer_id long, phone string, status string")
    out = sorted(tuple(r) for r in m.insert_if_absent(table, rows, ["phone"]).collect())
    assert out == [(1, "+1", "active"), (2, "+2", "active"), (8, "+3", "first")]


def test_delete_customers_blocked_by_bookings(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    bookings = spark.createDataFrame([(10, 1)], "booking_id long, customer_id long")
    reviews = spark.createDataFrame([(5, 2), (6, 1)], "review_id long, customer_id long")
    points = spark.createDataFrame([(1, 2), (2, None)], "seq long, customer_id long")
    mails = spark.createDataFrame([(1, 2), (2, None), (3, 1)], "log_id long, customer_id long")
    out = m.delete_customers(customers, spark.createDataFrame([(1,), (2,), (3,)], "id long"), bookings, reviews=reviews,
                             points_requests=points, email_logs=mails)
    assert {r.customer_id: r.decision for r in out["decisions"].collect()} == \
        {1: "blocked_by_bookings", 2: "deleted", 3: "unknown"}
    assert [r.customer_id for r in out["customers"].collect()] == [1]
    assert [r.review_id for r in out["reviews"].collect()] == [6]
    assert [r.seq for r in out["points_requests"].collect()] == [2]  # a row without a customer stays
    assert sorted(map(tuple, out["email_logs"].collect())) == [(1, None), (2, None), (3, 1)]


def test_append_with_defaults_fills_defaults_and_refuses(spark):
    from decimal import Decimal
    services = spark.createDataFrame([(4, "Gel", Decimal("35.00"), 45, "Gel", "active")],
                                     "service_id long, name string, price decimal(18,2), duration int, "
                                     "category string, status string")
    rows = spark.createDataFrame([(1, "Lash", Decimal("20.00"), 30, "", None), (2, "Free", Decimal("0"), 30, None, None),
                                  (3, "", Decimal("9.00"), 30, "Spa", "inactive")],
                                 "seq long, name string, price decimal(18,2), duration int, category string, status string")
    out = m.append_with_defaults("services", services, rows)
    assert {r.seq: r.decision for r in out["decisions"].collect()} == \
        {1: "accepted", 2: "missing_field", 3: "missing_field"}
    new = [r for r in out["table"].collect() if r.service_id == 5]
    assert [(r.name, r.category, r.status) for r in new] == [("Lash", "Gel", "active")]


def test_append_customers_refuses_known_and_repeated_phones(spark):
    # Made-up customers and phones for the test.
    customers = spark.createDataFrame([(1, "Ann", "+1")], "customer_id long, first_name string, phone string")
    rows = spark.createDataFrame([(5, "Bo", "+1"), (6, "Cy", "+2"), (7, "Di", "+2"), (8, "Ed", None)],
                                 "seq long, first_name string, phone string")
    out = m.append_with_defaults("customers", customers, rows)
    assert {r.seq: (r.decision, r.customer_id) for r in out["decisions"].collect()} == \
        {5: ("duplicate", None), 6: ("accepted", 7), 7: ("duplicate", None), 8: ("missing_field", None)}


def test_points_balances_by_entry_type(spark):
    from chairside.plans.rewards import points_balance_outputs
    accounts = spark.createDataFrame([(1, 1, 100, 0, 100), (2, 1, 5, None, 5), (3, 3, 10, 4, 6)],
                                     "account_id long, customer_id long, total_points long, redeemed_points long, available_points long")
    entries = spark.createDataFrame(
        [(1, 1, "earned", -20), (2, 1, "redeemed", -30), (3, 2, "bonus", 50), (3, 2, "bonus", 50), (4, 1, "expired", -5),
         (5, 4, "Earned", 9), (6, 4, None, 9)], "entry_id long, customer_id long, type string, points long")
    out = points_balance_outputs(accounts, entries)
    assert {r.customer_id: tuple(r)[1:] for r in out["accounts"].collect()} == {1: (85, 30, 50), 2: (50, 0, 50), 3: (10, 4, 6)}
    assert {r.entry_id for r in out["rejects"].collect()} == {5, 6}


def test_rows_without_a_key_are_all_inserted(spark):
    table = spark.createDataFrame([("a", 1)], "phone string, n int")
    rows = spark.createDataFrame([(1, None, 2), (2, None, 3), (3, "b", 4), (4, "b", 5), (5, "a", 6)], "seq long, phone string, n int")
    assert sorted(r.n for r in m.insert_if_absent(table, rows, ["phone"]).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balances_and_conversions_match_sql(spark, folder):
    from chairside.plans import rewards
    base = data_dir(folder)
    assert_same_result(rewards.run_points_balances(spark, base), duck(base), rewards.POINTS_BALANCES_SQL)
    assert_same_result(c.run_mail_conversions(spark, base), duck(base), c.MAIL_CONVERSIONS_SQL)


def test_intake_outputs_written_twice_are_identical(spark):
    import tempfile
    from chairside.sources.snapshot import write_tables
    from chairside.sources.tables import Tables
    t = Tables(spark, data_dir("odd"))
    runs = []
    for _ in range(2):
        out = i.intake_outputs(t.booking_requests, t.slots, t.customers, t.bookings, t.services)
        runs.append(write_tables(out, tempfile.mkdtemp(prefix="intake-") + "/out"))
    for name in ("decisions", "bookings", "slots", "customers", "rejects"):
        a = sorted(map(tuple, runs[0][name].collect()), key=str)
        b = sorted(map(tuple, runs[1][name].collect()), key=str)
        assert a == b, name
    accepted = runs[0]["decisions"].filter("decision = 'accepted'").count()
    assert runs[0]["bookings"].count() == accepted
    assert runs[0]["customers"].count() >= t.customers.count()
