"""The day's close against the jobs it is made of, and runs that stop or repeat."""

import tempfile
from collections import Counter

import pytest

from chairside.operators.changes import judged_changes
from chairside.plans import day_close, gift_cards, ledgers, rewards
from chairside.sources.tables import Tables
from tests.support import data_dir, duck, duck_rows, spark_rows


class Part(Tables):
    """Tables whose change tables end at a share of their rows, by seq."""

    def __init__(self, spark, base, share):
        super().__init__(spark, base)
        self.share = share

    def __getattr__(self, name):
        table = super().__getattr__(name)
        if name not in day_close.SOURCES:
            return table
        last = sorted(r.seq for r in table.select("seq").collect())
        return table.filter(table.seq <= last[int(len(last) * self.share)])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_outcomes(spark, folder):
    base = data_dir(folder)
    got = Counter({(r.source, r.decision): r.requests for r in day_close.run_day_close(spark, base).collect()})
    _, rows = duck_rows(duck(base), day_close.DAY_CLOSE_SQL)
    expected = Counter({row[:2]: row[2] for row in rows})
    for source, job in (("gift_card_requests", gift_cards.run_gift_card_redemption), ("points_requests", rewards.run_points_ledger)):
        expected.update((source, r.decision) for r in job(spark, base).collect())
    assert got == expected


def state(spark, store, tables):
    names = {"slots": "slot_id, is_booked", "gift_cards": "card_id, balance, status",
             "bookings": "booking_id, status, final_price", "customers": "customer_id, visit_count, total_spent, tier, phone"}
    found = {name: day_close.stored_table(spark, store, name, getattr(tables, name)).selectExpr(*columns.split(", "))
             for name, columns in names.items()}
    found["points"] = day_close.stored_table(spark, store, "points_balances",
                                             spark.createDataFrame([], day_close.BALANCES), day_close.BALANCES)
    return {name: sorted(spark_rows(rows), key=str) for name, rows in found.items()}


def test_stopped_repeated_and_later_runs(spark, monkeypatch):
    base, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="store-")
    tables = Tables(spark, base)
    before = state(spark, store, tables)
    with monkeypatch.context() as stopped:
        def fail(*_):
            raise RuntimeError("stopped before the commit")
        stopped.setattr(day_close, "_commit", fail)
        with pytest.raises(RuntimeError):
            day_close.close_day(tables, store)
    assert state(spark, store, tables) == before

    # Half of the requests, then the rest: cards, points and visits end as after one close.
    first = day_close.close_day(Part(spark, base, 0.5), store).collect()
    second = day_close.close_day(tables, store).collect()
    counts = Counter()
    for row in first + second:
        counts[row.source] += row.requests
    assert counts == {name: getattr(tables, name).count() for name in day_close.SOURCES}
    after = state(spark, store, tables)
    once = tempfile.mkdtemp(prefix="store-")
    day_close.close_day(tables, once)
    whole = state(spark, once, tables)
    assert after["gift_cards"] == whole["gift_cards"] != before["gift_cards"]
    assert after["points"] == whole["points"] != []
    assert len(after["bookings"]) > len(before["bookings"])

    assert day_close.close_day(tables, store).count() == 0
    assert state(spark, store, tables) == after


def test_each_table_is_read_once_to_be_rewritten(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    trans = judged_changes(tables.bookings, tables.status_changes).filter("reject_reason is null").checkpoint()
    for table, rows in ((tables.bookings, ledgers.updated_bookings(tables.bookings, tables.status_changes, trans)),
                        (tables.customers, ledgers.updated_customers(tables.customers, tables.bookings, tables.status_changes, trans))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1
        assert rows.columns == table.columns
