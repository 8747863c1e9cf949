import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chairside.plans import gift_cards, ledgers, traffic
from chairside.sources.tables import Tables
from chairside.streaming import jobs
from tests.support import assert_same_result, data_dir, duck, spark_rows


def split_table(base, name, parts, order_key=None):
    """Copies one table into ``parts`` files of a fresh folder, row i going to file
    i % parts (so later files also hold lower keys), and returns the folder."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    if order_key:
        table = table.sort_by(order_key)
    root = tempfile.mkdtemp(prefix=f"stream-{name}-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    n = table.num_rows
    for p in range(parts):
        idx = [i for i in range(n) if i % parts == p]
        pq.write_table(table.take(idx), os.path.join(root, f"{name}.parquet", f"part-{p:03d}.parquet"))
    return root


def staged(root, name, keep):
    """Moves all but the first ``keep`` files aside and returns a callback restoring them."""
    folder = os.path.join(root, f"{name}.parquet")
    aside = tempfile.mkdtemp(prefix="aside-")
    files = sorted(os.listdir(folder))
    for f in files[keep:]:
        shutil.move(os.path.join(folder, f), os.path.join(aside, f))

    def restore():
        for f in sorted(os.listdir(aside)):
            shutil.move(os.path.join(aside, f), os.path.join(folder, f))
    return restore


def wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_booking_streams_equal_batch_across_batches_late_rows_and_restart(spark, folder):
    base = data_dir(folder)
    root = split_table(base, "status_changes", 4)
    restore = staged(root, "status_changes", 2)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_booking_histories(spark, root, base, work, max_files=1))
    restore()
    wait(jobs.start_booking_histories(spark, root, base, work, max_files=1))
    con = duck(base)
    assert_same_result(jobs.booking_status_result(spark, work, base), con, ledgers.BOOKING_STATUS_APPLY_SQL)
    assert_same_result(jobs.revenue_ledger_result(spark, work, base), con, ledgers.REVENUE_LEDGER_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_customers_are_kept_current_across_batches_late_rows_and_restart(spark, folder):
    base = data_dir(folder)
    root = split_table(base, "status_changes", 3)
    restore = staged(root, "status_changes", 2)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_customer_rollup(spark, root, base, work, max_files=1))
    restore()
    wait(jobs.start_customer_rollup(spark, root, base, work, max_files=1))
    assert_same_result(jobs.customer_rollup_result(spark, work), duck(base), jobs.STREAM_CUSTOMER_ROLLUP_SQL)
    t = Tables(spark, base)
    columns = ["customer_id", "visit_count", "total_spent", "total_paid", "last_visit", "tier", "email"]
    kept, batch = jobs.rolled_up_customers(spark, work, base), ledgers.updated_customers(t.customers, t.bookings, t.status_changes)
    assert (sorted(spark_rows(kept.select(columns).fillna(0)), key=str)
            == sorted(spark_rows(batch.select(columns).fillna(0)), key=str))


def test_restarted_booking_stream_knows_bookings_added_since(spark):
    base = data_dir("sf0.001")
    root = split_table(base, "status_changes", 2)
    restore = staged(root, "status_changes", 1)
    work, before = tempfile.mkdtemp(prefix="work-"), tempfile.mkdtemp(prefix="no-bookings-")
    bookings = pq.read_table(os.path.join(base, "bookings.parquet"))
    pq.write_table(bookings.slice(0, 0), os.path.join(before, "bookings.parquet"))
    wait(jobs.start_booking_histories(spark, root, before, work))
    assert jobs.booking_histories(spark, work).count() == 0
    restore()
    wait(jobs.start_booking_histories(spark, root, base, work))
    assert jobs.booking_histories(spark, work).count() > 0


def test_ratings_stream_equals_batch(spark):
    base = data_dir("odd")
    root = split_table(base, "reviews", 3)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_ratings(spark, root, base, work, max_files=1))
    assert_same_result(jobs.ratings_result(spark, work), duck(base), jobs.STREAM_RATINGS_SQL)


def write_parts(table, name, bounds):
    """Writes slices of a table as files of a fresh folder, each a minute younger than the one
    before, as a stream reads files of equal age in any order."""
    root = tempfile.mkdtemp(prefix=f"stream-{name}-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    for part, (start, end) in enumerate(bounds):
        path = os.path.join(root, f"{name}.parquet", f"part-{part}.parquet")
        pq.write_table(table.slice(start, end - start), path)
        os.utime(path, (1_700_000_000 + 60 * part,) * 2)
    return root


def thirds(table):
    cuts = [table.num_rows * i // 3 for i in range(4)]
    return list(zip(cuts, cuts[1:]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_gift_card_stream_equals_batch_when_rows_arrive_in_order(spark, folder):
    base = data_dir(folder)
    table = pq.read_table(os.path.join(base, "gift_card_requests.parquet")).sort_by("seq")
    root = write_parts(table, "gift_card_requests", thirds(table))
    restore = staged(root, "gift_card_requests", 1)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_gift_card_balances(spark, root, base, work, max_files=1))
    restore()
    wait(jobs.start_gift_card_balances(spark, root, base, work, max_files=1))
    got = sorted(spark_rows(jobs.gift_card_balances_result(spark, work)))
    t = Tables(spark, base)
    batch = gift_cards.redemption_outputs(t.gift_cards, t.gift_card_requests)
    assert got == sorted(spark_rows(batch["decisions"]))
    assert sorted(spark_rows(jobs.gift_card_usage(spark, work))) == sorted(spark_rows(batch["usage"]))


def test_batches_without_a_known_card_or_booking(spark):
    base, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="work-")
    for name, column in (("gift_card_requests", "code"), ("status_changes", "booking_id")):
        table = pq.read_table(os.path.join(base, f"{name}.parquet"))
        at = table.schema.get_field_index(column)
        nothing = table.set_column(at, table.schema.field(at), pa.nulls(table.num_rows, table.schema.field(at).type))
        root = write_parts(nothing, name, [(0, table.num_rows)])
        start = jobs.start_gift_card_balances if column == "code" else jobs.start_customer_rollup
        wait(start(spark, root, base, f"{work}/{name}"))
    assert jobs.gift_card_usage(spark, f"{work}/gift_card_requests").count() == 0
    assert jobs.customer_rollup_result(spark, f"{work}/status_changes").count() == 0


def test_gift_card_stream_marks_late_rows(spark):
    base = data_dir("odd")
    table = pq.read_table(os.path.join(base, "gift_card_requests.parquet")).sort_by("seq")
    n = table.num_rows
    root = write_parts(table, "gift_card_requests", [(n // 2, n), (0, n // 2)])
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_gift_card_balances(spark, root, base, work, max_files=1))
    rows = jobs.gift_card_balances_result(spark, work).collect()
    assert len(rows) == n and any(r.decision == "late" for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rate_limit_stream_equals_batch_however_late_rows_arrive(spark, folder):
    base = data_dir(folder)
    # Every file has rows of all days, and the last repeats the first.
    root = split_table(base, "request_log", 3)
    files = os.path.join(root, "request_log.parquet")
    shutil.copy(os.path.join(files, "part-000.parquet"), os.path.join(files, "part-003.parquet"))
    restore = staged(root, "request_log", 2)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_rate_limit_audit(spark, root, work, max_files=1))
    restore()
    wait(jobs.start_rate_limit_audit(spark, root, work, max_files=1))
    assert_same_result(jobs.rate_limit_audit_result(spark, work), duck(base), traffic.RATE_LIMIT_AUDIT_SQL)


def test_snapshot_keeps_latest_rows(spark):
    base = data_dir("odd")
    root = split_table(base, "reviews", 3)
    restore = staged(root, "reviews", 2)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_ratings(spark, root, base, work, max_files=1))
    jobs.snapshot_sink(spark, work, jobs.RATINGS_SCHEMA, ["by", "id"])
    restore()
    wait(jobs.start_ratings(spark, root, base, work, max_files=1))
    assert_same_result(jobs.ratings_result(spark, work), duck(base), jobs.STREAM_RATINGS_SQL)


def test_points_stream_equals_batch_when_rows_arrive_in_order(spark):
    from chairside.plans import rewards
    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "points_requests.parquet")).sort_by("seq")
    root = write_parts(table, "points_requests", thirds(table))
    restore = staged(root, "points_requests", 1)
    work = tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_points_ledger(spark, root, work, max_files=1))
    restore()
    wait(jobs.start_points_ledger(spark, root, work, max_files=1))
    got = sorted(spark_rows(jobs.points_ledger_result(spark, work)), key=str)
    want = sorted(spark_rows(rewards.run_points_ledger(spark, base)), key=str)
    assert got == want


def test_balances_are_carried_on_from_the_last_batch_that_wrote_them_all(spark, monkeypatch):
    from chairside.plans import rewards
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 2)
    base = data_dir("sf0.001")
    table = pq.read_table(os.path.join(base, "points_requests.parquet")).sort_by("seq")
    cuts = [table.num_rows * i // 5 for i in range(6)]
    root = write_parts(table, "points_requests", list(zip(cuts, cuts[1:])))
    work = tempfile.mkdtemp(prefix="work-")
    query = jobs.start_points_ledger(spark, root, work, max_files=1)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]  # no call per customer
    got = sorted(spark_rows(jobs.points_ledger_result(spark, work)), key=str)
    assert got == sorted(spark_rows(rewards.run_points_ledger(spark, base)), key=str)


def test_points_stream_decides_repeated_and_late_requests(spark):
    def requests(*rows):
        columns = list(zip(*((seq, 0, 7, kind, points, None, None, None) for seq, kind, points in rows)))
        schema = pq.read_schema(os.path.join(data_dir("sf0.001"), "points_requests.parquet"))
        return pa.table([pa.array(values).cast(field.type) for values, field in zip(columns, schema)], schema=schema)

    table = requests((1, "earn", 10), (5, "earn", 20), (5, "earn", 20), (3, "earn", 40), (6, "earn", 1))
    root, work = write_parts(table, "points_requests", [(0, 3), (3, 5)]), tempfile.mkdtemp(prefix="work-")
    wait(jobs.start_points_ledger(spark, root, work, max_files=1))
    got = sorted((r.seq, r.decision, r.total_points) for r in jobs.points_ledger_result(spark, work).collect())
    assert got == [(1, "accepted", 10), (3, "late", 50), (5, "accepted", 30), (5, "accepted", 50), (6, "accepted", 51)]
