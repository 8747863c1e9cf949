import os
import tempfile
from datetime import date

import pandas as pd

from chairside.sources import audit, dialects, snapshot
from chairside.sources.tables import Tables
from tests.support import data_dir


def test_audit_counts_match_pandas_on_odd_tables(spark):
    base = data_dir("odd")
    counts = {(r.table, r.rule): r.violations for r in audit.run_raw_load_audit(spark, base).collect()}
    bookings = pd.read_parquet(os.path.join(base, "bookings.parquet"))
    dup_ids = bookings.booking_id.duplicated(keep=False).sum()
    assert counts[("bookings", "unique:booking_id")] == dup_ids
    bad_status = (~bookings.status.isin(["confirmed", "completed", "cancelled", "no-show"])).sum()
    assert counts[("bookings", "check:status_enum")] == bad_status
    changes = pd.read_parquet(os.path.join(base, "status_changes.parquet"))
    unknown = (~changes.booking_id.isin(bookings.booking_id)).sum()
    assert counts[("status_changes", "foreign_key:booking_id")] == unknown
    customers = pd.read_parquet(os.path.join(base, "customers.parquet"))
    phones = customers.phone.dropna()
    assert counts[("customers", "unique:phone")] == phones.duplicated(keep=False).sum()
    assert all(v >= 0 for v in counts.values())
    q = audit.quarantine(audit.load_all(spark, base), "gift_card_requests").collect()
    assert q and all(len(r.violations) > 0 for r in q)


def test_snapshot_replaces_only_its_date(spark):
    df = spark.createDataFrame([(1, "confirmed"), (1, "confirmed"), (2, "completed")], "booking_id long, status string")
    target = os.path.join(tempfile.mkdtemp(prefix="snap-"), "bookings")
    snapshot.export_snapshot(df, target, date(2024, 1, 18))
    snapshot.export_snapshot(df, target, date(2024, 1, 19))
    again = snapshot.export_snapshot(df.limit(1), target, date(2024, 1, 19))
    assert again.count() == 1
    whole = spark.read.parquet(target)
    assert sorted((str(r.snapshot_date), r.n) for r in whole.groupBy("snapshot_date").count()
                  .withColumnRenamed("count", "n").collect()) == [("2024-01-18", 3), ("2024-01-19", 1)]


def test_snapshot_job_keeps_repeated_rows(spark):
    base = data_dir("odd")
    out = snapshot.run_snapshot_export(spark, base)
    assert out.count() == len(pd.read_parquet(os.path.join(base, "bookings.parquet")))


def test_evolve_adds_only_missing_columns(spark):
    t = Tables(spark, data_dir("odd"))
    old = t.customers.drop("birthday", "total_spent", "total_paid")
    new = dialects.evolve_schema(old, "customers")
    assert set(new.columns) == set(t.customers.columns)
    row = new.agg({"total_spent": "max", "total_paid": "min"}).collect()[0]
    assert row[0] == 0 and row[1] == 0
    same = dialects.evolve_schema(t.bookings, "bookings")
    assert same.columns == t.bookings.columns


def test_read_table_in_other_formats(spark):
    from chairside.sources.tables import read_table
    t = Tables(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="formats-")
    t.services.write.option("header", "true").csv(os.path.join(root, "services.csv"))
    t.services.write.json(os.path.join(root, "services.json"))
    for fmt in ("csv", "json"):
        df = read_table(spark, root, "services", fmt)
        assert df.schema == t.services.schema
        assert sorted(r.service_id for r in df.collect()) == sorted(r.service_id for r in t.services.collect())


def test_month_partitioned_bookings_give_the_same_reports_and_prune(spark):
    import contextlib
    import io

    from chairside.plans import bookings as b
    from chairside.plans import revenue as r
    from chairside.sources.layout import write_by_month
    from tests.support import spark_rows
    base = data_dir("odd")
    root = tempfile.mkdtemp(prefix="bymonth-")
    t = Tables(spark, base)
    write_by_month(t.bookings, os.path.join(root, "bookings.parquet"), "booking_date")
    stored = Tables(spark, root).bookings
    assert "booking_date_month" in stored.columns
    for job in (r.revenue_monthly, r.revenue_last_7_days, r.discount_summary, r.top_deal_times,
                lambda x: b.day_schedule(x, t.staff, t.services),
                lambda x: b.priced_bookings(x, t.services, t.customers)):
        assert sorted(spark_rows(job(stored))) == sorted(spark_rows(job(t.bookings)))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        r.revenue_monthly(stored).explain()
    import re
    assert re.search(r"PartitionFilters: \[[^\]]*booking_date_month[^\]]*2023-01", buf.getvalue())


def test_conform_two_dialects(spark):
    from datetime import date, datetime
    from decimal import Decimal
    # Made-up bookings, customers and phones for the test.
    snake = spark.createDataFrame(
        [(1, "BK1", 3, 2, "2024-01-05", "10:00", "Al", "", "+49 1", "", "", "confirmed", "2024-01-01 10:00:00")],
        "id long, booking_ref string, nailer_id long, service_id long, date string, time string, "
        "customer_first string, customer_last string, customer_phone string, customer_email string, note string, "
        "status string, created_at string")
    camel = spark.createDataFrame(
        [(2, 7, 3, 2, "2024-01-06", "11:00", Decimal("40.00"), Decimal("45.00"), Decimal("5.00"), "loyal",
          None, "completed", "vip", "2024-01-02 10:00:00", "2024-01-02 10:00:00")],
        "id long, customerId long, nailerId long, serviceId long, date string, time string, price decimal(18,2), "
        "originalPrice decimal(18,2), discountAmount decimal(18,2), discountReason string, finalPrice decimal(18,2), "
        "status string, notes string, createdAt string, updatedAt string")
    people = spark.createDataFrame([(11, "+49 1"), (10, "+49 1"), (12, "+49 2")], "customer_id long, phone string")
    services = spark.createDataFrame([(2, Decimal("45.00"))], "service_id long, price decimal(18,2)")
    out = {r.booking_id: r for r in dialects.conform_schemas(snake, camel, people, services).collect()}
    assert (out[1].customer_id, out[1].price, out[1].staff_id, out[1].source) == (10, Decimal("45.00"), 3, "snake_case")
    assert out[1].booking_date == date(2024, 1, 5) and out[1].created_at == datetime(2024, 1, 1, 10)
    assert (out[2].customer_id, out[2].price, out[2].original_price, out[2].note, out[2].source) == \
        (7, Decimal("40.00"), Decimal("45.00"), "vip", "camel_case")
