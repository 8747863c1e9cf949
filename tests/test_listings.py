import pytest

from chairside.plans import bookings as b
from chairside.plans import catalog as c
from chairside.plans import slots as s
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (c.run_service_catalog, c.SERVICE_CATALOG_SQL),
    (c.run_staff_directory, c.STAFF_DIRECTORY_SQL),
    (c.run_table_counts, c.TABLE_COUNTS_SQL),
    (s.run_slot_list, s.SLOT_LIST_SQL),
    (s.run_available_dates, s.AVAILABLE_DATES_SQL),
    (s.run_slot_grid, s.SLOT_GRID_SQL),
    (b.run_booking_list, b.BOOKING_LIST_SQL),
    (b.run_day_schedule, b.DAY_SCHEDULE_SQL),
    (b.run_staff_booking_counts, b.STAFF_BOOKING_COUNTS_SQL),
    (b.run_top_services, b.TOP_SERVICES_SQL),
    (b.run_top_staff, b.TOP_STAFF_SQL),
    (b.run_priced_bookings, b.PRICED_BOOKINGS_SQL),
    (b.run_customer_booking_history, b.CUSTOMER_BOOKING_HISTORY_SQL),
    (b.run_resolve_booking_customers, b.RESOLVE_BOOKING_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


def test_position_is_dense_across_many_partitions(spark):
    from chairside.operators.ordering import with_position
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS k")
    out = with_position(df, ["k", "id"], partitions=13).collect()
    got = sorted((r.position, r.k, r.id) for r in out)
    want = [(i + 1, k, x) for i, (k, x) in enumerate(sorted((x % 7, x) for x in range(5000)))]
    assert got == want


def test_generate_slots_skips_sundays_existing_and_reversed_ranges(spark):
    from datetime import date
    slots = spark.createDataFrame([(1, 7, date(2024, 2, 19), "09:00", False)],
                                  "slot_id long, staff_id long, slot_date date, slot_time string, is_booked boolean")
    ranges = spark.createDataFrame(
        [(7, date(2024, 2, 17), date(2024, 2, 19), ["09:00", "09:00", "10:00"], True),
         (8, date(2024, 2, 18), date(2024, 2, 18), ["11:00"], False),
         (9, date(2024, 2, 18), date(2024, 2, 18), ["11:00"], None),
         (9, date(2024, 3, 2), date(2024, 3, 1), ["11:00"], False)],
        "staff_id long, from_date date, to_date date, times array<string>, skip_sunday boolean")
    out = sorted(tuple(r) for r in s.generate_slots(slots, ranges).collect())
    assert out == [(7, date(2024, 2, 17), "09:00", False), (7, date(2024, 2, 17), "10:00", False),
                   (7, date(2024, 2, 19), "10:00", False), (8, date(2024, 2, 18), "11:00", False)]


def test_remove_free_slots_keeps_booked(spark):
    from datetime import date
    slots = spark.createDataFrame(
        [(1, 7, date(2024, 2, 19), "09:00", False), (2, 7, date(2024, 2, 19), "10:00", True),
         (3, 7, date(2024, 2, 20), "09:00", False), (4, 8, date(2024, 2, 20), "09:00", True)],
        "slot_id long, staff_id long, slot_date date, slot_time string, is_booked boolean")
    req = spark.createDataFrame([(None, 7, date(2024, 2, 19)), (4, None, None), (3, None, None)],
                                "slot_id long, staff_id long, slot_date date")
    kept = sorted(r.slot_id for r in s.remove_free_slots(slots, req).collect())
    assert kept == [2, 4]
