import random
from datetime import date, timedelta

import pytest

from chairside.plans import overlaps
from tests.support import assert_same_result, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_equals_a_join_of_all_pairs(spark, folder):
    base = data_dir(folder)
    assert_same_result(overlaps.run_booking_overlaps(spark, base), duck(base), overlaps.BOOKING_OVERLAPS_SQL)


def test_one_busy_staff_member(spark):
    """Made-up bookings, nearly all of one person, with services of every length, past midnight too."""
    rng = random.Random(3)
    durations = {1: 15, 2: 30, 3: 600, 4: None, 5: 0, 6: 3000}
    rows = [(i, 1 if rng.random() < 0.95 else 2, rng.randint(1, 7), date(2024, 1, 1) + timedelta(rng.randrange(20)),
             f"{rng.randrange(24)}:{rng.choice(['00', '30', '45'])}", rng.choice(["confirmed", "cancelled", "completed"]))
            for i in range(1500)]
    rows += [rows[0], (9000, 1, 1, date(2024, 1, 1), "25:00", "confirmed"), (9001, 1, 1, date(2024, 1, 1), None, "confirmed")]
    bookings = spark.createDataFrame(rows, "booking_id long, staff_id long, service_id long, booking_date date, booking_time string, status string")
    services = spark.createDataFrame(list(durations.items()), "service_id long, duration int")
    spans = {}
    for i, staff, service, day, time, status in rows[:1500]:
        if status != "cancelled":
            hour, minute = map(int, time.split(":"))
            start = day.toordinal() * 1440 + hour * 60 + minute
            spans[i] = staff, start, start + (durations.get(service) or 30)
    expected = {}
    for i, (staff, start, end) in spans.items():
        others = [o[1] for j, o in spans.items() if j != i and o[0] == staff and o[1] < end and start < o[2]]
        if others:
            expected[i] = len(others), others.count(start)
    got = {r.booking_id: (r.clashes, r.same_start) for r in overlaps.booking_overlaps(bookings, services).collect()}
    assert got == expected
