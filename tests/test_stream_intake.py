"""The intake stream against the batch intake, over several batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from chairside.plans.intake import intake_outputs
from chairside.sources.tables import Tables
from chairside.sources.versions import read_batches
from chairside.streaming import intake
from tests.support import data_dir, spark_rows
from tests.test_streaming import staged, thirds, write_parts


def requests_in(folder):
    return pq.read_table(os.path.join(data_dir(folder), "booking_requests.parquet")).sort_by("seq")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_batch_over_batches_and_a_restart(spark, folder):
    base, table = data_dir(folder), requests_in(folder)
    root, work = write_parts(table, "booking_requests", thirds(table)), tempfile.mkdtemp(prefix="work-")
    restore = staged(root, "booking_requests", 2)
    intake.start_booking_intake(spark, root, base, work, max_files=1).awaitTermination()
    restore()
    intake.start_booking_intake(spark, root, base, work, max_files=1).awaitTermination()

    t = Tables(spark, base)
    batch = intake_outputs(t.booking_requests, t.slots, t.customers, t.bookings, t.services)
    columns = ["seq", "decision", "slot_id", "new_customer"]
    got = intake.booking_intake_result(spark, work)
    assert sorted(spark_rows(got.select(columns)), key=str) == sorted(spark_rows(batch["decisions"].select(columns)), key=str)
    assert sorted(spark_rows(intake.current_slots(spark, work, base))) == sorted(spark_rows(batch["slots"]))
    person = ["first_name", "last_name", "phone", "email", "total_bookings"]
    assert (sorted(spark_rows(intake.current_customers(spark, work, base).select(person)), key=str)
            == sorted(spark_rows(batch["customers"].select(person)), key=str))
    ids = [r.booking_id for r in got.filter("booking_id is not null").collect()]
    known = {r.booking_id for r in t.bookings.select("booking_id").collect()}
    assert ids and len(set(ids)) == len(ids) and known.isdisjoint(ids)
    rejects = read_batches(spark, f"{work}/rejects", "seq long, reject_reason string")
    assert rejects.count() == got.filter("decision != 'accepted'").count()


def test_a_late_request_is_decided_when_it_comes(spark):
    base, table = data_dir("sf0.001"), requests_in("sf0.001")
    n = table.num_rows
    root, work = write_parts(table, "booking_requests", [(n // 2, n), (0, n // 2)]), tempfile.mkdtemp(prefix="work-")
    intake.start_booking_intake(spark, root, base, work, max_files=1).awaitTermination()
    rows = intake.booking_intake_result(spark, work)
    assert rows.count() == n
    taken = rows.filter("decision = 'accepted'")
    assert taken.select("slot_id").distinct().count() == taken.count() > 0
