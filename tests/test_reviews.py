from datetime import datetime

import pytest

from chairside.plans import reviews as v
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (v.run_review_stats, v.REVIEW_STATS_SQL),
    (v.run_rating_distribution, v.RATING_DISTRIBUTION_SQL),
    (v.run_service_ratings, v.SERVICE_RATINGS_SQL),
    (v.run_staff_ratings, v.STAFF_RATINGS_SQL),
    (v.run_customer_reviews, v.CUSTOMER_REVIEWS_SQL),
    (v.run_review_queue, v.REVIEW_QUEUE_SQL),
    (v.run_service_review_pages, v.SERVICE_REVIEW_PAGES_SQL),
    (v.run_staff_review_pages, v.STAFF_REVIEW_PAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


SUB_COLS = ("seq long, ts timestamp, customer_id long, booking_id long, rating int, service_rating int, "
            "atmosphere_rating int, staff_rating int, comment string")


def test_admit_reviews_first_valid_wins(spark):
    stored = spark.createDataFrame([(1, 100)], "review_id long, booking_id long")
    t = datetime(2024, 1, 2)
    subs = spark.createDataFrame([
        (1, t, 5, 100, 4, None, None, None, "again"),        # booking already reviewed
        (2, t, 5, 200, 6, None, None, None, "bad"),          # score out of range
        (3, t, 5, 200, 5, 0, None, None, "bad"),             # a given score of 0
        (4, t, 5, 200, 4, 5, 5, 5, "ok"),
        (5, t, 5, 200, 3, None, None, None, "second"),
        (6, t, None, 300, 3, None, None, None, "nobody"),
    ], SUB_COLS)
    out = {r.seq: r.decision for r in v.admit_reviews(stored, subs).collect()}
    assert out == {1: "already_reviewed", 2: "invalid_score", 3: "invalid_score", 4: "accepted",
                   5: "duplicate_booking", 6: "missing_field"}


def test_set_review_status_last_valid_wins(spark):
    stored = spark.createDataFrame([(1, "pending", datetime(2024, 1, 1))],
                                   "review_id long, status string, updated_at timestamp")
    patches = spark.createDataFrame([(1, datetime(2024, 1, 3), 1, "approved"), (2, datetime(2024, 1, 2), 1, "Rejected"),
                                     (3, datetime(2024, 1, 4), 9, "rejected")],
                                    "seq long, ts timestamp, review_id long, status string")
    out = v.set_review_status(stored, patches).collect()
    assert [(r.review_id, r.status, r.updated_at) for r in out] == [(1, "approved", datetime(2024, 1, 3))]
