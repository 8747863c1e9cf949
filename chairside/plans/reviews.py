"""Reviews: moderation figures, rating averages, listings, pages, admission and moderation.

A review belongs to the service and staff member of its booking. Averages are
always derived from the current reviews (never cached), over approved ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.agg import count_if
from chairside.operators.ordering import page, rank_within
from chairside.plans.maintenance import set_status
from chairside.sources.tables import Tables, unique_bookings_by_key

SCORES = ["rating", "service_rating", "atmosphere_rating", "staff_rating"]
REVIEW_STATUSES = ["approved", "pending", "rejected"]


def _approved(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("status") == "approved")


def _booking_links(bookings: DataFrame) -> DataFrame:
    return unique_bookings_by_key(bookings.select("booking_id", "service_id", "staff_id", "booking_date"))


def _mean_or_zero(col: str) -> Column:
    return F.coalesce(F.sum(col).cast("double") / F.count(col), F.lit(0.0))


def review_stats(reviews: DataFrame) -> DataFrame:
    """Approved count and unrounded mean rating (0 if none), pending count."""
    approved = F.col("status") == "approved"
    return reviews.agg(
        count_if(approved).alias("approved"),
        F.coalesce(F.sum(F.when(approved, F.col("rating"))).cast("double") / count_if(approved), F.lit(0.0))
        .alias("avg_rating"),
        count_if(F.col("status") == "pending").alias("pending"))


REVIEW_STATS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE status = 'approved') AS BIGINT) AS approved,
       COALESCE(CAST(SUM(rating) FILTER (WHERE status = 'approved') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE status = 'approved'), 0), 0.0) AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending
FROM reviews
"""


def rating_distribution(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Approved reviews per star value overall (service_id NULL) and per service."""
    approved = _approved(reviews).select("booking_id", "rating")
    overall = approved.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews")) \
        .select(F.lit(None).cast("bigint").alias("service_id"), "rating", "reviews")
    per_service = (approved.join(_booking_links(bookings).select("booking_id", "service_id"), "booking_id")
                   .groupBy("service_id", "rating").agg(F.count(F.lit(1)).alias("reviews")))
    return overall.unionByName(per_service)


RATING_DISTRIBUTION_SQL = """
WITH a AS (SELECT booking_id, rating FROM reviews WHERE status = 'approved'),
b AS (SELECT DISTINCT booking_id, service_id FROM bookings)
SELECT CAST(NULL AS BIGINT) AS service_id, rating, CAST(COUNT(*) AS BIGINT) AS reviews FROM a GROUP BY rating
UNION ALL
SELECT b.service_id, a.rating, CAST(COUNT(*) AS BIGINT) FROM a JOIN b USING (booking_id) GROUP BY 1, 2
"""


def service_ratings(services: DataFrame, reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per service, inactive too: approved review count, mean rating and mean service
    rating (0 when none), and the rating shown to one decimal, rounded half up."""
    per = (_approved(reviews).select("booking_id", "rating", "service_rating")
           .join(_booking_links(bookings).select("booking_id", "service_id"), "booking_id")
           .groupBy("service_id")
           .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("rating_sum"),
                _mean_or_zero("rating").alias("avg_rating"),
                _mean_or_zero("service_rating").alias("avg_service_rating")))
    # Half up in whole numbers, so that nothing is rounded before.
    tenths = F.expr("(20 * rating_sum + reviews) div (2 * reviews)")
    return (services.select("service_id").join(per, "service_id", "left")
            .select("service_id", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
                    F.coalesce("avg_service_rating", F.lit(0.0)).alias("avg_service_rating"),
                    F.coalesce(tenths / 10, F.lit(0)).cast("decimal(3,1)").alias("rating_display")))


SERVICE_RATINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id FROM bookings),
p AS (SELECT b.service_id, COUNT(*) AS n, SUM(r.rating) AS s, CAST(SUM(r.rating) AS DOUBLE) / COUNT(r.rating) AS avg_rating,
             CAST(SUM(r.service_rating) AS DOUBLE) / COUNT(r.service_rating) AS avg_service_rating
      FROM reviews r JOIN b USING (booking_id) WHERE r.status = 'approved' GROUP BY b.service_id)
SELECT s.service_id, CAST(COALESCE(p.n, 0) AS BIGINT) AS reviews, COALESCE(p.avg_rating, 0.0) AS avg_rating,
       COALESCE(p.avg_service_rating, 0.0) AS avg_service_rating,
       CAST(COALESCE(floor((20 * p.s + p.n) / (2 * p.n)) / 10, 0) AS DECIMAL(3,1)) AS rating_display
FROM services s LEFT JOIN p USING (service_id)
"""


def staff_ratings(staff: DataFrame, reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per staff member, inactive too: approved review count and the mean of each of the
    four scores over its non-NULL values (0 when none)."""
    per = (_approved(reviews).select("booking_id", *SCORES)
           .join(_booking_links(bookings).select("booking_id", "staff_id"), "booking_id")
           .groupBy("staff_id")
           .agg(F.count(F.lit(1)).alias("reviews"), *[_mean_or_zero(s).alias(f"avg_{s}") for s in SCORES]))
    return (staff.select("staff_id").join(per, "staff_id", "left")
            .select("staff_id", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    *[F.coalesce(f"avg_{s}", F.lit(0.0)).alias(f"avg_{s}") for s in SCORES]))


STAFF_RATINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, staff_id FROM bookings),
p AS (SELECT b.staff_id, COUNT(*) AS n,
             CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS a1, CAST(SUM(service_rating) AS DOUBLE) / COUNT(service_rating) AS a2,
             CAST(SUM(atmosphere_rating) AS DOUBLE) / COUNT(atmosphere_rating) AS a3, CAST(SUM(staff_rating) AS DOUBLE) / COUNT(staff_rating) AS a4
      FROM reviews r JOIN b USING (booking_id) WHERE r.status = 'approved' GROUP BY b.staff_id)
SELECT s.staff_id, CAST(COALESCE(p.n, 0) AS BIGINT) AS reviews, COALESCE(a1, 0.0) AS avg_rating,
       COALESCE(a2, 0.0) AS avg_service_rating, COALESCE(a3, 0.0) AS avg_atmosphere_rating, COALESCE(a4, 0.0) AS avg_staff_rating
FROM staff s LEFT JOIN p USING (staff_id)
"""


def _with_names(rows: DataFrame, services: DataFrame, staff: DataFrame) -> DataFrame:
    return (rows.join(services.select("service_id", F.col("name").alias("service_name")), "service_id")
            .join(staff.select("staff_id", F.col("name").alias("staff_name")), "staff_id"))


def customer_reviews(reviews: DataFrame, bookings: DataFrame, services: DataFrame, staff: DataFrame) -> DataFrame:
    """Every review of any status whose booking, service and staff exist, with names and
    booking date, ranked newest first within its customer."""
    rows = reviews.select("review_id", "customer_id", "booking_id", "rating", "status", "created_at") \
        .join(_booking_links(bookings), "booking_id")
    ranked = rank_within(_with_names(rows, services, staff), ["customer_id"],
                         [F.desc("created_at"), F.desc("review_id")])
    return ranked.select("review_id", "customer_id", "rank", "rating", "status", "created_at", "service_name",
                         "staff_name", "booking_date")


CUSTOMER_REVIEWS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, staff_id, booking_date FROM bookings)
SELECT r.review_id, r.customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.customer_id ORDER BY r.created_at DESC, r.review_id DESC) AS INTEGER) AS rank,
       r.rating, r.status, r.created_at, sv.name AS service_name, st.name AS staff_name, b.booking_date
FROM reviews r JOIN b USING (booking_id) JOIN services sv ON sv.service_id = b.service_id JOIN staff st ON st.staff_id = b.staff_id
"""


def review_queue(reviews: DataFrame, customers: DataFrame, bookings: DataFrame, services: DataFrame,
                 staff: DataFrame, status: str = "approved", rating: int | None = None, page_no: int = 1,
                 limit: int = 20) -> DataFrame:
    """One moderation page of reviews of a status, newest first, with reviewer, service
    and staff names; the total ignores the rating filter (as the admin page does).

    The candidates (reviews whose customer, booking, service and staff exist) are
    reduced to ids, rating and time and written once; the total and the page both read
    them, and names are joined to the page's rows only.
    """
    candidates = (reviews.filter(F.col("status") == status)
                  .select("review_id", "customer_id", "booking_id", "rating", "created_at")
                  .join(customers.select("customer_id"), "customer_id", "left_semi")
                  .join(_booking_links(bookings).select("booking_id", "service_id", "staff_id"), "booking_id")
                  .join(services.select("service_id"), "service_id", "left_semi")
                  .join(staff.select("staff_id"), "staff_id", "left_semi")
                  .checkpoint(eager=True))
    total = candidates.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint"))
    shown = candidates if rating is None else candidates.filter(F.col("rating") == rating)
    top = page(shown, [F.desc("created_at"), F.desc("review_id")], (page_no - 1) * limit, limit)
    named = (top.join(customers.select("customer_id", "first_name"), "customer_id")
             .join(services.select("service_id", F.col("name").alias("service_name")), "service_id")
             .join(staff.select("staff_id", F.col("name").alias("staff_name")), "staff_id"))
    return (named.crossJoin(F.broadcast(total))
            .select("position", "review_id", "rating", "first_name", "service_name", "staff_name", "created_at",
                    "total", "pages"))


REVIEW_QUEUE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, staff_id FROM bookings),
c AS (SELECT r.review_id, r.rating, cu.first_name, sv.name AS service_name, st.name AS staff_name, r.created_at
      FROM reviews r JOIN customers cu USING (customer_id) JOIN b USING (booking_id)
      JOIN services sv ON sv.service_id = b.service_id JOIN staff st ON st.staff_id = b.staff_id
      WHERE r.status = 'approved')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, review_id DESC) AS INTEGER) AS position, *,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM c) AS total, (SELECT CAST(ceil(COUNT(*) / 20.0) AS BIGINT) FROM c) AS pages
FROM c ORDER BY created_at DESC, review_id DESC LIMIT 20
"""


def service_review_pages(reviews: DataFrame, customers: DataFrame, bookings: DataFrame, page_no: int = 1,
                         limit: int = 10) -> DataFrame:
    """For every service, one page of approved reviews, newest first, with reviewer
    name and tier and the booking date; page_rows is the page's row count."""
    lo, hi = (page_no - 1) * limit + 1, page_no * limit
    rows = (_approved(reviews).select("review_id", "customer_id", "booking_id", "rating", "comment", "created_at")
            .join(customers.select("customer_id", "first_name", "tier"), "customer_id")
            .join(_booking_links(bookings).select("booking_id", "service_id", "booking_date"), "booking_id"))
    ranked = rank_within(rows, ["service_id"], [F.desc("created_at"), F.desc("review_id")], name="position",
                         first=lo, last=hi)
    # The ranked rows are already partitioned by service, so this count adds no shuffle.
    counted = ranked.withColumn("page_rows", F.count(F.lit(1)).over(Window.partitionBy("service_id")))
    return (counted
            .select("service_id", F.col("position").cast("int"), "review_id", "rating", "comment", "first_name", "tier",
                    "booking_date", "page_rows"))


SERVICE_REVIEW_PAGES_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, booking_date FROM bookings),
r AS (SELECT b.service_id, CAST(ROW_NUMBER() OVER (PARTITION BY b.service_id ORDER BY r.created_at DESC, r.review_id DESC) AS INTEGER) AS position,
             r.review_id, r.rating, r.comment, c.first_name, c.tier, b.booking_date
      FROM reviews r JOIN customers c USING (customer_id) JOIN b USING (booking_id) WHERE r.status = 'approved'),
p AS (SELECT * FROM r WHERE position <= 10)
SELECT p.*, CAST(COUNT(*) OVER (PARTITION BY service_id) AS BIGINT) AS page_rows FROM p
"""


def staff_review_pages(reviews: DataFrame, customers: DataFrame, bookings: DataFrame, services: DataFrame,
                       page_no: int = 1, limit: int = 10) -> DataFrame:
    """For every staff member, one page of approved reviews, newest first, with
    reviewer name, service name and booking date."""
    lo, hi = (page_no - 1) * limit + 1, page_no * limit
    rows = (_approved(reviews).select("review_id", "customer_id", "booking_id", "rating", "comment", "created_at")
            .join(customers.select("customer_id", "first_name"), "customer_id")
            .join(_booking_links(bookings), "booking_id")
            .join(services.select("service_id", F.col("name").alias("service_name")), "service_id"))
    ranked = rank_within(rows, ["staff_id"], [F.desc("created_at"), F.desc("review_id")], name="position",
                         first=lo, last=hi)
    return ranked.select("staff_id", F.col("position").cast("int"), "review_id", "rating", "comment", "first_name",
                         "service_name", "booking_date")


STAFF_REVIEW_PAGES_SQL = """
WITH b AS (SELECT DISTINCT booking_id, service_id, staff_id, booking_date FROM bookings),
r AS (SELECT b.staff_id, CAST(ROW_NUMBER() OVER (PARTITION BY b.staff_id ORDER BY r.created_at DESC, r.review_id DESC) AS INTEGER) AS position,
             r.review_id, r.rating, r.comment, c.first_name, s.name AS service_name, b.booking_date
      FROM reviews r JOIN customers c USING (customer_id) JOIN b USING (booking_id) JOIN services s ON s.service_id = b.service_id
      WHERE r.status = 'approved')
SELECT * FROM r WHERE position <= 10
"""


def admit_reviews(reviews: DataFrame, submissions: DataFrame) -> DataFrame:
    """Validate submitted reviews against the stored ones.

    A submission needs a customer, a booking and a rating; every score given must be
    1-5; a booking holds at most one review, so a booking already reviewed refuses
    it and among valid submissions for one booking the first by seq wins. Admitted
    reviews are stored 'approved'. Returns every submission with ``decision`` and,
    for admitted ones, the stored review row's columns.
    """
    def score_ok(c):
        return F.col(c).isNull() | F.col(c).between(1, 5)
    missing = F.col("customer_id").isNull() | F.col("booking_id").isNull() | F.col("rating").isNull() \
        | (F.col("rating") == 0)
    bad = ~(score_ok("rating") & score_ok("service_rating") & score_ok("atmosphere_rating") & score_ok("staff_rating"))
    taken = reviews.select("booking_id").distinct().withColumn("_taken", F.lit(True))
    checked = (submissions.join(taken, "booking_id", "left")
               .withColumn("pre", F.when(missing, "missing_field").when(bad, "invalid_score")
                           .when(F.col("_taken"), "already_reviewed")))
    firsts = (checked.filter(F.col("pre").isNull()).groupBy("booking_id").agg(F.min("seq").alias("seq"))
              .withColumn("_first", F.lit(True)))
    decided = checked.join(firsts, ["booking_id", "seq"], "left").withColumn(
        "decision", F.coalesce("pre", F.when(F.col("_first"), "accepted").otherwise("duplicate_booking")))
    return decided.select("seq", "customer_id", "booking_id", *SCORES, "comment", "decision",
                          F.when(F.col("decision") == "accepted", F.lit("approved")).alias("status"),
                          F.col("ts").alias("created_at"))


def set_review_status(reviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply moderation patches (seq, ts, review_id, status): the status must be one
    of approved, pending, rejected; the last valid patch per review wins and stamps
    updated_at with its time; patches for unknown reviews change nothing."""
    return set_status(reviews, "review_id", decisions, "status", REVIEW_STATUSES)


def run_review_stats(spark: SparkSession, base: str) -> DataFrame:
    return review_stats(Tables(spark, base).reviews)


def run_rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rating_distribution(t.reviews, t.bookings)


def run_service_ratings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return service_ratings(t.services, t.reviews, t.bookings)


def run_staff_ratings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return staff_ratings(t.staff, t.reviews, t.bookings)


def run_customer_reviews(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_reviews(t.reviews, t.bookings, t.services, t.staff)


def run_review_queue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return review_queue(t.reviews, t.customers, t.bookings, t.services, t.staff)


def run_service_review_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return service_review_pages(t.reviews, t.customers, t.bookings)


def run_staff_review_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return staff_review_pages(t.reviews, t.customers, t.bookings, t.services)
