"""Loyalty points: the ordered earn/redeem replay, balances, offers, leaderboards,
history, issued discount codes, points estimates and the wide customer view."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.clock import MICROS_PER_DAY, date_lit, today
from chairside.functions.rules import (DISCOUNT_CODE_VALID_DAYS, ESTIMATE_TIER_BONUS, PREMIUM_BONUS,
                                       REWARD_OFFERS)
from chairside.operators.fold import NEVER, ForwardSearch, Machine, after_each, nullable, replay
from chairside.operators.ordering import page, rank_within
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables, unique_bookings

LEDGER_SCHEMA = ("seq long, customer_id long, decision string, history_points long, total_points long, "
                 "available_points long, redeemed_points long")


BALANCES = ["total_points", "available_points", "redeemed_points"]


class PointsMachine(Machine):
    """One customer's account: total, available and redeemed points, opening at 0 or at the
    balances that come with the rows.
    An earn adds to total and available (negative earns are corrections); a
    redemption needs enough available points and moves them to redeemed.

    Earns are always accepted, so the points earned up to each row are a running
    sum; redemption j passes when points_j - earned_j <= available at the start of
    the run - redeemed so far, a threshold that only falls as redemptions pass."""

    balance = 1

    def prepare(self, pdf):
        has_pre = pdf["pre_reason"].notna().to_numpy()
        kind = pdf["kind"].to_numpy(dtype=object)
        return {"seq": pdf["seq"].to_numpy(dtype=np.int64), "customer_id": pdf["customer_id"].to_numpy(dtype=np.int64),
                "pre": pdf["pre_reason"].to_numpy(dtype=object), "has_pre": has_pre,
                "points": pdf["points"].fillna(0).to_numpy(dtype=np.int64),
                "earn": ~has_pre & (kind == "earn"), "redeem": ~has_pre & (kind == "redeem"),
                "opening": pdf[BALANCES].to_numpy(dtype=np.int64) if BALANCES[0] in pdf else None}

    def outputs(self, n):
        return {"decision": np.empty(n, dtype=object), "history": np.zeros(n, dtype=np.int64),
                "no_history": np.ones(n, dtype=bool), "total": np.empty(n, dtype=np.int64),
                "available": np.empty(n, dtype=np.int64), "redeemed": np.empty(n, dtype=np.int64)}

    def start(self, cols, i):
        return (0, 0, 0) if cols["opening"] is None else tuple(cols["opening"][i].tolist())

    def process(self, state, c, lo, hi, out):
        if hi - lo <= self.short_run:
            return self._loop(state, c, lo, hi, out)
        return self._vector(state, c, lo, hi, out)

    def _loop(self, state, c, lo, hi, out):
        total, available, redeemed = state
        for i in range(lo, hi):
            points = int(c["points"][i])
            if c["has_pre"][i]:
                out["decision"][i] = c["pre"][i]
            elif c["earn"][i]:
                total += points
                available += points
                out["decision"][i], out["history"][i], out["no_history"][i] = "accepted", points, False
            elif points > available:
                out["decision"][i] = "insufficient_points"
            else:
                available -= points
                redeemed += points
                out["decision"][i], out["history"][i], out["no_history"][i] = "accepted", -points, False
            out["total"][i], out["available"][i], out["redeemed"][i] = total, available, redeemed
        return total, available, redeemed

    def _vector(self, state, c, lo, hi, out):
        total, available, redeemed = state
        n = hi - lo
        earn, redeem, points = c["earn"][lo:hi], c["redeem"][lo:hi], c["points"][lo:hi]
        earned = np.cumsum(np.where(earn, points, 0))
        search = ForwardSearch(np.where(redeem, points - earned, NEVER))
        steps, sums, used, pos = [], [], 0, 0
        while True:
            j = search.next(pos, available - used)
            if j < 0:
                break
            used += int(points[j])
            steps.append(j)
            sums.append(used)
            pos = j + 1
        spent = after_each(n, steps, sums, 0)
        passed = np.zeros(n, dtype=bool)
        passed[steps] = True
        decision = np.where(earn | passed, "accepted", "insufficient_points").astype(object)
        has_pre = c["has_pre"][lo:hi]
        decision[has_pre] = c["pre"][lo:hi][has_pre]
        out["decision"][lo:hi] = decision
        out["history"][lo:hi] = np.where(earn, points, -points)
        out["no_history"][lo:hi] = ~(earn | passed)
        out["total"][lo:hi] = total + earned
        out["available"][lo:hi] = available + earned - spent
        out["redeemed"][lo:hi] = redeemed + spent
        return total + int(earned[-1]), available + int(earned[-1]) - used, redeemed + used

    def room(self, state, c, lo, hi, out):
        decision, available = out["decision"][lo:hi], out["available"][lo:hi]
        left = available[c["redeem"][lo:hi] & (decision == "accepted")]
        short = (c["points"][lo:hi] - available)[decision == "insufficient_points"]
        return int(left.min()) if left.size else NEVER, int(short.min()) - 1 if short.size else NEVER

    def finish(self, cols, out):
        return pd.DataFrame({"seq": cols["seq"], "customer_id": cols["customer_id"], "decision": out["decision"],
                             "history_points": nullable(out["history"], out["no_history"]),
                             "total_points": out["total"], "available_points": out["available"],
                             "redeemed_points": out["redeemed"]})


def _valid_pair():
    cond = F.lit(False)
    for points, discount in REWARD_OFFERS:
        cond = cond | ((F.col("points") == points) & (F.col("discount_amount") == F.lit(Decimal(discount))))
    return F.coalesce(cond, F.lit(False))


def checked_points_requests(requests: DataFrame) -> DataFrame:
    """Points requests with the refusal every check that needs no balance gives
    (``pre_reason``): missing points, unknown kind, a redemption that is not an
    offered (points, discount) pair."""
    pre = (F.when(F.col("points").isNull() | (F.col("points") == 0), "missing_field")
           .when(~F.coalesce(F.col("kind").isin("earn", "redeem"), F.lit(False)), "unknown_kind")
           .when((F.col("kind") == "redeem") & ~_valid_pair(), "invalid_pair"))
    return requests.select("seq", "customer_id", "kind", "points", "discount_amount").withColumn("pre_reason", pre)


def points_ledger(requests: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Decision per points request, replayed per customer in seq order, with the
    signed history entry and the balances after the request. Accounts open at 0, or at
    the balances in ``opening`` (customer_id and the three balances).

    Refusals, first that applies: missing field (customer NULL, points NULL or 0),
    kind not exactly 'earn' or 'redeem', a redemption whose (points, discount) is not
    an offered pair, a redemption above the available points.
    """
    rows = checked_points_requests(requests)
    nobody = rows.filter(F.col("customer_id").isNull()).select(
        "seq", "customer_id", F.lit("missing_field").alias("decision"),
        *[F.lit(None).cast("long").alias(c) for c in
          ("history_points", "total_points", "available_points", "redeemed_points")])
    known = rows.filter(F.col("customer_id").isNotNull()).select("seq", "customer_id", "kind", "points", "pre_reason")
    if opening is not None:
        known = known.join(opening, "customer_id", "left").fillna(0, BALANCES)
    return replay(known, "customer_id", "seq", PointsMachine(), LEDGER_SCHEMA).unionByName(nobody)


def final_balances(ledger: DataFrame) -> DataFrame:
    """Balances after each customer's last request."""
    return (ledger.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max_by(F.struct("total_points", "redeemed_points", "available_points"), "seq").alias("b"))
            .select("customer_id", "b.*"))


def ledger_outputs(requests: DataFrame, opening: DataFrame | None = None) -> dict[str, DataFrame]:
    """The replay's decisions and the tables it writes: points history (accepted rows),
    balances per customer, issued discount codes and quarantined refusals."""
    # Written once to the checkpoint folder, so every output reads the same decisions
    # and the replay runs once.
    ledger = points_ledger(requests, opening).checkpoint(eager=True)
    return {"decisions": ledger, "history": points_history(requests, ledger), "balances": final_balances(ledger),
            "codes": issue_discount_codes(requests, ledger),
            "rejects": ledger.filter(F.col("decision") != "accepted").join(requests, ["seq", "customer_id"])
            .withColumnRenamed("decision", "reject_reason")}


def points_history(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted entries at the request time: 'earned' with +points for an earn (negative
    points stay negative, as corrections) or 'redeemed' with -points for a redemption."""
    acc = ledger.filter(F.col("decision") == "accepted").select("seq", "customer_id", "history_points")
    return (acc.join(requests.select("seq", "ts", "kind", "description", "booking_id"), "seq")
            .select("seq", "customer_id",
                    F.when(F.col("kind") == "earn", "earned").otherwise("redeemed").alias("type"),
                    F.col("history_points").alias("points"), "description",
                    F.col("booking_id").alias("reference_id"), F.col("ts").alias("created_at")))


ENTRY_TYPES = ["earned", "bonus", "redeemed", "expired"]


def points_balances(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Balances per customer after booking typed points entries on the stored accounts.

    'earned' and 'bonus' change total and available points (negative ones are
    corrections), 'redeemed' moves the points from available to redeemed, 'expired'
    takes them from available. Identical repeated entries count once, other types not
    at all; a customer's accounts add up, NULL balances are 0, and a first entry opens
    an account. Both sides are summed per customer before they meet.
    """
    def total(column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    stored = accounts.select("customer_id", "total_points", "redeemed_points", "available_points")
    kind, points = F.col("type"), F.coalesce("points", F.lit(0))
    gained = F.when(kind.isin("earned", "bonus"), points).otherwise(0)
    redeemed = F.when(kind == "redeemed", F.abs(points)).otherwise(0)
    lost = F.when(kind == "expired", F.abs(points)).otherwise(0)
    booked = (entries.filter(kind.isin(ENTRY_TYPES)).dropDuplicates()
              .select("customer_id", gained.alias("total_points"), redeemed.alias("redeemed_points"),
                      (gained - redeemed - lost).alias("available_points")))
    return stored.unionByName(booked).groupBy("customer_id").agg(
        *(total(c).alias(c) for c in ("total_points", "redeemed_points", "available_points")))


def points_balance_outputs(accounts: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
    """The updated balances and the quarantined entries of unknown type."""
    unknown = ~F.coalesce(F.col("type").isin(ENTRY_TYPES), F.lit(False))
    return {"accounts": points_balances(accounts, entries), "rejects": entries.filter(unknown)}


POINTS_BALANCES_SQL = """
WITH e AS (SELECT DISTINCT * FROM points_entries WHERE type IN ('earned', 'bonus', 'redeemed', 'expired')),
m AS (
  SELECT customer_id, total_points AS t, redeemed_points AS r, available_points AS a FROM points_accounts
  UNION ALL SELECT customer_id, points, 0, points FROM e WHERE type IN ('earned', 'bonus')
  UNION ALL SELECT customer_id, 0, abs(points), -abs(points) FROM e WHERE type = 'redeemed'
  UNION ALL SELECT customer_id, 0, 0, -abs(points) FROM e WHERE type = 'expired')
SELECT customer_id, CAST(coalesce(sum(t), 0) AS BIGINT) AS total_points, CAST(coalesce(sum(r), 0) AS BIGINT) AS redeemed_points,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS available_points
FROM m GROUP BY customer_id
"""


def rewards_accounts(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Every customer with total, redeemed and available points (0 without an account)."""
    bal = final_balances(points_ledger(requests))
    return (customers.select("customer_id").join(bal, "customer_id", "left")
            .select("customer_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("total_points", "redeemed_points", "available_points")]))


def reward_eligibility(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Each customer against each reward offer: can the available points pay for it."""
    accounts = rewards_accounts(customers, requests)
    offers = F.array(*[F.struct(F.lit(p).cast("bigint").alias("points"),
                                F.lit(Decimal(d)).cast("decimal(18,2)").alias("discount"))
                       for p, d in REWARD_OFFERS])
    return (accounts.select("customer_id", "available_points", F.explode(offers).alias("o"))
            .select("customer_id", "o.points", "o.discount", "available_points",
                    (F.col("available_points") >= F.col("o.points")).alias("can_redeem")))


def rewards_leaderboard(customers: DataFrame, requests: DataFrame, bookings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most total points, with available points and bookings.

    The ranking is taken first; only the bookings of those ``k`` customers are then
    counted (a semi-join against ``k`` ids)."""
    # The k-row page is written once, so the replay behind it runs once for both uses.
    top = page(rewards_accounts(customers, requests), [F.desc("total_points"), "customer_id"], 0, k,
               name="rank").checkpoint(eager=True)
    ids = top.select("customer_id")
    counts = (unique_bookings(bookings.select("booking_id", "customer_id").join(F.broadcast(ids), "customer_id",
                                                                                "left_semi"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("bookings")))
    return (top.join(counts, "customer_id", "left")
            .select("rank", "customer_id", "total_points", "available_points",
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")))


def rewards_stats(requests: DataFrame) -> DataFrame:
    """Points earned and redeemed by accepted requests, accounts with points left and
    discount codes used (issued codes start active, so none are used here).

    The replay runs once: its rows are summed per customer (earned, redeemed and the
    last available balance) and those per-customer rows are summed again, so a
    customer with many requests is pre-aggregated before the final single row.
    """
    ledger = points_ledger(requests).filter(F.col("customer_id").isNotNull())
    accepted = F.col("decision") == "accepted"
    redeem = accepted & (F.col("redeemed_step") > 0)
    stepped = ledger.withColumn(
        "redeemed_step", F.col("redeemed_points") - F.coalesce(
            F.lag("redeemed_points").over(Window.partitionBy("customer_id").orderBy("seq")), F.lit(0)))
    per_customer = stepped.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(accepted & ~(F.col("redeemed_step") > 0), F.col("history_points"))), F.lit(0))
        .alias("earned"),
        F.coalesce(F.sum(F.when(redeem, F.col("redeemed_step"))), F.lit(0)).alias("redeemed"),
        F.max_by("available_points", "seq").alias("available"))
    return per_customer.agg(
        F.coalesce(F.sum("earned"), F.lit(0)).cast("bigint").alias("earned"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).cast("bigint").alias("redeemed"),
        F.count(F.when(F.col("available") > 0, 1)).cast("bigint").alias("active_accounts"),
        F.lit(0).cast("bigint").alias("codes_used"))


def recent_points_history(requests: DataFrame, k: int = 20) -> DataFrame:
    """Each customer's latest ``k`` accepted points entries."""
    hist = points_history(requests, points_ledger(requests))
    ranked = rank_within(hist, ["customer_id"], [F.desc("created_at"), F.desc("seq")], last=k)
    return ranked.select("customer_id", "rank", "seq", "type", "points", "created_at")


def issue_discount_codes(requests: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """One active discount code per accepted redemption, valid for 30 days.

    The code is derived from the request's unique seq, so it is unique and a re-run
    issues the same code."""
    ledger = ledger if ledger is not None else points_ledger(requests)
    acc = (ledger.filter(F.col("decision") == "accepted").select("seq", "customer_id")
           .join(requests.filter(F.col("kind") == "redeem").select("seq", "ts", "points", "discount_amount"), "seq"))
    return acc.select(
        "seq", F.concat(F.lit("PTS-"), F.lpad(F.conv(F.col("seq").cast("string"), 10, 36), 8, "0")).alias("code"),
        "customer_id", "discount_amount", F.col("points").alias("points_used"), F.lit("active").alias("status"),
        F.timestamp_micros(F.unix_micros("ts") + F.lit(DISCOUNT_CODE_VALID_DAYS * MICROS_PER_DAY)).alias("expires_at"))


def estimate_points(bookings: DataFrame, customers: DataFrame, services: DataFrame) -> DataFrame:
    """Estimated points per booking: price x 10 rounded half up, a bonus for the
    stored customer tier, and extra points for a premium service."""
    b = unique_bookings(bookings.select("booking_id", "customer_id", "service_id", "price"))
    rows = (b.join(customers.select("customer_id", "tier"), "customer_id", "left")
            .join(services.select("service_id", "category"), "service_id", "left"))
    bonus = F.lit(0)
    for tier, points in ESTIMATE_TIER_BONUS.items():
        bonus = F.when(F.col("tier") == tier, F.lit(points)).otherwise(bonus)
    premium = F.when(F.col("category") == "premium", F.lit(PREMIUM_BONUS)).otherwise(F.lit(0))
    return rows.select("booking_id", (F.round(F.col("price") * 10, 0) + bonus + premium).cast("bigint").alias("points"))


ESTIMATE_POINTS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, service_id, price FROM bookings)
SELECT b.booking_id,
       CAST(round(b.price * 10, 0) + CASE c.tier WHEN 'VIP' THEN 50 WHEN 'Loyal' THEN 25 WHEN 'Regular' THEN 10 WHEN 'New' THEN 5 ELSE 0 END
            + CASE WHEN s.category = 'premium' THEN 20 ELSE 0 END AS BIGINT) AS points
FROM b LEFT JOIN customers c USING (customer_id) LEFT JOIN services s USING (service_id)
"""


def customer_360(customers: DataFrame, staff: DataFrame, bookings: DataFrame, requests: DataFrame,
                 reviews: DataFrame, as_of=None) -> DataFrame:
    """One wide row per customer: preferred staff name, stored tier and counters,
    available points, next confirmed appointment, bookings and reviews. Every
    per-customer figure is aggregated before it is joined."""
    d = date_lit(today(as_of))
    names = staff.select(F.col("staff_id").alias("preferred_staff_id"), F.col("name").alias("staff_name"))
    points = final_balances(points_ledger(requests)).select("customer_id", "available_points")
    b = unique_bookings(bookings.filter(F.col("customer_id").isNotNull())
                        .select("booking_id", "customer_id", "status", "booking_date"))
    per_booking = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min(F.when((F.col("status") == "confirmed") & (F.col("booking_date") > d), F.col("booking_date")))
        .alias("next_appointment"))
    per_review = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews"))
    return (customers.select("customer_id", "preferred_staff_id", "tier", "visit_count", "total_spent")
            .join(names, "preferred_staff_id", "left")
            .join(points, "customer_id", "left")
            .join(per_booking, "customer_id", "left")
            .join(per_review, "customer_id", "left")
            .select("customer_id", "staff_name", "tier", "visit_count", "total_spent",
                    F.coalesce("available_points", F.lit(0)).cast("bigint").alias("available_points"),
                    "next_appointment",
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def run_points_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Decision per points request; history, balances, codes and refusals are written too."""
    return save_outputs(spark, "points-ledger", ledger_outputs(Tables(spark, base).points_requests), "decisions")


def run_points_balances(spark: SparkSession, base: str) -> DataFrame:
    """Loyalty balances after the waiting points entries are booked."""
    t = Tables(spark, base)
    return save_outputs(spark, "points-balances", points_balance_outputs(t.points_accounts, t.points_entries), "accounts")


def run_rewards_accounts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rewards_accounts(t.customers, t.points_requests)


def run_reward_eligibility(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reward_eligibility(t.customers, t.points_requests)


def run_rewards_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rewards_leaderboard(t.customers, t.points_requests, t.bookings)


def run_rewards_stats(spark: SparkSession, base: str) -> DataFrame:
    return rewards_stats(Tables(spark, base).points_requests)


def run_recent_points_history(spark: SparkSession, base: str) -> DataFrame:
    return recent_points_history(Tables(spark, base).points_requests)


def run_issue_discount_codes(spark: SparkSession, base: str) -> DataFrame:
    return issue_discount_codes(Tables(spark, base).points_requests)


def run_estimate_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return estimate_points(t.bookings, t.customers, t.services)


def run_customer_360(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_360(t.customers, t.staff, t.bookings, t.points_requests, t.reviews)
