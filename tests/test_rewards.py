import os
from decimal import Decimal

import pandas as pd
import pytest

from chairside.plans import rewards as r
from tests.support import assert_same_result, data_dir, duck

OFFERS = {(100, Decimal("5.00")), (200, Decimal("12.00")), (500, Decimal("35.00")), (1000, Decimal("80.00"))}


def brute_force_points(base):
    """Replays every points request one at a time in seq order over plain Python dicts."""
    reqs = pd.read_parquet(os.path.join(base, "points_requests.parquet")).sort_values("seq")
    accounts, out = {}, {}
    for q in reqs.itertuples():
        cid = None if pd.isna(q.customer_id) else int(q.customer_id)
        pts = None if pd.isna(q.points) else int(q.points)
        disc = None if q.discount_amount is None or pd.isna(q.discount_amount) else Decimal(q.discount_amount)
        if cid is None:
            out[q.seq] = (None, "missing_field", None, None, None, None)
            continue
        acct = accounts.setdefault(cid, [0, 0, 0])
        hist = None
        if not pts:
            d = "missing_field"
        elif q.kind not in ("earn", "redeem"):
            d = "unknown_kind"
        elif q.kind == "earn":
            d, hist = "accepted", pts
            acct[0] += pts
            acct[1] += pts
        elif (pts, disc) not in OFFERS:
            d = "invalid_pair"
        elif pts > acct[1]:
            d = "insufficient_points"
        else:
            d, hist = "accepted", -pts
            acct[1] -= pts
            acct[2] += pts
        out[q.seq] = (cid, d, hist, acct[0], acct[1], acct[2])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_points_ledger_matches_brute_force(spark, folder):
    base = data_dir(folder)
    got = {x.seq: (x.customer_id, x.decision, x.history_points, x.total_points, x.available_points,
                   x.redeemed_points) for x in r.run_points_ledger(spark, base).collect()}
    want = brute_force_points(base)
    assert got == want
    assert {v[1] for v in want.values()} >= {"accepted", "invalid_pair", "insufficient_points"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_points_reports_agree_with_ledger(spark, folder):
    base = data_dir(folder)
    want = brute_force_points(base)
    final = {}
    for seq in sorted(want):
        cid, _, _, tot, avail, red = want[seq]
        if cid is not None:
            final[cid] = (tot, red, avail)
    accounts = {x.customer_id: (x.total_points, x.redeemed_points, x.available_points)
                for x in r.run_rewards_accounts(spark, base).collect()}
    customers = pd.read_parquet(os.path.join(base, "customers.parquet"))
    assert set(accounts) == set(customers.customer_id)
    for cid, bal in accounts.items():
        assert bal == final.get(cid, (0, 0, 0))
        assert bal[0] - bal[1] == bal[2]
    stats = r.run_rewards_stats(spark, base).collect()[0]
    kinds = pd.read_parquet(os.path.join(base, "points_requests.parquet")).set_index("seq")["kind"].to_dict()
    redeems = [v for seq, v in want.items() if v[1] == "accepted" and kinds[seq] == "redeem"]
    earns = [v for seq, v in want.items() if v[1] == "accepted" and kinds[seq] == "earn"]
    assert stats.redeemed == sum(-v[2] for v in redeems)
    assert stats.earned == sum(v[2] for v in earns)
    assert stats.active_accounts == sum(1 for v in final.values() if v[2] > 0)
    codes = r.run_issue_discount_codes(spark, base).collect()
    assert len(codes) == len({c.code for c in codes}) == len(redeems)
    elig = r.run_reward_eligibility(spark, base).collect()
    assert len(elig) == 4 * len(customers)
    hist = r.run_recent_points_history(spark, base).collect()
    assert max(h.rank for h in hist) <= 20


def test_leaderboard_orders_by_points_then_id(spark):
    base = data_dir("sf0.01")
    rows = r.run_rewards_leaderboard(spark, base).collect()
    keys = [(-x.total_points, x.customer_id) for x in rows]
    assert keys == sorted(keys) and [x.rank for x in rows] == list(range(1, 21))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimate_points_sql(spark, folder):
    base = data_dir(folder)
    assert_same_result(r.run_estimate_points(spark, base), duck(base), r.ESTIMATE_POINTS_SQL)


def test_customer_360_one_row_per_customer(spark):
    base = data_dir("odd")
    rows = r.run_customer_360(spark, base).collect()
    customers = pd.read_parquet(os.path.join(base, "customers.parquet"))
    assert sorted(x.customer_id for x in rows) == sorted(customers.customer_id)


def test_negative_earn_is_an_earned_entry(spark):
    from datetime import datetime
    df = spark.createDataFrame([(1, datetime(2024, 1, 1), 5, "earn", 300, None), (2, datetime(2024, 1, 2), 5, "earn", -50, None),
                                (3, datetime(2024, 1, 3), 5, "redeem", 200, Decimal("12.00"))],
                               "seq long, ts timestamp, customer_id long, kind string, points long, "
                               "discount_amount decimal(18,2)").selectExpr(
        "*", "CAST(NULL AS BIGINT) AS booking_id", "CAST(NULL AS STRING) AS description")
    hist = {x.seq: (x.type, x.points, x.rank) for x in r.recent_points_history(df).collect()}
    assert hist == {1: ("earned", 300, 3), 2: ("earned", -50, 2), 3: ("redeemed", -200, 1)}
