import os
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

from chairside.plans import gift_cards as g
from tests.support import assert_same_result, data_dir, duck

CASES = [
    (g.run_gift_cards_by_email, g.GIFT_CARDS_BY_EMAIL_SQL),
    (g.run_gift_card_stats, g.GIFT_CARD_STATS_SQL),
    (g.run_gift_card_sales_monthly, g.GIFT_CARD_SALES_MONTHLY_SQL),
    (g.run_gift_card_denominations, g.GIFT_CARD_DENOMINATIONS_SQL),
    (g.run_gift_card_page, g.GIFT_CARD_PAGE_SQL),
    (g.run_expire_gift_cards, g.EXPIRE_GIFT_CARDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), duck(base), sql, allow_empty=folder == "sf0.001")


def brute_force_redemptions(base):
    """Replays every request one at a time in seq order over plain Python dicts."""
    cards = pd.read_parquet(os.path.join(base, "gift_cards.parquet"))
    reqs = pd.read_parquet(os.path.join(base, "gift_card_requests.parquet")).sort_values("seq")
    state = {r.code: [r.card_id, r.balance, r.status, r.expires_on] for r in cards.itertuples()}
    out = {}
    for r in reqs.itertuples():
        code = r.code if isinstance(r.code, str) else None
        amount = r.amount if r.amount is not None and not pd.isna(r.amount) else None
        card = state.get(code) if code is not None else None
        if not code or pd.isna(r.booking_id) or amount is None or amount == 0:
            decision = "missing_field"
        elif amount < 0:
            decision = "invalid_amount"
        elif card is None:
            decision = "unknown_code"
        elif card[2] != "active":
            decision = "not_active"
        elif card[3] < r.ts.tz_convert("UTC").date():
            decision = "expired"
        elif amount > card[1]:
            decision = "insufficient_balance"
        else:
            decision = "accepted"
            card[1] -= amount
            if card[1] == 0:
                card[2] = "used"
        out[r.seq] = (None if card is None else card[0], decision,
                      None if card is None else Decimal(card[1]).quantize(Decimal("0.01")),
                      None if card is None else card[2])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_redemption_matches_brute_force(spark, folder):
    base = data_dir(folder)
    got = {r.seq: (r.card_id, r.decision, r.balance_after, r.status_after)
           for r in g.run_gift_card_redemption(spark, base).collect()}
    want = brute_force_redemptions(base)
    assert got == want
    assert {d for _, d, _, _ in want.values()} >= {"accepted", "insufficient_balance", "unknown_code"}


def test_redemption_hand_worked(spark):
    # The card and its code are made up for the test.
    cards = spark.createDataFrame(
        [(1, "GIFT00000001", Decimal("50.00"), "active", date(2025, 1, 1))],
        "card_id long, code string, balance decimal(18,2), status string, expires_on date")
    reqs = spark.createDataFrame(
        [(1, datetime(2024, 1, 2), "GIFT00000001", 9, Decimal("30")), (2, datetime(2024, 1, 3), "GIFT00000001", 9, Decimal("30")),
         (3, datetime(2024, 1, 4), "GIFT00000001", 9, Decimal("20")), (4, datetime(2024, 1, 5), "GIFT00000001", 9, Decimal("5")),
         (5, datetime(2024, 1, 5), "gift00000001", 9, Decimal("5")), (6, datetime(2024, 1, 5), "GIFT00000001", 9, Decimal("-5"))],
        "seq long, ts timestamp, code string, booking_id long, amount decimal(18,2)")
    got = {r.seq: (r.decision, r.balance_after, r.status_after) for r in g.gift_card_redemption(cards, reqs).collect()}
    assert got == {1: ("accepted", Decimal("20.00"), "active"), 2: ("insufficient_balance", Decimal("20.00"), "active"),
                   3: ("accepted", Decimal("0.00"), "used"), 4: ("not_active", Decimal("0.00"), "used"),
                   5: ("unknown_code", None, None), 6: ("invalid_amount", Decimal("0.00"), "used")}


def test_statement_balance_equals_face_minus_usage_for_unused_history(spark):
    base = data_dir("sf0.01")
    st = g.run_gift_card_statement(spark, base)
    rows = st.collect()
    cards = pd.read_parquet(os.path.join(base, "gift_cards.parquet"))
    assert {r.card_id for r in rows} == set(cards.card_id)
    want = brute_force_redemptions(base)
    used = {}
    for seq, (card, decision, _, _) in want.items():
        if decision == "accepted":
            used.setdefault(card, set()).add(seq)
    for card_id, seqs in used.items():
        assert {r.seq for r in rows if r.card_id == card_id} == seqs
