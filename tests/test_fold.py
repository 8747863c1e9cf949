"""The ordered replay operator: its forward search and a single very hot key."""

import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chairside.operators.fold import ForwardSearch, replay
from chairside.plans import gift_cards, rewards


@settings(max_examples=200, deadline=None)
@given(values=st.lists(st.integers(-50, 50), min_size=0, max_size=3000),
       steps=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 30)), max_size=60),
       block=st.sampled_from([1, 2, 7, 64, 512]))
def test_forward_search_matches_a_plain_scan(values, steps, block):
    arr = np.asarray(values, dtype=np.int64)
    search = ForwardSearch(arr, block=block)
    start, threshold = 0, 60
    for advance, drop in steps:
        start += advance
        threshold -= drop
        expected = next((i for i in range(start, len(arr)) if arr[i] <= threshold), -1)
        assert search.next(start, threshold) == expected


def test_one_hot_card_replays_exactly(spark):
    # Made-up cards and codes for the test.
    n = 200_000
    cards = spark.createDataFrame([(1, "GIFTHOT", Decimal("500.00"), "active", date(2024, 6, 1)),
                                   (2, "GIFTCOLD", Decimal("50.00"), "active", date(2024, 6, 1))],
                                  "card_id long, code string, balance decimal(18,2), status string, expires_on date")
    rng = np.random.default_rng(7)
    amounts = rng.integers(1, 3000, size=n)
    rows = [(i + 1, datetime(2024, 1, 1) + timedelta(seconds=i), "GIFTHOT" if i % 50 else "GIFTCOLD", 9,
             Decimal(int(a)) / 100) for i, a in enumerate(amounts)]
    requests = spark.createDataFrame(rows, "seq long, ts timestamp, code string, booking_id long, amount decimal(18,2)")
    began = time.perf_counter()
    got = {r.seq: (r.decision, r.balance_after) for r in gift_cards.gift_card_redemption(cards, requests).collect()}
    elapsed = time.perf_counter() - began
    balance = {"GIFTHOT": 50000, "GIFTCOLD": 5000}
    status = {"GIFTHOT": "active", "GIFTCOLD": "active"}
    for seq, _, code, _, amount in rows:
        cents = int(amount * 100)
        if status[code] != "active":
            want = "not_active"
        elif cents > balance[code]:
            want = "insufficient_balance"
        else:
            want = "accepted"
            balance[code] -= cents
            if balance[code] == 0:
                status[code] = "used"
        assert got[seq] == (want, Decimal(balance[code]) / 100), seq
    assert elapsed < 120


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hot_keys_replay_in_pieces_exactly(spark, seed):
    rng = np.random.default_rng(seed)
    n = 3000
    hot = np.where(rng.random(n) < 0.7, 1, rng.integers(2, 40, n))  # one key holds most rows
    cards = pd.DataFrame({"seq": range(1, n + 1), "card_id": hot, "balance0": 30000 + hot * 10, "amount_cents": rng.integers(1, 900, n),
                          "pre_reason": np.where(rng.random(n) < 0.05, "missing_field", None), "expired": rng.random(n) < 0.1,
                          "status0": np.where(hot % 9 == 5, None, np.where(hot % 7 == 3, "suspended", "active"))})
    points = pd.DataFrame({"seq": range(1, n + 1), "customer_id": hot, "kind": np.where(rng.random(n) < 0.5, "earn", "redeem"),
                           "pre_reason": np.where(rng.random(n) < 0.05, "invalid_pair", None)})
    points["points"] = np.where(points["kind"] == "earn", rng.integers(-50, 300 + 100 * seed, n), rng.choice([100, 200, 500, 1000], n))
    for rows, types, machine, key, schema in (
            (cards, "seq long, card_id long, balance0 long, amount_cents long, pre_reason string, expired boolean, status0 string",
             gift_cards.CardMachine(), "card_id", gift_cards.REDEMPTION_SCHEMA),
            (points, "seq long, customer_id long, kind string, pre_reason string, points long",
             rewards.PointsMachine(), "customer_id", rewards.LEDGER_SCHEMA)):
        df = spark.createDataFrame(rows.astype(object), types)
        whole = sorted(replay(df, key, "seq", machine, schema).collect())
        assert len(whole) == n
        for hot_rows in (60, 1000):
            assert sorted(replay(df, key, "seq", machine, schema, partitions=7, hot_rows=hot_rows).collect()) == whole


def _run_machine(machine, pdf, key, short_run):
    machine.short_run = short_run
    cols, out = machine.prepare(pdf), machine.outputs(len(pdf))
    keys = pdf[key].to_numpy()
    bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(pdf)]))
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        machine.process(machine.start(cols, lo), cols, lo, hi, out)
    return machine.finish(cols, out)


@settings(max_examples=150, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.sampled_from([None, "missing_field"]), st.integers(1, 900),
                               st.booleans()), min_size=1, max_size=300),
       balances=st.tuples(st.integers(0, 3000), st.integers(0, 3000), st.integers(0, 3000)),
       statuses=st.tuples(*[st.sampled_from(["active", "active", "suspended"])] * 3))
def test_card_machine_paths_agree(rows, balances, statuses):
    from chairside.plans.gift_cards import CardMachine
    rows = sorted(rows, key=lambda r: r[0])
    pdf = pd.DataFrame({"seq": range(1, len(rows) + 1), "card_id": [r[0] for r in rows],
                        "pre_reason": [r[1] for r in rows], "balance0": [balances[r[0] - 1] for r in rows],
                        "status0": [statuses[r[0] - 1] for r in rows], "amount_cents": [r[2] for r in rows],
                        "expired": [r[3] and r[2] % 5 == 0 for r in rows]})
    loop = _run_machine(CardMachine(), pdf, "card_id", 10 ** 9)
    vector = _run_machine(CardMachine(), pdf, "card_id", 0)
    assert loop.equals(vector)


@settings(max_examples=150, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.sampled_from([None, None, "invalid_pair"]),
                               st.sampled_from(["earn", "redeem"]), st.sampled_from([-40, 15, 100, 200, 500, 1000])),
                     min_size=1, max_size=300))
def test_points_machine_paths_agree(rows):
    from chairside.plans.rewards import PointsMachine
    rows = sorted(rows, key=lambda r: r[0])
    pdf = pd.DataFrame({"seq": range(1, len(rows) + 1), "customer_id": [r[0] for r in rows],
                        "pre_reason": [r[1] for r in rows], "kind": [r[2] for r in rows],
                        "points": [r[3] for r in rows]})
    loop = _run_machine(PointsMachine(), pdf, "customer_id", 10 ** 9)
    vector = _run_machine(PointsMachine(), pdf, "customer_id", 0)
    assert loop.equals(vector)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=0, max_size=400),
       partitions=st.integers(1, 23))
def test_positions_match_a_plain_sort(spark, values, partitions):
    from pyspark.sql import functions as F

    from chairside.operators.ordering import with_position
    rows = [(i, v, s) for i, (v, s) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v int, s string")
    out = with_position(df, [F.desc("v"), F.col("s").asc_nulls_last(), "id"], partitions=partitions,
                        total="n").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert [r.id for r in sorted(out, key=lambda r: r.position)] == [r[0] for r in want]
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    assert all(r.n == len(rows) for r in out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=0, max_size=300),
       offset=st.integers(0, 20), limit=st.integers(1, 15), first=st.integers(1, 4), span=st.integers(0, 5))
def test_pages_and_group_ranks_match_a_plain_sort(spark, values, offset, limit, first, span):
    from pyspark.sql import functions as F

    from chairside.operators.ordering import page, rank_within
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, g int, v int")
    want = sorted(rows, key=lambda r: (-r[2], r[0]))[offset:offset + limit]
    got = sorted(page(df, [F.desc("v"), "id"], offset, limit).collect(), key=lambda r: r.position)
    assert [r.id for r in got] == [r[0] for r in want]
    assert [r.position for r in got] == list(range(offset + 1, offset + 1 + len(want)))
    last = first + span
    ranked = {(r.g, r.rank): r.id for r in rank_within(df, ["g"], [F.desc("v"), "id"], first=first, last=last).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        for k, r in enumerate(members, start=1):
            if first <= k <= last:
                expected[(g, k)] = r[0]
    assert ranked == expected
