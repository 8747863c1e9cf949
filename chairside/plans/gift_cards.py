"""Gift cards: redemption replay, statements, programme figures, admin pages and sweeps."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.agg import count_if, exact_mean, money_sum, money_sum_if
from chairside.functions.clock import add_months_spill, date_lit, month_key, months_before, today, utc_date
from chairside.functions.rules import GIFT_CARD_AMOUNTS, GIFT_CARD_VALID_MONTHS
from chairside.operators.fold import NEVER, ForwardSearch, Machine, after_each, cents, from_cents, nullable, replay
from chairside.operators.ordering import page
from chairside.session import work_root
from chairside.sources.snapshot import save_outputs
from chairside.sources.tables import Tables

REDEMPTION_SCHEMA = "seq long, card_id long, decision string, balance_cents long, status_after string"


class CardMachine(Machine):
    """One card: balance in cents and status. A request is refused when the card is
    not active, expired on the request date, or holds too little; otherwise the
    amount comes off and an empty card becomes 'used'. A request whose code matches
    no card arrives alone under its own key and is refused as an unknown code."""

    def prepare(self, pdf):
        return {"seq": pdf["seq"].to_numpy(dtype=np.int64), "card_id": pdf["card_id"].to_numpy(dtype=object),
                "known": pdf["card_id"].notna().to_numpy(),
                "pre": pdf["pre_reason"].to_numpy(dtype=object), "has_pre": pdf["pre_reason"].notna().to_numpy(),
                "balance0": pdf["balance0"].fillna(0).to_numpy(dtype=np.int64),
                "status0": pdf["status0"].to_numpy(dtype=object),
                "amount": pdf["amount_cents"].to_numpy(dtype=np.int64),
                "expired": pdf["expired"].to_numpy(dtype=bool)}

    def outputs(self, n):
        return {"decision": np.empty(n, dtype=object), "balance_cents": np.zeros(n, dtype=np.int64),
                "status_after": np.empty(n, dtype=object)}

    def start(self, cols, i):
        return int(cols["balance0"][i]), cols["status0"][i]

    def process(self, state, c, lo, hi, out):
        if not c["known"][lo]:
            for i in range(lo, hi):
                out["decision"][i] = c["pre"][i] if c["has_pre"][i] else "unknown_code"
                out["status_after"][i] = None
            return state
        if hi - lo <= self.short_run:
            return self._loop(state, c, lo, hi, out)
        return self._vector(state, c, lo, hi, out)

    def _loop(self, state, c, lo, hi, out):
        balance, status = state
        for i in range(lo, hi):
            if c["has_pre"][i]:
                decision = c["pre"][i]
            elif status != "active":
                decision = "not_active"
            elif c["expired"][i]:
                decision = "expired"
            elif c["amount"][i] > balance:
                decision = "insufficient_balance"
            else:
                decision = "accepted"
                balance -= int(c["amount"][i])
                if balance == 0:
                    status = "used"
            out["decision"][i], out["balance_cents"][i], out["status_after"][i] = decision, balance, status
        return balance, status

    def _vector(self, state, c, lo, hi, out):
        balance, status = state
        opening_balance, opening_status = balance, status
        n = hi - lo
        idx = np.arange(n)
        has_pre, expired, amount = c["has_pre"][lo:hi], c["expired"][lo:hi], c["amount"][lo:hi]
        steps, balances, emptied = [], [], -1
        if status == "active":
            search = ForwardSearch(np.where(~has_pre & ~expired, amount, NEVER))
            pos = 0
            while True:
                j = search.next(pos, balance)
                if j < 0:
                    break
                balance -= int(amount[j])
                steps.append(j)
                balances.append(balance)
                pos = j + 1
                if balance == 0:
                    status, emptied = "used", j
                    break
        accepted = np.zeros(n, dtype=bool)
        accepted[steps] = True
        decision = np.where(accepted, "accepted", "insufficient_balance").astype(object)
        decision[expired & ~accepted] = "expired"
        inactive_from = emptied + 1 if emptied >= 0 else (n if opening_status == "active" else 0)
        decision[idx >= inactive_from] = "not_active"
        decision[has_pre] = c["pre"][lo:hi][has_pre]
        status_after = np.full(n, opening_status, dtype=object)
        if emptied >= 0:
            status_after[idx >= emptied] = "used"
        out["decision"][lo:hi] = decision
        out["balance_cents"][lo:hi] = after_each(n, steps, balances, opening_balance)
        out["status_after"][lo:hi] = status_after
        return balance, status

    def room(self, state, c, lo, hi, out):
        if state[1] != "active":
            return NEVER, NEVER
        decision, balance = out["decision"][lo:hi], out["balance_cents"][lo:hi]
        left = balance[decision == "accepted"]
        if left.size and left.min() == 0:
            return 0, 0  # only this very balance empties the card here
        short = (c["amount"][lo:hi] - balance)[decision == "insufficient_balance"]
        return int(left.min()) - 1 if left.size else NEVER, int(short.min()) - 1 if short.size else NEVER

    def finish(self, cols, out):
        return pd.DataFrame({"seq": cols["seq"], "card_id": pd.array(cols["card_id"], dtype="Int64"),
                             "decision": out["decision"],
                             "balance_cents": nullable(out["balance_cents"], ~cols["known"]),
                             "status_after": out["status_after"]})


def redemption_decisions(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """Decision per redemption request, in seq order per card, with the card's balance
    and status after the request (NULL for unknown codes).

    Checks, first that applies: missing field (code NULL or '', booking NULL, amount
    NULL or 0), negative amount, unknown code (exact text), card not active at that
    point, card expired before the request date, amount above the balance.

    Requests meet the cards in one join and go through one replay keyed by card; a
    request for an unknown code is keyed by its own negative seq, so it forms a
    group of one instead of gathering with the others under a NULL key.
    """
    missing = (F.col("code").isNull() | (F.col("code") == "") | F.col("booking_id").isNull()
               | F.col("amount").isNull() | (F.col("amount") == 0))
    pre = F.when(missing, "missing_field").when(F.col("amount") < 0, "invalid_amount")
    card_cols = cards.select("code", "card_id", cents("balance").alias("balance0"), F.col("status").alias("status0"),
                             "expires_on")
    checked = (requests.select("seq", "ts", "code", "booking_id", "amount")
               .withColumn("pre_reason", pre)
               .join(card_cols, "code", "left")
               .select(F.coalesce(F.col("card_id"), -F.col("seq") - 1).alias("replay_key"), "seq", "card_id",
                       "pre_reason", "balance0", "status0", F.coalesce(cents("amount"), F.lit(0)).alias("amount_cents"),
                       F.coalesce(F.col("expires_on") < utc_date(F.col("ts")), F.lit(False)).alias("expired")))
    return replay(checked, "replay_key", "seq", CardMachine(), REDEMPTION_SCHEMA).select(
        "seq", "card_id", "decision", from_cents("balance_cents").alias("balance_after"), "status_after")


def gift_card_redemption(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """Redemption requests replayed per card in seq order: each accepted or refused,
    with the card's balance and status after it."""
    return redemption_decisions(cards, requests)


def redemption_outputs(cards: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """The replay's decisions and the tables it writes: the usage log (accepted rows),
    updated cards (balance, status, last_used_at) and quarantined refusals."""
    # Written once to the checkpoint folder, so every output reads the same decisions
    # and the replay runs once.
    decided = (redemption_decisions(cards, requests)
               .join(requests.select("seq", "ts", "code", "booking_id", "amount"), "seq").checkpoint(eager=True))
    usage = decided.filter(F.col("decision") == "accepted").select(
        F.col("seq").alias("usage_id"), "card_id", "booking_id", F.col("amount").alias("amount_used"),
        F.col("ts").alias("used_at"))
    last = decided.filter(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.max_by(F.struct("balance_after", "status_after"), "seq").alias("s"),
        F.max(F.when(F.col("decision") == "accepted", F.col("ts"))).alias("used_at"))
    updated = (cards.join(last, "card_id", "left")
               .withColumn("balance", F.coalesce("s.balance_after", "balance"))
               .withColumn("status", F.coalesce("s.status_after", "status"))
               .withColumn("last_used_at", F.greatest("last_used_at", "used_at"))
               .select(*cards.columns))
    rejects = decided.filter(F.col("decision") != "accepted").select(
        "seq", "ts", "code", "booking_id", "amount", F.col("decision").alias("reject_reason"))
    return {"decisions": decided.select("seq", "card_id", "decision", "balance_after", "status_after"),
            "usage": usage, "cards": updated, "rejects": rejects}


def gift_card_statement(cards: DataFrame, requests: DataFrame, as_of=None) -> DataFrame:
    """Each card with its balance after the replay, expiry flag and accepted usage,
    newest first; a card without usage gets one row with NULL usage columns.

    A balance only moves on accepted requests, so the final balance is the stored
    balance minus the card's accepted amounts; both the usage ranking and that sum
    are windows over the same card partitioning, so the replay runs once.
    """
    accepted = (redemption_decisions(cards, requests).filter(F.col("decision") == "accepted")
                .select("seq", "card_id").join(requests.select("seq", "ts", "booking_id", "amount"), "seq"))
    per_card = Window.partitionBy("card_id")
    usage = (accepted.withColumn("usage_rank", F.row_number().over(per_card.orderBy(F.desc("ts"), F.desc("seq"))))
             .withColumn("used_total", F.sum("amount").over(per_card))
             .select("card_id", "usage_rank", "seq", "amount", "booking_id", F.col("ts").alias("used_at"), "used_total"))
    return (cards.select("card_id", "code", "balance", "expires_on").join(usage, "card_id", "left")
            .select("card_id", "code",
                    (F.col("balance") - F.coalesce("used_total", F.lit(0))).cast("decimal(18,2)").alias("balance"),
                    (F.col("expires_on") < date_lit(today(as_of))).alias("is_expired"),
                    F.col("usage_rank").cast("int"), "seq", "amount", "booking_id", "used_at"))


def gift_cards_by_email(cards: DataFrame, as_of=None, email: str | None = None) -> DataFrame:
    """For each address (purchaser or recipient, as stored) the cards it bought or
    received, once per card, with expiry flag and signed days to expiry."""
    d = date_lit(today(as_of))
    rows = cards.select(F.explode(F.array_distinct(F.array("purchaser_email", "recipient_email"))).alias("email"),
                        "card_id", "code", "balance", "status", "expires_on")
    rows = rows.filter(F.col("email").isNotNull())
    if email is not None:
        rows = rows.filter(F.col("email") == email)
    return rows.select("email", "card_id", "code", "balance", "status",
                       (F.col("expires_on") < d).alias("is_expired"),
                       F.datediff("expires_on", d).alias("days_until_expiry"))


GIFT_CARDS_BY_EMAIL_SQL = """
WITH e AS (SELECT purchaser_email AS email, * FROM gift_cards UNION SELECT recipient_email AS email, * FROM gift_cards)
SELECT DISTINCT email, card_id, code, balance, status, expires_on < DATE '2024-01-19' AS is_expired,
       CAST(expires_on - DATE '2024-01-19' AS INTEGER) AS days_until_expiry
FROM e WHERE email IS NOT NULL
"""


def gift_card_stats(cards: DataFrame, as_of=None) -> DataFrame:
    """Programme totals over stored cards: counts by state, past expiry, face value,
    value of used cards and balance of active cards."""
    d = date_lit(today(as_of))
    status = F.col("status")
    return cards.agg(
        F.count(F.lit(1)).alias("cards"),
        count_if(status == "active").alias("active"),
        count_if(status == "used").alias("used"),
        count_if(F.col("expires_on") < d).alias("past_expiry"),
        money_sum(F.col("original_amount")).alias("face_total"),
        exact_mean(F.col("original_amount")).alias("face_avg"),
        money_sum_if(status == "used", F.col("original_amount")).alias("redeemed_value"),
        money_sum_if(status == "active", F.col("balance")).alias("outstanding"))


GIFT_CARD_STATS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS cards,
       CAST(COUNT(*) FILTER (WHERE status = 'active') AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE status = 'used') AS BIGINT) AS used,
       CAST(COUNT(*) FILTER (WHERE expires_on < DATE '2024-01-19') AS BIGINT) AS past_expiry,
       CAST(COALESCE(SUM(original_amount), 0) AS DECIMAL(18,2)) AS face_total,
       CAST(SUM(original_amount) AS DOUBLE) / COUNT(original_amount) AS face_avg,
       CAST(COALESCE(SUM(original_amount) FILTER (WHERE status = 'used'), 0) AS DECIMAL(18,2)) AS redeemed_value,
       CAST(COALESCE(SUM(balance) FILTER (WHERE status = 'active'), 0) AS DECIMAL(18,2)) AS outstanding
FROM gift_cards
"""


def gift_card_sales_monthly(cards: DataFrame, as_of=None) -> DataFrame:
    """Cards sold and their face value per month, from today minus twelve months on."""
    start = months_before(today(as_of), 12)
    day = utc_date(F.col("created_at"))
    return (cards.filter(day >= date_lit(start)).groupBy(month_key(day).alias("month"))
            .agg(F.count(F.lit(1)).alias("cards"), money_sum(F.col("original_amount")).alias("face_value")))


GIFT_CARD_SALES_MONTHLY_SQL = """
SELECT strftime(CAST(timezone('UTC', created_at) AS DATE), '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS cards,
       CAST(SUM(original_amount) AS DECIMAL(18,2)) AS face_value
FROM gift_cards WHERE CAST(timezone('UTC', created_at) AS DATE) >= DATE '2023-01-19' GROUP BY 1
"""


def gift_card_denominations(cards: DataFrame) -> DataFrame:
    """Number of cards per face value."""
    return cards.groupBy("original_amount").agg(F.count(F.lit(1)).alias("cards"))


GIFT_CARD_DENOMINATIONS_SQL = """
SELECT original_amount, CAST(COUNT(*) AS BIGINT) AS cards FROM gift_cards GROUP BY original_amount
"""


def gift_card_page(cards: DataFrame, status: str | None = None, page_no: int = 1, limit: int = 20) -> DataFrame:
    """One admin page of cards, newest first, with the total card count (the status
    filter does not narrow the total) and the page count."""
    rows = cards if status is None else cards.filter(F.col("status") == status)
    top = page(rows.select("card_id", "code", "status", "balance", "created_at"),
               [F.desc("created_at"), F.desc("card_id")], (page_no - 1) * limit, limit)
    total = cards.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint"))
    return (top.crossJoin(F.broadcast(total))
            .select("position", "card_id", "code", "status", "balance", "created_at", "total", "pages"))


GIFT_CARD_PAGE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, card_id DESC) AS INTEGER) AS position,
       card_id, code, status, balance, created_at,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM gift_cards) AS total,
       (SELECT CAST(ceil(COUNT(*) / 20.0) AS BIGINT) FROM gift_cards) AS pages
FROM gift_cards ORDER BY created_at DESC, card_id DESC LIMIT 20
"""


def expire_gift_cards(cards: DataFrame, as_of=None) -> DataFrame:
    """Sweep: active cards whose expiry date is before today become 'expired'."""
    d = date_lit(today(as_of))
    new = F.when((F.col("status") == "active") & (F.col("expires_on") < d), F.lit("expired")).otherwise(F.col("status"))
    return cards.select("card_id", new.alias("status"), (~new.eqNullSafe(F.col("status"))).alias("changed"))


EXPIRE_GIFT_CARDS_SQL = """
SELECT card_id, CASE WHEN status = 'active' AND expires_on < DATE '2024-01-19' THEN 'expired' ELSE status END AS status,
       (status = 'active' AND expires_on < DATE '2024-01-19') AS changed
FROM gift_cards
"""


def expired_cards_table(cards: DataFrame, as_of=None) -> DataFrame:
    """The gift card table after the sweep, for writing back."""
    swept = expire_gift_cards(cards, as_of).select("card_id", F.col("status").alias("_new"))
    return cards.join(swept, "card_id").withColumn("status", F.col("_new")).drop("_new").select(*cards.columns)


def _code(secret: str, attempt: int) -> Column:
    """'GIFT' and 8 characters of A-Z0-9 from a keyed hash of the order."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    digest = F.sha2(F.concat_ws("|", F.lit(secret), F.col("seq").cast("string"), F.lit(str(attempt))), 256)
    chars = [F.substring(alphabet, (F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % 36) + 1, 1)
             for i in range(8)]
    return F.concat(F.lit("GIFT"), *chars)


def unique_codes(orders: DataFrame, stored: DataFrame, code: Callable[[int], Column]) -> DataFrame:
    """(seq, code) for every order, no code twice or among ``stored``; ``code`` makes the
    one for an attempt. Orders whose code is taken try again, the first by seq keeps it."""
    work_root(orders.sparkSession)
    taken = stored.select("code").filter("code is not null")
    kept, left = None, orders.select("seq")
    for attempt in count():
        tried = left.withColumn("code", code(attempt))
        good = (tried.groupBy("code").agg(F.min("seq").alias("seq")).join(taken, "code", "left_anti")
                .select("seq", "code").checkpoint())
        kept = good if kept is None else kept.union(good)
        left = left.join(good, "seq", "left_anti").checkpoint()
        if left.isEmpty():
            return kept
        taken = taken.union(good.select("code"))


def issue_gift_cards(cards: DataFrame, orders: DataFrame, secret: str) -> DataFrame:
    """Validate card orders and issue active cards.

    An order needs both names and e-mails and an amount from the sold face values;
    delivery defaults to 'email'. A card gets id = current maximum + order seq, a code
    that no stored or new card has, derived from the caller's ``secret``, and an
    expiry twelve months after the order date. Refused orders keep a reason and no card.
    """
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")
    reason = (F.when(blank("purchaser_name") | blank("purchaser_email") | blank("recipient_name")
                     | blank("recipient_email") | F.col("amount").isNull(), "missing_field")
              .when(~F.col("amount").isin(*[float(a) for a in GIFT_CARD_AMOUNTS]), "invalid_amount"))
    top = cards.agg(F.coalesce(F.max("card_id"), F.lit(0)).alias("_top"))
    codes = unique_codes(orders.filter(reason.isNull()), cards, lambda attempt: _code(secret, attempt))
    day = utc_date(F.col("ts"))
    issued = (orders.withColumn("reject_reason", reason).join(codes, "seq", "left").crossJoin(F.broadcast(top))
              .select("seq", "reject_reason",
                      F.when(F.col("reject_reason").isNull(), F.col("_top") + F.col("seq")).alias("card_id"),
                      "code",
                      F.col("amount").cast("decimal(18,2)").alias("original_amount"),
                      F.col("amount").cast("decimal(18,2)").alias("balance"),
                      F.when(F.col("reject_reason").isNull(), F.lit("active")).alias("status"),
                      "purchaser_name", "purchaser_email", "recipient_name", "recipient_email", "message",
                      F.coalesce(F.nullif(F.col("delivery_method"), F.lit("")), F.lit("email")).alias("delivery_method"),
                      add_months_spill(day, GIFT_CARD_VALID_MONTHS).alias("expires_on"),
                      F.col("ts").alias("created_at")))
    return issued


def run_gift_card_redemption(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return save_outputs(spark, "gift-card-redemption", redemption_outputs(t.gift_cards, t.gift_card_requests), "decisions")


def run_gift_card_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return gift_card_statement(t.gift_cards, t.gift_card_requests)


def run_gift_cards_by_email(spark: SparkSession, base: str) -> DataFrame:
    return gift_cards_by_email(Tables(spark, base).gift_cards)


def run_gift_card_stats(spark: SparkSession, base: str) -> DataFrame:
    return gift_card_stats(Tables(spark, base).gift_cards)


def run_gift_card_sales_monthly(spark: SparkSession, base: str) -> DataFrame:
    return gift_card_sales_monthly(Tables(spark, base).gift_cards)


def run_gift_card_denominations(spark: SparkSession, base: str) -> DataFrame:
    return gift_card_denominations(Tables(spark, base).gift_cards)


def run_gift_card_page(spark: SparkSession, base: str) -> DataFrame:
    return gift_card_page(Tables(spark, base).gift_cards)


def run_expire_gift_cards(spark: SparkSession, base: str) -> DataFrame:
    """Cards after the expiry sweep; the updated gift card table is written too."""
    cards = Tables(spark, base).gift_cards
    return save_outputs(spark, "expired-cards", {"swept": expire_gift_cards(cards), "gift_cards": expired_cards_table(cards)},
                        "swept")
