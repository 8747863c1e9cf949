"""Business rule constants of the booking application, stated as data.

Rates are fractions; time ranges are inclusive minute-of-day bounds.
"""

from __future__ import annotations

from decimal import Decimal

# Booking statuses a status patch may set (exact text).
BOOKING_STATUSES = ["confirmed", "completed", "cancelled", "no-show"]

# Off-peak discounts by weekday name and 'HH:MM-HH:MM' range, as declared by the
# pricing configuration.
OFF_PEAK_DECLARED = {
    "Monday-Thursday": {"09:00-11:00": "0.15", "14:00-16:00": "0.20", "17:00-18:00": "0.10"},
    "Friday": {"09:00-11:00": "0.10", "14:00-16:00": "0.15"},
    "Saturday": {"09:00-10:00": "0.05"},
}

# Last-minute discounts by hours ahead: (lower exclusive except the first, upper inclusive, rate).
LAST_MINUTE_BANDS = [(0, 2, "0.25"), (2, 6, "0.20"), (6, 12, "0.15"), (12, 24, "0.10")]

# Tier discounts for price quotes.
TIER_DISCOUNTS = {"VIP": "0.10", "Loyal": "0.05", "Regular": "0", "New": "0"}

# Bulk discounts by number of services booked together: threshold -> rate.
BULK_DISCOUNTS = {3: "0.05", 5: "0.10", 8: "0.15"}

WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _range_minutes(text: str) -> tuple[int, int]:
    start, end = text.split("-")
    return (int(start[:2]) * 60 + int(start[3:]), int(end[:2]) * 60 + int(end[3:]))


def off_peak_rules(as_declared: bool = False) -> list[tuple[int, int, int, Decimal]]:
    """Flattened off-peak rules as (weekday 0=Sunday, start minute, end minute, rate).

    As coded, the application looks rules up by the plain day name, so the
    'Monday-Thursday' entry never matches and those days get no off-peak rate;
    ``as_declared=True`` applies it to Monday through Thursday.
    """
    rules = []
    for day_key, ranges in OFF_PEAK_DECLARED.items():
        if day_key in WEEKDAYS:
            days = [WEEKDAYS.index(day_key)]
        elif as_declared:
            first, last = day_key.split("-")
            days = list(range(WEEKDAYS.index(first), WEEKDAYS.index(last) + 1))
        else:
            days = []
        for day in days:
            for span, rate in ranges.items():
                lo, hi = _range_minutes(span)
                rules.append((day, lo, hi, Decimal(rate)))
    return rules


def bulk_rate(count: int, as_declared: bool = False) -> Decimal:
    """As coded the thresholds are tried in ascending order and the first met wins,
    so any count of 3 or more gets 5%; as declared the highest threshold met wins."""
    met = [t for t in sorted(BULK_DISCOUNTS) if count >= t]
    if not met:
        return Decimal("0")
    return Decimal(BULK_DISCOUNTS[met[-1] if as_declared else met[0]])


# Loyalty reward offers: points redeemed -> discount in currency.
REWARD_OFFERS = [(100, "5.00"), (200, "12.00"), (500, "35.00"), (1000, "80.00")]

# Bonus points by customer tier when a completed visit earns points.
AWARD_TIER_BONUS = {"VIP": 50, "Loyal": 25, "Regular": 10}
AWARD_DEFAULT_BONUS = 5
# Bonus points by tier in the points estimate, and the premium-service extra.
ESTIMATE_TIER_BONUS = {"VIP": 50, "Loyal": 25, "Regular": 10, "New": 5}
PREMIUM_BONUS = 20

# Face values a gift card may be sold for.
GIFT_CARD_AMOUNTS = [25, 50, 75, 100, 150, 200, 250, 500]
GIFT_CARD_VALID_MONTHS = 12
DISCOUNT_CODE_VALID_DAYS = 30

# API rate limits: scope -> (path prefix or None for all, window seconds, requests allowed).
RATE_LIMITS = {"api": (None, 60, 120), "auth": ("/api/auth", 900, 30)}

# Birthday campaign offer.
BIRTHDAY_PERCENT = 20
BIRTHDAY_VALID_DAYS = 30
BIRTHDAY_CODE_PREFIX = "BIRTHDAY"
