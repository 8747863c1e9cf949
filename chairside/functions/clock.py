"""The reporting clock: an explicit ``as_of`` instant replaces the wall clock.

All day arithmetic is done on UTC epoch numbers, so results do not depend on
the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reporting instant: Friday 2024-01-19 09:00 UTC.
AS_OF = datetime(2024, 1, 19, 9, 0, tzinfo=timezone.utc)

MICROS_PER_DAY = 86_400_000_000


def instant(as_of: datetime | str | None = None) -> datetime:
    """Normalise ``as_of`` (datetime or ISO text; naive means UTC) to an aware UTC datetime."""
    if as_of is None:
        return AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def today(as_of: datetime | str | None = None) -> date:
    return instant(as_of).date()


def micros(as_of: datetime | str | None = None) -> int:
    moment = instant(as_of)
    return calendar.timegm(moment.utctimetuple()) * 1_000_000 + moment.microsecond


def ts_lit(as_of: datetime | str | None = None) -> Column:
    """The instant as a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(as_of)))


def date_lit(day: date) -> Column:
    return F.lit(day)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_key(day: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def months_before(day: date, months: int) -> date:
    """``day`` minus ``months`` calendar months, letting an overlong day spill
    into the next month (2024-02-29 minus 12 months is 2023-03-01), the way
    SQLite's date modifiers behave."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    first = date(year, month, 1)
    return first + timedelta(days=day.day - 1)


def add_months_spill(day: Column, months: int) -> Column:
    """Column form of the spilling month arithmetic above."""
    return F.date_add(F.add_months(F.trunc(day, "MM"), months), F.dayofmonth(day) - 1)


def minute_of_day(hhmm: Column) -> Column:
    """Minutes since midnight of 'HH:MM' text; NULL when the text is not of that form."""
    ok = hhmm.rlike(r"^[0-9]{2}:[0-9]{2}$")
    hours = F.substring(hhmm, 1, 2).cast("int")
    mins = F.substring(hhmm, 4, 2).cast("int")
    return F.when(ok & (hours < 24) & (mins < 60), hours * 60 + mins)


def weekday_sunday0(day: Column) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return F.dayofweek(day) - 1
