"""Driver-side arithmetic on the as-of instant.

The as-of instant ``T`` is the only parameter of most jobs.  Cut-offs derived
from it (a year back, three months back, the Monday of its week) are computed
once here and enter plans as timestamp literals, so Catalyst can fold them and
push the comparisons into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta, timezone

UTC = timezone.utc

# The usual reporting instant of the shop data: a Monday midnight, UTC.
DEFAULT_AS_OF = datetime(2024, 12, 30, tzinfo=UTC)


def as_instant(value: datetime | date | str | None) -> datetime:
    """Normalise an as-of argument to an aware UTC datetime.

    Strings are ISO-8601; naive values are read as UTC.  ``None`` gives the
    default reporting instant.
    """
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime.combine(value, time(), tzinfo=UTC)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def minus_months(t: datetime, months: int) -> datetime:
    """Same day and clock time ``months`` earlier, clamped to the month's end."""
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def minus_years(t: datetime, years: int) -> datetime:
    """Same date and clock time ``years`` earlier (29 February becomes the 28th)."""
    return minus_months(t, 12 * years)


def midnight(t: datetime) -> datetime:
    """Midnight UTC of the instant's date."""
    return datetime.combine(t.date(), time(), tzinfo=UTC)


def midnight_of(d: date) -> datetime:
    """Midnight UTC at the start of a date."""
    return datetime.combine(d, time(), tzinfo=UTC)


def monday_of(d: date | datetime) -> date:
    """The Monday on or before the (UTC) date."""
    if isinstance(d, datetime):
        d = d.astimezone(UTC).date()
    return d - timedelta(days=d.weekday())


def latest_complete_week(t: datetime) -> date:
    """Monday of the latest complete week before ``t``: the Monday of ``t - 7 days``."""
    return monday_of(t - timedelta(days=7))


def fiscal_year_start(d: date, month: int = 1, day: int = 1) -> date:
    """The latest ``(month, day)`` on or before ``d``; 29 February clamps."""

    def anchor(year: int) -> date:
        return date(year, month, min(day, calendar.monthrange(year, month)[1]))

    start = anchor(d.year)
    return start if start <= d else anchor(d.year - 1)


def add_months_date(d: date, months: int) -> date:
    """Calendar month arithmetic on a date, clamped to the month's end."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))
