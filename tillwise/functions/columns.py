"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
SHARE = "decimal(10,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_ts(t: datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(t).cast("timestamp")


def lit_date(d: date) -> Column:
    return F.lit(d).cast("date")


def money(c: str | Column) -> Column:
    """Round half-up to 2 places as decimal(38,2)."""
    return F.round(col(c).cast(MONEY), 2).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, 0 over no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def half_up_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to 2 places in one step; null when ``den`` is 0 or null.

    A decimal quotient is itself rounded to 6 places, so rounding it again can
    be off by a cent.  Here whole cents are counted with an exact remainder.
    """
    num, den = num.cast("decimal(27,2)"), F.nullif(den.cast("decimal(27,2)"), F.lit(0).cast("decimal(27,2)"))
    top, bottom = F.abs(num) * F.lit(200) + F.abs(den), F.abs(den) * F.lit(2)
    cents = ((top - top % bottom) / bottom).cast("decimal(36,0)") * F.when((num < 0) != (den < 0), -1).otherwise(1)
    return (cents / F.lit(100)).cast(MONEY)


def money_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half-up to 2 places; 0 when ``den`` is 0 or null."""
    return F.coalesce(half_up_ratio(col(num), col(den)), F.lit(0)).cast(MONEY)


def round2(c: str | Column) -> Column:
    """Half-up rounding of a double to 2 places."""
    return F.round(col(c).cast("double"), 2)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col(c))


def monday(c: str | Column) -> Column:
    """The Monday on or before the date (or the timestamp's date)."""
    d = F.to_date(col(c))
    return F.date_sub(d, F.weekday(d))


def iso_weekday(c: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(F.to_date(col(c))) + 1


def ordinal_day_label(d: str | Column) -> Column:
    """A label such as '21st March'; 11 to 13 take 'th'."""
    day = F.dayofmonth(col(d))
    suffix = (
        F.when((day % 100).between(11, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix, F.lit(" "), F.date_format(col(d), "MMMM"))


def fiscal_year_start_of(d: str | Column, month: int = 1, day: int = 1) -> Column:
    """The latest ``(month, day)`` on or before the date; 29 February clamps."""
    c = col(d)

    def anchor(year: Column) -> Column:
        first = F.make_date(year, F.lit(month), F.lit(1))
        return F.least(F.date_add(first, day - 1), F.last_day(first))

    this_year = anchor(F.year(c))
    return F.when(this_year <= c, this_year).otherwise(anchor(F.year(c) - 1))


def fiscal_week(d: str | Column, month: int = 1, day: int = 1) -> Column:
    """``1 + ceil(days since the fiscal year start / 7)``."""
    days = F.datediff(col(d), fiscal_year_start_of(d, month, day))
    return (F.lit(1) + F.ceil(days / F.lit(7))).cast("int")


def change_label(change: str | Column) -> Column:
    """'New' without a previous position, else '+N', '0' or '-N'."""
    c = col(change)
    return (
        F.when(c.isNull(), F.lit("New"))
        .when(c > 0, F.concat(F.lit("+"), c.cast("string")))
        .otherwise(c.cast("string"))
    )


def duration_label(seconds: str | Column) -> Column:
    """Readable label for a whole number of seconds: '', 'N seconds',
    'N minutes and N seconds', 'N hours and N minutes' or 'N days and N hours'."""
    s = F.floor(col(seconds)).cast("long")
    return (
        F.when(s <= 0, F.lit(""))
        .when(s < 60, F.format_string("%d seconds", s))
        .when(s < 3600, F.format_string("%d minutes and %d seconds", F.floor(s / 60), s % 60))
        .when(
            s < 86400,
            F.format_string("%d hours and %d minutes", F.floor(s / 3600), F.floor((s % 3600) / 60)),
        )
        .otherwise(F.format_string("%d days and %d hours", F.floor(s / 86400), F.floor((s % 86400) / 3600)))
    )
