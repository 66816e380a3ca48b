"""Scalar column helpers built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)
WEIGHT = T.DecimalType(10, 4)
SUM_MONEY = T.DecimalType(18, 2)

# A valid store wall-clock time, HH:mm:ss from 00:00:00 to 23:59:59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- calendar


def month_end(d: str | Column) -> Column:
    """Last day of the date's month; a month is represented by it."""
    return F.last_day(col(d))


def days_in_month(d: str | Column) -> Column:
    """Number of calendar days in the date's month."""
    return F.dayofmonth(F.last_day(col(d)))


def quarter_label(d: str | Column) -> Column:
    """Calendar quarter as text, e.g. ``2020-Q3``; NULL for a NULL date."""
    d = col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def weekday_name(d: str | Column) -> Column:
    """English day name, ``Sunday`` to ``Saturday``."""
    return F.date_format(col(d), "EEEE")


def weekday_number(d: str | Column) -> Column:
    """Day number with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(col(d))


def month_index(d: str | Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    d = col(d)
    return F.year(d) * 12 + F.month(d)


def months_between_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return month_index(later) - month_index(earlier)


def clock_seconds(t: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; NULL if not a clock time."""
    t = col(t)
    valid = t.rlike(CLOCK_PATTERN)
    seconds = (
        F.substring(t, 1, 2).try_cast("int") * 3600
        + F.substring(t, 4, 2).try_cast("int") * 60
        + F.substring(t, 7, 2).try_cast("int")
    )
    return F.when(valid, seconds)


def combine_date_time(d: str | Column, t: str | Column) -> Column:
    """A date at midnight plus a wall-clock time, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", clock_seconds(t), col(d).cast(T.TimestampNTZType()))


# ------------------------------------------------------------------- money


def to_money(c: str | Column) -> Column:
    """Dollars as ``decimal(8,2)``, rounded half away from zero.

    A value that does not fit becomes NULL rather than failing the job.
    """
    return col(c).try_cast(MONEY)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Decimal rounding half away from zero."""
    return F.round(col(c), scale)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is NULL or 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def decimal_change(current: str | Column, earlier: str | Column, scale: int = 4) -> Column:
    """``current / earlier - 1`` from the exact decimal quotient, rounded.

    NULL when the earlier value is NULL or 0.
    """
    quotient = F.try_divide(col(current), col(earlier))
    return F.round(quotient - F.lit(1), scale).cast("double")


def zero_if_null(c: str | Column, data_type: T.DataType = SUM_MONEY) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(data_type))


# -------------------------------------------------------------------- text


def contains_ci(c: str | Column, fragment: str) -> Column:
    """Case-insensitive substring test, like ``LIKE '%fragment%'`` under a
    case-insensitive collation."""
    escaped = fragment.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return col(c).ilike(f"%{escaped}%")


def concat_text(*parts: str | Column) -> Column:
    """Join values as text with NULL treated as empty."""
    return F.concat_ws("", *[col(p).cast("string") for p in parts])


def trim_blank(c: str | Column) -> Column:
    """Strip leading and trailing white space; an empty result is NULL."""
    stripped = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.when(stripped != "", stripped)
