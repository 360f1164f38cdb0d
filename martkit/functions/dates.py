"""Date and time column expressions used by the calendars, keys and audit columns.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Week and weekday numbering assume English names and Sunday as the first day of the week.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.decode import decode

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: ColumnOrName) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_number(d: ColumnOrName) -> Column:
    """Day of the week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def calendar_week(d: ColumnOrName) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on Sunday (1 to 54)."""
    d = _col(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO 8601 week number."""
    return F.weekofyear(_col(d))


def day_name(d: ColumnOrName) -> Column:
    """Full English weekday name, such as ``Saturday``."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(_col(d), "MMMM")


def month_abbrev(d: ColumnOrName) -> Column:
    """First three letters of the month name."""
    return F.left(month_name(d), F.lit(3))


# Quarter number to its label; anything else is 'Err'.
QUARTER_LABELS = {1: "Q1", 2: "Q2", 3: "Q3", 4: "Q4"}


def quarter_label(d: ColumnOrName) -> Column:
    return decode(F.quarter(_col(d)), QUARTER_LABELS, "Err")


def first_of_month(d: ColumnOrName) -> Column:
    return F.trunc(_col(d), "month")


def last_of_year(d: ColumnOrName) -> Column:
    return F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))


def hour_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``a`` to ``b`` (both without time zone)."""
    a, b = _col(a), _col(b)
    return (F.datediff(F.to_date(b), F.to_date(a)) * 24 + F.hour(b) - F.hour(a)).cast("int")


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def audit_columns(instant: datetime, zone: str) -> dict[str, Column]:
    """Audit columns for one run: local time in ``zone``, UTC time and the hour offset.

    The instant is fixed by the caller, so every row written by a run carries the same
    values and reruns of a test repeat exactly.
    """
    if instant.tzinfo is None:
        raise ValueError("the run instant must carry a time zone")
    utc_text = instant.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    utc = F.to_timestamp_ntz(F.lit(utc_text))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return {"Local_Time": local, "UTC": utc, "Offset": hour_diff(utc, local)}
