"""Generated calendars: one row per day with a ``yyyyMMdd`` key and date attributes.

The day count follows from the bounds alone, so a calendar's size is known before it is
built and it can always be broadcast into a fact.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import dates as D


def integer_series(spark: SparkSession, n: int) -> DataFrame:
    """The integers 0 to ``n`` inclusive, in column ``n``."""
    return spark.range(n + 1).select(F.col("id").alias("n"))


def add_years(start: date, years: int) -> date:
    try:
        return start.replace(year=start.year + years)
    except ValueError:  # 29 February in a non-leap target year
        return start.replace(year=start.year + years, day=28)


def spine_days(start: date, years: int) -> int:
    """Number of days from ``start`` to ``start + years - 1 day`` inclusive."""
    end = add_years(start, years) - timedelta(days=1)
    return (end - start).days + 1


def date_spine(spark: SparkSession, start: date, years: int) -> DataFrame:
    """Every day from ``start`` to ``start + years - 1 day``, in column ``d``."""
    n = spine_days(start, years) - 1
    return integer_series(spark, n).select(
        F.date_add(F.lit(start), F.col("n").cast("int")).alias("d"))


def price_calendar(spark: SparkSession, start: date = date(2012, 1, 1), years: int = 14) -> DataFrame:
    """The 16-column calendar of the price mart (2012 to 2025 by default)."""
    d = F.col("d")
    return date_spine(spark, start, years).select(
        D.date_key(d).alias("bkDateKey"),
        d.alias("Date"),
        F.dayofmonth(d).alias("DayofMonth"),
        D.day_name(d).alias("DayName"),
        D.calendar_week(d).alias("Week"),
        D.iso_week(d).alias("ISOWeek"),
        D.weekday_number(d).alias("DayOfWeek"),
        F.month(d).alias("Month"),
        D.month_name(d).alias("MonthName"),
        D.month_abbrev(d).alias("MonthAbbrev"),
        F.quarter(d).alias("Quarter"),
        D.quarter_label(d).alias("QTR"),
        F.year(d).alias("Year"),
        D.first_of_month(d).alias("FirstOfMonth"),
        D.last_of_year(d).alias("LastOfYear"),
        F.dayofyear(d).alias("DayOfYear"),
    )


def traffic_calendar(spark: SparkSession, start: date = date(2000, 1, 1), years: int = 25) -> DataFrame:
    """The 14-column calendar of the traffic mart (2000 to 2024 by default).

    ``Date`` is a timestamp at midnight, so a count time other than midnight finds no day.
    """
    d = F.col("d")
    return date_spine(spark, start, years).select(
        D.date_key(d).alias("kDate"),
        F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd")).alias("Date"),
        F.dayofmonth(d).alias("Day"),
        D.day_name(d).alias("DayName"),
        D.calendar_week(d).alias("Week"),
        D.iso_week(d).alias("ISOWeek"),
        D.weekday_number(d).alias("DayOfWeek"),
        F.month(d).alias("Month"),
        D.month_name(d).alias("MonthName"),
        F.quarter(d).alias("Quarter"),
        F.year(d).alias("Year"),
        D.first_of_month(d).alias("FirstOfMonth"),
        D.last_of_year(d).alias("LastOfYear"),
        F.dayofyear(d).alias("DayOfYear"),
    )


def calendar_year_length(calendar: DataFrame) -> DataFrame:
    """Highest day of year per calendar year: ``Year, DaysInYear``."""
    return calendar.groupBy("Year").agg(F.max("DayOfYear").alias("DaysInYear"))
