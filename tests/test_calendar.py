"""Calendar columns against a brute-force computation with Python's datetime."""

from __future__ import annotations

import datetime as dt

from martkit.operators.calendar import price_calendar, spine_days, traffic_calendar


def _expected(d: dt.date) -> dict:
    jan1 = dt.date(d.year, 1, 1)
    doy = d.timetuple().tm_yday
    jan1_from_sunday = (jan1.weekday() + 1) % 7  # Sunday 0 ... Saturday 6
    return {
        "key": d.year * 10000 + d.month * 100 + d.day,
        "DayName": d.strftime("%A"),
        "Week": (doy - 1 + jan1_from_sunday) // 7 + 1,  # week 1 holds 1 January, weeks start on Sunday
        "ISOWeek": d.isocalendar()[1],
        "DayOfWeek": (d.weekday() + 1) % 7 + 1,  # Sunday 1 ... Saturday 7
        "Month": d.month,
        "MonthName": d.strftime("%B"),
        "Quarter": (d.month - 1) // 3 + 1,
        "Year": d.year,
        "FirstOfMonth": d.replace(day=1),
        "LastOfYear": dt.date(d.year, 12, 31),
        "DayOfYear": doy,
    }


def test_price_calendar_matches_brute_force(spark):
    rows = price_calendar(spark).collect()
    assert len(rows) == spine_days(dt.date(2012, 1, 1), 14) == 5114
    days = sorted(r["Date"] for r in rows)
    assert days[0] == dt.date(2012, 1, 1) and days[-1] == dt.date(2025, 12, 31)
    assert len(set(days)) == len(days)
    for r in rows:
        want = _expected(r["Date"])
        assert r["bkDateKey"] == want["key"]
        assert r["DayofMonth"] == r["Date"].day
        assert r["MonthAbbrev"] == want["MonthName"][:3]
        assert r["QTR"] == f"Q{want['Quarter']}"
        for col in ["DayName", "Week", "ISOWeek", "DayOfWeek", "Month", "MonthName", "Quarter", "Year",
                    "FirstOfMonth", "LastOfYear", "DayOfYear"]:
            assert r[col] == want[col], (r["Date"], col, r[col], want[col])


def test_traffic_calendar_matches_brute_force(spark):
    rows = traffic_calendar(spark).collect()
    assert len(rows) == 9132
    for r in rows:
        day = r["Date"].date()
        assert r["Date"] == dt.datetime(day.year, day.month, day.day)
        want = _expected(day)
        assert r["kDate"] == want["key"] and r["Day"] == day.day
        for col in ["DayName", "Week", "ISOWeek", "DayOfWeek", "Month", "MonthName", "Quarter", "Year",
                    "FirstOfMonth", "LastOfYear", "DayOfYear"]:
            assert r[col] == want[col], (day, col, r[col], want[col])


def test_audit_offset_counts_hour_boundaries(spark):
    from martkit.functions.dates import audit_columns

    cases = [
        (dt.datetime(2024, 7, 1, 9, 30, 15, tzinfo=dt.timezone.utc), "Asia/Kolkata", 6),   # 09:30 -> 15:00
        (dt.datetime(2024, 7, 1, 9, 10, 0, tzinfo=dt.timezone.utc), "Asia/Kolkata", 5),    # 09:10 -> 14:40
        (dt.datetime(2024, 1, 15, 23, 30, 0, tzinfo=dt.timezone.utc), "Europe/London", 0),
        (dt.datetime(2024, 1, 15, 2, 0, 0, tzinfo=dt.timezone.utc), "America/New_York", -5),
    ]
    for instant, zone, offset in cases:
        row = spark.range(1).select(*[c.alias(k) for k, c in audit_columns(instant, zone).items()]).first()
        assert row["UTC"] == instant.replace(tzinfo=None)
        assert row["Offset"] == offset, (instant, zone, row)
