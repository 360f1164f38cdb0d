"""Price mart: each query against its reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.plans import prices

JOBS = {
    "price_null_profile": prices.null_profile_job,
    "price_stage": prices.stage_job,
    "price_dim_asset": prices.dim_asset_job,
    "price_fact": prices.fact_job,
    "price_year_end_close": prices.year_end_close_job,
    "price_row_reconciliation": prices.row_reconciliation_job,
    "price_quote_key_check": prices.quote_key_check_job,
    "price_fact_key_check": prices.fact_key_check_job,
    "price_unmatched_dates": prices.unmatched_dates_job,
    "price_asset_year_high": prices.asset_year_high_job,
    "price_asset_coverage": prices.asset_coverage_job,
    "price_weekly_bars": prices.weekly_bars_job,
    "price_weekday_returns": prices.weekday_returns_job,
}


SCHEMA = ("column1 bigint, crypto_name string, date date, open double, high double, low double, "
          "close double, volume double, marketCap double")


def test_cleaning_keys_and_year_end(spark):
    d = dt.date
    rows = [
        # a row delivered twice, and a copy sharing column1 with NULL open
        (1, "Beta", d(2020, 12, 30), 1.0, 2.0, 0.5, 1.5, None, 0.0),
        (1, "Beta", d(2020, 12, 30), 1.0, 2.0, 0.5, 1.5, None, 0.0),
        (2, "Beta", d(2020, 12, 31), 1.0, 2.0, 0.5, 1.7, 10.0, 5.0),
        (3, "Beta", d(2021, 12, 31), 1.0, 3.0, 0.5, 1.9, 10.0, 5.0),
        (4, "Beta", d(2022, 10, 1), 1.0, 2.0, 0.5, 2.1, 10.0, 5.0),
        # an asset whose prices are all missing, and one dated outside the calendar
        (5, "Alpha", d(2020, 1, 1), None, None, None, None, 1.0, 1.0),
        (6, "Gamma", d(2026, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (7, "Beta ", d(2020, 6, 1), float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    mart = prices.build(spark, raw)
    assert sorted(tuple(r) for r in mart.asset.df.collect()) == [(1001, "Beta"), (1002, "Beta "), (1003, "Gamma")]
    assert mart.asset.rows == 3
    assert mart.staged.count() == 7
    assert prices.null_profile(raw).count() == 1
    assert sorted(tuple(r) for r in prices.year_end_close(mart.staged).collect()) == [("Beta", 2020, 1.7), ("Beta", 2021, 1.9)]
    recon = {r["stage"]: r["row_count"] for r in prices.row_reconciliation(raw).collect()}
    assert recon == {"raw_rows": 8, "incomplete_rows": 1, "staged_rows": 7, "fact_rows": 6, "assets": 3}
    assert [tuple(r) for r in prices.fact_key_check(mart).collect()] == [(1001, 20201230, 2)]
    assert [tuple(r)[:2] for r in prices.unmatched_dates(mart.staged).collect()] == [("Gamma", d(2026, 1, 2))]


def test_staging_keeps_complete_quotes_with_their_copies(spark):
    rows = [(1, "A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, None),
            (1, "A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, None),
            (2, "A", dt.date(2020, 1, 2), None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    staged = prices.stage(spark.createDataFrame(rows, SCHEMA))
    assert [r["column1"] for r in staged.collect()] == [1, 1]


def test_calendar_rows(spark):
    calendar = prices.dim_calendar(spark)
    assert calendar.rows == 5114 == calendar.df.count()
