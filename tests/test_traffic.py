"""Traffic mart: each query against its reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.plans import traffic
from tests.conftest import  sf_dir

JOBS = {
    "traffic_column_check": traffic.column_check_job,
    "traffic_dim_direction": traffic.dim_direction_job,
    "traffic_dim_hour": traffic.dim_hour_job,
    "traffic_dim_road": traffic.dim_road_job,
    "traffic_dim_authority": traffic.dim_authority_job,
    "traffic_fact": traffic.fact_job,
    "traffic_unmatched_lookups": traffic.unmatched_lookups_job,
    "traffic_row_reconciliation": traffic.row_reconciliation_job,
    "traffic_mart_checks": traffic.mart_checks_job,
    "traffic_quarantine_summary": traffic.quarantine_summary_job,
    "traffic_authority_conflicts": traffic.authority_conflicts_job,
    "traffic_road_fanout": traffic.road_fanout_job,
    "traffic_daily_volume_by_road": traffic.daily_volume_by_road_job,
    "traffic_hourly_profile": traffic.hourly_profile_job,
    "traffic_authority_year_totals": traffic.authority_year_totals_job,
    "traffic_region_year_totals": traffic.region_year_totals_job,
}


def test_count_point_estimates_within_five_percent(spark):
    base = sf_dir("sf0.01")
    exact = {(r["Region_ID"], r["Region_Name"], r["Year"]): r["count_points"]
             for r in traffic.region_year_totals_job(spark, base).collect()}
    approx = {(r["Region_ID"], r["Region_Name"], r["Year"]): r["count_points"]
              for r in traffic.count_points_approx_job(spark, base).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
