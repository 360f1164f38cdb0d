"""Published marts: whole loads, reruns, strict staging, appends and error tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from martkit.plans import  traffic
from tests.conftest import  sf_dir

SMALL = "sf0.001"
INSTANT = dt.datetime(2024, 7, 1, 9, 30, 15, tzinfo=dt.timezone.utc)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _raw(spark, folder=SMALL):
    return spark.read.parquet(f"{sf_dir(folder)}/traffic_count_rows.parquet")


def test_rejects_authority_reasons_and_audit_times(spark):
    # Made-up candidate tuples: one id spelled two ways, and one without an id.
    rows = [(1, "North", "E1", 10, "Alpha", "A1"), (1, "North", "E1", 10, "Alpha ", "A1"),
            (1, "North", "E1", None, "Nowhere", "N0"), (2, "South", "E2", 20, "Beta", "B2")]
    cands = spark.createDataFrame(rows, "Region_id bigint, Region_name string, Region_ons_code string, "
                                        "Local_authority_id bigint, Local_authority_name string, "
                                        "Local_authority_code string")
    authority = traffic.dim_authority(cands.select(*traffic.AUTHORITY_SOURCE))
    out = traffic.rejects_authority(authority, INSTANT, "Europe/London").collect()
    assert sorted(r["reject_reason"] for r in out) == ["duplicate key", "null key"]
    for r in out:
        assert r["UTC"] == dt.datetime(2024, 7, 1, 9, 30, 15)
        assert r["Local_Time"] == dt.datetime(2024, 7, 1, 10, 30, 15)
        assert r["Offset"] == 1
    kept = authority.dim.df.count()
    assert kept + len(out) == cands.distinct().count()
