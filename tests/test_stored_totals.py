"""Stored order lines, yearly totals and refused rows: queries against their SQL, and what reruns leave alone."""

from dataclasses import replace

import pytest

from martkit.plans import (prices, reference_sql, sales_stored, traffic, traffic_retry,
                           traffic_totals)
from tests.conftest import assert_same_bag, duckdb_rows, sf_dir

JOBS = {
    "price_drawdowns": prices.drawdowns_job,
    "sales_order_balance": sales_stored.order_balance_job,
    "traffic_quarantine_retry": traffic_retry.quarantine_retry_job,
    "traffic_year_totals_refresh": traffic_totals.year_totals_refresh_job,
}
TEXT = ", ".join(f"{n} string" for n in traffic.FIELD_NAMES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    base = sf_dir(folder)
    assert_same_bag(JOBS[name](spark, base), duckdb_rows(base, reference_sql.sql_text(name)))
