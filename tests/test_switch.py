"""One publication switches all tables at once, wherever it is read or stopped."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from martkit.plans.reference_sql import sql_text
from martkit.session import checkpoint, materialize, temporary_copies
from martkit.sources.catalog import (point_tables, published_versions, read_published, store_for, write_addition,
                                     write_version)

TABLES = ["switch.keys", "switch.labels"]


def _publish(spark, root, value, on_change=None):
    store, versions = store_for(spark, "switch", root), {}
    for table in TABLES:
        rows = spark.range(3).select("id", F.lit(value).alias("value"))
        versions[table] = (write_version(store, table, rows), rows.schema)
    point_tables(store, versions, on_change)
    return store


def _values(spark):
    return {v for table in TABLES for v, in spark.table(table).select("value").distinct().collect()}


def test_readers_see_one_run_between_all_changes(spark, tmp_path):
    root, seen = str(tmp_path / "mart"), []
    _publish(spark, root, 1)
    store = _publish(spark, root, 2, lambda changed: seen.append((changed, _values(spark))))
    assert seen == [(t, {1}) for t in TABLES] + [("record", {2})] + [(t, {2}) for t in TABLES]
    assert {run for run, _folder, _columns in published_versions(store)[1].values()} == {store.run_id}
    assert {t: rows.count() for t, rows in read_published(store).items()} == dict.fromkeys(TABLES, 3)


def test_applications_with_catalogs_of_their_own_share_a_warehouse(spark):
    # Another application on the same warehouse publishes while this one does.
    other = SimpleNamespace(conf=spark.conf, sparkContext=SimpleNamespace(applicationId="another"))
    here = store_for(spark, "shared")
    store = _publish(spark, here.root, 1)
    _publish(spark, store_for(other, "shared").root, 2)
    assert store_for(spark, "shared").root == here.root
    assert {run for run, _folder, _columns in published_versions(here)[1].values()} == {store.run_id}


def test_rows_are_added_to_the_own_table_while_another_application_publishes(spark):
    other = SimpleNamespace(conf=spark.conf, sparkContext=SimpleNamespace(applicationId="another"))
    store = _publish(spark, store_for(spark, "added").root, 1)
    _publish(spark, store_for(other, "added").root, 2)
    again = store_for(spark, "added")
    folders = write_addition(again, TABLES[0], spark.range(2).selectExpr("id", "1 AS value"))
    assert folders.endswith(f"run={{{store.run_id},{again.run_id}}}")


@pytest.mark.parametrize("stop, shown", [(TABLES[0], 1), ("record", 2)])
def test_a_stopped_switch_leaves_one_run_and_the_next_carries_on(spark, tmp_path, stop, shown):
    def stop_there(changed):
        if changed == stop:
            raise KeyboardInterrupt

    root = str(tmp_path / "mart")
    _publish(spark, root, 1)
    with pytest.raises(KeyboardInterrupt):
        _publish(spark, root, 2, stop_there)
    assert _values(spark) == {shown}
    _publish(spark, root, 3, lambda changed: _values(spark) <= {shown, 3} or pytest.fail(changed))
    assert _values(spark) == {3}


def test_copies_go_at_the_end_of_their_block(spark, tmp_path):
    outside = materialize(spark.range(5))
    with temporary_copies(spark):
        inside = [materialize(spark.range(6)), checkpoint(spark.range(7))]
        assert [rows.count() for rows in inside] == [6, 7]
    assert outside.count() == 5
    for rows in inside:
        with pytest.raises(Exception):
            rows.collect()
