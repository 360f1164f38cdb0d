"""A second try for count rows that the traffic load refused.

Refused rows are repaired and added to the published fact. A ledger records which of them are
settled. It is published together with the fact, by one record, so a row is never added twice and
never settled without being added, also if a try is stopped and repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.convert import repaired
from martkit.plans import traffic as T
from martkit.plans.traffic_load import FACT_DDL, FACT_TABLE, QUARANTINE_TABLE, load, schema
from martkit.plans.traffic_years import add_members, with_natural_keys
from martkit.session import materialize, small_methods
from martkit.sources.catalog import (MartStore, conform, ensure_table, point_tables, published_versions, store_for,
                                     write_addition)

SETTLED_TABLE = "stg.traffic_settled"
SETTLED_DDL = "quarantine_run string, row_hash string, outcome string"
ADDED, NO_LOOKUP = "added", "misses a lookup"


def open_rows(store: MartStore) -> DataFrame:
    """Refused rows of the last load that no try has settled, each with its ``row_hash``.

    Equal rows share a hash and are settled together.
    """
    spark = store.spark
    run = published_versions(store)[1][QUARANTINE_TABLE][0]
    settled = spark.table(SETTLED_TABLE).where(F.col("quarantine_run") == run).select("row_hash")
    text = F.to_json(F.struct(*T.FIELD_NAMES))
    return (spark.table(QUARANTINE_TABLE).withColumn("row_hash", F.sha2(text, 256))
            .join(settled, "row_hash", "left_anti").withColumn("quarantine_run", F.lit(run)))


def retry_quarantined(store: MartStore) -> DataFrame:
    """Repair all open rows and add those that find every lookup to the published fact.

    Members that are new enter the dimensions first. The fact's present rows are not written again.
    Returns the ledger of settled rows.
    """
    spark = store.spark
    ensure_table(store, SETTLED_TABLE, schema(SETTLED_DDL))
    rows = materialize(open_rows(store).select("quarantine_run", "row_hash", *[repaired(f) for f in T.FIELDS]))
    if rows.isEmpty():
        return spark.table(SETTLED_TABLE)
    found = materialize(T.fact(rows, add_members(store, rows), "row_hash"))
    added = found.select("row_hash").distinct().withColumn("outcome", F.lit(ADDED))
    ledger = rows.select("quarantine_run", "row_hash").distinct().join(added, "row_hash", "left").fillna(
        NO_LOOKUP, ["outcome"])
    point_tables(store, {
        table: (write_addition(store, table, conform(new, schema(ddl))), schema(ddl))
        for table, new, ddl in ((FACT_TABLE, found, FACT_DDL), (SETTLED_TABLE, ledger, SETTLED_DDL))})
    return spark.table(SETTLED_TABLE)


def quarantine_retry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the count rows, then try the refused ones twice; the second try finds all of them settled."""
    load(spark, T.read_raw(spark, base_dir), store_for(spark, "traffic"))
    with small_methods(spark):
        for _ in range(2):
            retry_quarantined(store_for(spark, "traffic"))
    return with_natural_keys(spark.table(FACT_TABLE))
