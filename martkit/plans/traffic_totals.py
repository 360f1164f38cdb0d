"""Yearly totals per authority, stored beside the traffic fact that is laid out by year.

Each stored year knows which run of the fact it was added up from. A refresh compares these with
the runs that the fact shows now, reads the years that differ and leaves all others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import traffic as T
from martkit.plans.traffic_load import RECOUNT, load, schema
from martkit.plans.traffic_years import (SOURCES, YEAR_FACT, publish_years, reload_years, show_years, write_years,
                                         year_runs)
from martkit.sources.catalog import MartStore, conform, store_for
from martkit.sources.tables import read_table

TOTALS_TABLE = "f.traffic_year_totals"
KEYS = ["Local_Authority_ID", "Year"]
MEASURES = ["count_rows", "vehicles", "count_points"]
TOTALS_DDL = "Local_Authority_ID bigint, Year int, count_rows bigint, vehicles bigint, count_points bigint"


def year_totals(fact: DataFrame) -> DataFrame:
    """Rows, vehicles and distinct count points per authority and calendar year.

    Rows are first reduced per count point, so that a large authority is spread over many tasks.
    """
    vehicles = reduce(lambda a, b: a + b, [F.col(c) for c in T.ZERO_FILLED])
    points = fact.groupBy("k_Local_Authority_ID", "calendar_year", "Count_point_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(vehicles).alias("vehicles"))
    return points.groupBy(F.col("k_Local_Authority_ID").alias("Local_Authority_ID"),
                          F.col("calendar_year").alias("Year")).agg(
        F.sum("n").alias("count_rows"), F.sum("vehicles").alias("vehicles"),
        F.count("Count_point_id").alias("count_points"))


def refresh_totals(store: MartStore) -> DataFrame:
    """Bring the stored totals up to date with the published fact and return them.

    Only years whose fact rows were replaced since are read. Years that left the fact leave the
    totals too. Repeating it, or running it after a stop, gives the same totals.
    """
    spark, columns = store.spark, schema(TOTALS_DDL)
    shown = year_runs(spark, YEAR_FACT)
    added_up = year_runs(spark, TOTALS_TABLE, SOURCES)
    runs = {year: run for year, run in year_runs(spark, TOTALS_TABLE).items() if year in shown}
    changed = [year for year, run in shown.items() if added_up.get(year) != run]
    if changed:
        totals = conform(year_totals(spark.table(YEAR_FACT).where(F.col("calendar_year").isin(changed))), columns)
        write_years(store, TOTALS_TABLE, totals.withColumn("calendar_year", F.col("Year")), columns)
        runs |= dict.fromkeys(changed, store.run_id)
    if changed or added_up.keys() != shown.keys() or not spark.catalog.tableExists(TOTALS_TABLE):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(
            f"{store.table_folder(TOTALS_TABLE)}/calendar_year=0/run_id=none")
        show_years(store, TOTALS_TABLE, columns, runs, shown)
    return spark.table(TOTALS_TABLE).drop("calendar_year")


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both states of the totals side by side; 0 where one has no rows."""
    earlier = before.select(*KEYS, *[F.col(m).alias(f"{m}_before") for m in MEASURES])
    pairs = [name for m in MEASURES for name in (f"{m}_before", m)]
    return earlier.join(after, KEYS, "full").select(*KEYS, *[F.coalesce(n, F.lit(0)).alias(n) for n in pairs])


def year_totals_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add up the first count, replace the years that the recount covers, and add up those again."""
    first, second = store_for(spark, "traffic"), store_for(spark, "traffic")
    publish_years(first, load(spark, T.read_raw(spark, base_dir), first), keep_others=False)
    before = refresh_totals(first)
    reload_years(second, T.staged_rows(read_table(spark, base_dir, RECOUNT)).select(*T.MART_SOURCE))
    return changed_totals(before, refresh_totals(second))
