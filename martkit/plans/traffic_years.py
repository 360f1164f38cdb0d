"""The traffic fact laid out by calendar year, so that a later delivery can replace whole years.

Rows lie under ``calendar_year=<year>/run_id=<run>``. The published view names one run for each
year, and replacing the view switches all reloaded years at once. Readers never see half a year,
other years are not rewritten, and a report on one year reads that year's folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.operators.keys import KeyedDimension
from martkit.operators.lookups import as_lookup, sized
from martkit.plans import traffic as T
from martkit.plans.traffic_load import (CALENDAR_TABLE, DIMENSIONS, FACT_DDL, RECOUNT, append_dimensions, conform,
                                        dim_schema, load, schema)
from martkit.session import small_methods
from martkit.sources.catalog import MartStore, ensure_namespaces, store_for
from martkit.sources.tables import read_table

YEAR_FACT = "f.traffic_by_year"
RUNS = "martkit.year_runs"  # the view's property that names the run of each year
SOURCES = "martkit.year_sources"  # the runs that its rows were computed from

# What a fact row's keys stand for, by dimension: its key and its attributes.
NATURAL = {"direction": ("k_Direction_of_Travel", ["Direction_of_Travel"]), "hour": ("k_Hour", ["Hour"]),
           "authority": ("k_Local_Authority_ID", ["Local_Authority_ID"]),
           "road": ("k_Road_Category", ["Road_Category", "Road_Types"])}


def year_runs(spark: SparkSession, table: str = YEAR_FACT, kind: str = RUNS) -> dict[int, str]:
    """The run that a table laid out by year shows for each year; empty before its first publication."""
    if not spark.catalog.tableExists(table):
        return {}
    shown = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return {int(year): run for year, run in (pair.split("=") for pair in shown.get(kind, "").split(";") if pair)}


def write_years(store: MartStore, table: str, rows: DataFrame, columns: StructType) -> list[int]:
    """Write rows with a ``calendar_year`` as this run's and return their years; nothing is published yet."""
    spark, folder = store.spark, store.table_folder(table)
    # Rebalancing by year writes few files per year and still splits a large one over many tasks.
    with small_methods(spark):
        (rows.hint("rebalance", "calendar_year").withColumn("run_id", F.lit(store.run_id))
         .write.mode("append").partitionBy("calendar_year", "run_id").parquet(folder))
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{folder}/calendar_year=0/run_id=none")
    written = spark.read.parquet(folder).where(F.col("run_id") == store.run_id)
    return [r["calendar_year"] for r in written.select("calendar_year").distinct().collect()]


def show_years(store: MartStore, table: str, columns: StructType, runs: dict[int, str],
               sources: dict[int, str] | None = None) -> DataFrame:
    """Publish the given run of each year, all years at once.

    ``sources`` are the runs that the rows were computed from, if they come from another table.
    """
    ensure_namespaces(store.spark, [table.split(".")[0]])
    chosen = " OR ".join(f"(calendar_year = {year} AND run_id = '{run}')" for year, run in sorted(runs.items()))
    named = ", ".join(f"'{kind}' = '{';'.join(f'{year}={run}' for year, run in sorted(of.items()))}'"
                      for kind, of in ((RUNS, runs), (SOURCES, sources or {})))
    names = ", ".join(f.name for f in columns.fields)
    store.spark.sql(f"""
        CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({named}) AS
        SELECT {names}, calendar_year FROM parquet.`{store.table_folder(table)}` WHERE {chosen or 'false'}""")
    return store.spark.table(table)


def publish_years(store: MartStore, fact: DataFrame, keep_others: bool = True) -> DataFrame:
    """Publish ``fact`` in place of all earlier rows of the calendar years it holds.

    Without ``keep_others``, all other years go as well.
    """
    columns = schema(FACT_DDL)
    dated = conform(fact, columns).withColumn("calendar_year", F.expr("kDate div 10000").cast("int"))
    years = write_years(store, YEAR_FACT, dated, columns)
    runs = year_runs(store.spark) if keep_others else {}
    return show_years(store, YEAR_FACT, columns, runs | dict.fromkeys(years, store.run_id))


def add_members(store: MartStore, staged: DataFrame) -> T.TrafficDimensions:
    """Append the new members of staged rows to the published dimensions; keys in use stay."""
    spark = store.spark
    found = T.dimension_members(staged)
    new = {"authority": T.as_authority(found["authority"])}
    for name, build in (("direction", T.dim_direction), ("hour", T.dim_hour), ("road", T.dim_road)):
        table, _err, _ddl, key = DIMENSIONS[name]
        present = spark.table(table)
        last = present.agg(F.max(key)).first()[0]
        unseen = found[name].subtract(present.select(*NATURAL[name][1]))
        new[name] = build(unseen, last).df if last is not None else build(unseen).df
    append_dimensions(store, new)
    dims = {name: sized(spark.table(DIMENSIONS[name][0])) for name in DIMENSIONS}
    return T.TrafficDimensions(
        calendar=sized(spark.table(CALENDAR_TABLE)), direction=dims["direction"], hour=dims["hour"], road=dims["road"],
        authority=T.AuthorityDimension(dims["authority"], spark.createDataFrame([], dim_schema("authority"))))


def reload_years(store: MartStore, staged: DataFrame) -> DataFrame:
    """Replace every calendar year in which the staged rows have a fact row. Repeating it changes nothing."""
    with small_methods(store.spark):
        return publish_years(store, T.fact(staged, add_members(store, staged)))


def with_natural_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with the values that their surrogate keys stand for."""
    spark = fact.sparkSession
    days = sized(spark.table(CALENDAR_TABLE).select("kDate", F.col("Date").cast("date").alias("Date")))
    rows = fact.join(as_lookup(days), "kDate")
    for name, (key, attributes) in NATURAL.items():
        side: KeyedDimension = sized(spark.table(DIMENSIONS[name][0]).select(key, *attributes))
        rows = rows.join(as_lookup(side), key)
    return rows.select("Count_point_id", "Date", F.col("Direction_of_Travel").alias("Direction_of_travel"), "Hour",
                       "Local_Authority_ID", "Road_Category", "Road_Types", "Latitude", "Longitude", *T.COUNTS)


def year_reload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the first count by year, then replace the years that the recount covers."""
    store = store_for(spark, "traffic")
    publish_years(store, load(spark, T.read_raw(spark, base_dir), store), keep_others=False)
    recount = T.staged_rows(read_table(spark, base_dir, RECOUNT)).select(*T.MART_SOURCE)
    return with_natural_keys(reload_years(store_for(spark, "traffic"), recount))
