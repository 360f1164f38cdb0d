"""Reading the published traffic mart while it is reloaded.

Readers come at any time, also between two steps of a load. What they join must belong to one
run: the keys of one run mean nothing in the dimensions of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import traffic as T
from martkit.plans.traffic_load import DIMENSIONS, FACT_TABLE, RECOUNT, load
from martkit.session import new_run_id, shared_root
from martkit.sources.catalog import MartStore, published_versions, store_for
from martkit.sources.tables import read_table


def fact_profile(spark: SparkSession) -> DataFrame:
    """Rows and cars of the published fact by direction, hour and road category."""
    rows = spark.table(FACT_TABLE).groupBy("k_Direction_of_Travel", "k_Hour", "k_Road_Category").agg(
        F.count("*").alias("n"), F.sum("Cars_and_taxis").alias("cars"))
    for name in ("direction", "hour", "road"):
        rows = rows.join(spark.table(DIMENSIONS[name][0]), DIMENSIONS[name][3])
    return rows.groupBy(F.col("Direction_of_Travel").alias("Direction_of_travel"), "Hour", "Road_Category").agg(
        F.sum("n").alias("count_rows"), F.sum("cars").alias("cars"))


def watched_reload(store: MartStore, raw: DataFrame, runs: dict[str, int]) -> DataFrame:
    """Load ``raw`` and read the mart before, after every step and at the end.

    ``runs`` numbers the runs. Returns the different rows of all readings with the number of the
    run that was published at the time.
    """
    spark = store.spark
    readings = f"{shared_root(spark)}/martkit-tables/{new_run_id()}"

    def read(_step: str) -> None:
        run = published_versions(store)[1][FACT_TABLE][0]
        fact_profile(spark).withColumn("run", F.lit(runs[run])).write.mode("append").parquet(readings)

    load(spark, raw, store, on_step=read)
    read("end")
    return spark.read.parquet(readings).distinct().select(
        "run", "Direction_of_travel", "Hour", "Road_Category", "count_rows", "cars")


def mart_switch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the recount, then load the first count over it while the mart is being read."""
    first, second = store_for(spark, "traffic"), store_for(spark, "traffic")
    load(spark, read_table(spark, base_dir, RECOUNT), first)
    return watched_reload(second, T.read_raw(spark, base_dir), {first.run_id: 1, second.run_id: 2})
