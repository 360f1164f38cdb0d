"""Order lines stored by order number, and the sales views published from them.

Both views and the balance of an order group by order. Over lines bucketed by order number, Spark
groups them where they are read, so the lines are shuffled once, when they are stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.sales import SalesInputs, load_inputs, sales_by_order, sales_summary
from martkit.sources.catalog import MartStore, ensure_namespaces, publish, store_for

LINES_TABLE = "sales_mart.order_lines"
ORDERS_TABLE = "sales_mart.sales_by_order"
SUMMARY_TABLE = "sales_mart.sales_summary"


def store_lines(store: MartStore, lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Write the lines bucketed by order number, as a new table of this run.

    There are as many buckets as shuffle partitions unless ``buckets`` says otherwise. A bucket is
    read by one task. Very large ones are written by several.
    """
    spark = store.spark
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{LINES_TABLE}_{store.run_id.replace('-', '_')}"
    ensure_namespaces(spark, [table.split(".")[0]])
    (lines.hint("rebalance", "SalesOrderID").write.option("path", store.version_path(LINES_TABLE))
     .bucketBy(count, "SalesOrderID").sortBy("SalesOrderID").saveAsTable(table))
    spark.sql(f"CREATE OR REPLACE VIEW {LINES_TABLE} AS SELECT * FROM {table}")
    return spark.table(table)


def publish_stored(store: MartStore, inp: SalesInputs, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the lines, then publish both sales views from them. A rerun replaces all three tables."""
    lines = store_lines(store, inp.lines, buckets)
    views = publish(store, {ORDERS_TABLE: sales_by_order(replace(inp, lines=lines)),
                            SUMMARY_TABLE: sales_summary(lines)})
    return views | {LINES_TABLE: lines}


def order_balance(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Each order's subtotal against the sum of its lines, and its total in the order summary.

    A line delivered twice counts once, except in ``SummaryTotal``.
    """
    once = lines.groupBy("SalesOrderID", "LineItem").agg(
        F.max("LineTotal").alias("LineTotal"), F.max("SubTotal").alias("SubTotal"))
    orders = once.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("LineCount"), F.sum("LineTotal").alias("LineSum"), F.max("SubTotal").alias("SubTotal"))
    totals = summary.groupBy("SalesOrderID").agg(F.sum("Total").alias("SummaryTotal"))
    return orders.join(totals, "SalesOrderID").select(
        "SalesOrderID", "LineCount", "LineSum", "SubTotal",
        (F.col("SubTotal") - F.col("LineSum")).cast("decimal(34,4)").alias("Difference"), "SummaryTotal")


def order_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = publish_stored(store_for(spark, "sales"), load_inputs(spark, base_dir))
    return order_balance(tables[LINES_TABLE], tables[SUMMARY_TABLE])
