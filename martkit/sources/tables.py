"""Reading the mart inputs: one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown, so each query reads only the
    columns and row groups it uses.
    """
    return spark.read.parquet(table_path(base_dir, name))
