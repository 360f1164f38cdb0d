"""Intermediate tables: written once to the session's shared folder, then read back."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martkit.session import materialize

# Spark deletes a query's shuffle files as soon as the query has ended, and sends texts to
# Python in batches of bounded size, however long they are.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def _settings(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so losing an executor
    costs no recomputation, and the shuffle files behind ``df`` are no longer needed.
    """
    with _settings(df.sparkSession):
        return materialize(df)
