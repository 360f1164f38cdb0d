"""Fact-to-dimension lookups with a broadcast that is checked against the dimension's size.

A dimension is broadcast only when its exact row count is known and its size, estimated
from that count and its columns, is within a limit (``martkit.broadcast.maxBytes``, default
256 MB). Beyond that the join is left to Spark's sort-merge join, where adaptive execution
splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martkit.operators.keys import KeyedDimension

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
TEXT_BYTES, OTHER_BYTES = 128, 16  # one value in memory; dimension texts are names and codes


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("martkit.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Size of ``rows`` rows with the columns of ``df``."""
    return rows * sum(TEXT_BYTES if isinstance(f.dataType, StringType) else OTHER_BYTES for f in df.schema)


def sized(df: DataFrame) -> KeyedDimension:
    """Count a small input table once so lookups know whether it may be broadcast."""
    return KeyedDimension(df, df.count())


def as_lookup(dim: KeyedDimension | DataFrame, rows: int | None = None) -> DataFrame:
    """The dimension side of a join: broadcast when its size is known and bounded."""
    if isinstance(dim, KeyedDimension):
        df, rows = dim.df, dim.rows
    else:
        df = dim
    if rows is not None and estimated_bytes(df, rows) <= broadcast_limit(df):
        return F.broadcast(df)
    return df
