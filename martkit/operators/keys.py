"""Surrogate keys for dimensions.

A rank key is ``offset + position`` of a member in ascending binary order (NULL first),
so keys run ``offset + 1, offset + 2, ...`` without gaps and do not depend on how the
input is split or ordered.

The ranking never funnels the members through one task. Members are range-partitioned
and sorted, each row gets its position inside its partition, the partitions are
checkpointed so their boundaries stay fixed, and the only thing that reaches the driver
is one row count per partition, from which each partition's starting position follows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.decode import encode_key
from martkit.session import checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


@dataclass
class KeyedDimension:
    """A dimension DataFrame together with its exact row count.

    The count is known without another pass, and bounds what a lookup may broadcast.
    """

    df: DataFrame
    rows: int


def _sort_exprs(order_by: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_by]


def rank_keys(members: DataFrame, order_by: list[str], offset: int, key: str,
              key_type: str = "bigint", partitions: int | None = None) -> KeyedDimension:
    """Number distinct ``members`` by ``order_by`` ascending, NULL first, from ``offset + 1``.

    ``members`` must already be distinct on ``order_by``; the key column is placed first.
    """
    spark = members.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_exprs(order_by)
    ranged = (
        members.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    counts = {r["_part"]: r["_n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()}
    starts, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        starts.append(running)
        running += counts.get(part, 0)
    if starts:
        start = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in starts]), F.col("_part") + 1)
    else:
        start = F.lit(0).cast("bigint")
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    key_col = (F.lit(offset).cast("bigint") + start + within + 1).cast(key_type).alias(key)
    other = [c for c in members.columns]
    return KeyedDimension(ranged.select(key_col, *other), running)


def fixed_keys(members: DataFrame, label: str, mapping: dict, default: int, key: str,
               key_type: str = "int") -> DataFrame:
    """Key each member label by a fixed code table; labels outside it get ``default``."""
    return members.select(encode_key(label, mapping, default).cast(key_type).alias(key), *members.columns)
