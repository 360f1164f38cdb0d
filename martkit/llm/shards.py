"""Balanced shards: records are range-partitioned at splitters drawn from a weighted sample.

The key of a record is a hash of its text followed by a hash of its id, so equal texts lie
next to each other. A sample weighted by size gives the splitters of many small ranges, far
more than there are shards. A splitter moves to the edge of the group of equal texts it
falls into, unless that group fills a good part of a shard by itself. The exact size of each
range is then measured, ranges that came out too full are subdivided, and the ranges are
dealt to the shards, largest first. Only splitters and range sizes reach the driver: about one number
per range, and a range holds at least ``RANGE_BYTES`` in a large input.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

RANGES_PER_SHARD = 64
RANGE_BYTES = 256_000_000
SAMPLES_PER_RANGE = 16
WHOLE_SHARE = 1 / 4  # of a shard: groups of equal texts up to this size are not cut
GROUP = -(1 << 24)  # the bits of a key that belong to the text


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Return ``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none. Shards are nearly equal
    in the sum of their sizes. ``slot`` counts the rows of a shard from 0 without gaps. Equal
    texts share a shard unless together they take more than about a quarter of one. Repeated rows and null ids are
    placed like others. Existing columns with the three names are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = (F.xxhash64(text).bitwiseAND(F.lit(GROUP))
           .bitwiseOR(F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(~GROUP))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       (F.octet_length(text).cast("long") + 8).alias("size"), key.alias("key"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    splitters = _splitters(rows, ranges, total, WHOLE_SHARE * ranges / shards)
    sizes = _measured(rows, splitters)
    full = [k for k, (size, _) in sizes.items() if size > 2 * total / ranges]
    if full:
        splitters = _subdivided(rows, splitters, full)
        sizes = _measured(rows, splitters)
    shard, first = _dealt(sizes, shards, len(splitters) + 1)
    place = Window.partitionBy("range").orderBy("key")
    return (rows.withColumn("range", _range_of(splitters)("key"))
            .withColumn("rank", F.row_number().over(place) - 1)
            .select("row.*", "size", _looked_up(shard)("range").cast("int").alias("shard"),
                    (_looked_up(first)("range") + F.col("rank")).alias("slot")))


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key, "right"))

    return range_of


def _looked_up(values: np.ndarray):
    @F.pandas_udf("long")
    def look_up(number: pd.Series) -> pd.Series:
        return pd.Series(values[number])

    return look_up


def _splitters(rows: DataFrame, ranges: int, total: int, whole: float) -> np.ndarray:
    """Quantiles of the keys by size, from a sample that holds large records more often."""
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    drawn = (rows.where(chance < F.col("size") / step)
             .select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas()
             .sort_values("key"))
    keys, weight = drawn["key"].to_numpy(np.int64), drawn["weight"].to_numpy().cumsum()
    if not len(keys):
        return np.zeros(0, np.int64)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return _at_group_edges(keys[np.minimum(at, len(keys) - 1)], whole)


def _at_group_edges(splitters: np.ndarray, whole: float = np.inf) -> np.ndarray:
    """Move splitters to the edges of their groups of equal texts.

    A group that more than ``whole`` splitters fall into keeps them, so it is cut.
    """
    groups, counts = np.unique(splitters & GROUP, return_counts=True)
    inside = splitters[np.isin(splitters & GROUP, groups[counts > whole])]
    several = groups[(counts > 1) & (groups < np.iinfo(np.int64).max & GROUP)]
    return np.unique(np.concatenate((groups, inside, several - GROUP)))


def _subdivided(rows: DataFrame, splitters: np.ndarray, full: list[int]) -> np.ndarray:
    """Cut each overfull range at seven more quantiles of its keys."""
    cuts = (rows.select("key", _range_of(splitters)("key").alias("range"))
            .where(F.col("range").isin(full)).groupBy("range")
            .agg(F.percentile_approx("key", [k / 8 for k in range(1, 8)]).alias("cuts")).collect())
    more = _at_group_edges(np.array([k for r in cuts for k in r.cuts], np.int64))
    return np.unique(np.concatenate((splitters, more)))


def _measured(rows: DataFrame, splitters: np.ndarray) -> dict[int, tuple[int, int]]:
    """Size and number of records of each range that has any."""
    found = (rows.select("size", _range_of(splitters)("key").alias("range")).groupBy("range")
             .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    return {r.range: (r.size, r.n) for r in found}


def _dealt(sizes: dict, shards: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ranges to the emptiest shard, largest first; also the slot each range begins at."""
    shard, first = np.zeros(ranges, np.int64), np.zeros(ranges, np.int64)
    heap, used = [(0, k) for k in range(shards)], [0] * shards
    for number, (size, n) in sorted(sizes.items(), key=lambda x: (-x[1][0], x[0])):
        load, k = heapq.heappop(heap)
        shard[number], first[number] = k, used[k]
        used[k] += n
        heapq.heappush(heap, (load + size, k))
    return shard, first


def shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put the documents table into 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, base_dir, "documents").select("doc_id", "text"), 24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
                         .alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
