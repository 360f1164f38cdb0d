"""Integrity checks and row-count reports, each a distributed query returning a report.

Every check aggregates on the executors before anything is joined or returned, so a hot
key costs one partial-aggregate row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.operators.lookups import as_lookup
from martkit.session import materialize


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "copies",
                   always_report_null: bool = False) -> DataFrame:
    """Key values carried by more than one row, with their row count.

    NULL is grouped as a value of its own. With ``always_report_null`` a key with a NULL
    member is reported whatever its count, as a primary key may not be NULL.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    keep = F.col(count_name) > 1
    if always_report_null:
        keep = keep | reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counted.filter(keep)


def pk_violation_count(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows whose key is NULL or shared with another row."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return counted.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def orphan_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                dim_rows: int | None = None, count_name: str = "lines") -> DataFrame:
    """Non-NULL fact key values absent from the dimension, with the number of fact rows.

    The fact is first reduced to one row per key value, so the anti-join sees only
    distinct values and a hot key adds no skew.
    """
    per_key = (fact.where(F.col(fact_key).isNotNull())
               .groupBy(fact_key).agg(F.count(F.lit(1)).alias(count_name)))
    keys = dim.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull())
    return per_key.join(as_lookup(keys, dim_rows), on=fact_key, how="left_anti")


def named_counts(items: list[tuple[str, DataFrame]], name_col: str = "stage",
                 count_col: str = "row_count") -> DataFrame:
    """One row per named DataFrame with its row count, in the order given."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
               .select(F.lit(name).alias(name_col), F.col(count_col))
             for name, df in items]
    return reduce(DataFrame.unionByName, parts)


def counted_copy(df: DataFrame, counts: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` to the shared folder and evaluate aggregates over its rows on the way.

    ``df`` is read once for the copy and all counts. They are taken by the tasks that write, which
    count once even if they are repeated after a lost executor.
    """
    seen = Observation()
    copy = materialize(df.observe(seen, *[value.alias(name) for name, value in counts.items()]))
    return copy, {name: seen.get[name] or 0 for name in counts}


def stage_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """One row per stage with its row count."""
    return spark.createDataFrame(list(counts.items()), "stage string, row_count bigint")


def code_fanout(df: DataFrame, code: str, label: Column) -> DataFrame:
    """Labels that more than one distinct raw code decodes to.

    Returns ``label, codes, sample_rows`` where NULL counts as one code. Rows are first
    reduced to one per code, so the second grouping sees only distinct codes.
    """
    per_code = df.groupBy(code).agg(F.count(F.lit(1)).alias("_rows"))
    labelled = per_code.select(code, "_rows", label.alias("label"))
    return (labelled.groupBy("label")
            .agg(F.count(F.lit(1)).alias("codes"), F.sum("_rows").cast("bigint").alias("sample_rows"))
            .filter(F.col("codes") > 1))


def distinct_variants(df: DataFrame, key: str, attrs: list[str], variants: str = "variants",
                      rows: str = "rows") -> DataFrame:
    """Keys seen with more than one distinct tuple of ``attrs`` (NULLs compared as values).

    Two-level aggregation: first per key and tuple, then per key.
    """
    per_tuple = df.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_tuple.groupBy(key)
            .agg(F.count(F.lit(1)).alias(variants), F.sum("_rows").cast("bigint").alias(rows))
            .filter(F.col(variants) > 1))


def split_by_existing(candidates: DataFrame, key: str, existing_keys: DataFrame,
                      existing_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into those whose key is new and those whose key already exists."""
    keys = existing_keys.select(key).where(F.col(key).isNotNull()).distinct()
    lookup = as_lookup(keys, existing_rows)
    return (candidates.join(lookup, on=key, how="left_anti"),
            candidates.join(lookup, on=key, how="left_semi"))
