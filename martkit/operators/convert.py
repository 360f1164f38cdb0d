"""Converting all-text rows to declared types, with a rule for what counts as a bad value.

A field is bad when it is not NULL and:

* an integer field is not a base-10 integer (optional minus, digits only) or overflows
  a long,
* a decimal field is not a plain decimal number (optional sign, digits, optional point),
* a timestamp field is not ``yyyy-MM-dd HH:mm:ss`` or names no real time,
* a text field is longer than its width in characters.

The same rules drive three uses: a strict load that fails on the first bad value, a
quarantine split that sets bad rows aside with the first bad column and a reason, and a
per-column profile. All are column expressions, evaluated in one pass per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \A and \z, as $ would let a final line break pass.
INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

NOT_A_NUMBER = "not a number"
NOT_A_DATE = "not a date"
TOO_LONG = "too long"

SPARK_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "text": "string"}


@dataclass(frozen=True)
class Field:
    """One column of a delimited file: its name, declared kind and, for text, its width."""

    name: str
    kind: str = "text"
    width: int | None = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


def converted(field: Field) -> Column:
    """The typed value, NULL when the text is NULL or bad."""
    c = F.col(field.name)
    if field.kind == "bigint":
        value = c.try_cast("bigint")
        # Most numbers are written as Spark writes them; only the others need the slower pattern.
        return F.when((value.cast("string") == c) | c.rlike(INTEGER_TEXT), value).alias(field.name)
    if field.kind == "double":
        return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double")).alias(field.name)
    if field.kind == "timestamp":
        return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz")).alias(field.name)
    return c.alias(field.name)


def repaired(field: Field) -> Column:
    """The typed value; a bad number or date becomes NULL and an over-long text is cut to its width."""
    if field.kind == "text" and field.width is not None:
        return F.substring(F.col(field.name), 1, field.width).alias(field.name)
    return converted(field)


def problem(field: Field, value: Column | None = None) -> Column | None:
    """The reason a value is bad, or NULL; None for fields that cannot be bad.

    ``value`` is the converted value, if a column holds it already.
    """
    c = F.col(field.name)
    if field.kind != "text":
        value = converted(field) if value is None else value
        return F.when(c.isNotNull() & value.isNull(), F.lit(NOT_A_DATE if field.kind == "timestamp" else NOT_A_NUMBER))
    if field.width is not None:
        # A text has no more characters than bytes, and only characters must be counted one by one.
        return F.when((F.octet_length(c) > field.width) & (F.char_length(c) > field.width), F.lit(TOO_LONG))
    return None


def first_problem(fields: list[Field], values: dict[str, Column] | None = None) -> Column:
    """Struct ``(bad_column, reason)`` of the first bad field in file order, or NULL.

    ``values`` are columns that hold converted values already, by field name.
    """
    checks = []
    for f in fields:
        p = problem(f, (values or {}).get(f.name))
        if p is not None:
            checks.append(F.when(p.isNotNull(), F.struct(F.lit(f.name).alias("bad_column"), p.alias("reason"))))
    return F.coalesce(*checks)


def _converted_once(df: DataFrame, fields: list[Field]) -> tuple[DataFrame, dict[str, Column]]:
    """The raw fields with ``_problem``, and the columns beside them that hold the converted values.

    Each value is converted in a projection of its own, which the check and the result both read.
    """
    typed = {f.name: f"_typed_{f.name}" for f in fields if f.kind != "text"}
    values = {f.name: F.col(typed.get(f.name, f.name)) for f in fields}
    rows = df.select(*[f.name for f in fields], *[converted(f).alias(typed[f.name]) for f in fields if f.name in typed])
    return rows.select("*", first_problem(fields, values).alias("_problem")), values


def strict_convert(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Convert every field; evaluating a bad value raises an error that fails the job."""
    cols = []
    for f in fields:
        p = problem(f)
        value = converted(f)
        if p is not None:
            message = F.concat(F.lit(f"bad value in {f.name} ("), p, F.lit("): "), F.col(f.name))
            value = F.when(p.isNotNull(), F.raise_error(message)).otherwise(value).cast(f.spark_type)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def split_bad_rows(df: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Split into converted good rows and bad rows kept as raw text with a reason.

    The bad rows carry the raw fields plus ``bad_column`` and ``reason`` of their first
    bad field. Good plus bad rows equal the input rows.
    """
    names = [f.name for f in fields]
    # The marker is computed once per row in a projection that also carries the (always
    # non-negative) partition id. That id is nondeterministic, and the filters below read
    # it, so Catalyst neither pushes them into the scan nor re-expands the marker inside
    # them: the checks run once.
    rows, values = _converted_once(df, fields)
    marked = rows.withColumn("_split", F.spark_partition_id())
    placed = F.col("_split") >= 0
    good = marked.where(F.col("_problem").isNull() & placed).select(*[values[f.name].alias(f.name) for f in fields])
    bad = marked.where(F.col("_problem").isNotNull() & placed).select(
        *names, F.col("_problem.bad_column").alias("bad_column"), F.col("_problem.reason").alias("reason"))
    return good, bad


def typed_or_raw(df: DataFrame, fields: list[Field], raw_prefix: str = "raw_") -> DataFrame:
    """Every row once, ready to write good and bad rows in one pass partitioned by ``_bad``.

    Good rows carry their converted fields under their own names; bad rows carry their
    raw text under ``raw_prefix + name`` with ``bad_column`` and ``reason``. Each side's
    columns are NULL on the other side's rows, which costs next to nothing in Parquet.
    The marker is computed once per row: it is too costly for Catalyst to inline it into
    every column that reads it.
    """
    names = [f.name for f in fields]
    marked, values = _converted_once(df, fields)
    bad = F.col("_problem").isNotNull()
    return marked.select(
        *[F.when(~bad, values[f.name]).cast(f.spark_type).alias(f.name) for f in fields],
        *[F.when(bad, F.col(n)).alias(raw_prefix + n) for n in names],
        F.col("_problem.bad_column").alias("bad_column"), F.col("_problem.reason").alias("reason"),
        bad.alias("_bad"))


def good_part(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """The converted good rows of a ``typed_or_raw`` result."""
    return rows.where(~F.col("_bad")).select(*[f.name for f in fields])


def bad_part(rows: DataFrame, fields: list[Field], raw_prefix: str = "raw_") -> DataFrame:
    """The bad rows of a ``typed_or_raw`` result: raw text, ``bad_column`` and ``reason``."""
    return rows.where(F.col("_bad")).select(
        *[F.col(raw_prefix + f.name).alias(f.name) for f in fields], "bad_column", "reason")


def column_profile(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Per column: NULL values, over-wide text and values that do not convert.

    One aggregation over the input computes all counts; the single result row is then
    turned into one row per column.
    """
    aggs, entries = [], []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        too_long = F.char_length(c) > f.width if (f.kind == "text" and f.width) else F.lit(False)
        bad = problem(f) if f.kind != "text" else None
        bad_flag = bad.isNotNull() if bad is not None else F.lit(False)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_if(too_long).alias(f"l{i}"),
                 F.count_if(bad_flag).alias(f"b{i}")]
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                F.col(f"l{i}").alias("too_long"), F.col(f"b{i}").alias("bad_type")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
