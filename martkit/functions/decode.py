"""Code-to-label decoding and related value rules, as plain ``CASE WHEN`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(value: Column | str, mapping: Mapping, default) -> Column:
    """Map each exact code to its label; unknown codes and NULL get ``default``."""
    value = _col(value)
    expr = None
    for code, label in mapping.items():
        cond = value == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def encode_key(label: Column | str, mapping: Mapping, default: int) -> Column:
    """Give a label its fixed key; other labels get ``default``."""
    return decode(label, mapping, default)


def fill_zero(value: Column | str) -> Column:
    """NULL measures count as 0."""
    return F.coalesce(_col(value), F.lit(0))
