"""Row filters. Each keeps every column and drops rows whose tested value is null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_between(df: DataFrame, column: str, lower, upper) -> DataFrame:
    """Rows with ``lower <= column <= upper``; bounds may be columns or scalar subqueries."""
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    c = F.col(column)
    return df.filter((c >= lo) & (c <= hi))


def filter_since(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows dated on or after ``cutoff``, with no upper bound."""
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return df.filter(F.col(column) >= bound)
