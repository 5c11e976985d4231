"""Set operations with whole-row identity (null equals null)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A task that compares rows keeps about this many of them.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with equal ``columns`` brought together, in as many tasks as the number of rows asks for."""
    keys = [F.col(f"`{c}`") for c in columns]
    if df.isStreaming:
        return df.repartition(*keys)
    return df.repartition(df.count() // ROWS_PER_TASK + 2, *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row.

    Rows are dealt over all tasks before they are compared, so that no task keeps the rows of a whole input split.
    """
    return dealt_by(df, df.columns).dropDuplicates()


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Any one row of each ``key``; rows are dealt over all tasks first, as for distinct rows."""
    return dealt_by(df, [key]).dropDuplicates([key])


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append ``second`` to ``first`` aligning columns by name; absent ones are null."""
    return first.unionByName(second, allowMissingColumns=True)


def rows_not_in(df: DataFrame, other: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of ``df`` equal to no row of ``other`` (``EXCEPT DISTINCT``).

    Columns are aligned by name first, since ``subtract`` is positional.
    """
    cols = columns or df.columns
    return df.select(*cols).subtract(other.select(*cols))


def with_source(df: DataFrame, name: str, column: str = "source") -> DataFrame:
    """Tag every row with the name of its source."""
    return df.withColumn(column, F.lit(name))
