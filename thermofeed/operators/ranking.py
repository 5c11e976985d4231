"""Top-k and bottom-k, over the whole table and per group.

Ties are broken by the remaining columns, nulls last, so results are
deterministic. The whole-table form plans as ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those reach the final merge. The
per-group form first counts the rows of each value, which tells how far down a
group its k best rows can lie; only rows up to there are sorted and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofeed.operators.joins import checked_small


def sort_keys(column: str, descending: bool, tie_break: list[str]) -> list[Column]:
    """Order by ``column`` (nulls last), then the tie-break columns ascending."""
    first = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return [first] + [F.asc_nulls_last(c) for c in tie_break]


def top_k(df: DataFrame, column: str, k: int = 5, tie_break: list[str] | None = None,
          descending: bool = True, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``column``; nulls rank last."""
    keys = sort_keys(column, descending, tie_break or [])
    best = df.orderBy(*keys).limit(k)
    if not rank_col:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))


def bottom_k(df: DataFrame, column: str, k: int = 5, tie_break: list[str] | None = None,
             rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the lowest ``column``; nulls rank last."""
    return top_k(df, column, k, tie_break, descending=False, rank_col=rank_col)


def top_k_per_group(df: DataFrame, group: list[str], column: str, k: int = 5,
                    tie_break: list[str] | None = None, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of every group, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*sort_keys(column, descending, tie_break or []))
    value = F.col(column)
    up_to = Window.partitionBy(*group).orderBy(*sort_keys(column, descending, [])).rowsBetween(Window.unboundedPreceding, -1)
    reached = df.groupBy(*group, column).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_better", F.coalesce(F.sum("_n").over(up_to), F.lit(0))).filter(F.col("_better") < k)
    # A group that needs its rows without a value has no last value.
    last = F.when(F.count_if(value.isNull()) == 0, F.min(value) if descending else F.max(value))
    limits = checked_small(reached.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group]).agg(last.alias("_last")))
    same_group = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group]
    near = F.col("_last").isNull() | (value >= F.col("_last") if descending else value <= F.col("_last"))
    df = df.join(limits, same_group).filter(near).select(*[df[c] for c in df.columns])
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
