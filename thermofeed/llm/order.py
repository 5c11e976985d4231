"""Positions in a global order without sorting any group in one task, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import row_key, stored


def with_running_totals(rows: DataFrame, group: list[str], order: list[str], value: str, folder: str) -> DataFrame:
    """Add ``index`` (rows before this one) and ``before`` (sum of ``value`` before it), per ``group`` in ``order``.

    Rows are dealt out by ranges of (group, order), so a group holding most rows
    spreads over many tasks. Totals of each range give the offsets, which are
    added to the positions within the range. The ranges are stored before they are
    used: a rerun task then finds the same ones.
    """
    keys = [*group, *order]
    dealt = stored(rows.repartitionByRange(*[F.col(k) for k in keys]).withColumn("part", F.spark_partition_id()), folder, "ranges")
    totals = dealt.groupBy("part", *group).agg(F.sum(value).alias("part_value"), F.count("*").alias("part_rows"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.struct("part", *group).alias("range"),
                            F.coalesce(F.sum("part_value").over(earlier), F.lit(0)).alias("value_offset"),
                            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("row_offset"))
    within = Window.partitionBy("part", *group).orderBy(*order)
    preceding = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.select("*", F.struct("part", *group).alias("range"), (F.row_number().over(within) - 1).alias("place"),
                          F.coalesce(F.sum(value).over(preceding), F.lit(0)).alias("value_before"))
    return placed.join(offsets, "range").select(
        *rows.columns, (F.col("row_offset") + F.col("place")).alias("index"), (F.col("value_offset") + F.col("value_before")).alias("before"))


def attach(docs: DataFrame, per_row: DataFrame, columns: list[str]) -> DataFrame:
    """Give each row of ``docs`` its own row of ``per_row``: (row, given), both structs.

    ``per_row`` holds row_key and ``columns``, once for every row of ``docs``. Equal rows
    share a key; the first takes the first result, the second the second, and a row
    beyond the results gets a null.
    """
    results = per_row.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("results"))
    numbered = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), row_key(docs).alias("row_key"))
    numbered = numbered.withColumn("nth", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    return numbered.join(results, "row_key").select("row", F.get("results", F.col("nth") - 1).alias("given"))


def columns_of(row: str, docs: DataFrame, *, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of a struct made from the rows of ``docs``."""
    return [F.col(row).getField(c).alias(c) for c in docs.columns if c not in without]
