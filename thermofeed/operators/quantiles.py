"""Exact and approximate quantiles, whole-table and per group.

Exact quantiles interpolate linearly at sorted position ``(n - 1) * q`` and
skip nulls. Spark's ``percentile`` aggregate does exactly that and keeps a
count per distinct value, merged partially on the map side, so a group that
holds a third of all rows is reduced before the shuffle and the final merge
only sees distinct values. That suits whole-degree temperatures (a few
hundred distinct values); for continuous measurements use the approximate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIM_QUANTILES = (0.05, 0.95)
DEFAULT_APPROX_ACCURACY = 10000


def _q_array(qs) -> Column:
    return F.array(*[F.lit(float(q)) for q in qs])


def exact_quantiles(df: DataFrame, column: str, qs=TRIM_QUANTILES, names=("lower", "upper"),
                    by: list[str] | None = None) -> DataFrame:
    """One row (or one row per group in ``by``) with a column per quantile."""
    p = F.percentile(F.col(column), _q_array(qs))
    agg = (df.groupBy(*by) if by else df).agg(p.alias("_q"))
    keys = [F.col(k) for k in (by or [])]
    return agg.select(*keys, *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])


def approx_quantiles(df: DataFrame, column: str, qs, names=None, by: list[str] | None = None,
                     accuracy: int = DEFAULT_APPROX_ACCURACY, count_as: str | None = None) -> DataFrame:
    """Greenwald-Khanna sketches in one pass; each result is one of the values.

    The rank error is at most ``n / accuracy``; sketches merge map side. With
    ``names`` one column per quantile is returned, otherwise an array column
    ``values``; ``count_as`` adds the number of non-null values.
    """
    p = F.percentile_approx(F.col(column), _q_array(qs), accuracy)
    aggs = [p.alias("_q")] + ([F.count(F.col(column)).alias(count_as)] if count_as else [])
    agg = (df.groupBy(*by) if by else df).agg(*aggs)
    keys = [F.col(k) for k in (by or [])] + ([F.col(count_as)] if count_as else [])
    if names:
        return agg.select(*keys, *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])
    return agg.select(*keys, F.col("_q").alias("values"))


def scalar(df: DataFrame, column: str) -> Column:
    """A one-row aggregate as a scalar subquery: computed once, used as a literal."""
    return df.select(column).scalar()


def trim_to_bounds(df: DataFrame, column: str, bounds: DataFrame,
                   lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Keep rows with ``lower <= column <= upper`` for a one-row ``bounds`` table.

    The bounds enter as scalar subqueries, so no join or broadcast of the rows
    is needed and the filter stays inside the scan's code-generated stage.
    """
    b = bounds_scalar(bounds, lower, upper)
    c = F.col(column)
    return df.filter((c >= b["lower"]) & (c <= b["upper"]))


def bounds_scalar(bounds: DataFrame, lower: str = "lower", upper: str = "upper") -> Column:
    """Both bounds as one scalar subquery returning a struct, so they are computed in one job."""
    return bounds.select(F.struct(F.col(lower).alias("lower"), F.col(upper).alias("upper")).alias("b")).scalar()
