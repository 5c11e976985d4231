"""Bernoulli sampling, optionally with a fraction per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 17,
                     strata: str | None = None, fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    Every row is decided on its own in its own task, so the sample of a
    stratum is independent of how many rows other strata hold and no stratum
    is ever gathered in one place. Without ``fractions`` all strata use
    ``fraction``; a stratum missing from ``fractions`` also uses it.
    """
    p = F.lit(float(fraction))
    if strata and fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(mapping[F.col(strata)], p)
    return df.filter(F.rand(seed) < p)
