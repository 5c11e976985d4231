"""Exact quantiles against the sorted values."""

import random

from thermofeed.operators.quantiles import exact_quantiles


def test_quantiles_interpolate_between_sorted_values(spark):
    rng = random.Random(1)
    values = [rng.gauss(20, 8) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "x double")
    got = exact_quantiles(df, "x", (0.05, 0.5), names=("a", "b")).first()
    ranked = sorted(values)
    for q, value in zip((0.05, 0.5), got):
        at = (len(ranked) - 1) * q
        low = ranked[int(at)]
        assert abs(low + (ranked[int(at) + 1] - low) * (at - int(at)) - value) < 1e-9
