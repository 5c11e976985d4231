"""Properties: trimming matches NumPy's linear percentiles on random inputs, results
do not depend on partitioning, unknown columns pass through."""

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructField, StructType

from thermofeed.plans import readings
from thermofeed.schemas import RAW_READINGS

temps = st.lists(st.one_of(st.none(), st.integers(min_value=-40, max_value=127)), min_size=0, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(indoor=temps, outdoor=temps)
def test_trim_matches_linear_percentiles(spark, indoor, outdoor):
    rows = [(f"i{i}", "R", "1-1-2018 0:00", t, "In") for i, t in enumerate(indoor)]
    rows += [(f"o{i}", "R", "1-1-2018 0:00", t, "Out") for i, t in enumerate(outdoor)]
    t = readings.transform_readings(spark.createDataFrame(rows, RAW_READINGS))
    values = np.array([x for x in indoor if x is not None], dtype=float)
    got = Counter(r.id for r in t.clean.collect())
    if len(values) == 0:
        assert not got
        return
    lo, hi = np.percentile(values, [5, 95], method="linear")
    want = Counter(f"i{i}" for i, x in enumerate(indoor) if x is not None and lo - 1e-9 <= x <= hi + 1e-9)
    assert set(got) <= {f"i{i}" for i in range(len(indoor))}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/iot_readings.parquet")
    a = readings.transform_readings(raw.repartition(1))
    b = readings.transform_readings(raw.repartition(7))
    for x, y in ((a.clean, b.clean), (a.hottest, b.hottest), (a.coldest, b.coldest)):
        assert Counter(tuple(r) for r in x.collect()) == Counter(tuple(r) for r in y.collect())


def test_unknown_columns_pass_through(spark):
    rows = [(f"i{t}", "R", "1-1-2018 0:00", t, "In", f"fw{t}") for t in range(1, 21)]
    raw = spark.createDataFrame(rows, StructType([*RAW_READINGS, StructField("sensor_fw", StringType())]))
    clean = readings.transform_readings(raw).clean
    assert clean.columns == ["id", "room_id", "noted_date", "temp", "out_in", "sensor_fw"]
    assert all(r.sensor_fw == f"fw{r.temp}" for r in clean.collect())
