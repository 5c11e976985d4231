"""Load semantics on small made-up batches, the versioned store, and plan shapes."""

import datetime as dt
import os
import tempfile

import pytest

from thermofeed.plans import loads, readings
from thermofeed.schemas import CLEAN_READINGS, RAW_READINGS
from thermofeed.sources.store import VersionedTable

D = dt.date


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_READINGS)


def _target(spark):
    return loads.increment_table(spark, tempfile.mkdtemp(prefix="target-") + "/t")


def test_missing_target_counts_as_empty_and_empty_first_load_creates_it(spark):
    target = _target(spark)
    assert target.current_version() is None and target.read().count() == 0
    added = loads.load_incremental(_clean(spark, []), target, D(2024, 1, 24), count_rows=True)
    assert added == 0 and target.current_version() == 1 and target.read().count() == 0
    batch = [("a", "R", D(2024, 1, 25), 20, "In")]
    assert loads.load_incremental(_clean(spark, batch), target, D(2024, 1, 24), count_rows=True) == 1
    assert [tuple(r) for r in target.read().collect()] == batch


def test_cutoff_has_no_upper_bound_and_repeats_change_nothing(spark):
    target = _target(spark)
    batch = [("old", "R", D(2024, 1, 23), 20, "In"), ("on", "R", D(2024, 1, 24), 21, "In"),
             ("new", "R", D(2024, 1, 25), 22, "In"), ("nulls", None, D(2024, 1, 26), None, "In"),
             ("undated", "R", None, 23, "In")]
    for _ in range(3):
        loads.load_incremental(_clean(spark, batch), target, D(2024, 1, 24))
        got = sorted(r.id for r in target.read().collect())
        assert got == ["new", "nulls", "on"]


def test_uncounted_load_writes_the_same_rows(spark):
    counted, uncounted = _target(spark), _target(spark)
    batch = [("a", "R", D(2024, 1, 25), 20, "In"), ("a", "R", D(2024, 1, 25), 20, "In"),
             ("b", "R", D(2024, 1, 20), 21, "In")]
    assert loads.load_incremental(_clean(spark, batch), counted, D(2024, 1, 24), count_rows=True) == 1
    assert loads.load_incremental(_clean(spark, batch), uncounted, D(2024, 1, 24)) is None
    assert sorted(tuple(r) for r in counted.read().collect()) == sorted(tuple(r) for r in uncounted.read().collect())


def test_same_id_with_new_temperature_is_a_second_row(spark):
    target = _target(spark)
    loads.load_incremental(_clean(spark, [("a", "R", D(2024, 1, 25), 20, "In")]), target, D(2024, 1, 24))
    loads.load_incremental(_clean(spark, [("a", "R", D(2024, 1, 25), 21, "In")]), target, D(2024, 1, 24))
    assert sorted(r.temp for r in target.read().collect()) == [20, 21]


def test_default_cutoff_is_the_day_before_today(spark):
    target = _target(spark)
    batch = [("y", "R", D(2024, 1, 24), 20, "In"), ("b", "R", D(2024, 1, 23), 20, "In")]
    loads.load_incremental(_clean(spark, batch), target, today=D(2024, 1, 25))
    assert [r.id for r in target.read().collect()] == ["y"]


def test_replace_is_atomic_and_keeps_schema_when_empty(spark):
    root = tempfile.mkdtemp(prefix="hist-") + "/h"
    history = loads.history_table(spark, root)
    loads.load_full_history(_clean(spark, [("a", "R", D(2024, 1, 1), 1, "In")]), history)
    loads.load_full_history(_clean(spark, []), history)
    assert history.read().count() == 0 and history.read().schema == CLEAN_READINGS
    # A replace that never published leaves the last published version readable.
    table = VersionedTable(spark, root, CLEAN_READINGS, partition_by=None)
    table._write(_clean(spark, [("x", "R", D(2024, 1, 1), 1, "In")]), table.new_version_path(3), "errorifexists")
    assert table.read().count() == 0 and table.current_version() == 2


def test_bad_date_fails_before_any_write(spark):
    # Made-up readings with one impossible date.
    rows = [("a", "R", "03-12-2018 09:30", 20, "In"), ("b", "R", "31-02-2018 09:30", 21, "Out")]
    raw = spark.createDataFrame(rows, RAW_READINGS)
    out = tempfile.mkdtemp(prefix="transform-")
    with pytest.raises(Exception, match="31-02-2018"):
        readings.run_transform(spark, raw, out)
    assert os.listdir(out) == []


def test_small_trim_example(spark):
    rows = [(f"i{t:02d}", "R", "1-1-2018 0:00", t, "In") for t in range(1, 21)]
    rows += [("o1", "R", "1-1-2018 0:00", -5, "Out"), ("o2", "R", "1-1-2018 0:00", 99, "Out"),
             ("n", "R", "1-1-2018 0:00", None, "In")]
    t = readings.transform_readings(spark.createDataFrame(rows, RAW_READINGS))
    b = t.bounds.first()
    assert (round(b.lower, 6), round(b.upper, 6)) == (1.95, 19.05)
    assert sorted(r.temp for r in t.clean.collect()) == list(range(2, 20))
    assert [r.temp for r in t.hottest.orderBy("rank").collect()] == [99, 20, 19, 18, 17]
    assert [r.temp for r in t.coldest.orderBy("rank").collect()] == [-5, 1, 2, 3, 4]


def test_ties_take_the_lowest_ids(spark):
    rows = [(f"id{i}", "R", "1-1-2018 0:00", 50, "In") for i in (7, 3, 5, 1, 6, 2, 4)]
    t = readings.transform_readings(spark.createDataFrame(rows, RAW_READINGS))
    assert [r.id for r in t.hottest.orderBy("rank").collect()] == ["id1", "id2", "id3", "id4", "id5"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_use_partial_steps(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/iot_readings.parquet")
    t = readings.transform_readings(raw)
    for df in (t.clean, t.hottest, readings.hottest_readings_per_day_job(spark, data_dir)):
        assert "Python" not in _plan(df)
    assert "TakeOrderedAndProject" in _plan(t.hottest)
    assert "WindowGroupLimit" in _plan(readings.hottest_readings_per_day_job(spark, data_dir))
    assert "partial_percentile" in _plan(t.clean)
    assert "PushedFilters: [IsNotNull(out_in), EqualTo(out_in,In)" in _plan(t.clean)


def test_incremental_load_prunes_target_partitions(spark, data_dir):
    out = tempfile.mkdtemp(prefix="prune-")
    clean = loads.clean_table(spark, data_dir, out)
    target = loads.seeded_increment(spark, data_dir, out)
    plan = _plan(loads.rows_to_add(clean, target, loads.EXAMPLE_LOAD_DATE))
    assert "PartitionFilters: [isnotnull(noted_date" in plan


def test_etl_side_tables_equal_the_standalone_jobs(spark, data_dir):
    from collections import Counter

    out = tempfile.mkdtemp(prefix="etl-")
    loads.readings_etl(spark, data_dir, out)

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(spark.read.parquet(f"{out}/clean")) == rows(readings.clean_readings_job(spark, data_dir))
    assert rows(spark.read.parquet(f"{out}/hottest")) == rows(readings.hottest_readings_job(spark, data_dir))
    assert rows(spark.read.parquet(f"{out}/coldest")) == rows(readings.coldest_readings_job(spark, data_dir))
    assert rows(loads.history_table(spark, f"{out}/history").read()) == rows(
        loads.load_full_history_job(spark, data_dir))


def test_commit_log_lists_every_write(spark):
    target = _target(spark)
    loads.load_incremental(_clean(spark, [("a", "R", D(2024, 1, 25), 20, "In")]), target, D(2024, 1, 24))
    loads.load_incremental(_clean(spark, [("b", "R", D(2024, 1, 26), 21, "In")]), target, D(2024, 1, 24))
    log = target.history().collect()
    assert [r.version for r in log] == [1, 1] and len({r.path for r in log}) == 1
    assert all("incremental load since 2024-01-24" in r.note for r in log)
    assert sorted(r.id for r in target.read().collect()) == ["a", "b"]
