"""Jobs over deliveries and daily summaries against SQL, in one run and in several."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from thermofeed.plans import daily_bounds, deliveries
from thermofeed.schemas import RAW_READINGS
from thermofeed.streaming import silence

BOTH = pytest.mark.parametrize("which", ["data_dir", "odd_dir"])


@BOTH
def test_bounds_as_of_each_day_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(daily_bounds.mergeable_daily_bounds_job(spark, d), d, daily_bounds.MERGEABLE_DAILY_BOUNDS_SQL)


@BOTH
def test_watermark_delays_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(deliveries.delivery_delay_watermark_job(spark, d), d, deliveries.DELIVERY_DELAY_WATERMARK_SQL)


@BOTH
def test_restated_temperatures_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(deliveries.restate_daily_room_temps_job(spark, d), d, deliveries.RESTATE_DAILY_ROOM_TEMPS_SQL)


@BOTH
def test_silent_sensors_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(silence.stream_silent_sensors_job(spark, d), d, silence.STREAM_SILENT_SENSORS_SQL)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_summaries_take_in_files_in_any_order_once(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/iot_readings.parquet").select(*RAW_READINGS.fieldNames())
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    parts = [raw.filter(F.pmod(F.xxhash64("id"), F.lit(3)) == part) for part in (2, 0, 1)]
    for part in parts:
        part.write.mode("append").parquet(source)
        bounds = daily_bounds.update_daily_bounds(spark, source, out)
    want = rows_of(daily_bounds.mergeable_daily_bounds_job(spark, data_dir))
    assert rows_of(bounds) == want
    # A batch that runs again after a failure counts once.
    daily_bounds.take_in_readings(parts[0], f"{out}/summaries", 0)
    assert rows_of(daily_bounds.update_daily_bounds(spark, source, out)) == want


DELIVERED = silence.DELIVERIES


def delivery(spark, hour, *rows):
    # Made-up readings: room, reading time and temperature.
    at = dt.datetime(2018, 12, 10, hour)
    return spark.createDataFrame([(f"{r}{t}", at, r, t and f"10-12-2018 {t}", temp, "In") for r, t, temp in rows], DELIVERED)


def test_a_delivery_taken_in_twice_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="figures-")
    first, second = delivery(spark, 2, ("A", "1:00", 20), ("B", "1:00", 5)), delivery(spark, 4, ("A", "1:00", 20), ("A", "3:00", 30), ("A", None, 9))
    for batch in (first, first, second, first, second):
        deliveries.restate_deliveries(batch, root)
    day = dt.date(2018, 12, 10)
    assert rows_of(deliveries.restatements(spark, root)) == [
        (dt.datetime(2018, 12, 10, 2), "A", day, 1, 20.0, 0, None), (dt.datetime(2018, 12, 10, 2), "B", day, 1, 5.0, 0, None),
        (dt.datetime(2018, 12, 10, 4), "A", day, 2, 25.0, 1, 20.0)]
    assert {(r.room_id, r.readings, r.total_temp) for r in deliveries.published_figures(spark, root).collect()} == {("A", 2, 50), ("B", 1, 5)}


def test_each_delivery_reads_only_its_own_readings(spark, tmp_path, monkeypatch):
    table, read, restate = f"{tmp_path}/deliveries", [], deliveries.restate_delivery
    delivery(spark, 2, ("A", "1:00", 20), ("B", "1:00", 5)).union(delivery(spark, 4, ("A", "3:00", 30))).coalesce(1).write.parquet(table)

    def restate_and_note_files(rows, *args, **options):
        read.append({r[0] for r in rows.select(F.input_file_name()).collect()})
        restate(rows, *args, **options)

    monkeypatch.setattr(deliveries, "restate_delivery", restate_and_note_files)
    deliveries.restate_deliveries(spark.read.parquet(table), f"{tmp_path}/figures")
    assert len(read) == 2 and all(read) and not read[0] & read[1]


@pytest.mark.parametrize("at_once", [True, False])
def test_readings_without_an_id_count_in_each_delivery(spark, tmp_path, at_once):
    first, second = (delivery(spark, hour, ("A", "1:00", 20), ("A", "1:00", 20)).withColumn("id", F.lit(None).cast("string")) for hour in (2, 4))
    for batch in [first.union(second)] if at_once else [first, second]:
        deliveries.restate_deliveries(batch, f"{tmp_path}/figures")
    assert [(r.delivered_at.hour, r.readings, r.prev_readings) for r in deliveries.restatements(spark, f"{tmp_path}/figures").orderBy("delivered_at").collect()] \
        == [(2, 1, 0), (4, 2, 1)]


def test_one_delivery_can_be_taken_in_by_itself(spark, tmp_path):
    for _ in range(2):
        deliveries.restate_delivery(delivery(spark, 2, ("A", "1:00", 20), ("A", "1:30", 30)), f"{tmp_path}/figures")
    assert [(r.readings, r.total_temp) for r in deliveries.published_figures(spark, f"{tmp_path}/figures").collect()] == [(2, 50)]


def test_silence_is_found_across_restarts(spark):
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    batches = [[(2, ("A", "1:00", 1), ("B", "1:30", 1))], [(4, ("B", "3:00", 1)), (5, ("B", "4:00", 1), (None, "4:00", 1))], [(6, ("B", None, 1))],
               [(8, ("A", "7:00", 1), ("C", "2:00", 1))], [(8, ("B", "7:30", 1))], [(10, ("A", "1:00", 1))]]
    for batch in batches:
        for hour, *rows in batch:
            delivery(spark, hour, *rows).coalesce(1).write.mode("append").parquet(source)
        alerts = silence.stream_silent_sensors(spark, source, out)
    got = sorted((r.room_id, r.delivered_at.hour, r.state, r.last_reading_at.hour) for r in alerts.collect())
    # B's late part of the delivery at 8 counts from the next one on.
    assert got == [("A", 5, "silent", 1), ("A", 8, "active", 7), ("B", 8, "silent", 4), ("B", 10, "active", 7), ("C", 8, "silent", 2)]
    assert rows_of(silence.stream_silent_sensors(spark, source, out)) == rows_of(alerts)
