"""Streaming jobs: a run, a stop, new input and a restart give the batch answer exactly once."""

import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from thermofeed.schemas import RAW_READINGS
from thermofeed.streaming import feeds as sfeeds
from thermofeed.streaming import readings as sread
from thermofeed.streaming.common import file_stream


def _split_source(table_path, tmp):
    """Two input files: the first half of the rows, then the second half plus repeats of the first."""
    t = pq.read_table(table_path)
    half = t.num_rows // 2
    first, second = t.slice(0, half), pa.concat_tables([t.slice(half), t.slice(0, min(50, half))])
    return first, second


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _run_twice(spark, odd_dir, build, finish):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    first, second = _split_source(f"{odd_dir}/iot_readings.parquet", src)
    pq.write_table(first, f"{src}/part-0.parquet")
    finish(build(file_stream(spark, src, RAW_READINGS)), out)
    pq.write_table(second, f"{src}/part-1.parquet")
    result = finish(build(file_stream(spark, src, RAW_READINGS)), out)
    batch = spark.read.parquet(src)
    return result, batch


def test_dedupe_survives_restart(spark, odd_dir):
    result, batch = _run_twice(spark, odd_dir, sread.distinct_readings,
                               lambda s, out: sread.append_to_folder(spark, s, out))
    got = _rows(result)
    assert max(got.values()) == 1
    assert got == _rows(batch.distinct())


def test_first_reading_per_id_survives_restart(spark, odd_dir):
    result, batch = _run_twice(spark, odd_dir, sread.first_reading_per_id,
                               lambda s, out: sread.append_to_folder(spark, s, out))
    ids = Counter(r.id for r in result.select("id").collect())
    assert max(ids.values()) == 1
    assert set(ids) == {r.id for r in batch.select("id").distinct().collect()}
    assert result.exceptAll(batch).count() == 0


def test_hot_alerts_survive_restart(spark, odd_dir):
    result, batch = _run_twice(spark, odd_dir, lambda s: sread.hot_alerts(s, 40),
                               lambda s, out: sread.append_to_folder(spark, s, out))
    want = batch.filter((F.col("out_in") == "In") & (F.col("temp") >= 40))
    assert result.count() == want.count()
    assert Counter(r.id for r in result.collect()) == Counter(r.id for r in want.collect())


def test_hourly_stats_count_late_rows(spark, odd_dir):
    result, batch = _run_twice(spark, odd_dir, sread.hourly_room_stats,
                               lambda s, out: sread.updates_to_folder(spark, s, out, sread.HOURLY_SCHEMA, sread.HOURLY_KEYS))
    timed = sread.with_event_time(batch).filter(F.col("noted_at").isNotNull())
    want = timed.groupBy("room_id", F.date_trunc("hour", "noted_at").cast("timestamp_ntz").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("readings"), F.min("temp"), F.max("temp"))
    got = result.select("room_id", "window_start", "readings", "min_temp", "max_temp")
    assert _rows(got) == _rows(want)


def test_a_small_batch_publishes_only_the_hours_it_changed(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    # Made-up readings: a day of one room, then one more reading of its third hour.
    for part, rows in enumerate(([(f"a{h}", "R", f"1-7-2018 {h}:10", 20, "In") for h in range(24)],
                                 [("b", "R", "1-7-2018 2:40", 30, "In")])):
        spark.createDataFrame(rows, RAW_READINGS).coalesce(1).write.mode("append").parquet(src)
        result = sread.updates_to_folder(spark, sread.hourly_room_stats(file_stream(spark, src, RAW_READINGS)), out,
                                         sread.HOURLY_SCHEMA, sread.HOURLY_KEYS)
        written = spark.read.parquet(f"{out}/result/result").groupBy("batch_id").count().collect()
        assert {r.batch_id: r["count"] for r in written} == ({0: 24} if part == 0 else {0: 24, 1: 1})
    hours = {r.window_start.hour: (r.readings, r.max_temp, r.avg_temp) for r in result.collect()}
    assert hours == {h: (1, 20, 20.0) for h in range(24)} | {2: (2, 30, 25.0)}


def test_rows_of_a_single_batch_are_not_dealt_again(spark, tmp_path, capsys):
    from thermofeed.streaming.common import read_newest_rows, write_batch

    rows = spark.createDataFrame([("a", 1), (None, 2)], "room string, n int")
    for batch, want in ((0, {("a", 1), (None, 2)}), (0, {("a", 1), (None, 2)}), (1, {("a", 3), (None, 2)})):
        write_batch({"out": rows if batch == 0 else spark.createDataFrame([("a", 3)], rows.schema)}, str(tmp_path), batch)
        newest = read_newest_rows(spark, str(tmp_path), "out", rows.schema, ["room"])
        newest.explain()
        assert ("hashpartitioning(room" in capsys.readouterr().out) == (batch > 0)
        assert _rows(newest) == dict.fromkeys(want, 1)


def test_a_replayed_export_batch_leaves_the_reading_table_unchanged(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="out-")
    files = spark.read.parquet(f"{odd_dir}/iot_exports.parquet").limit(20)
    tables = []
    for _ in range(2):
        sfeeds.ingest_export_batch(out)(files, 0)
        tables.append(_rows(sfeeds.read_batches(spark, f"{out}/tables", "readings", sfeeds.EXPORT_ROWS)))
    assert tables[0] and tables[0] == tables[1]


def _sessions_brute(rows, gap_s=3600):
    by_room = {}
    for room, ts in rows:
        by_room.setdefault(room, []).append(ts)
    out = Counter()
    for room, times in by_room.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() >= gap_s:
                out[(room, start, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        out[(room, start, n)] += 1
    return out


def test_sessions_match_brute_force(spark, odd_dir):
    result, batch = _run_twice(spark, odd_dir, sread.sensor_sessions,
                               lambda s, out: sread.complete_to_folder(spark, s, out, sread.SESSION_SCHEMA))
    timed = sread.with_event_time(batch).filter(F.col("noted_at").isNotNull() & F.col("room_id").isNotNull())
    want = _sessions_brute([(r.room_id, r.noted_at) for r in timed.select("room_id", "noted_at").collect()])
    assert _rows(result.select("room_id", "session_start", "readings")) == want


def test_export_stream_loads_each_file_once(spark, odd_dir):
    from thermofeed.sources.exports import export_rows, parse_export_files

    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    t = pq.read_table(f"{odd_dir}/iot_exports.parquet")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{src}/part-0.parquet")
    sfeeds.stream_ingest_exports(spark, src, out)
    pq.write_table(t.slice(half), f"{src}/part-1.parquet")
    sfeeds.stream_ingest_exports(spark, src, out)
    got = sfeeds.read_batches(spark, f"{out}/tables", "readings", sfeeds.EXPORT_ROWS)
    want = export_rows(parse_export_files(spark.read.parquet(src)))
    assert _rows(got) == _rows(want)


def test_pet_stream_flattens_each_document_once(spark, odd_dir):
    from thermofeed.plans.feeds import parse_pet_documents, pet_rows

    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    t = pq.read_table(f"{odd_dir}/pet_feeds.parquet")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{src}/part-0.parquet")
    sfeeds.stream_flatten_pet_feeds(spark, src, out)
    pq.write_table(t.slice(half), f"{src}/part-1.parquet")
    sfeeds.stream_flatten_pet_feeds(spark, src, out)
    got = sfeeds.read_batches(spark, f"{out}/tables", "pets", sfeeds.PET_ROWS)
    assert _rows(got) == _rows(pet_rows(parse_pet_documents(spark.read.parquet(src))))


def test_a_replayed_batch_is_read_once(spark):
    from thermofeed.streaming.common import read_batches, write_batch

    root = tempfile.mkdtemp(prefix="batches-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch({"out": rows}, root, 0)
    write_batch({"out": rows}, root, 0)  # the same batch run again after a failure
    write_batch({"out": rows.limit(1)}, root, 1)
    got = read_batches(spark, root, "out", rows.schema)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_table_stored_as_a_folder_streams_all_parts(spark, odd_dir):
    from thermofeed.streaming.common import table_stream_path

    base = tempfile.mkdtemp(prefix="tables-")
    t = pq.read_table(f"{odd_dir}/iot_readings.parquet")
    folder = f"{base}/iot_readings.parquet"
    import os

    os.makedirs(folder)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{folder}/part-0.parquet")
    pq.write_table(t.slice(half), f"{folder}/part-1.parquet")
    out = tempfile.mkdtemp(prefix="out-")
    stream = sread.distinct_readings(file_stream(spark, table_stream_path(base, "iot_readings"), RAW_READINGS))
    result = sread.append_to_folder(spark, stream, out)
    assert _rows(result) == _rows(spark.read.parquet(folder).distinct())


def test_watermark_drops_readings_that_arrive_too_late(spark):
    # Made-up readings: one room, a first file covering a day, then a second
    # file with two more days and one reading from the first morning.
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    schema = pa.schema([("id", pa.string()), ("room_id", pa.string()), ("noted_date", pa.string()),
                        ("temp", pa.int64()), ("out_in", pa.string())])

    def write(name, rows):
        pq.write_table(pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema=schema), f"{src}/{name}.parquet")

    write("part-0", [(f"a{h}", "R", f"1-7-2018 {h}:10", 20 + h % 3, "In") for h in range(24)])
    stream = sread.hourly_room_stats(file_stream(spark, src, RAW_READINGS, max_files_per_trigger=1), watermark="6 hours")
    sread.append_to_folder(spark, stream, out)
    write("part-1", [(f"b{h}", "R", f"{2 + h // 24}-7-2018 {h % 24}:10", 30, "In") for h in range(48)]
          + [("late", "R", "1-7-2018 2:40", 99, "In")])
    stream = sread.hourly_room_stats(file_stream(spark, src, RAW_READINGS, max_files_per_trigger=1), watermark="6 hours")
    result = sread.append_to_folder(spark, stream, out)
    windows = {(r.window_start.day, r.window_start.hour): (r.readings, r.max_temp) for r in result.collect()}
    assert windows[(1, 2)] == (1, 22)          # the late reading of 99 degrees was dropped
    assert all(n == 1 for n, _ in windows.values())
    assert (1, 0) in windows and (2, 0) in windows
