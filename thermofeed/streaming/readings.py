"""Streaming jobs over sensor readings as they are appended.

Event time is the parsed day-first reading time (``noted_at``). Jobs that
must count late readings however late they are keep their aggregate state
without a watermark. Hourly statistics publish the windows that a batch changed,
sessions (which Spark does not offer in update mode) their complete result. The
watermarked variant closes hourly windows and drops readings that arrive
after their window closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.dates import parse_day_first
from thermofeed.schemas import INDOOR, RAW_READINGS, READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.streaming.common import (file_stream, read_latest_batch, read_newest_rows, run_batches, run_to_files,
                                         table_stream_path, write_batch)

HOT_THRESHOLD = 40


def reading_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings table as a stream of appended rows."""
    return file_stream(spark, table_stream_path(data_dir, "iot_readings"), RAW_READINGS, max_files_per_trigger)


def with_event_time(stream: DataFrame) -> DataFrame:
    """Add ``noted_at``, the parsed reading time used as event time."""
    return stream.withColumn("noted_at", parse_day_first("noted_date"))


def distinct_readings(stream: DataFrame) -> DataFrame:
    """Each distinct row once; state holds the rows seen so far."""
    return stream.select(*READING_COLUMNS).dropDuplicates()


def first_reading_per_id(stream: DataFrame) -> DataFrame:
    """One reading per id: the first to arrive."""
    return stream.select(*READING_COLUMNS).dropDuplicates(["id"])


def hot_alerts(stream: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Indoor readings at or above ``threshold``, with their reading time."""
    indoor_hot = stream.filter((F.col("out_in") == INDOOR) & (F.col("temp") >= threshold))
    return with_event_time(indoor_hot).select("id", "room_id", "noted_at", "temp", "out_in")


def hourly_room_stats(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hourly tumbling windows per room.

    Watermarks need a zoned timestamp, so with ``watermark`` the reading time
    is taken in the session zone for windowing and the window bounds are
    turned back into zone-less times (identical wall clock in UTC sessions).
    """
    timed = with_event_time(stream).filter(F.col("noted_at").isNotNull())
    event = "noted_at"
    if watermark:
        timed = timed.withColumn("_event", F.col("noted_at").cast("timestamp")).withWatermark("_event", watermark)
        event = "_event"
    t = F.col("temp")
    agg = timed.groupBy("room_id", F.window(event, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
        F.avg(t).alias("avg_temp"))
    return agg.select("room_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "readings", "min_temp", "max_temp", "avg_temp")


def sensor_sessions(stream: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per room, runs of readings with no gap of ``gap_minutes`` or more.

    Spark's session window keeps a reading exactly one gap after the previous
    one in the same session, while a gap of a full hour must start a new one.
    Times have microsecond precision, so a window gap one microsecond short
    of the hour splits exactly there; the session end adds it back, giving
    last reading + gap.

    The readings of a room's day are brought together first: a task sorts some
    of these days, not a whole input split, and passes on few sessions of each.
    """
    timed = with_event_time(stream).filter(F.col("noted_at").isNotNull() & F.col("room_id").isNotNull()) \
        .select("room_id", "noted_at").repartition("room_id", F.to_date("noted_at"))
    window_gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    agg = timed.groupBy("room_id", F.session_window("noted_at", window_gap).alias("s")) \
        .agg(F.count(F.lit(1)).alias("readings"))
    end = F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")
    return agg.select("room_id", F.col("s.start").alias("session_start"), end.alias("session_end"), "readings")


# -- jobs ------------------------------------------------------------------

def append_to_folder(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Run an append-mode stream into ``out`` (result and checkpoint) and read the result.

    Running it again with the same ``out`` continues where it stopped.
    """
    run_to_files(stream, f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def complete_to_folder(spark: SparkSession, stream: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    """Run a complete-mode aggregate, publishing it whole each batch; the newest batch is the result."""
    root = f"{out}/result"
    run_batches(stream, lambda df, batch_id: write_batch({"result": df}, root, batch_id), f"{out}/checkpoint",
                mode="complete")
    return read_latest_batch(spark, root, "result", schema)


def updates_to_folder(spark: SparkSession, stream: DataFrame, out: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Run an aggregate by ``keys``, publishing only the groups each batch changed; the newest row of a group is its result."""
    root = f"{out}/result"
    run_batches(stream, lambda df, batch_id: write_batch({"result": df}, root, batch_id), f"{out}/checkpoint",
                mode="update")
    return read_newest_rows(spark, root, "result", schema, keys)


def _run_append(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    return append_to_folder(spark, stream, work_dir(spark, name))


def stream_dedupe_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading row once, emitted as readings arrive."""
    return _run_append(spark, "stream_dedupe_readings", distinct_readings(reading_stream(spark, data_dir)))


def stream_first_reading_per_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per id, the first to arrive."""
    return _run_append(spark, "stream_first_reading_per_id", first_reading_per_id(reading_stream(spark, data_dir)))


def stream_hot_alerts_job(spark: SparkSession, data_dir: str, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Indoor readings of 40 degrees or more, emitted as they arrive."""
    return _run_append(spark, "stream_hot_alerts", hot_alerts(reading_stream(spark, data_dir), threshold))


HOURLY_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("readings", T.LongType()),
    T.StructField("min_temp", T.LongType()), T.StructField("max_temp", T.LongType()),
    T.StructField("avg_temp", T.DoubleType()),
])
HOURLY_KEYS = ["room_id", "window_start"]
SESSION_SCHEMA = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("readings", T.LongType()),
])


MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def stream_hourly_room_temps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per room over the stream, late readings included."""
    return updates_to_folder(spark, hourly_room_stats(reading_stream(spark, data_dir)),
                             work_dir(spark, "stream_hourly_room_temps"), HOURLY_SCHEMA, HOURLY_KEYS)


def stream_sensor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, runs of readings without a gap of an hour or more.

    Sessions are merged before they are shuffled, so a room with many readings
    sends a few sessions from each task instead of all its readings.
    """
    before = spark.conf.get(MERGE_SESSIONS_EARLY)
    spark.conf.set(MERGE_SESSIONS_EARLY, "true")
    try:
        return complete_to_folder(spark, sensor_sessions(reading_stream(spark, data_dir)),
                                  work_dir(spark, "stream_sensor_sessions"), SESSION_SCHEMA)
    finally:
        spark.conf.set(MERGE_SESSIONS_EARLY, before)


LATE_WATERMARK = "6 hours"


def stream_late_readings_watermark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly room statistics emitted once the watermark closes each window.

    Readings whose window closed before they arrived are dropped; the result
    holds the windows closed by the end of the available input.
    """
    return _run_append(spark, "stream_late_readings_watermark",
                       hourly_room_stats(reading_stream(spark, data_dir), watermark=LATE_WATERMARK))


# -- expected final results as DuckDB SQL (tables registered as views) ---------

STREAM_DEDUPE_READINGS_SQL = "SELECT DISTINCT id, room_id, noted_date, temp, out_in FROM iot_readings"

STREAM_HOT_ALERTS_SQL = """
SELECT id, room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS noted_at, temp, out_in
FROM iot_readings WHERE out_in = 'In' AND temp >= 40
"""

STREAM_HOURLY_ROOM_TEMPS_SQL = """
WITH timed AS (
  SELECT room_id, date_trunc('hour', strptime(noted_date, '%d-%m-%Y %H:%M')) AS window_start, temp
  FROM iot_readings WHERE noted_date IS NOT NULL)
SELECT room_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM timed GROUP BY room_id, window_start
"""

STREAM_SENSOR_SESSIONS_SQL = """
WITH timed AS (
  SELECT room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS t
  FROM iot_readings WHERE noted_date IS NOT NULL AND room_id IS NOT NULL),
marked AS (
  SELECT room_id, t,
         CASE WHEN lag(t) OVER (PARTITION BY room_id ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY room_id ORDER BY t) >= INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS starts
  FROM timed),
numbered AS (
  SELECT room_id, t, sum(starts) OVER (PARTITION BY room_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT room_id, min(t) AS session_start, max(t) + INTERVAL 60 MINUTE AS session_end, count(*) AS readings
FROM numbered GROUP BY room_id, session
"""
