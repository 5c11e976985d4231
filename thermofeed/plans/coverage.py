"""How well each room is covered by readings over the day and over time.

``room_hourly_profile`` gives the mean indoor temperature of each room at
each hour of the day. ``reading_gap_report`` measures the gaps between a
room's consecutive readings, to find sensor outages in batch.

Consecutive gaps need the readings of a room in time order. Sorting a whole
room in one task would put a room that holds a third of all readings on one
core, so the readings are cut into (room, clock-hour) slices: gaps inside a
slice come from a window over that slice only, and the gap that crosses
from one slice to the next comes from a small table of each slice's first
and last reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofeed.functions.dates import parse_day_first
from thermofeed.schemas import INDOOR
from thermofeed.sources.tables import read_readings

GAP_MINUTES = 60


def room_hourly_profile(raw: DataFrame) -> DataFrame:
    """Per room and hour of day: indoor reading count and mean, lowest and highest temperature."""
    indoor = raw.filter((F.col("out_in") == INDOOR) & F.col("temp").isNotNull() & F.col("noted_date").isNotNull())
    timed = indoor.withColumn("hour", F.hour(parse_day_first("noted_date")))
    return timed.groupBy("room_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def room_hourly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly indoor temperature profile of every room."""
    return room_hourly_profile(read_readings(spark, data_dir))


def _minutes(later, earlier):
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 60_000_000.0


def reading_gap_report(raw: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per room: readings, first and last reading, longest gap and gaps of ``gap_minutes`` or more."""
    timed = raw.filter(F.col("room_id").isNotNull() & F.col("noted_date").isNotNull()) \
        .select("room_id", parse_day_first("noted_date").alias("t")) \
        .withColumn("slice", F.date_trunc("hour", F.col("t")))
    in_slice = Window.partitionBy("room_id", "slice").orderBy("t")
    gaps = timed.withColumn("gap", _minutes(F.col("t"), F.lag("t").over(in_slice)))
    slices = gaps.groupBy("room_id", "slice").agg(
        F.count(F.lit(1)).alias("readings"), F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.max("gap").alias("max_gap"), F.count_if(F.col("gap") >= gap_minutes).alias("long_gaps"))
    # One row per occupied clock hour of a room: small next to the readings.
    across = Window.partitionBy("room_id").orderBy("slice")
    stitched = slices.withColumn("cross_gap", _minutes(F.col("first_t"), F.lag("last_t").over(across)))
    return stitched.groupBy("room_id").agg(
        F.sum("readings").alias("readings"),
        F.min("first_t").alias("first_reading"), F.max("last_t").alias("last_reading"),
        F.greatest(F.coalesce(F.max("max_gap"), F.lit(0.0)), F.coalesce(F.max("cross_gap"), F.lit(0.0)))
        .alias("longest_gap_minutes"),
        (F.sum("long_gaps") + F.count_if(F.col("cross_gap") >= gap_minutes)).alias("gaps_over_limit"))


def reading_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: readings, first and last reading, longest gap and gaps of an hour or more."""
    return reading_gap_report(read_readings(spark, data_dir))


# -- expected results as DuckDB SQL (tables registered as views under their names) --

ROOM_HOURLY_PROFILE_SQL = """
SELECT room_id, CAST(hour(strptime(noted_date, '%d-%m-%Y %H:%M')) AS INTEGER) AS hour, count(*) AS readings,
       avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp
FROM iot_readings WHERE out_in = 'In' AND temp IS NOT NULL AND noted_date IS NOT NULL
GROUP BY ALL
"""

READING_GAP_REPORT_SQL = """
WITH timed AS (
  SELECT room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS t
  FROM iot_readings WHERE room_id IS NOT NULL AND noted_date IS NOT NULL),
gaps AS (
  SELECT room_id, t, (epoch(t) - epoch(lag(t) OVER (PARTITION BY room_id ORDER BY t))) / 60.0 AS gap FROM timed)
SELECT room_id, count(*) AS readings, min(t) AS first_reading, max(t) AS last_reading,
       coalesce(max(gap), 0.0) AS longest_gap_minutes, count(*) FILTER (WHERE gap >= 60) AS gaps_over_limit
FROM gaps GROUP BY room_id
"""
