"""Readings in the order gateways deliver them: what late ones change, and which watermark would drop them.

A delivery is all rows with one ``delivered_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.dates import parse_day_first
from thermofeed.operators.joins import join_small, materialize
from thermofeed.plans.readings import indoor_rows
from thermofeed.session import work_dir
from thermofeed.sources.store import VersionedTable
from thermofeed.sources.tables import read_table
from thermofeed.streaming.common import read_batches, read_newest_rows, recorded_attempts, write_batch

# Share of readings that the chosen watermark delay may drop.
DROPPED_AT_MOST = 0.01
# A task that looks for new readings keeps about this many.
READINGS_PER_TASK = 200_000

DELIVERED_READINGS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("room_id", T.StringType()), T.StructField("noted_at", T.TimestampNTZType()),
    T.StructField("temp", T.LongType()),
])
NEW_READINGS = T.StructType([*DELIVERED_READINGS, T.StructField("delivered_at", T.TimestampNTZType())])
DAILY_FIGURES = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("noted_date", T.DateType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()), T.StructField("total_temp", T.LongType()),
    T.StructField("prev_readings", T.LongType()), T.StructField("prev_total_temp", T.LongType()),
])
FIGURE_KEYS = ["room_id", "noted_date"]


def watermark_delays(deliveries: DataFrame, at_most: float = DROPPED_AT_MOST) -> DataFrame:
    """What hourly windows would lose under each whole-hour watermark delay, up to the first that loses nothing.

    At a delivery, the watermark is the latest reading time of all earlier deliveries less the delay, and a reading
    is dropped if its window ended by then. That gives each reading the longest delay that still drops
    it, so one pass over the readings serves all delays: delay_hours, timed_readings,
    dropped_readings, damaged_windows, chosen.
    """
    timed = deliveries.filter(F.col("noted_date").isNotNull()).select("delivered_at", "room_id", parse_day_first("noted_date").alias("noted_at"))
    windows = timed.groupBy("delivered_at", "room_id", F.date_trunc("hour", "noted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("noted_at").alias("latest"))
    earlier = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)  # over one row per delivery
    seen = windows.groupBy("delivered_at").agg(F.max("latest").alias("latest")).select("delivered_at", F.max("latest").over(earlier).alias("seen"))
    hours_late = F.floor(F.timestamp_diff("MINUTE", F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("seen")) / 60)
    late = join_small(windows.drop("latest"), seen, "delivered_at").withColumn("dropped_until", F.greatest(F.coalesce(hours_late, F.lit(-1)), F.lit(-1)))
    per_window = late.groupBy("room_id", "hour", "dropped_until").agg(F.sum("readings").alias("readings"))
    worst = F.max("dropped_until").over(Window.partitionBy("room_id", "hour"))
    # From here on, one row per number of hours.
    by_hours = materialize(per_window.withColumn("worst", worst).groupBy("dropped_until").agg(
        F.sum("readings").alias("readings"), F.count_if(F.col("worst") == F.col("dropped_until")).alias("windows")))
    total = by_hours.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("timed_readings"), F.coalesce(F.max("dropped_until"), F.lit(-1)).alias("longest"))
    delays = total.select("timed_readings", F.explode(F.sequence(F.lit(0).cast("long"), F.col("longest") + 1)).alias("delay_hours"))
    lost = delays.join(by_hours, F.col("dropped_until") >= F.col("delay_hours"), "left").groupBy("delay_hours", "timed_readings").agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("dropped_readings"), F.coalesce(F.sum("windows"), F.lit(0)).alias("damaged_windows"))
    within = F.when(F.col("dropped_readings") <= F.col("timed_readings") * at_most, F.col("delay_hours"))
    return lost.withColumn("chosen", F.col("delay_hours") == F.min(within).over(Window.partitionBy(F.lit(1)))).select(
        F.col("delay_hours").cast("int").alias("delay_hours"), "timed_readings", "dropped_readings", "damaged_windows", "chosen")


def new_readings(deliveries: DataFrame, root: str) -> DataFrame:
    """Usable readings that are not stored under ``root`` yet, each once, with the first of ``deliveries`` that brings it.

    A reading without an id equals none of another delivery. Readings are dealt over as many tasks as their
    number asks for before they are compared, so that no task keeps the readings of a whole input split.
    """
    spark, keys = deliveries.sparkSession, DELIVERED_READINGS.fieldNames()
    usable = indoor_rows(deliveries).filter(F.col("room_id").isNotNull() & F.col("temp").isNotNull() & F.col("noted_date").isNotNull())
    timed = usable.select("id", "room_id", parse_day_first("noted_date").alias("noted_at"), "temp", "delivered_at")
    own_delivery = F.when(F.col("id").isNull(), F.col("delivered_at")).alias("own_delivery")
    rows = timed.repartition(usable.count() // READINGS_PER_TASK + 2, *keys).groupBy(*keys, own_delivery) \
        .agg(F.min("delivered_at").alias("delivered_at")).drop("own_delivery")
    if recorded_attempts(spark, root) is None:
        return rows
    first, last = timed.agg(F.min("noted_at"), F.max("noted_at")).first()
    known = read_batches(spark, root, "readings", DELIVERED_READINGS).filter(F.col("noted_at").between(F.lit(first), F.lit(last)))
    return rows.join(known, keys, "left_anti")


def restate_delivery(delivery: DataFrame, root: str, only_new: bool = False) -> None:
    """Take the readings of one delivery into the published daily room temperatures under ``root``.

    Readings that an earlier delivery brought change nothing, so a delivery may be taken in again. Only the stored
    readings of the days that the delivery concerns are looked at, and only the figures it changes are published. Readings
    and figures become visible together. With ``only_new``, ``delivery`` holds rows of ``new_readings``.
    """
    spark = delivery.sparkSession
    new = delivery if only_new else materialize(new_readings(delivery, root))
    attempts = recorded_attempts(spark, root)
    runs = 0 if attempts is None else attempts.count()
    changes = new.groupBy("room_id", F.to_date("noted_at").alias("noted_date"), "delivered_at").agg(F.count(F.lit(1)).alias("more"), F.sum("temp").alias("warmer"))
    published = published_figures(spark, root, runs).select(*FIGURE_KEYS, F.col("readings").alias("prev_readings"), F.col("total_temp").alias("prev_total_temp"))
    before = F.coalesce("prev_readings", F.lit(0))
    figures = changes.join(published, FIGURE_KEYS, "left").select(
        *FIGURE_KEYS, "delivered_at", (before + F.col("more")).alias("readings"), (F.coalesce("prev_total_temp", F.lit(0)) + F.col("warmer")).alias("total_temp"),
        before.alias("prev_readings"), "prev_total_temp")
    write_batch({"readings": new.select(*DELIVERED_READINGS.fieldNames()), "figures": figures}, root, runs)


def published_figures(spark: SparkSession, root: str, runs: int | None = None) -> DataFrame:
    """The published table: readings and their total temperature per room and date, as of the last of ``runs`` deliveries."""
    return read_newest_rows(spark, root, "figures", DAILY_FIGURES, FIGURE_KEYS, runs)


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every figure that a delivery changed, as published before and after it."""
    figures = read_batches(spark, root, "figures", DAILY_FIGURES)
    return figures.select("delivered_at", *FIGURE_KEYS, "readings", (F.col("total_temp") / F.col("readings")).alias("avg_temp"), "prev_readings",
                          F.try_divide("prev_total_temp", "prev_readings").alias("prev_avg_temp"))


def restate_deliveries(deliveries: DataFrame, root: str) -> None:
    """Take in several deliveries, one after another in the order they came.

    Their new readings are found in one pass and stored by delivery, so that each delivery reads only its own.
    """
    spark = deliveries.sparkSession
    by_delivery = VersionedTable(spark, work_dir(spark, "new_readings"), NEW_READINGS, partition_by="delivered_at")
    by_delivery.replace(new_readings(deliveries, root))
    new = by_delivery.read()
    for row in deliveries.select("delivered_at").distinct().orderBy("delivered_at").toLocalIterator():
        restate_delivery(new.filter(F.col("delivered_at") == F.lit(row.delivered_at)), root, only_new=True)


# -- jobs ------------------------------------------------------------------

def delivery_delay_watermark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each watermark delay would drop, and the delay to choose."""
    return watermark_delays(read_table(spark, data_dir, "reading_deliveries"))


def restate_daily_room_temps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily room temperature that a delivery changed."""
    root = work_dir(spark, "restate_daily_room_temps")
    restate_deliveries(read_table(spark, data_dir, "reading_deliveries"), root)
    return restatements(spark, root)


# -- expected results as DuckDB SQL (tables registered as views under their names) --

DELIVERY_DELAY_WATERMARK_SQL = """
WITH timed AS (
  SELECT delivered_at, room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS t FROM reading_deliveries WHERE noted_date IS NOT NULL),
marks AS (
  SELECT delivered_at, max(max(t)) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM timed GROUP BY delivered_at),
delays AS (SELECT unnest(range(0, 1000)) AS h),
lost AS (
  SELECT h, count(t) AS dropped, count(DISTINCT coalesce('x' || room_id, '') || '|' || date_trunc('hour', t)) FILTER (WHERE t IS NOT NULL) AS windows
  FROM delays LEFT JOIN (SELECT * FROM timed JOIN marks USING (delivered_at)) ON date_trunc('hour', t) + INTERVAL 1 HOUR <= seen - h * INTERVAL 1 HOUR
  GROUP BY h),
total AS (SELECT count(*) AS n FROM timed)
SELECT CAST(h AS INTEGER) AS delay_hours, n AS timed_readings, dropped AS dropped_readings, windows AS damaged_windows,
       h = (SELECT min(h) FROM lost, total WHERE dropped <= 0.01 * n) AS chosen
FROM lost, total WHERE h <= (SELECT min(h) FROM lost WHERE dropped = 0)
"""

RESTATE_DAILY_ROOM_TEMPS_SQL = """
WITH readings AS (
  SELECT min(delivered_at) AS delivered_at, room_id, CAST(t AS DATE) AS noted_date, temp FROM (
    SELECT *, strptime(noted_date, '%d-%m-%Y %H:%M') AS t FROM reading_deliveries
    WHERE room_id IS NOT NULL AND temp IS NOT NULL AND noted_date IS NOT NULL AND out_in = 'In')
  GROUP BY id, room_id, t, temp),
changes AS (SELECT delivered_at, room_id, noted_date, count(*) AS n, sum(temp) AS s FROM readings GROUP BY ALL),
running AS (
  SELECT *, sum(n) OVER w AS n1, sum(s) OVER w AS s1 FROM changes WINDOW w AS (PARTITION BY room_id, noted_date ORDER BY delivered_at))
SELECT delivered_at, room_id, noted_date, n1 AS readings, s1 / n1 AS avg_temp, n1 - n AS prev_readings,
       CASE WHEN n1 > n THEN (s1 - s) / (n1 - n) END AS prev_avg_temp
FROM running
"""
