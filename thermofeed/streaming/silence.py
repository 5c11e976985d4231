"""Alerts for rooms that have stopped sending, over readings as gateways deliver them.

Silence shows in what does not arrive, so every delivery is checked against all known rooms, not only those it
holds. What is known of a room, its last reading and whether it is silent, is one row, written
together with the alerts of each batch: a batch repeated after a restart starts from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.dates import parse_day_first
from thermofeed.operators.joins import materialize
from thermofeed.session import work_dir
from thermofeed.streaming.common import file_stream, read_batches, read_latest_batch, run_batches, table_stream_path, write_batch

SILENT_HOURS = 4

DELIVERIES = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("room_id", T.StringType()),
    T.StructField("noted_date", T.StringType()), T.StructField("temp", T.LongType()), T.StructField("out_in", T.StringType()),
])
ALERTS = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("state", T.StringType()), T.StructField("last_reading_at", T.TimestampNTZType()),
])
ROOMS = T.StructType([
    T.StructField("room_id", T.StringType()), T.StructField("last_reading_at", T.TimestampNTZType()),
    T.StructField("silent", T.BooleanType()), T.StructField("checked_at", T.TimestampNTZType()),
])


def check_silence(rooms: DataFrame, latest: DataFrame, hours: int = SILENT_HOURS) -> tuple[DataFrame, DataFrame]:
    """The alerts of new deliveries, and the rooms as they are after them.

    ``latest`` (delivered_at, room_id, noted_at) holds the latest reading time per delivery and room; a row
    without a room or time only says that the delivery took place. A delivery is checked once, when
    it is new; readings that still arrive for an earlier one count from the next delivery on.
    """
    checked = rooms.agg(F.max("checked_at")).first()[0]
    times = [row.delivered_at for row in latest.select("delivered_at").distinct().collect()]  # the deliveries of one batch
    new = sorted(t for t in times if checked is None or t > checked)
    read = latest.filter(F.col("room_id").isNotNull() & F.col("noted_at").isNotNull())
    overdue = read.filter(F.col("delivered_at") <= F.lit(checked).cast("timestamp_ntz"))
    known = rooms.select("room_id", "last_reading_at", "silent").unionByName(
        overdue.select("room_id", F.col("noted_at").alias("last_reading_at"), F.lit(None).cast("boolean").alias("silent"))).unionByName(
        read.select("room_id", F.lit(None).cast("timestamp_ntz").alias("last_reading_at"), F.lit(None).cast("boolean").alias("silent")))
    known = known.groupBy("room_id").agg(F.max("last_reading_at").alias("before"), F.coalesce(F.max("silent"), F.lit(False)).alias("was_silent"))
    if not new:
        after = known.select("room_id", F.col("before").alias("last_reading_at"), F.col("was_silent").alias("silent"), F.lit(checked).cast("timestamp_ntz").alias("checked_at"))
        return known.sparkSession.createDataFrame([], ALERTS), after
    in_order = Window.partitionBy("room_id").orderBy("delivered_at")
    each = known.withColumn("delivered_at", F.explode(F.array(*[F.lit(t) for t in new]))).join(read, ["room_id", "delivered_at"], "left")
    each = each.withColumn("last_reading_at", F.greatest("before", F.max("noted_at").over(in_order)))
    silent = F.coalesce(F.col("last_reading_at") <= F.col("delivered_at") - F.expr(f"INTERVAL {hours} HOURS"), F.lit(False))
    each = materialize(each.withColumn("silent", silent).withColumn("was_silent", F.coalesce(F.lag("silent").over(in_order), "was_silent")))
    alerts = each.filter("silent <> was_silent").select("room_id", "delivered_at", F.when(F.col("silent"), "silent").otherwise("active").alias("state"), "last_reading_at")
    after = each.filter(F.col("delivered_at") == F.lit(new[-1])).select("room_id", "last_reading_at", "silent", F.col("delivered_at").alias("checked_at"))
    return alerts, after


def stream_silent_sensors(spark: SparkSession, source: str, out: str, hours: int = SILENT_HOURS) -> DataFrame:
    """Check the deliveries landing under ``source``; alerts, rooms and progress live under ``out``. Returns all alerts so far.

    The files of one delivery should land together, as one batch checks it.
    """
    root = f"{out}/tables"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = materialize(batch.groupBy("delivered_at", "room_id").agg(F.max(parse_day_first("noted_date")).alias("noted_at")))
        alerts, rooms = check_silence(read_latest_batch(batch.sparkSession, root, "rooms", ROOMS), latest, hours)
        write_batch({"alerts": alerts, "rooms": rooms}, root, batch_id)

    run_batches(file_stream(spark, source, DELIVERIES), handle, f"{out}/checkpoint")
    return read_batches(spark, root, "alerts", ALERTS)


def stream_silent_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries at which a room fell silent for four hours, or reported again."""
    return stream_silent_sensors(spark, table_stream_path(data_dir, "reading_deliveries"), work_dir(spark, "stream_silent_sensors"))


# -- expected final result as DuckDB SQL (tables registered as views) ---------

STREAM_SILENT_SENSORS_SQL = """
WITH latest AS (
  SELECT room_id, delivered_at, max(strptime(noted_date, '%d-%m-%Y %H:%M')) AS t FROM reading_deliveries
  WHERE room_id IS NOT NULL AND noted_date IS NOT NULL GROUP BY ALL),
checked AS (
  SELECT r.room_id, d.delivered_at, max(l.t) OVER (PARTITION BY r.room_id ORDER BY d.delivered_at) AS last_reading_at
  FROM (SELECT DISTINCT room_id FROM latest) r CROSS JOIN (SELECT DISTINCT delivered_at FROM reading_deliveries) d
  LEFT JOIN latest l ON l.room_id = r.room_id AND l.delivered_at = d.delivered_at),
states AS (
  SELECT *, coalesce(last_reading_at <= delivered_at - INTERVAL 4 HOUR, false) AS silent FROM checked),
changes AS (
  SELECT *, lag(silent, 1, false) OVER (PARTITION BY room_id ORDER BY delivered_at) AS was_silent FROM states)
SELECT room_id, delivered_at, CASE WHEN silent THEN 'silent' ELSE 'active' END AS state, last_reading_at FROM changes WHERE silent <> was_silent
"""
