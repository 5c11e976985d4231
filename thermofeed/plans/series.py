"""Readings as series in time: even hourly values, shifts of a room's level, and outages that rooms share.

A room that holds a third of all readings is never sorted whole: readings are first reduced to one row
per room and hour or day, and only these rows are put in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofeed.functions.dates import parse_day_first
from thermofeed.plans.readings import indoor_rows, transform_readings
from thermofeed.sources.tables import read_readings

SEGMENT_COST = 20.0
OUTAGE_HOURS = 24
# Costs of two segmentations that differ by less count as equal.
EQUAL_COST = 1e-6


def _minutes(later: Column, earlier: Column) -> Column:
    return F.timestamp_diff("MINUTE", earlier, later)


def resampled_room_temps(raw: DataFrame) -> DataFrame:
    """Each room's indoor temperature at every full hour between its first and last reading: room_id, at, temp, gap_minutes.

    Readings of one minute are averaged. An hour without a reading gets the straight line between the nearest
    readings on both sides, ``gap_minutes`` apart. The nearest reading before an hour is the last one of the latest
    earlier clock hour that has any, and the nearest after it the first one of the next such hour, so the first
    and last reading of each clock hour are all that is needed.
    """
    usable = indoor_rows(raw).filter(F.col("room_id").isNotNull() & F.col("temp").isNotNull() & F.col("noted_date").isNotNull())
    minutes = usable.groupBy("room_id", parse_day_first("noted_date").alias("at")).agg(F.avg("temp").alias("temp"))
    reading = F.struct("at", "temp")
    hours = minutes.groupBy("room_id", F.date_trunc("hour", "at").alias("hour")).agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    before = F.lag("last").over(Window.partitionBy("room_id").orderBy("hour"))
    # A room's first hour counts only if its first reading was made at the full hour.
    starts = F.coalesce(F.date_trunc("hour", F.col("before.at")) + F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    filled = hours.withColumn("before", before).select("room_id", "first", "before", F.explode(F.sequence(starts, "hour", F.expr("INTERVAL 1 HOUR"))).alias("at"))
    exact = F.col("first.at") == F.col("at")
    gap = _minutes(F.col("first.at"), F.col("before.at"))
    share = _minutes(F.col("at"), F.col("before.at")) / gap
    between = F.col("before.temp") + (F.col("first.temp") - F.col("before.temp")) * share
    return filled.filter(exact | F.col("before").isNotNull()).select(
        "room_id", "at", F.when(exact, F.col("first.temp")).otherwise(between).alias("temp"), F.when(exact, 0).otherwise(gap).cast("long").alias("gap_minutes"))


def cheapest_cut(values: np.ndarray, segment_cost: float = SEGMENT_COST) -> list[int]:
    """Where the segments of the cheapest cut of a series begin.

    A segment costs its squared differences from its mean, plus ``segment_cost``. Of equal cuts that with
    the fewest segments wins, then that with the shortest first segment, then the second, and so on. The best cut
    of every tail of the series is found from the end on, which takes the square of the series' length.
    """
    n = len(values)
    shifted = values - values.mean() if n else values
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (shifted, shifted ** 2))
    cost, segments, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + segment_cost + cost[ends]
        equal = np.flatnonzero(total <= total.min() + EQUAL_COST)
        best = equal[segments[ends[equal]].argmin()]
        cost[i], segments[i], end[i] = total[best], segments[ends[best]] + 1, ends[best]
    cuts, at = [], 0
    while at < n:
        cuts.append(at)
        at = int(end[at])
    return cuts


def temperature_change_points(clean: DataFrame) -> DataFrame:
    """Periods over which a room's mean temperature per day keeps its level: room_id, start_date, end_date, days, mean_temp."""
    daily = clean.filter(F.col("room_id").isNotNull() & F.col("noted_date").isNotNull()).groupBy("room_id", "noted_date").agg(F.avg("temp").alias("temp"))

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("noted_date")
        cuts = cheapest_cut(days["temp"].to_numpy())
        parts = [days.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(days)])]
        return pd.DataFrame([(p["room_id"].iloc[0], p["noted_date"].iloc[0], p["noted_date"].iloc[-1], len(p), p["temp"].mean()) for p in parts],
                            columns=["room_id", "start_date", "end_date", "days", "mean_temp"])

    # One row per day reaches the task of a room, however many readings it has.
    return daily.groupBy("room_id").applyInPandas(segments, "room_id string, start_date date, end_date date, days long, mean_temp double")


def room_outages(raw: DataFrame, hours: int = OUTAGE_HOURS) -> DataFrame:
    """Spans of ``hours`` or more (a day at least) without a reading between two readings of a room: room_id, silent_from, silent_to."""
    timed = raw.filter(F.col("room_id").isNotNull() & F.col("noted_date").isNotNull()).select("room_id", parse_day_first("noted_date").alias("at"))
    # Such a span ends on a later day than it starts, so the first and last reading of each day tell all of them.
    days = timed.groupBy("room_id", F.to_date("at").alias("day")).agg(F.min("at").alias("silent_to"), F.max("at").alias("last"))
    spans = days.select("room_id", F.lag("last").over(Window.partitionBy("room_id").orderBy("day")).alias("silent_from"), "silent_to")
    return spans.filter(_minutes(F.col("silent_to"), F.col("silent_from")) >= hours * 60)


def overlapping_outages(outages: DataFrame) -> DataFrame:
    """For each outage, the most rooms silent at one moment of it, and since when: room_id, silent_from, silent_to, silent_rooms, peak_from.

    The number of silent rooms changes only where outages start or end. Running totals per day give it at each of these times,
    and with it the highest number up to and from each time of its day. An outage combines the rest of its first day,
    the days between, and the start of its last day, all found by equal keys: no outage is compared with another.
    """
    changes = (outages.select(F.col("silent_from").alias("at"), F.lit(1).alias("change"))
               .unionByName(outages.select(F.col("silent_to").alias("at"), F.lit(-1).alias("change")))
               .groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row per day
    starts = changes.groupBy("day").agg(F.sum("change").alias("total")).select("day", F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).alias("at_start"))
    of_day = Window.partitionBy("day").orderBy("at")
    # The smallest of these pairs is the highest number, and of equal ones the earliest.
    level = F.struct((-(F.col("at_start") + F.sum("change").over(of_day))).alias("fewer"), F.col("at").alias("since"))
    levels = changes.join(starts, "day").withColumn("level", level).select(
        "day", "at", "level", F.min("level").over(of_day.rowsBetween(0, Window.unboundedFollowing)).alias("onwards"),
        F.min("level").over(of_day.rowsBetween(Window.unboundedPreceding, -1)).alias("until"))
    days = levels.groupBy("day").agg(F.min("level").alias("peak"))

    key = ["room_id", "silent_from", "silent_to"]
    between = F.sequence(F.date_add(F.to_date("silent_from"), 1), F.date_sub(F.to_date("silent_to"), 1))
    whole_days = F.when(F.date_diff("silent_to", "silent_from") > 1, between)
    peaks = (outages.join(levels.select(F.col("at").alias("silent_from"), F.col("onwards").alias("peak")), "silent_from").select(*key, "peak")
             .unionByName(outages.join(levels.select(F.col("at").alias("silent_to"), F.col("until").alias("peak")), "silent_to").select(*key, "peak"))
             .unionByName(outages.select(*key, F.explode(whole_days).alias("day")).join(days, "day").select(*key, "peak")))
    return peaks.groupBy(*key).agg(F.min("peak").alias("peak")).select(
        *key, (-F.col("peak.fewer")).alias("silent_rooms"), F.greatest("peak.since", "silent_from").alias("peak_from"))


# -- jobs ------------------------------------------------------------------

def resampled_room_temps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor temperature of every room at every full hour."""
    return resampled_room_temps(read_readings(spark, data_dir))


def temperature_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a room's indoor temperature level shifts."""
    return temperature_change_points(transform_readings(read_readings(spark, data_dir)).clean)


def overlapping_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of a day or more, with the number of rooms silent at the same time."""
    return overlapping_outages(room_outages(read_readings(spark, data_dir)))


# -- expected results as DuckDB SQL (tables registered as views under their names) --

RESAMPLED_ROOM_TEMPS_SQL = """
WITH minutes AS (
  SELECT room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS t, avg(temp) AS v FROM iot_readings
  WHERE room_id IS NOT NULL AND temp IS NOT NULL AND noted_date IS NOT NULL AND out_in = 'In' GROUP BY ALL),
spans AS (SELECT room_id, min(t) AS a, max(t) AS b FROM minutes GROUP BY room_id),
hours AS (
  SELECT room_id, unnest(generate_series(date_trunc('hour', a + INTERVAL 59 MINUTE), b, INTERVAL 1 HOUR)) AS "at" FROM spans),
sides AS (
  SELECT h.room_id, h."at", p.t AS t0, p.v AS v0, n.t AS t1, n.v AS v1
  FROM hours h ASOF JOIN minutes p ON h.room_id = p.room_id AND h."at" >= p.t ASOF JOIN minutes n ON h.room_id = n.room_id AND h."at" <= n.t)
SELECT room_id, "at", CASE WHEN t0 = t1 THEN v0 ELSE v0 + (v1 - v0) * date_diff('minute', t0, "at") / date_diff('minute', t0, t1) END AS temp,
       date_diff('minute', t0, t1) AS gap_minutes
FROM sides
"""

OVERLAPPING_OUTAGES_SQL = """
WITH times AS (
  SELECT DISTINCT room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS t FROM iot_readings WHERE room_id IS NOT NULL AND noted_date IS NOT NULL),
outages AS (
  SELECT room_id, silent_from, silent_to FROM (
    SELECT room_id, lag(t) OVER (PARTITION BY room_id ORDER BY t) AS silent_from, t AS silent_to FROM times)
  WHERE silent_to - silent_from >= INTERVAL 24 HOUR),
starts AS (
  SELECT s."at", count(*) AS silent_rooms FROM (SELECT DISTINCT silent_from AS "at" FROM outages) s
  JOIN outages o ON o.silent_from <= s."at" AND o.silent_to > s."at" GROUP BY s."at"),
ranked AS (
  SELECT o.*, s.silent_rooms, s."at" AS peak_from, row_number() OVER (PARTITION BY o.room_id, o.silent_from ORDER BY s.silent_rooms DESC, s."at") AS place
  FROM outages o JOIN starts s ON s."at" >= o.silent_from AND s."at" < o.silent_to)
SELECT room_id, silent_from, silent_to, silent_rooms, peak_from FROM ranked WHERE place = 1
"""
