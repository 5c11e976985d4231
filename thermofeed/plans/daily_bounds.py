"""Trim bounds as of each day, kept up to date from stored daily summaries.

The summary of a day counts its indoor readings per whole degree. Counts add up, so every batch of
new readings only appends its own counts, and bounds over months come from these small
counts alone: exact, without a reading of an earlier batch being read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.dates import parse_day_first, to_day
from thermofeed.operators.quantiles import TRIM_QUANTILES
from thermofeed.plans.readings import indoor_rows
from thermofeed.schemas import RAW_READINGS
from thermofeed.session import work_dir
from thermofeed.streaming.common import file_stream, read_batches, run_batches, table_stream_path, write_batch

DAILY_COUNTS = T.StructType([T.StructField("noted_date", T.DateType()), T.StructField("temp", T.LongType()), T.StructField("readings", T.LongType())])


def daily_counts(raw: DataFrame) -> DataFrame:
    """Indoor readings per date and temperature: noted_date, temp, readings."""
    valued = indoor_rows(raw).filter(F.col("temp").isNotNull() & F.col("noted_date").isNotNull())
    return valued.groupBy(to_day(parse_day_first("noted_date")).alias("noted_date"), "temp").agg(F.count(F.lit(1)).alias("readings"))


def take_in_readings(raw: DataFrame, root: str, batch_id: int) -> None:
    """Add the summary of a batch of new readings to the stored ones under ``root``; a batch taken in again counts once."""
    write_batch({"daily_counts": daily_counts(raw)}, root, batch_id)


def bounds_as_of_each_day(counts: DataFrame, qs=TRIM_QUANTILES) -> DataFrame:
    """Exact quantiles of all values up to each date: noted_date, day_values, total_values, lower, upper.

    ``counts`` (noted_date, temp, readings) may hold several rows of one date and temperature. A
    temperature takes one row for each date since it first occurred, whatever the number of readings.
    """
    summed = counts.groupBy("noted_date", "temp").agg(F.sum("readings").alias("readings"))
    dates = summed.groupBy("noted_date").agg(F.sum("readings").alias("day_values"))
    last = dates.agg(F.max("noted_date").alias("last")).scalar()
    since = summed.groupBy("temp").agg(F.min("noted_date").alias("first")).select("temp", F.explode(F.sequence("first", last)).alias("noted_date"))
    up_to_date = Window.partitionBy("temp").orderBy("noted_date")
    histogram = (since.join(summed, ["noted_date", "temp"], "left").withColumn("readings", F.sum(F.coalesce("readings", F.lit(0))).over(up_to_date))
                 .join(dates, "noted_date"))
    ranked = histogram.select("*", F.sum("readings").over(Window.partitionBy("noted_date").orderBy("temp")).alias("up_to"),
                              F.sum("readings").over(Window.partitionBy("noted_date")).alias("total_values"))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("up_to") > position, F.col("temp")))

    places = {name: (F.col("total_values") - 1) * F.lit(q) for name, q in zip(("lower", "upper"), qs)}
    found = ranked.groupBy("noted_date", "day_values", "total_values").agg(
        *[value_at(side(place)).alias(f"{name}_{side.__name__}") for name, place in places.items() for side in (F.floor, F.ceil)])
    between = [(F.col(f"{name}_floor") + (F.col(f"{name}_ceil") - F.col(f"{name}_floor")) * (place - F.floor(place))).alias(name) for name, place in places.items()]
    return found.select("noted_date", "day_values", "total_values", *between)


def update_daily_bounds(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Take in the reading files that are new under ``source`` since the last run with the same ``out``, and give the bounds as of each day."""
    run_batches(file_stream(spark, source, RAW_READINGS), lambda batch, batch_id: take_in_readings(batch, f"{out}/summaries", batch_id), f"{out}/checkpoint")
    return bounds_as_of_each_day(read_batches(spark, f"{out}/summaries", "daily_counts", DAILY_COUNTS))


def mergeable_daily_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim bounds of the indoor temperatures as of each day, from stored daily summaries."""
    return update_daily_bounds(spark, table_stream_path(data_dir, "iot_readings"), work_dir(spark, "mergeable_daily_bounds"))


# -- expected results as DuckDB SQL (tables registered as views under their names) --

MERGEABLE_DAILY_BOUNDS_SQL = """
WITH indoor AS (
  SELECT CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS d, temp FROM iot_readings
  WHERE out_in = 'In' AND temp IS NOT NULL AND noted_date IS NOT NULL),
days AS (SELECT d, count(*) AS n FROM indoor GROUP BY d)
SELECT days.d AS noted_date, any_value(days.n) AS day_values, count(*) AS total_values,
       quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
FROM days JOIN indoor ON indoor.d <= days.d GROUP BY days.d
"""
