"""Cleaning and analysing sensor readings.

The transform parses the day-first reading time to a date, ranks the five
hottest and five coldest whole readings (before any filtering, indoor and
outdoor alike), keeps indoor readings (``out_in`` exactly ``In``) and trims
them to the exact 5th-95th percentile of indoor temperatures, both ends
inclusive. Repeated rows stay repeated; unknown columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofeed.functions.dates import normalize_noted_date, parse_day_first, to_day
from thermofeed.operators.filters import filter_equals, filter_since
from thermofeed.operators.joins import checked_small
from thermofeed.operators.quantiles import (TRIM_QUANTILES, approx_quantiles, bounds_scalar, exact_quantiles,
                                            trim_to_bounds)
from thermofeed.operators.ranking import bottom_k, top_k, top_k_per_group
from thermofeed.operators.sampling import bernoulli_sample
from thermofeed.operators.sets import distinct_rows
from thermofeed.schemas import INDOOR, OUTDOOR, READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.sources.tables import read_readings

TOP_K = 5
RANK_TIE_BREAK = ["id", "room_id", "noted_date", "out_in"]


@dataclass
class ReadingsTransform:
    parsed: DataFrame
    hottest: DataFrame
    coldest: DataFrame
    indoor: DataFrame
    bounds: DataFrame
    clean: DataFrame


def indoor_rows(df: DataFrame, side_col: str = "out_in", indoor: str = INDOOR) -> DataFrame:
    """Readings whose sensor side is exactly ``indoor`` (case and spaces matter)."""
    return filter_equals(df, side_col, indoor)


def trim_bounds(indoor: DataFrame, column: str = "temp", qs=TRIM_QUANTILES) -> DataFrame:
    """One row: exact ``lower`` and ``upper`` quantiles of the non-null values."""
    return exact_quantiles(indoor, column, qs, ("lower", "upper"))


def transform_readings(raw: DataFrame, k: int = TOP_K, qs=TRIM_QUANTILES) -> ReadingsTransform:
    """The reading transform as lazy frames: parsed, hottest, coldest, indoor, bounds, clean."""
    parsed = normalize_noted_date(raw)
    hottest = top_k(parsed, "temp", k, RANK_TIE_BREAK)
    coldest = bottom_k(parsed, "temp", k, RANK_TIE_BREAK)
    indoor = indoor_rows(parsed)
    bounds = trim_bounds(indoor, "temp", qs)
    clean = trim_to_bounds(indoor, "temp", bounds)
    return ReadingsTransform(parsed, hottest, coldest, indoor, bounds, clean)


def ranked_columns(df: DataFrame) -> DataFrame:
    """Put the rank column first."""
    return df.select("rank", *[c for c in df.columns if c != "rank"])


def validate_reading_dates(raw: DataFrame, column: str = "noted_date") -> int:
    """Parse every reading time once, failing on the first bad one.

    Only the one column is scanned. Run before any write so that a bad date
    leaves every output untouched.
    """
    return raw.select(F.count(parse_day_first(column, column)).alias("n")).first()["n"]


def write_transform(t: ReadingsTransform, out_dir: str, rankings: bool = True) -> dict[str, str]:
    """Write the clean table, and with ``rankings`` the hottest and coldest, as Parquet under ``out_dir``."""
    paths = {"clean": f"{out_dir}/clean"}
    t.clean.write.mode("errorifexists").parquet(paths["clean"])
    if rankings:
        paths.update(hottest=f"{out_dir}/hottest", coldest=f"{out_dir}/coldest")
        ranked_columns(t.hottest).write.mode("errorifexists").parquet(paths["hottest"])
        ranked_columns(t.coldest).write.mode("errorifexists").parquet(paths["coldest"])
    return paths


def run_transform(spark: SparkSession, raw: DataFrame, out_dir: str, rankings: bool = True) -> dict[str, str]:
    """Validate dates, then write clean (and hottest and coldest); returns their paths."""
    validate_reading_dates(raw)
    return write_transform(transform_readings(raw), out_dir, rankings)


# -- jobs ------------------------------------------------------------------

def clean_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table of the transform; hottest and coldest are written beside it."""
    out = work_dir(spark, "clean_readings")
    paths = run_transform(spark, read_readings(spark, data_dir), out)
    return spark.read.parquet(paths["clean"])


def hottest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five whole readings with the highest temperature, before any filtering."""
    t = transform_readings(read_readings(spark, data_dir))
    return ranked_columns(t.hottest)


def coldest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five whole readings with the lowest temperature, before any filtering."""
    t = transform_readings(read_readings(spark, data_dir))
    return ranked_columns(t.coldest)


def normalize_reading_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its reading time as a zone-less timestamp and a date."""
    raw = read_readings(spark, data_dir)
    noted_at = parse_day_first("noted_date")
    return raw.select("id", "room_id", noted_at.alias("noted_at"), to_day(noted_at).alias("noted_date"),
                      "temp", "out_in")


def dedupe_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct reading row."""
    return distinct_rows(read_readings(spark, data_dir).select(*READING_COLUMNS))


def conflicting_reading_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one distinct row, such as re-sent readings."""
    raw = read_readings(spark, data_dir).select(*READING_COLUMNS)
    versions = raw.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))
    return per_id.filter(F.col("versions") > 1) \
        .select("id", "versions", "copies", "min_temp", "max_temp")


def indoor_temp_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim bounds with the number of indoor readings below, inside and above them."""
    indoor = indoor_rows(read_readings(spark, data_dir).select("temp", "out_in"))
    b = bounds_scalar(trim_bounds(indoor))
    lower, upper = b["lower"], b["upper"]
    t = F.col("temp")
    return indoor.agg(
        F.count(F.lit(1)).alias("indoor_rows"),
        F.count(t).alias("valued_rows"),
        F.count_if(t < lower).alias("below"),
        F.count_if((t >= lower) & (t <= upper)).alias("kept"),
        F.count_if(t > upper).alias("above"),
    ).select("indoor_rows", "valued_rows", lower.alias("lower"), upper.alias("upper"),
             "kept", "below", "above")


def trimmed_indoor_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor readings outside the trim bounds, marked ``below`` or ``above``."""
    indoor = indoor_rows(read_readings(spark, data_dir))
    b = bounds_scalar(trim_bounds(indoor))
    lower, upper = b["lower"], b["upper"]
    t = F.col("temp")
    side = F.when(t < lower, "below").when(t > upper, "above")
    out = indoor.withColumn("side", side).filter(F.col("side").isNotNull())
    return normalize_noted_date(out).select(*READING_COLUMNS, "side")


def increment_candidates(clean: DataFrame, load_date) -> DataFrame:
    """Clean rows dated on or after the cutoff; null dates are never new."""
    return filter_since(clean, "noted_date", load_date)


def room_bounds(indoor: DataFrame) -> DataFrame:
    """Exact trim bounds per room over indoor rows with a temperature."""
    valued = indoor.filter(F.col("temp").isNotNull())
    counts = valued.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("indoor_rows"),
        F.percentile("temp", F.array(*[F.lit(q) for q in TRIM_QUANTILES])).alias("_q"))
    return counts.select("room_id", "indoor_rows", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))


def room_temp_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th and 95th percentile of indoor temperature per room."""
    return room_bounds(indoor_rows(read_readings(spark, data_dir).select("room_id", "temp", "out_in")))


def clean_readings_by_room_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor readings trimmed to the bounds of their own room.

    The per-room bounds are one row per room; they are broadcast only after
    their row count is checked, so the readings themselves never shuffle.
    """
    indoor = indoor_rows(read_readings(spark, data_dir)).filter(F.col("temp").isNotNull())
    bounds = checked_small(room_bounds(indoor).select(F.col("room_id").alias("_room"), "lower", "upper"))
    joined = indoor.join(bounds, indoor["room_id"].eqNullSafe(bounds["_room"]))
    kept = joined.filter((F.col("temp") >= F.col("lower")) & (F.col("temp") <= F.col("upper")))
    return normalize_noted_date(kept).select(*READING_COLUMNS)


def daily_room_temp_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, day and sensor side: counts and lowest, highest and mean temperature."""
    parsed = normalize_noted_date(read_readings(spark, data_dir))
    t = F.col("temp")
    return parsed.groupBy("room_id", "noted_date", "out_in").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(t.isNull()).alias("null_temps"),
        F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.avg(t).alias("avg_temp"))


def hottest_readings_per_day_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    # A reading time is null after parsing exactly when its text is null, so
    # the test runs on the raw column and reaches the scan.
    """The five hottest readings of each day."""
    dated = read_readings(spark, data_dir).filter(F.col("noted_date").isNotNull() & F.col("temp").isNotNull())
    ranked = top_k_per_group(normalize_noted_date(dated), ["noted_date"], "temp", k, ["id", "room_id", "out_in"])
    return ranked.select("noted_date", "rank", "id", "room_id", "temp", "out_in")


def coldest_readings_per_room_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The five coldest readings of each room."""
    raw = read_readings(spark, data_dir).filter(F.col("temp").isNotNull())
    ranked = top_k_per_group(raw, ["room_id"], "temp", k, ["id", "noted_date", "out_in"], descending=False)
    return normalize_noted_date(ranked).select("room_id", "rank", "id", "noted_date", "temp", "out_in")


def indoor_outdoor_daily_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: mean indoor and outdoor temperature and their difference."""
    raw = read_readings(spark, data_dir).select("noted_date", "temp", "out_in")
    sided = normalize_noted_date(raw.filter(F.col("noted_date").isNotNull() & F.col("temp").isNotNull()
                                            & F.col("out_in").isin(INDOOR, OUTDOOR)))
    daily = sided.groupBy("noted_date").agg(
        F.avg(F.when(F.col("out_in") == INDOOR, F.col("temp"))).alias("indoor_avg"),
        F.avg(F.when(F.col("out_in") == OUTDOOR, F.col("temp"))).alias("outdoor_avg"))
    return daily.withColumn("gap", F.col("outdoor_avg") - F.col("indoor_avg"))


def temperature_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings per temperature value and sensor side."""
    raw = read_readings(spark, data_dir)
    return raw.groupBy("out_in", "temp").agg(F.count(F.lit(1)).alias("readings"))


# -- approximate and sampled views for very large inputs ---------------------

def approx_indoor_temp_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentile of indoor temperatures in one pass."""
    indoor = indoor_rows(read_readings(spark, data_dir).select("temp", "out_in"))
    return approx_quantiles(indoor, "temp", TRIM_QUANTILES, names=("lower", "upper"), count_as="indoor_values")


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_room_temp_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of indoor temperature per room."""
    indoor = indoor_rows(read_readings(spark, data_dir).select("room_id", "temp", "out_in")) \
        .filter(F.col("temp").isNotNull())
    per_room = approx_quantiles(indoor, "temp", DECILES, by=["room_id"], count_as="indoor_values")
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("values").alias("value"))
    return per_room.select("room_id", "indoor_values", F.inline(zipped)) \
        .select("room_id", "q", "indoor_values", "value")


def approx_distinct_ids_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reading ids per day."""
    parsed = normalize_noted_date(read_readings(spark, data_dir).select("id", "noted_date")
                                  .filter(F.col("noted_date").isNotNull()))
    return parsed.groupBy("noted_date").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_ids"))


SAMPLE_FRACTION = 0.01


def sample_readings_by_room_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of the readings, drawn independently per row."""
    raw = read_readings(spark, data_dir).select(*READING_COLUMNS)
    return bernoulli_sample(raw, SAMPLE_FRACTION, seed=20181101, strata="room_id")


def outdoor_temp_at_indoor_readings(raw: DataFrame) -> DataFrame:
    """Each indoor reading with the latest outdoor temperature of its room at that time.

    Readings are matched within a room's day; what a day starts with comes from a table
    of one row per room and day. So no room is sorted whole in one task.
    """
    timed = raw.filter(F.col("room_id").isNotNull() & F.col("temp").isNotNull()) \
        .withColumn("noted_at", parse_day_first("noted_date")).filter(F.col("noted_at").isNotNull()) \
        .withColumn("day", F.to_date("noted_at"))
    outdoor = timed.filter(F.col("out_in") == OUTDOOR).groupBy("room_id", "day", "noted_at").agg(F.avg("temp").alias("outdoor_temp"))
    latest = F.struct(F.col("noted_at").alias("outdoor_at"), "outdoor_temp")
    indoor = timed.filter(F.col("out_in") == INDOOR).select("room_id", "day", "noted_at", F.struct("id", "temp").alias("reading"),
                                                             F.lit(None).cast("struct<outdoor_at:timestamp_ntz,outdoor_temp:double>").alias("latest"))
    both = indoor.unionByName(outdoor.select("room_id", "day", "noted_at", F.lit(None).cast(indoor.schema["reading"].dataType).alias("reading"),
                                             latest.alias("latest")))
    # An outdoor reading of the same minute comes first.
    within = Window.partitionBy("room_id", "day").orderBy("noted_at", F.col("reading").isNotNull())
    earlier = Window.partitionBy("room_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("room_id", "day").agg(F.max("latest").alias("last")) \
        .select("room_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    matched = both.withColumn("latest", F.last("latest", ignorenulls=True).over(within)).filter(F.col("reading").isNotNull()) \
        .join(starts, ["room_id", "day"]).withColumn("latest", F.coalesce("latest", "before"))
    return matched.select("reading.id", "room_id", "noted_at", "reading.temp", "latest.outdoor_at", "latest.outdoor_temp",
                          (F.col("latest.outdoor_temp") - F.col("reading.temp")).alias("gap"))


def outdoor_temp_at_indoor_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor readings beside the room's latest outdoor temperature."""
    return outdoor_temp_at_indoor_readings(read_readings(spark, data_dir))


# -- expected results as DuckDB SQL (tables registered as views under their names) --

# Readings with the day-first time reduced to a date.
_PARSED_SQL = """
parsed AS (
  SELECT id, room_id, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
  FROM iot_readings),
indoor AS (SELECT * FROM parsed WHERE out_in = 'In'),
bounds AS (
  SELECT quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
  FROM indoor WHERE temp IS NOT NULL)"""

CLEAN_READINGS_SQL = f"""
WITH {_PARSED_SQL}
SELECT i.id, i.room_id, i.noted_date, i.temp, i.out_in
FROM indoor i, bounds b WHERE i.temp >= b.lower AND i.temp <= b.upper
"""

HOTTEST_READINGS_SQL = f"""
WITH {_PARSED_SQL}
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, id, room_id, noted_date, temp, out_in
FROM parsed
WINDOW w AS (ORDER BY temp DESC NULLS LAST, id ASC NULLS LAST, room_id ASC NULLS LAST,
             noted_date ASC NULLS LAST, out_in ASC NULLS LAST)
QUALIFY rank <= 5
"""

COLDEST_READINGS_SQL = f"""
WITH {_PARSED_SQL}
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, id, room_id, noted_date, temp, out_in
FROM parsed
WINDOW w AS (ORDER BY temp ASC NULLS LAST, id ASC NULLS LAST, room_id ASC NULLS LAST,
             noted_date ASC NULLS LAST, out_in ASC NULLS LAST)
QUALIFY rank <= 5
"""

NORMALIZE_READING_DATES_SQL = """
SELECT id, room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS noted_at,
       CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
FROM iot_readings
"""

DEDUPE_READINGS_SQL = "SELECT DISTINCT id, room_id, noted_date, temp, out_in FROM iot_readings"

CONFLICTING_READING_IDS_SQL = """
WITH versions AS (
  SELECT id, room_id, noted_date, temp, out_in, count(*) AS copies
  FROM iot_readings GROUP BY ALL)
SELECT id, count(*) AS versions, sum(copies)::BIGINT AS copies, min(temp) AS min_temp, max(temp) AS max_temp
FROM versions GROUP BY id HAVING count(*) > 1
"""

INDOOR_TEMP_BOUNDS_SQL = f"""
WITH {_PARSED_SQL}
SELECT count(*) AS indoor_rows, count(temp) AS valued_rows, any_value(b.lower) AS lower,
       any_value(b.upper) AS upper,
       count(*) FILTER (WHERE temp >= b.lower AND temp <= b.upper) AS kept,
       count(*) FILTER (WHERE temp < b.lower) AS below,
       count(*) FILTER (WHERE temp > b.upper) AS above
FROM indoor, bounds b
"""

TRIMMED_INDOOR_READINGS_SQL = f"""
WITH {_PARSED_SQL}
SELECT id, room_id, noted_date, temp, out_in,
       CASE WHEN temp < b.lower THEN 'below' ELSE 'above' END AS side
FROM indoor, bounds b WHERE temp < b.lower OR temp > b.upper
"""

ROOM_TEMP_BOUNDS_SQL = """
SELECT room_id, count(*) AS indoor_rows, quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
FROM iot_readings WHERE out_in = 'In' AND temp IS NOT NULL GROUP BY room_id
"""

CLEAN_READINGS_BY_ROOM_SQL = f"""
WITH {_PARSED_SQL},
rb AS (SELECT room_id, quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
       FROM indoor WHERE temp IS NOT NULL GROUP BY room_id)
SELECT i.id, i.room_id, i.noted_date, i.temp, i.out_in
FROM indoor i JOIN rb ON i.room_id IS NOT DISTINCT FROM rb.room_id
WHERE i.temp >= rb.lower AND i.temp <= rb.upper
"""

DAILY_ROOM_TEMP_SUMMARY_SQL = f"""
WITH {_PARSED_SQL}
SELECT room_id, noted_date, out_in, count(*) AS readings, count(*) FILTER (WHERE temp IS NULL) AS null_temps,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM parsed GROUP BY ALL
"""

HOTTEST_READINGS_PER_DAY_SQL = f"""
WITH {_PARSED_SQL}
SELECT noted_date, CAST(row_number() OVER w AS INTEGER) AS rank, id, room_id, temp, out_in
FROM parsed WHERE noted_date IS NOT NULL AND temp IS NOT NULL
WINDOW w AS (PARTITION BY noted_date ORDER BY temp DESC, id ASC NULLS LAST, room_id ASC NULLS LAST,
             out_in ASC NULLS LAST)
QUALIFY rank <= 5
"""

COLDEST_READINGS_PER_ROOM_SQL = """
SELECT room_id, CAST(row_number() OVER w AS INTEGER) AS rank, id,
       CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
FROM iot_readings WHERE temp IS NOT NULL
WINDOW w AS (PARTITION BY room_id ORDER BY temp ASC, id ASC NULLS LAST, noted_date ASC NULLS LAST,
             out_in ASC NULLS LAST)
QUALIFY rank <= 5
"""

INDOOR_OUTDOOR_DAILY_GAP_SQL = f"""
WITH {_PARSED_SQL}
SELECT noted_date, avg(temp) FILTER (WHERE out_in = 'In') AS indoor_avg,
       avg(temp) FILTER (WHERE out_in = 'Out') AS outdoor_avg,
       avg(temp) FILTER (WHERE out_in = 'Out') - avg(temp) FILTER (WHERE out_in = 'In') AS gap
FROM parsed WHERE noted_date IS NOT NULL AND temp IS NOT NULL AND out_in IN ('In', 'Out')
GROUP BY noted_date
"""

TEMPERATURE_HISTOGRAM_SQL = "SELECT out_in, temp, count(*) AS readings FROM iot_readings GROUP BY ALL"

OUTDOOR_TEMP_AT_INDOOR_READINGS_SQL = """
WITH timed AS (
  SELECT id, room_id, strptime(noted_date, '%d-%m-%Y %H:%M') AS noted_at, temp, out_in
  FROM iot_readings WHERE room_id IS NOT NULL AND temp IS NOT NULL AND noted_date IS NOT NULL),
outdoor AS (SELECT room_id, noted_at AS outdoor_at, avg(temp) AS outdoor_temp FROM timed WHERE out_in = 'Out' GROUP BY ALL)
SELECT i.id, i.room_id, i.noted_at, i.temp, o.outdoor_at, o.outdoor_temp, o.outdoor_temp - i.temp AS gap
FROM (SELECT * FROM timed WHERE out_in = 'In') i
ASOF LEFT JOIN outdoor o ON i.room_id = o.room_id AND i.noted_at >= o.outdoor_at
"""
