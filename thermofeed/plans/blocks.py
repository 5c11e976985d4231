"""The individual building blocks, each run on its own over the stored tables.

Every job here applies one operator of the pipelines to the whole input so
it can be inspected, timed and tested separately: document parsing and
unnesting, element and attribute access, filters, quantiles, deduplication,
unions, date handling and the CSV round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofeed.functions.dates import parse_day_first, parse_iso_date, to_day
from thermofeed.operators.filters import filter_between, filter_equals
from thermofeed.operators.quantiles import exact_quantiles, scalar
from thermofeed.operators.sets import union_by_name
from thermofeed.plans import feeds
from thermofeed.plans.loads import EXAMPLE_LOAD_DATE, typed_store_rows
from thermofeed.plans.readings import increment_candidates, indoor_rows, transform_readings
from thermofeed.schemas import CLEAN_READINGS, INDOOR, READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.sources.csv import csv_scan, csv_sink
from thermofeed.sources.documents import CORRUPT
from thermofeed.sources.tables import read_readings, read_table


def json_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pet document: whether it parsed as strict JSON of the expected shape, and its pet count."""
    parsed = feeds.parse_pet_documents(read_table(spark, data_dir, "pet_feeds"))
    return parsed.select("doc_id", "valid", F.col(f"doc.{CORRUPT}").isNotNull().alias("syntax_error"),
                         F.size(F.coalesce("doc.pets", F.array())).cast("bigint").alias("pets"))


def xml_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nutrition document: whether it is well-formed XML, and its direct food count."""
    parsed = feeds.parse_nutrition_documents(read_table(spark, data_dir, "nutrition_feeds"))
    return parsed.select("doc_id", "valid",
                         F.when(F.col("valid"), F.size(F.coalesce("doc.food", F.array()))).otherwise(0)
                         .cast("bigint").alias("foods"))


def json_unnest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null pet of the valid documents, in array order."""
    parsed = feeds.parse_pet_documents(read_table(spark, data_dir, "pet_feeds"))
    return feeds.valid_items(parsed, "pets", "pet", "pet_index") \
        .filter(F.col("pet").isNotNull()).select("doc_id", F.col("pet_index").cast("int"), "pet")


def array_to_string_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pet's favourite foods joined with ', ' ('' when missing)."""
    pets = feeds.pet_rows(feeds.parse_pet_documents(read_table(spark, data_dir, "pet_feeds")))
    return pets.select("doc_id", "pet_index", "fav_foods")


def _foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.food_rows(feeds.parse_nutrition_documents(read_table(spark, data_dir, "nutrition_feeds")))


def xml_unnest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per direct-child food element of the well-formed documents."""
    return _foods(spark, data_dir).select("doc_id", "food_index")


def xml_element_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first matching child element of each food, untrimmed."""
    return _foods(spark, data_dir).select("doc_id", "food_index", "name", "mfr", "serving_value", "total_fat",
                                          "saturated_fat", "cholesterol", "sodium", "carb", "fiber", "protein")


def xml_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of the first serving and calories elements of each food."""
    return _foods(spark, data_dir).select("doc_id", "food_index", "serving_units", "calories_total", "calories_fat")


def xml_optional_child_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of the optional vitamins and minerals elements; null when the parent is absent."""
    return _foods(spark, data_dir).select("doc_id", "food_index", "vitamin_a", "vitamin_c", "calcium", "iron")


def filter_equals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose out_in is exactly 'In'."""
    return filter_equals(read_readings(spark, data_dir), "out_in", INDOOR)


def exact_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 5th and 95th percentile of indoor temperatures."""
    return exact_quantiles(indoor_rows(read_readings(spark, data_dir).select("temp", "out_in")), "temp")


def filter_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor readings with lower <= temp <= upper, bounds computed once as scalars."""
    indoor = indoor_rows(read_readings(spark, data_dir))
    bounds = exact_quantiles(indoor, "temp")
    return filter_between(indoor, "temp", scalar(bounds, "lower"), scalar(bounds, "upper"))


def filter_since_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings dated on or after the example cutoff."""
    clean = transform_readings(read_readings(spark, data_dir)).clean
    return increment_candidates(clean, EXAMPLE_LOAD_DATE).select(*READING_COLUMNS)


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored increment rows followed by the new clean rows, repeats kept."""
    clean = transform_readings(read_readings(spark, data_dir)).clean
    new = increment_candidates(clean, EXAMPLE_LOAD_DATE).select(*READING_COLUMNS)
    return union_by_name(typed_store_rows(read_table(spark, data_dir, "increment_store")), new)


def timestamp_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the day-first reading time reduced to its date."""
    raw = read_readings(spark, data_dir)
    return raw.withColumn("noted_date", to_day(parse_day_first("noted_date")))


def parse_iso_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored increment rows with their ISO dates read back as dates."""
    store = read_table(spark, data_dir, "increment_store")
    return store.withColumn("noted_date", parse_iso_date("noted_date"))


def csv_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean readings with Spark's CSV writer and return the written text lines, the header once.

    Every part file has a header of its own, so their number says nothing about the rows.
    """
    out = work_dir(spark, "csv_sink")
    csv_sink(transform_readings(read_readings(spark, data_dir)).clean.select(*READING_COLUMNS), f"{out}/clean")
    header = ",".join(READING_COLUMNS)
    lines = spark.read.text(f"{out}/clean").withColumnRenamed("value", "line")
    return spark.range(1).select(F.lit(header).alias("line")).unionByName(lines.filter(F.col("line") != header))


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean readings as CSV and read them back by header name with a declared schema."""
    out = work_dir(spark, "csv_scan")
    csv_sink(transform_readings(read_readings(spark, data_dir)).clean.select(*READING_COLUMNS), f"{out}/clean")
    return csv_scan(spark, f"{out}/clean", CLEAN_READINGS)


# -- expected results as DuckDB SQL (tables registered as views under their names) --

FILTER_EQUALS_SQL = "SELECT * FROM iot_readings WHERE out_in = 'In'"

EXACT_QUANTILES_SQL = """
SELECT quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
FROM iot_readings WHERE out_in = 'In' AND temp IS NOT NULL
"""

FILTER_BETWEEN_SQL = f"""
WITH b AS ({EXACT_QUANTILES_SQL})
SELECT r.* FROM iot_readings r, b WHERE r.out_in = 'In' AND r.temp >= b.lower AND r.temp <= b.upper
"""

TIMESTAMP_TO_DATE_SQL = """
SELECT id, room_id, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
FROM iot_readings
"""

PARSE_ISO_DATE_SQL = """
SELECT id, room_id, CAST(try_strptime(noted_date, '%Y-%m-%d') AS DATE) AS noted_date, temp, out_in
FROM increment_store
"""

UNION_BY_NAME_SQL = f"""
WITH b AS ({EXACT_QUANTILES_SQL}),
clean AS (
  SELECT r.id, r.room_id, CAST(strptime(r.noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, r.temp, r.out_in
  FROM iot_readings r, b WHERE r.out_in = 'In' AND r.temp >= b.lower AND r.temp <= b.upper)
SELECT id, room_id, CAST(noted_date AS DATE) AS noted_date, temp, out_in FROM increment_store
UNION ALL
SELECT * FROM clean WHERE noted_date >= DATE '2018-11-01'
"""
