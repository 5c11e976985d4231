"""Ingesting sensor CSV export files and writing readings as CSV.

Export files are bound by header name, validated as a whole (missing reading
column, wrong field count, bad day-first date, non-integer temperature) and
either loaded with their ``export_id`` or quarantined with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofeed.operators.joins import materialize
from thermofeed.operators.sets import union_by_name, with_source
from thermofeed.plans.readings import transform_readings
from thermofeed.schemas import READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.sources.csv import csv_lines, write_csv_text
from thermofeed.sources.exports import export_report, export_rows, parse_export_files, reject_reason
from thermofeed.sources.tables import read_readings, read_table

EXPORT_ROW_COLUMNS = ["export_id", *READING_COLUMNS]


def ingest_exports(files: DataFrame, out_dir: str) -> dict[str, str]:
    """Write accepted rows and the quarantine of rejected files under ``out_dir``."""
    # Each file is parsed once; the rows, the quarantine and the report are
    # all taken from that one result.
    parsed = materialize(parse_export_files(files))
    paths = {"rows": f"{out_dir}/export_rows", "quarantine": f"{out_dir}/quarantine_exports",
             "report": f"{out_dir}/export_report"}
    export_rows(parsed).write.mode("errorifexists").parquet(paths["rows"])
    parsed.filter(F.col("reject_code") != 0) \
        .select("export_id", "file_name", "exported_at", reject_reason(F.col("reject_code")).alias("reason"), "body") \
        .write.mode("errorifexists").parquet(paths["quarantine"])
    export_report(parsed).write.mode("errorifexists").parquet(paths["report"])
    return paths


def ingest_sensor_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows of every accepted export file, bound by header name; rejected files are quarantined."""
    out = work_dir(spark, "ingest_sensor_exports")
    paths = ingest_exports(read_table(spark, data_dir, "iot_exports"), out)
    return spark.read.parquet(paths["rows"])


def export_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: accepted or rejected, the first failed check, and its data lines."""
    return export_report(parse_export_files(read_table(spark, data_dir, "iot_exports")))


def export_duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose body an earlier file (smaller ``export_id``) already had, with the first such file.

    Only digests, ids and names are shuffled, and the first file of a body is
    found map side, so a body found in very many files gathers in no task.
    """
    digests = files.select("export_id", "file_name", F.sha2(F.col("body").cast("binary"), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(F.struct("export_id", "file_name")).alias("first"))
    return digests.join(first, "digest").filter(F.col("export_id") > F.col("first.export_id")).select(
        "export_id", "file_name", F.col("first.export_id").alias("first_export_id"), F.col("first.file_name").alias("first_file_name"))


def export_duplicate_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that repeat an earlier file's body, traced to the first one."""
    return export_duplicate_files(read_table(spark, data_dir, "iot_exports"))


def combine_reading_sources(readings: DataFrame, export_readings: DataFrame) -> DataFrame:
    """Exported readings followed by rows of accepted export files, repeats kept."""
    left = with_source(readings.select(F.lit(None).cast("bigint").alias("export_id"), *READING_COLUMNS), "readings")
    right = with_source(export_readings.select(*EXPORT_ROW_COLUMNS), "export")
    return union_by_name(left, right).select("source", *EXPORT_ROW_COLUMNS)


def combine_reading_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported readings plus the rows of accepted export files, aligned by name, repeats kept."""
    exported = export_rows(parse_export_files(read_table(spark, data_dir, "iot_exports")))
    return combine_reading_sources(read_readings(spark, data_dir), exported)


def write_readings_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings as CSV lines, written as text part files and returned."""
    out = work_dir(spark, "write_readings_csv")
    clean = transform_readings(read_readings(spark, data_dir)).clean.select(*READING_COLUMNS)
    lines = materialize(csv_lines(clean))
    write_csv_text(lines, f"{out}/clean_csv")
    return lines


# -- expected results as DuckDB SQL (tables registered as views under their names) --

EXPORT_DUPLICATE_FILES_SQL = """
SELECT export_id, file_name, first_export_id, first_file_name
FROM (SELECT export_id, file_name, min(export_id) OVER same AS first_export_id, first_value(file_name) OVER same AS first_file_name
      FROM iot_exports WINDOW same AS (PARTITION BY body ORDER BY export_id))
WHERE export_id <> first_export_id
"""

WRITE_READINGS_CSV_SQL = """
WITH parsed AS (
  SELECT id, room_id, CAST(strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date, temp, out_in
  FROM iot_readings),
indoor AS (SELECT * FROM parsed WHERE out_in = 'In'),
bounds AS (
  SELECT quantile_cont(temp, 0.05) AS lower, quantile_cont(temp, 0.95) AS upper
  FROM indoor WHERE temp IS NOT NULL),
clean AS (
  SELECT i.* FROM indoor i, bounds b WHERE i.temp >= b.lower AND i.temp <= b.upper),
fields AS (
  SELECT coalesce(id, '') AS f1, coalesce(room_id, '') AS f2, coalesce(CAST(noted_date AS VARCHAR), '') AS f3,
         coalesce(CAST(temp AS VARCHAR), '') AS f4, coalesce(out_in, '') AS f5
  FROM clean)
SELECT 'id,room_id,noted_date,temp,out_in' AS line, true AS is_header
UNION ALL
SELECT concat_ws(',',
         CASE WHEN regexp_matches(f1, '[,"\\r\\n]') THEN '"' || replace(f1, '"', '""') || '"' ELSE f1 END,
         CASE WHEN regexp_matches(f2, '[,"\\r\\n]') THEN '"' || replace(f2, '"', '""') || '"' ELSE f2 END,
         f3, f4,
         CASE WHEN regexp_matches(f5, '[,"\\r\\n]') THEN '"' || replace(f5, '"', '""') || '"' ELSE f5 END),
       false
FROM fields
"""
