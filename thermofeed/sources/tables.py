"""Reading the tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.schemas import EXPORT_HEADER_NAMES, RAW_READINGS
from thermofeed.sources.csv import csv_scan


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet``.

    Column pruning and filter push-down reach the scan, so callers select
    only what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings as exported: id, room_id, noted_date (text), temp, out_in.

    ``base_dir`` is a folder of tables, or a CSV file or folder whose name ends in ``.csv``.
    """
    if base_dir.rstrip("/").endswith(".csv"):
        return read_readings_csv(spark, base_dir)
    return read_table(spark, base_dir, "iot_readings")


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sensor readings from CSV files with the headers of the sensor exports; empty fields and NA are null.

    A reading spans one line, so a large file is split over many tasks.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_HEADER_NAMES])
    rows = csv_scan(spark, path, text, null_tokens=("", "NA"), multi_line=False)
    types = {f.name: f.dataType for f in RAW_READINGS}
    return rows.select(*[F.col(f"`{name}`").cast(types[column]).alias(column) for name, column in EXPORT_HEADER_NAMES.items()])
