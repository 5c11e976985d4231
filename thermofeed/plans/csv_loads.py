"""Scheduled runs that start from the exported CSV files and keep their targets.

A run takes the files exported up to its own time, cleans their readings (with
the hottest and coldest tables beside the clean one), replaces the history and
adds the clean readings since its load date to the incremental target. Each row
of that target names the run that first added it. Repeating a run adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.dates import as_date, default_load_date, resolve_cutoff
from thermofeed.operators.joins import materialize
from thermofeed.plans.loads import history_table, load_full_history, rows_to_add
from thermofeed.plans.readings import transform_readings, write_transform
from thermofeed.schemas import CLEAN_READINGS, READING_COLUMNS
from thermofeed.session import work_dir
from thermofeed.sources.exports import export_rows, parse_export_files
from thermofeed.sources.store import VersionedTable
from thermofeed.sources.tables import read_table

RUN_ROWS = T.StructType([*CLEAN_READINGS.fields, T.StructField("run_id", T.LongType())])


def run_target(spark: SparkSession, target_dir: str) -> VersionedTable:
    """The incremental target under ``target_dir``, by reading date, with the run that added each row."""
    return VersionedTable(spark, f"{target_dir}/increment", RUN_ROWS)


def exported_readings(files: DataFrame) -> DataFrame:
    """Readings of the accepted export files with the time their file was exported."""
    return export_rows(parse_export_files(files), ["exported_at"])


def exported_by(run_at: dt.datetime) -> Column:
    """True for files exported at ``run_at`` or before; times have no zone."""
    return F.col("exported_at").cast("timestamp_ntz") <= F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")


def run_csv_load(exported: DataFrame, target_dir: str, run_id: int, run_at: dt.datetime, load_date=None) -> VersionedTable:
    """One run on the targets under ``target_dir``; returns the incremental target.

    ``exported`` holds the rows of ``exported_readings``; files exported after
    ``run_at`` are left out. Without ``load_date`` the run loads from the day before
    ``run_at`` on. The percentile bounds come from the run's own readings, so rows
    that earlier runs added stay even when they lie outside the new bounds.
    """
    spark = exported.sparkSession
    cutoff = as_date(load_date) if load_date is not None else default_load_date(run_at.date())
    readings = exported.filter(exported_by(run_at)).select(*READING_COLUMNS)
    paths = write_transform(transform_readings(readings), f"{target_dir}/runs/{run_id}-{uuid.uuid4().hex}")
    clean = spark.read.schema(CLEAN_READINGS).parquet(paths["clean"])
    load_full_history(clean, history_table(spark, f"{target_dir}/history"))
    target = run_target(spark, target_dir)
    new = rows_to_add(clean, target, cutoff)
    target.append(new.withColumn("run_id", F.lit(run_id).cast("long")), note=f"run {run_id} since {cutoff.isoformat()}")
    return target


def scheduled_csv_etl(exported: DataFrame, requests: DataFrame, target_dir: str) -> VersionedTable:
    """Apply load requests in ``run_id`` order, one run each; a request without a usable date or time changes nothing.

    The requests are a small control table, one row per scheduled run.
    """
    plan = requests.select("run_id", "requested_at", resolve_cutoff("load_date", "requested_at").alias("cutoff"))
    for r in plan.filter("requested_at IS NOT NULL AND cutoff IS NOT NULL").orderBy("run_id").collect():
        run_csv_load(exported, target_dir, r["run_id"], r["requested_at"], r["cutoff"])
    return run_target(exported.sparkSession, target_dir)


def scheduled_csv_load(spark: SparkSession, data_dir: str, target_dir: str, load_date=None,
                       run_at: dt.datetime | None = None, run_id: int | None = None) -> VersionedTable:
    """One separately started run over the stored export files (default time: now, default id: its seconds)."""
    run_at = run_at or dt.datetime.now()
    files = read_table(spark, data_dir, "iot_exports").filter(exported_by(run_at))
    run_id = int(run_at.timestamp()) if run_id is None else run_id
    return run_csv_load(materialize(exported_readings(files)), target_dir, run_id, run_at, load_date)


def scheduled_csv_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental target after every load request ran on the CSV files exported by then."""
    exported = materialize(exported_readings(read_table(spark, data_dir, "iot_exports")))
    return scheduled_csv_etl(exported, read_table(spark, data_dir, "load_requests"), work_dir(spark, "scheduled_csv_etl")).read()
