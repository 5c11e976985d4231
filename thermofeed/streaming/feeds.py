"""Streaming ingestion of export files and pet documents as they land.

Each micro-batch is validated and flattened exactly like the batch jobs;
accepted rows are appended to the reading (or pet) table and rejected inputs to a
quarantine. The batch is then recorded in a batch log, so a batch replayed after a
restart leaves these tables as they were and nothing is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.operators.joins import materialize
from thermofeed.plans.feeds import invalid_documents, parse_pet_documents, pet_rows
from thermofeed.session import work_dir
from thermofeed.sources.exports import export_rows, parse_export_files, reject_reason
from thermofeed.streaming.common import file_stream, read_batches, run_batches, table_stream_path, write_batch

EXPORT_FILES = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
])
FEED_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("source_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
])
EXPORT_ROWS = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("room_id", T.StringType()), T.StructField("noted_date", T.StringType()),
    T.StructField("temp", T.LongType()), T.StructField("out_in", T.StringType()),
])
PET_ROWS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("pet_index", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("species", T.StringType()),
    T.StructField("birth_year", T.LongType()), T.StructField("fav_foods", T.StringType()),
    T.StructField("photo", T.StringType()),
])


def ingest_export_batch(out: str):
    """A micro-batch handler that validates, loads and quarantines export files."""
    def handle(files: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_export_files(files))  # once for all outputs
        rejected = parsed.filter(F.col("reject_code") != 0).select(
            "export_id", "file_name", reject_reason(F.col("reject_code")).alias("reason"), "body")
        write_batch({"readings": export_rows(parsed), "quarantine": rejected,
                     "processed": files.select("export_id", "file_name")}, f"{out}/tables", batch_id)
    return handle


def flatten_pet_batch(out: str):
    """A micro-batch handler that flattens pet documents and quarantines invalid ones."""
    def handle(docs: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_pet_documents(docs))  # once for both outputs
        write_batch({"pets": pet_rows(parsed),
                     "quarantine": invalid_documents(parsed, ["doc_id", "source_url", "body"])},
                    f"{out}/tables", batch_id)
    return handle


def stream_ingest_exports(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    """Ingest export files landing under ``source``; tables and progress live under ``out``."""
    stream = file_stream(spark, source, EXPORT_FILES, max_files_per_trigger)
    return run_batches(stream, ingest_export_batch(out), f"{out}/checkpoint")


def stream_flatten_pet_feeds(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    """Flatten pet documents landing under ``source``; results and progress live under ``out``."""
    stream = file_stream(spark, source, FEED_DOCUMENTS, max_files_per_trigger)
    return run_batches(stream, flatten_pet_batch(out), f"{out}/checkpoint")


def stream_ingest_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows of the accepted export files, ingested as a stream."""
    out = work_dir(spark, "stream_ingest_exports")
    stream_ingest_exports(spark, table_stream_path(data_dir, "iot_exports"), out)
    return read_batches(spark, f"{out}/tables", "readings", EXPORT_ROWS)


def stream_flatten_pet_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened pets of the valid documents, processed as a stream."""
    out = work_dir(spark, "stream_flatten_pet_feeds")
    stream_flatten_pet_feeds(spark, table_stream_path(data_dir, "pet_feeds"), out)
    return read_batches(spark, f"{out}/tables", "pets", PET_ROWS)
