"""Sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def table_stream_path(base_dir: str, name: str) -> str:
    """A pattern matching exactly the stored table ``<name>.parquet``.

    A file stream source watches a folder or a glob pattern; a single stored
    file is watched through a pattern that only its own name matches.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append",
                 available_now: bool = True) -> StreamingQuery:
    """Write a stream to a Parquet file sink and, by default, process what is available."""
    writer = stream.writeStream.format("parquet").outputMode(mode) \
        .option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch; handlers must be idempotent per batch id."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def write_batch(outputs: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Append one micro-batch to the tables named in ``outputs``, then record it in the batch log.

    Each table is a folder under ``root``, partitioned by batch and attempt. A
    batch that is run again after a failure adds an attempt of its own;
    readers take one recorded attempt per batch, so the batch counts once
    and no earlier file is touched.
    """
    spark = next(iter(outputs.values())).sparkSession
    attempt = f"a{uuid.uuid4().hex}"  # the letter keeps it from being read as a number
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/batch_id={batch_id}/attempt={attempt}")
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"),
                          F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/_batches")


def recorded_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """One recorded attempt per batch (batch_id, attempt); None before the first."""
    try:
        log = spark.read.schema(BATCH_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_batches")
    except Exception as exc:  # no batch has been recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _attempts_of(spark: SparkSession, root: str, name: str, schema: T.StructType, attempts: DataFrame) -> DataFrame:
    stored = T.StructType([*schema, *BATCH_LOG_SCHEMA[:2]])
    return spark.read.schema(stored).parquet(f"{root.rstrip('/')}/{name}").join(attempts, ["batch_id", "attempt"], "left_semi")


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` over all recorded batches."""
    attempts = recorded_attempts(spark, root)
    if attempts is None:
        return spark.createDataFrame([], schema)
    return _attempts_of(spark, root, name, schema, attempts).select(*schema.fieldNames())


def read_newest_rows(spark: SparkSession, root: str, name: str, schema: T.StructType, keys: list[str], batches: int | None = None) -> DataFrame:
    """The newest row of each key in table ``name``, for results that publish only what a batch changed.

    A batch publishes a key once, so the rows of a single batch are read as they are; only later batches
    call for comparing them. ``batches`` is the number of recorded batches, where it is known.
    """
    attempts = recorded_attempts(spark, root)
    if attempts is None:
        return spark.createDataFrame([], schema)
    rows = _attempts_of(spark, root, name, schema, attempts)
    if (attempts.count() if batches is None else batches) == 1:
        return rows.select(*schema.fieldNames())
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in schema.fieldNames() if c not in keys]), "batch_id").alias("newest"))
    return newest.select(*[F.col(c) if c in keys else F.col("newest").getField(c).alias(c) for c in schema.fieldNames()])


def read_latest_batch(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as the newest batch wrote it, for results published whole every batch."""
    attempts = recorded_attempts(spark, root)
    newest = attempts and attempts.orderBy(F.col("batch_id").desc()).first()
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        f"{root.rstrip('/')}/{name}/batch_id={newest['batch_id']}/attempt={newest['attempt']}")
