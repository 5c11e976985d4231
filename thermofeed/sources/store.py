"""Stored targets that survive interrupted writes.

A target lives under one root folder as numbered versions::

    <root>/version=1-<attempt>/noted_date=2018-11-01/part-....parquet
    <root>/version=2-<attempt>/...
    <root>/_commits/part-....parquet     (one row per published version)

Each write of a version goes to a folder of its own, and the version becomes
visible only after its data is completely written and a row naming that
folder is appended to the commit log. Replacing a table is therefore atomic
for readers, an interrupted rewrite leaves the previous version in place, and
no existing file is ever removed or overwritten.
Incremental loads append into the current version; an append that stops part
way is repaired by running it again (the loads only add rows not yet stored).
Nothing is ever deleted: superseded versions stay until a retention job
removes them. Each target has one writer at a time; a ``VersionedTable``
object remembers the version it last read or published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])


def staging_path(path: str) -> str:
    """A new folder beside ``path`` to write into before ``put_in_place``."""
    return f"{path.rstrip('/')}.staged-{uuid.uuid4().hex}"


def put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Let the finished folder ``staged`` take the place of ``path``, for outputs that other tools read by a fixed path.

    Nothing is deleted: the folder that ``path`` held before moves to ``<path>.replaced/``. It has to be an
    earlier output of Spark, that is, hold part files only; anything else is refused. Between the two
    moves ``path`` is missing for a moment, and stays so if the run ends there; the next run mends it.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(staged), hadoop.Path(path.rstrip("/"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        names = [entry.getPath().getName() for entry in files.listStatus(target)]
        if not files.getFileStatus(target).isDirectory() or not all(n.startswith(("part-", "_", ".")) for n in names):
            raise FileExistsError(f"{path} holds something other than the part files of an earlier output")
        replaced = hadoop.Path(f"{path.rstrip('/')}.replaced")
        files.mkdirs(replaced)
        if not files.rename(target, hadoop.Path(replaced, uuid.uuid4().hex)):
            raise OSError(f"could not move the earlier output away from {path}")
    if not files.rename(source, target):
        raise OSError(f"could not move {staged} to {path}")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: str | None = "noted_date", file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._version: tuple[int, str] | None = None

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def new_version_path(self, version: int) -> str:
        return f"{self.root}/version={version}-{uuid.uuid4().hex}"

    def current_version(self) -> int | None:
        """Highest published version, or None for a table never written."""
        current = self._current()
        return None if current is None else current[0]

    def _current(self) -> tuple[int, str] | None:
        if self._version is None:
            self._version = self._published()
        return self._version

    def _published(self) -> tuple[int, str] | None:
        try:
            row = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log) \
                .agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
        except Exception as exc:  # a missing log means a table never written
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        if row is None or row["v"] is None:
            return None
        return int(row["v"]["version"]), row["v"]["path"]

    def read(self) -> DataFrame:
        """The published rows; an empty frame with the schema when nothing is published."""
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).format(self.file_format).load(current[1])
        return df.select(*self.schema.fieldNames())

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        df = df.select(*self.schema.fieldNames())
        writer = df.write.mode(mode)
        if self.partition_by:
            # Rebalance by the partition column so each date is written by few
            # tasks, while adaptive execution splits a date that is too large.
            df = df.hint("rebalance", self.partition_by)
            writer = df.write.mode(mode).partitionBy(self.partition_by)
        writer.format(self.file_format).save(path)

    def _commit(self, version: int, path: str, note: str) -> None:
        row = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"),
                                         F.current_timestamp().alias("committed_at"), F.lit(note).alias("note"))
        row.write.mode("append").parquet(self.commit_log)

    def replace(self, df: DataFrame, note: str = "replace") -> int:
        """Publish ``df`` as a new version; readers switch only once it is complete.

        The rows go to a new folder; a folder left by an interrupted replace is
        never published and never read.
        """
        current = self.current_version()
        version = 1 if current is None else current + 1
        path = self.new_version_path(version)
        self._write(df, path, "errorifexists")
        self._commit(version, path, note)
        self._version = (version, path)
        return version

    def append(self, df: DataFrame, note: str = "append") -> int:
        """Add rows to the current version, creating the first version if needed.

        The append is recorded in the commit log under the same version, so the
        log lists every load that wrote to the table.
        """
        current = self._current()
        if current is None:
            return self.replace(df, note)
        self._write(df, current[1], "append")
        self._commit(current[0], current[1], note)
        return current[0]

    def history(self) -> DataFrame:
        """The commit log: one row per replace or append, oldest first."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log).orderBy("committed_at")
