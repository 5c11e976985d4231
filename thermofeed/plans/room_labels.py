"""One standard label per room, for labels spelled differently in the reading sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofeed.sources.exports import export_rows, parse_export_files
from thermofeed.sources.tables import read_readings, read_table

_SPACE = r"[ \t\n\r]+"


def room_of(label: Column) -> Column:
    """What all spellings of a room label share: lower case, single spaces, none at the ends."""
    return F.lower(F.regexp_replace(F.regexp_replace(label, rf"^{_SPACE}|{_SPACE}$", ""), _SPACE, " "))


def room_label_variants(*sources: DataFrame) -> DataFrame:
    """Every label in ``sources`` (room_id) with the label to use for its room: room_id, readings, standard_label, spellings.

    The standard label is the spelling with the most readings; of several, the first one in code-point order. A digit, an
    accent or a word more makes another room. Each source is reduced to counts per label before they meet.
    """
    counts = [s.filter(F.col("room_id").isNotNull()).groupBy("room_id").agg(F.count(F.lit(1)).alias("readings")) for s in sources]
    labels = reduce(DataFrame.unionByName, counts).groupBy("room_id").agg(F.sum("readings").alias("readings")).withColumn("room", room_of(F.col("room_id")))
    rooms = labels.groupBy("room").agg(F.min(F.struct((-F.col("readings")).alias("fewer"), "room_id")).alias("first"), F.count(F.lit(1)).alias("spellings"))
    return labels.join(rooms, "room").select("room_id", "readings", F.col("first.room_id").alias("standard_label"), "spellings")


def with_standard_labels(readings: DataFrame, variants: DataFrame) -> DataFrame:
    """``readings`` with ``room_id`` in its standard spelling; labels that ``variants`` lacks stay."""
    renamed = variants.filter("room_id <> standard_label").select("room_id", "standard_label")
    return readings.join(renamed, "room_id", "left").withColumn("room_id", F.coalesce("standard_label", "room_id")).select(*readings.columns)


def room_label_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard labels for the rooms of the readings, the stored increment, the deliveries and the accepted export files."""
    exported = export_rows(parse_export_files(read_table(spark, data_dir, "iot_exports")))
    return room_label_variants(read_readings(spark, data_dir), read_table(spark, data_dir, "increment_store"),
                               read_table(spark, data_dir, "reading_deliveries"), exported)
