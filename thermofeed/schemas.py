"""Declared schemas. Nothing in the jobs relies on schema inference."""

from pyspark.sql import types as T

# Reading columns as the tables hold them. CSV exports name two of them
# differently; see EXPORT_HEADER_NAMES.
READING_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]

RAW_READINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("noted_date", T.StringType()),
    T.StructField("temp", T.LongType()),
    T.StructField("out_in", T.StringType()),
])

# Clean, history and increment tables: the same columns with a typed date.
CLEAN_READINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("noted_date", T.DateType()),
    T.StructField("temp", T.LongType()),
    T.StructField("out_in", T.StringType()),
])

# Header names used by the sensor CSV exports, in the order written, and the
# table column each one binds to.
EXPORT_HEADER_NAMES = {
    "id": "id",
    "room_id/id": "room_id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out/in": "out_in",
}

INDOOR = "In"
OUTDOOR = "Out"
