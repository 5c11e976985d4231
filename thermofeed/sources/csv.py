"""CSV output and input with the conventions of the sensor exports.

Written CSV has a header, quotes only fields holding a comma, a double quote
or a line break (doubling inner quotes), keeps leading and trailing spaces,
and writes null and empty text as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.sources.store import put_in_place, staging_path

# Options for Spark's CSV writer that give the conventions above.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}

# Options for reading such files back by header name with a declared schema.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files, each with a header, in place of what the folder ``path`` held.

    Any CSV reader finds the current files at ``path``. They are written beside it first,
    so an interrupted write leaves the earlier ones as they were; ``put_in_place``
    says where those are kept once they are replaced.
    """
    staged = staging_path(path)
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(staged)
    put_in_place(df.sparkSession, staged, path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_tokens: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Read CSV files binding columns by header name.

    With a schema, its columns are found in the header wherever they stand, and other columns
    are dropped unread; a column that the header lacks, or holds twice, fails. All files
    of a folder share one header: a file with another one fails instead of binding by
    position (``parse_export_files`` reads files whose headers differ). Without a schema,
    types are inferred. ``null_tokens`` (such as ``NA``) are turned into nulls after
    reading. With ``multi_line`` a quoted field may hold line breaks, and each file is read by one task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=str(multi_line).lower())
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        header = reader.csv(path).columns  # reads one line
        absent = [name for name in schema.fieldNames() if name not in header]
        if absent:
            raise ValueError(f"{path}: the header lacks {', '.join(absent)} (or repeats it); it holds {', '.join(header)}")
        declared = {f.name: f for f in schema}
        # Spark names a column without a header, such as a written index, by its position.
        names = ["" if name == f"_c{at}" else name for at, name in enumerate(header)]
        in_file = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in names])
        df = reader.schema(in_file).csv(path).select(*[F.col(f"`{name}`") for name in schema.fieldNames()])
    if null_tokens:
        tokens = [F.lit(t) for t in null_tokens]
        df = df.select(*[
            F.when(F.col(f"`{f.name}`").isin(*tokens), None).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields])
    return df


def csv_field(c: Column) -> Column:
    """One CSV field: empty for null, quoted only when it holds , \" CR or LF."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame, header_names: list[str] | None = None) -> DataFrame:
    """The CSV text of ``df`` as rows ``(line, is_header)``: one header, then one line per row."""
    names = header_names or df.columns
    header_text = ",".join(names)
    data = df.select(F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in df.columns]).alias("line"),
                     F.lit(False).alias("is_header"))
    header = df.sparkSession.range(1).select(F.lit(header_text).alias("line"),
                                             F.lit(True).alias("is_header"))
    return header.unionByName(data)


def write_csv_text(lines: DataFrame, path: str) -> None:
    """Write ``csv_lines`` output as text part files in place of what the folder ``path`` held.

    Readers see the earlier files until the new ones are complete. The header
    row comes first in the union, so it lands in the first part file and the
    part files concatenated in name order form one CSV file.
    """
    staged = staging_path(path)
    lines.select("line").write.mode("errorifexists").text(staged)
    put_in_place(lines.sparkSession, staged, path)
