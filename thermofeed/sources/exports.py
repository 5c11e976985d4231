"""Parsing sensor CSV export files held one file per row.

Each file is validated and split inside its own row with array functions,
so checking a file needs no shuffle: a file is accepted or rejected as a
whole in the task that reads it, and only accepted files are exploded into
reading rows.

Format: comma separated, ``"`` quoting with doubled quotes inside (a quoted field
may hold line breaks), LF or CRLF line ends, empty lines ignored. The first line is the header and binds
columns by name in any order; extra columns are dropped. Empty fields and
``NA`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofeed.functions.dates import try_parse_day_first
from thermofeed.schemas import EXPORT_HEADER_NAMES

# A comma outside double quotes: followed by an even number of quotes.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A record: text up to a line break outside quotes. A quote that is never closed is text.
RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
NULL_TOKENS = ("", "NA")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Reasons a file is rejected, in the order they are checked.
REJECT_REASONS = ("missing_column", "field_count", "bad_date", "bad_temp")


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split one CSV line on commas outside quotes and unquote each field."""
    return F.transform(F.split(line, FIELD_SEPARATOR), unquote)


def null_token(value: Column) -> Column:
    """True for a missing field: null, empty or NA."""
    return value.isNull() | value.isin(*NULL_TOKENS)


def _line_struct(fields: Column, pos: Column) -> Column:
    """One data line: its field count, the five values by header position, and its checks.

    Only the lambda's own arguments are referenced, so nothing outside the
    line is recomputed per line.
    """
    def value(column: str) -> Column:
        v = F.when(pos[column] > 0, F.try_element_at(fields, pos[column]))
        return F.when(~null_token(v), v)

    temp, noted = value("temp"), value("noted_date")
    return F.struct(
        value("id").alias("id"), value("room_id").alias("room_id"), noted.alias("noted_date"),
        temp.alias("temp"), value("out_in").alias("out_in"),
        (F.size(fields) != pos["width"]).alias("bad_count"),
        (noted.isNotNull() & try_parse_day_first(noted).isNull()).alias("bad_date"),
        (temp.isNotNull() & (~temp.rlike(INTEGER_PATTERN) | temp.try_cast("bigint").isNull())).alias("bad_temp"))


def parse_export_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``lines`` (one struct per data line), ``data_lines`` and ``reject_code``.

    ``reject_code`` is 0 for an accepted file, else 1 + the index of the
    first failing check in REJECT_REASONS (see ``reject_reason``).
    """
    all_lines = F.regexp_extract_all(F.col(body_col), F.lit(RECORD), F.lit(0))
    df = files.withColumn("_all", all_lines)
    header = split_fields(F.get(F.col("_all"), 0))
    df = df.withColumn("_header", header)
    positions = [F.coalesce(F.array_position(F.col("_header"), name), F.lit(0)).cast("int").alias(column)
                 for name, column in EXPORT_HEADER_NAMES.items()]
    df = df.withColumn("_pos", F.struct(*positions, F.size("_header").alias("width")))
    tail = F.slice(F.col("_all"), 2, F.greatest(F.size("_all") - 1, F.lit(0)))
    fields = F.transform(tail, split_fields)
    lines = F.zip_with(fields, F.array_repeat(F.col("_pos"), F.size(tail)), _line_struct)
    df = df.withColumn("lines", lines) \
        .withColumn("data_lines", F.greatest(F.size("_all") - 1, F.lit(0)).cast("bigint"))
    # One pass over the lines gives the most severe failure of any line, where
    # a field-count error (3) outranks a bad date (2) and a bad temperature (1),
    # the order in which REJECT_REASONS are checked.
    missing = F.lit(False)
    for column in EXPORT_HEADER_NAMES.values():
        missing = missing | (F.col(f"_pos.{column}") == 0)

    def severity(x: Column) -> Column:
        return F.when(x["bad_count"], 3).when(x["bad_date"], 2).when(x["bad_temp"], 1).otherwise(0)

    worst = F.aggregate("lines", F.lit(0), lambda acc, x: F.greatest(acc, severity(x)))
    code = F.when(F.col("_header").isNull() | missing, 1).otherwise((F.lit(5) - worst) % 5)
    return df.withColumn("reject_code", code).drop("_all", "_header", "_pos")


def reject_reason(code: Column) -> Column:
    """Reason text for a reject code; null for an accepted file."""
    return F.when(code > 0, F.element_at(F.array(*[F.lit(r) for r in REJECT_REASONS]), code))


def export_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One reading row per data line of the accepted files, values untrimmed.

    Rejected files explode to nothing; no filter is placed on the computed
    code, so the file is not parsed again to evaluate one.
    """
    keep = keep or ["export_id"]
    accepted_lines = F.when(F.col("reject_code") == 0, F.col("lines"))
    lines = parsed.select(*keep, F.explode(accepted_lines).alias("_l"))
    return lines.select(*keep, "_l.id", "_l.room_id", "_l.noted_date", F.col("_l.temp").cast("bigint").alias("temp"),
                        "_l.out_in")


def export_report(parsed: DataFrame) -> DataFrame:
    """Per file: accepted or rejected, the reason, and its data lines."""
    status = F.when(F.col("reject_code") == 0, "accepted").otherwise("rejected")
    return parsed.select("export_id", "file_name", status.alias("status"),
                         reject_reason(F.col("reject_code")).alias("reason"), "data_lines")
