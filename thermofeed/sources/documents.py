"""Document columns: scanning stored documents and parsing JSON and XML bodies.

Each document is one row, so parsing spreads over all tasks; only a single
very large document is parsed by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.text import strip_space

CORRUPT = "_corrupt_record"

# Strict JSON: double quotes only, no NaN / Infinity, no comments or unquoted names.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# XML text kept exactly as written: no trimming and no type inference.
RAW_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "inferSchema": "false",
}


# Endings, in any case, of files that Spark's text reader unpacks.
PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst|passthrough)$"

SCAN_TASKS = 200


def document_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored file: ``(path, body)`` with the whole text of the file.

    The text reader sets up its settings and codecs again for every file, which takes longer than reading a small
    document, so it only reads packed files. Spark puts about thirty small files in a task; tasks are joined until
    ``SCAN_TASKS`` are left, or the number of shuffle partitions if that is more.
    """
    file = F.col("_metadata.file_path")
    packed = F.lower(file).rlike(PACKED)
    stored = spark.read.format("binaryFile").load(path)
    body = F.col("content").cast("string").alias("body")
    if stored.filter(packed).select(file).isEmpty():
        docs = stored.select(file.alias("path"), body)
    else:
        unpacked = spark.read.text(path, wholetext=True).filter(packed).select(file.alias("path"), F.col("value").alias("body"))
        docs = stored.filter(~packed).select(file.alias("path"), body).unionAll(unpacked)
    return docs.coalesce(max(SCAN_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """``schema`` plus the field that receives malformed text."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


# A fraction or an exponent in a JSON text, after whatever precedes it: strings, whole numbers and other text.
_FRACTION = r'-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)'
_BEFORE_FRACTION = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![0-9.eE]))*+)'
_QUOTED_FRACTION = rf'(?s){_BEFORE_FRACTION}({_FRACTION})(?=[ \t\r\n]*+[,}}\]])'


def fractions_as_text(body: Column) -> Column:
    """A JSON text with its fractional numbers in quotes, so that text fields keep their spelling (1.50 stays 1.50).

    Whole numbers are spelled in one way only and stay numbers. A text that is not valid JSON stays invalid.
    """
    quoted = F.regexp_replace(body, _QUOTED_FRACTION, '$1"$2"')
    return F.when(body.rlike(rf"(?:^|[ \t\r\n:,\[]){_FRACTION}"), quoted).otherwise(body)


def json_parse(body: Column, schema: T.StructType) -> Column:
    """Parse one strict JSON value into ``schema``; malformed text sets the corrupt-record field.

    Spark's parser stops after the first value. Read as the only element of an
    array, text after it either breaks the array or makes a second element. A text could
    close the array itself and open another, so it is read within an object and within
    an array: what continues the one after its bracket breaks the other. Text fields take
    numbers as they are spelled; ``schema`` should hold no fractional numbers.
    """
    wrapped = with_corrupt_field(T.StructType([T.StructField("only", T.ArrayType(schema))]))
    in_object = F.concat(F.lit('{"only":['), fractions_as_text(body), F.lit("]}"))
    in_array = F.json_array_length(F.concat(F.lit("[["), body, F.lit("]]")))

    def unwrap(parsed: Column) -> Column:
        one = F.get(parsed["only"], 0)
        alone = (F.coalesce(F.size(parsed["only"]), F.lit(0)) == 1) & F.coalesce(in_array == 1, F.lit(False))
        broken = parsed[CORRUPT].isNotNull() | ~alone
        return F.struct(*[one[f].alias(f) for f in schema.fieldNames()], F.when(broken, body).alias(CORRUPT))

    # Inside one expression the parsed value is named once, so it is parsed once.
    return F.get(F.transform(F.array(F.from_json(in_object, wrapped, STRICT_JSON_OPTIONS)), unwrap), 0)


def json_object_shape(body: Column) -> Column:
    """True when the text is a single JSON object, with nothing after it."""
    t = strip_space(body)
    return t.startswith("{") & t.endswith("}")


def xml_parse(body: Column, schema: T.StructType) -> Column:
    """Parse XML into ``schema`` keeping text untrimmed; malformed text sets the corrupt field."""
    return F.from_xml(body, with_corrupt_field(schema), RAW_XML_OPTIONS)


def xml_well_formed(body: Column) -> Column:
    """True when the whole text is one well-formed XML document.

    Spark's parser only reads up to the end of the root element and has no check of its
    own for the rest, so the text runs through a standard parser, in Arrow batches.
    """
    @F.pandas_udf("boolean")
    def well_formed(bodies: pd.Series) -> pd.Series:
        from xml.parsers import expat

        def check(text: str | None) -> bool:
            if text is None:
                return False
            try:
                expat.ParserCreate("utf-8").Parse(text.encode("utf-8"), True)
            except expat.ExpatError:
                return False
            return True

        return bodies.map(check).astype(bool)

    return well_formed(body)
