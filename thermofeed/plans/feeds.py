"""Flattening fetched pet JSON and nutrition XML documents into tables.

Pets: one row per non-null element of the ``pets`` array with five fixed
columns (name, species, birth_year, fav_foods joined with ", ", photo). A
document is valid when it is strict JSON, ``pets`` is missing, null or an
array, and every present birthYear is an integer.

Nutrition: one row per ``food`` element that is a direct child of the root,
with seventeen text columns taken from the first matching child (untrimmed,
entities decoded, ``''`` for a present empty element, null when absent).
Malformed XML gives no rows.

Invalid documents are quarantined with their id and reason instead of
failing the job. Every fetch counts, including repeated bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofeed.functions.text import strip_space
from thermofeed.operators.joins import materialize
from thermofeed.session import work_dir
from thermofeed.sources.documents import (CORRUPT, json_object_shape, json_parse, xml_parse,
                                          xml_well_formed)
from thermofeed.sources.tables import read_table

# -- pets --------------------------------------------------------------------

PET = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("birthYear", T.LongType()),
    T.StructField("favFoods", T.ArrayType(T.StringType())),
    T.StructField("photo", T.StringType()),
])
PET_DOCUMENT = T.StructType([T.StructField("pets", T.ArrayType(PET))])

PET_COLUMNS = ["doc_id", "pet_index", "name", "species", "birth_year", "fav_foods", "photo"]


def parse_pet_documents(feeds: DataFrame) -> DataFrame:
    """Feed rows with the parsed document ``doc`` and a ``valid`` flag."""
    doc = json_parse(F.col("body"), PET_DOCUMENT)
    parsed = feeds.withColumn("doc", doc)
    valid = F.col(f"doc.{CORRUPT}").isNull() & F.col("doc").isNotNull() & json_object_shape(F.col("body"))
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def valid_items(parsed: DataFrame, array_field: str, item: str, index: str) -> DataFrame:
    """Elements of ``doc.<array_field>`` of valid documents, with their 0-based position.

    Invalid documents explode to nothing. Writing the validity test inside
    the generator, rather than as a filter on the parsed column, keeps the
    optimizer from copying the parse into a pushed-down filter, so every
    document is parsed exactly once.
    """
    items = F.when(F.col("valid"), F.col(f"doc.{array_field}"))
    return parsed.select("doc_id", F.posexplode(items).alias(index, item))


def pet_rows(parsed: DataFrame) -> DataFrame:
    """One row per non-null pet of the valid documents, in array order."""
    pets = valid_items(parsed, "pets", "pet", "pet_index").filter(F.col("pet").isNotNull())
    return pets.select(
        "doc_id", F.col("pet_index").cast("int").alias("pet_index"),
        F.col("pet.name").alias("name"), F.col("pet.species").alias("species"),
        F.col("pet.birthYear").alias("birth_year"),
        F.concat_ws(", ", F.col("pet.favFoods")).alias("fav_foods"),
        F.col("pet.photo").alias("photo"))


def pet_rows_out(parsed: DataFrame) -> Column:
    """Rows a document contributes: its non-null pets when valid, else 0."""
    n = F.size(F.filter(F.coalesce(F.col("doc.pets"), F.array()), lambda p: p.isNotNull()))
    return F.when(F.col("valid"), n).otherwise(F.lit(0)).cast("bigint")


def invalid_documents(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the invalid documents, selected inside a generator like ``valid_items``."""
    keep = F.when(~F.col("valid"), F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(F.inline(keep))


def quarantine(parsed: DataFrame, feed: str) -> DataFrame:
    """Invalid documents with their feed, id and a reason, for review."""
    bad = invalid_documents(parsed, ["doc_id", "source_url", "fetched_at", "body"])
    return bad.select(F.lit(feed).alias("feed"), "doc_id", "source_url", "fetched_at",
                      F.lit("malformed").alias("reason"), "body")


# -- nutrition ---------------------------------------------------------------

_TEXT = T.ArrayType(T.StringType())
FOOD = T.StructType([
    T.StructField("name", _TEXT),
    T.StructField("mfr", _TEXT),
    T.StructField("serving", T.ArrayType(T.StructType([
        T.StructField("_VALUE", T.StringType()), T.StructField("_units", T.StringType())]))),
    T.StructField("calories", T.ArrayType(T.StructType([
        T.StructField("_total", T.StringType()), T.StructField("_fat", T.StringType())]))),
    T.StructField("total-fat", _TEXT),
    T.StructField("saturated-fat", _TEXT),
    T.StructField("cholesterol", _TEXT),
    T.StructField("sodium", _TEXT),
    T.StructField("carb", _TEXT),
    T.StructField("fiber", _TEXT),
    T.StructField("protein", _TEXT),
    T.StructField("vitamins", T.ArrayType(T.StructType([
        T.StructField("a", _TEXT), T.StructField("c", _TEXT)]))),
    T.StructField("minerals", T.ArrayType(T.StructType([
        T.StructField("ca", _TEXT), T.StructField("fe", _TEXT)]))),
])
NUTRITION_DOCUMENT = T.StructType([T.StructField("food", T.ArrayType(FOOD))])

# Output column and the element under ``food`` it is read from.
NUTRITION_TEXT_COLUMNS = [
    ("name", "name"), ("mfr", "mfr"), ("total_fat", "total-fat"), ("saturated_fat", "saturated-fat"),
    ("cholesterol", "cholesterol"), ("sodium", "sodium"), ("carb", "carb"), ("fiber", "fiber"),
    ("protein", "protein"),
]
NUTRITION_VALUE_COLUMNS = [
    "name", "mfr", "serving_value", "serving_units", "calories_total", "calories_fat", "total_fat",
    "saturated_fat", "cholesterol", "sodium", "carb", "fiber", "protein", "vitamin_a", "vitamin_c",
    "calcium", "iron",
]
NUMERIC_NUTRITION_COLUMNS = [c for c in NUTRITION_VALUE_COLUMNS if c not in ("name", "mfr", "serving_units")]


def parse_nutrition_documents(feeds: DataFrame) -> DataFrame:
    """Feed rows with the parsed XML document ``doc`` and a ``valid`` flag."""
    doc = xml_parse(F.col("body"), NUTRITION_DOCUMENT)
    parsed = feeds.withColumn("doc", doc)
    valid = F.col(f"doc.{CORRUPT}").isNull() & F.col("doc").isNotNull() & xml_well_formed(F.col("body"))
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _first_text(arr: Column) -> Column:
    """Text of the first matching element: '' when it is present but empty."""
    return F.when(F.size(F.coalesce(arr, F.array())) > 0, F.coalesce(_first(arr), F.lit("")))


def food_columns(food: Column) -> list[Column]:
    """The seventeen text columns of one food element, from its first matching children."""
    text = {out: _first_text(food[tag]) for out, tag in NUTRITION_TEXT_COLUMNS}
    serving = _first(food["serving"])
    calories = _first(food["calories"])
    vitamins = _first(food["vitamins"])
    minerals = _first(food["minerals"])
    has_serving = F.size(F.coalesce(food["serving"], F.array())) > 0
    values = {
        **text,
        "serving_value": F.when(has_serving, F.coalesce(serving["_VALUE"], F.lit(""))),
        "serving_units": serving["_units"],
        "calories_total": calories["_total"],
        "calories_fat": calories["_fat"],
        "vitamin_a": _first_text(vitamins["a"]),
        "vitamin_c": _first_text(vitamins["c"]),
        "calcium": _first_text(minerals["ca"]),
        "iron": _first_text(minerals["fe"]),
    }
    return [values[c].cast("string").alias(c) for c in NUTRITION_VALUE_COLUMNS]


def food_rows(parsed: DataFrame) -> DataFrame:
    """One row per direct-child food of the valid documents, in document order."""
    foods = valid_items(parsed, "food", "food", "food_index")
    return foods.select("doc_id", F.col("food_index").cast("int").alias("food_index"),
                        *food_columns(F.col("food")))


def food_rows_out(parsed: DataFrame) -> Column:
    """Rows a document contributes: its direct foods when valid, else 0."""
    return F.when(F.col("valid"), F.size(F.coalesce(F.col("doc.food"), F.array()))).otherwise(0).cast("bigint")


# Plain decimal text such as 07, 1.50 or .5 (after trimming).
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def decimal_or_null(c: Column) -> Column:
    """Trimmed plain decimal text as a number; anything else gives null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def typed_food_rows(foods: DataFrame) -> DataFrame:
    """Labels trimmed, numeric text as numbers (null when not a plain decimal)."""
    cols = []
    for c in NUTRITION_VALUE_COLUMNS:
        if c in NUMERIC_NUTRITION_COLUMNS:
            cols.append(decimal_or_null(F.col(c)).alias(c))
        else:
            cols.append(strip_space(F.col(c)).alias(c))
    return foods.select("doc_id", "food_index", *cols)


# -- jobs ----------------------------------------------------------------------

def flatten_pet_feeds(feeds: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the flattened pets and the quarantined documents under ``out_dir``.

    Each document is parsed once into the checkpoint folder; both outputs
    read that result.
    """
    parsed = materialize(parse_pet_documents(feeds))
    paths = {"pets": f"{out_dir}/pets", "quarantine": f"{out_dir}/quarantine_pets"}
    pet_rows(parsed).write.mode("errorifexists").parquet(paths["pets"])
    quarantine(parsed, "pets").write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def flatten_nutrition_feeds(feeds: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the flattened foods and the quarantined documents under ``out_dir``.

    Each document is parsed once into the checkpoint folder; both outputs
    read that result.
    """
    parsed = materialize(parse_nutrition_documents(feeds))
    paths = {"foods": f"{out_dir}/foods", "quarantine": f"{out_dir}/quarantine_nutrition"}
    food_rows(parsed).write.mode("errorifexists").parquet(paths["foods"])
    quarantine(parsed, "nutrition").write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def flatten_pet_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pet of every valid pet document; invalid documents are quarantined."""
    out = work_dir(spark, "flatten_pet_feeds")
    paths = flatten_pet_feeds(read_table(spark, data_dir, "pet_feeds"), out)
    return spark.read.parquet(paths["pets"])


def flatten_nutrition_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per direct-child food of every well-formed document; the rest are quarantined."""
    out = work_dir(spark, "flatten_nutrition_feeds")
    paths = flatten_nutrition_feeds(read_table(spark, data_dir, "nutrition_feeds"), out)
    return spark.read.parquet(paths["foods"])


def linearize_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both feeds, write their tables and quarantine, and report per document."""
    out = work_dir(spark, "linearize_feeds")
    # Each document is parsed once; the four outputs read that one result.
    pets = materialize(parse_pet_documents(read_table(spark, data_dir, "pet_feeds")))
    foods = materialize(parse_nutrition_documents(read_table(spark, data_dir, "nutrition_feeds")))
    pet_rows(pets).write.mode("errorifexists").parquet(f"{out}/pets")
    food_rows(foods).write.mode("errorifexists").parquet(f"{out}/foods")
    quarantine(pets, "pets").unionByName(quarantine(foods, "nutrition")) \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")

    def report(parsed: DataFrame, feed: str, rows_out: Column) -> DataFrame:
        status = F.when(F.col("valid"), "parsed").otherwise("quarantined")
        return parsed.select(F.lit(feed).alias("feed"), "doc_id", status.alias("status"), rows_out.alias("rows_out"))

    report(pets, "pets", pet_rows_out(pets)).unionByName(report(foods, "nutrition", food_rows_out(foods))) \
        .write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def typed_nutrition_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened foods with labels trimmed and numeric text read as numbers."""
    parsed = parse_nutrition_documents(read_table(spark, data_dir, "nutrition_feeds"))
    return typed_food_rows(food_rows(parsed))


def manufacturer_nutrition_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer: foods listed, mean calories and highest sodium."""
    typed = typed_food_rows(food_rows(parse_nutrition_documents(read_table(spark, data_dir, "nutrition_feeds"))))
    return typed.groupBy("mfr").agg(
        F.count(F.lit(1)).alias("foods"), F.avg("calories_total").alias("avg_calories"),
        F.max("sodium").alias("max_sodium"))


def favourite_food_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pets list each favourite food, over the valid pet documents."""
    parsed = parse_pet_documents(read_table(spark, data_dir, "pet_feeds"))
    pets = valid_items(parsed, "pets", "pet", "pet_index").filter(F.col("pet").isNotNull())
    foods = pets.select(F.explode("pet.favFoods").alias("food")).filter(F.col("food").isNotNull())
    return foods.groupBy("food").agg(F.count(F.lit(1)).alias("pets"))


def species_birth_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: number of pets and the earliest and latest birth year."""
    pets = pet_rows(parse_pet_documents(read_table(spark, data_dir, "pet_feeds")))
    return pets.groupBy("species").agg(
        F.count(F.lit(1)).alias("pets"), F.min("birth_year").alias("min_birth_year"),
        F.max("birth_year").alias("max_birth_year"))


def duplicate_documents(feeds: DataFrame, feed: str) -> DataFrame:
    """Bodies fetched more than once.

    Bodies are grouped by a SHA-256 digest and their length in one
    aggregation, so only digests and ids cross the shuffle, and ids are
    combined map side before it. A body fetched k times yields one list of
    k ids, which is what the result holds.
    """
    keyed = feeds.select("doc_id", F.sha2(F.col("body"), 256).alias("_h"), F.length("body").alias("_n"))
    groups = keyed.groupBy("_h", "_n").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc_id"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return groups.filter(F.col("copies") > 1).select(
        F.lit(feed).alias("feed"), "first_doc_id", "copies", "doc_ids")


def duplicate_feed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies fetched more than once in each feed, with every id that fetched them."""
    return duplicate_documents(read_table(spark, data_dir, "pet_feeds"), "pets").unionByName(
        duplicate_documents(read_table(spark, data_dir, "nutrition_feeds"), "nutrition"))


# -- foods at any depth ----------------------------------------------------------

ALL_FOODS_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("food_index", T.IntegerType()),
     T.StructField("nested", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in NUTRITION_VALUE_COLUMNS])

# Output column -> (path of the first matching child under food, attribute or None).
_FOOD_PATHS = {
    "name": ("name", None), "mfr": ("mfr", None), "serving_value": ("serving", None),
    "serving_units": ("serving", "units"), "calories_total": ("calories", "total"),
    "calories_fat": ("calories", "fat"), "total_fat": ("total-fat", None),
    "saturated_fat": ("saturated-fat", None), "cholesterol": ("cholesterol", None),
    "sodium": ("sodium", None), "carb": ("carb", None), "fiber": ("fiber", None),
    "protein": ("protein", None), "vitamin_a": ("vitamins/a", None), "vitamin_c": ("vitamins/c", None),
    "calcium": ("minerals/ca", None), "iron": ("minerals/fe", None),
}


# Characters of a document given to the XML parser at a time.
PIECE_CHARS = 65_536
# Food rows after which a task hands on what it has.
ROWS_TOGETHER = 5_000


def _food_values(food) -> list:
    out = []
    for col in NUTRITION_VALUE_COLUMNS:
        path, attr = _FOOD_PATHS[col]
        el = food.find(path)
        if el is None:
            out.append(None)
        elif attr:
            out.append(el.get(attr))
        else:
            out.append(el.text if el.text is not None else "")
    return out


def _foods_of_document(doc_id: int, body: str) -> list[tuple]:
    """Every food element of one document in document order; [] when malformed.

    The text is fed in pieces. A food is read when its end tag arrives, and
    elements that no open food needs are released at once.
    """
    import xml.etree.ElementTree as ET

    parser = ET.XMLPullParser(events=("start", "end"))
    rows, stack, index, open_foods = [], [], 0, 0

    def take_events() -> None:
        nonlocal index, open_foods
        for event, el in parser.read_events():
            if event == "start":
                counted = el.tag == "food" and bool(stack)
                stack.append((el, index if counted else None))
                index += counted
                open_foods += counted
                continue
            _, food_index = stack.pop()
            if food_index is not None:
                rows.append((doc_id, food_index, len(stack) > 1, *_food_values(el)))
                open_foods -= 1
            if not open_foods and stack:
                stack[-1][0].clear()

    try:
        for start in range(0, len(body), PIECE_CHARS):
            parser.feed(body[start:start + PIECE_CHARS])
            take_events()
        parser.close()
        take_events()
    except ET.ParseError:
        return []
    return sorted(rows, key=lambda r: r[1])


def _foods_in_batches(batches):
    import pandas as pd

    cols = ALL_FOODS_SCHEMA.fieldNames()
    for pdf in batches:
        rows = []
        for doc_id, body in zip(pdf["doc_id"], pdf["body"]):
            rows += _foods_of_document(int(doc_id), body or "")
            if len(rows) >= ROWS_TOGETHER:
                yield pd.DataFrame(rows, columns=cols)
                rows = []
        yield pd.DataFrame(rows, columns=cols)


def all_food_rows(feeds: DataFrame) -> DataFrame:
    """Food elements at any depth, one row each, documents spread over all tasks."""
    return feeds.select("doc_id", "body").mapInPandas(_foods_in_batches, ALL_FOODS_SCHEMA)


def flatten_all_food_elements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per food element at any depth of the well-formed nutrition documents."""
    return all_food_rows(read_table(spark, data_dir, "nutrition_feeds"))


# -- expected results as DuckDB SQL (tables registered as views under their names) --

DUPLICATE_FEED_DOCUMENTS_SQL = """
SELECT 'pets' AS feed, min(doc_id) AS first_doc_id, count(*) AS copies, list(doc_id ORDER BY doc_id) AS doc_ids
FROM pet_feeds GROUP BY body HAVING count(*) > 1
UNION ALL
SELECT 'nutrition', min(doc_id), count(*), list(doc_id ORDER BY doc_id)
FROM nutrition_feeds GROUP BY body HAVING count(*) > 1
"""
