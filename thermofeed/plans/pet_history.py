"""From when to when pets were listed on the pages that were fetched again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofeed.operators.joins import materialize
from thermofeed.plans.feeds import parse_pet_documents, pet_rows
from thermofeed.sources.tables import read_table

PET = ["name", "species", "birth_year", "fav_foods", "photo"]


def numbered_fetches(fetches: DataFrame) -> DataFrame:
    """``fetches`` (source_url, fetched_at, doc_id) with ``fetch``, their number on their page in order of time, from 1.

    Fetches are numbered within their day, and the days of a page added up, so that no page is sorted whole.
    """
    dated = fetches.withColumn("day", F.to_date("fetched_at"))
    earlier = Window.partitionBy("source_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("source_url", "day").agg(F.count(F.lit(1)).alias("n")).select("source_url", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    of_day = Window.partitionBy("source_url", "day").orderBy("fetched_at", "doc_id")
    return dated.withColumn("place", F.row_number().over(of_day)).join(days, ["source_url", "day"]).select(
        "source_url", "fetched_at", "doc_id", (F.col("before") + F.col("place")).alias("fetch"))


def pet_listing_periods(feeds: DataFrame) -> DataFrame:
    """Unbroken runs of a page's valid fetches that list a pet: source_url, the pet, first_doc_id, first_seen, last_seen, fetches, gone_at.

    A pet is a distinct combination of its columns; listed twice in one document, it counts once. Malformed documents
    are passed over, valid ones without the pet end its run. ``gone_at`` is the time of that fetch, null while
    there is none.
    """
    parsed = materialize(parse_pet_documents(feeds))
    valid = parsed.select("source_url", "fetched_at", "doc_id", F.explode(F.when(F.col("valid"), F.array(F.lit(True)))).alias("valid")).drop("valid")
    fetches = materialize(numbered_fetches(valid))
    listed = pet_rows(parsed).select("doc_id", *PET).distinct().join(fetches, "doc_id")
    # Within a run, a pet's own count of fetches and the page's rise together.
    own = F.row_number().over(Window.partitionBy("source_url", *PET).orderBy("fetch"))
    first = F.min(F.struct("fetch", "doc_id", "fetched_at"))
    runs = listed.withColumn("run", F.col("fetch") - own).groupBy("source_url", *PET, "run").agg(
        first.alias("first"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("fetches"), (F.max("fetch") + 1).alias("fetch"))
    following = fetches.select("source_url", "fetch", F.col("fetched_at").alias("gone_at"))
    return runs.join(following, ["source_url", "fetch"], "left").select(
        "source_url", *PET, F.col("first.doc_id").alias("first_doc_id"), F.col("first.fetched_at").alias("first_seen"), "last_seen", "fetches", "gone_at")


def pet_listing_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each pet was listed on its page."""
    return pet_listing_periods(read_table(spark, data_dir, "pet_feeds"))
