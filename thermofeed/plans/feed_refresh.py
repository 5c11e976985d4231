"""Tables of the newest valid fetch of every page.

Documents with the same ``source_url`` are fetches of one page, ordered by
``fetched_at``, then ``doc_id``. The last valid one is the page's current document;
a malformed fetch replaces nothing, and a valid document without items empties its
page. The result does not depend on the order in which documents are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofeed.operators.joins import materialize
from thermofeed.plans.feeds import (food_rows, food_rows_out, parse_nutrition_documents, parse_pet_documents, pet_rows,
                                    pet_rows_out)
from thermofeed.session import work_dir
from thermofeed.sources.store import VersionedTable
from thermofeed.sources.tables import read_table


def current_documents(docs: DataFrame) -> DataFrame:
    """Per page: ``current``, its last valid document (null if none), and ``failed_since``, the fetches after it.

    ``docs`` has ``source_url``, ``fetched_at``, ``doc_id``, ``valid``, ``rows`` and a
    unique ``row``. Only the malformed fetches are joined with the pages, so a page
    fetched very often stays cheap.
    """
    fetch = F.struct("fetched_at", "doc_id")
    pages = docs.groupBy("source_url").agg(
        F.max(F.when(F.col("valid"), F.struct("fetched_at", "doc_id", "rows", "row"))).alias("current"))
    failed = docs.filter(~F.col("valid")).select(F.col("source_url").alias("failed_url"), fetch.alias("failed"))
    current = F.struct(F.col("current.fetched_at").alias("fetched_at"), F.col("current.doc_id").alias("doc_id"))
    later = F.col("failed").isNotNull() & (F.col("current").isNull() | (F.col("failed") > current))
    return pages.join(failed, F.col("source_url").eqNullSafe(F.col("failed_url")), "left") \
        .groupBy("source_url", "current").agg(F.count_if(later).alias("failed_since"))


def refresh_feed(parsed: DataFrame, rows_out: Callable[[DataFrame], Column], flatten: Callable[[DataFrame], DataFrame],
                 target_dir: str) -> DataFrame:
    """Replace the table under ``target_dir`` by the flattened current documents; returns the pages.

    Readers of the table see the earlier rows until the new ones are complete.
    """
    docs = materialize(parsed.withColumn("rows", rows_out(parsed)).withColumn("row", F.monotonically_increasing_id()).drop("body"))
    pages = materialize(current_documents(docs))
    current = docs.join(pages.select(F.col("current.row").alias("row")), "row", "left_semi")
    rows = flatten(current)
    VersionedTable(docs.sparkSession, target_dir, rows.schema, partition_by=None).replace(rows, note="refresh")
    return pages


def refresh_feed_tables(pets: DataFrame, nutrition: DataFrame, target_dir: str) -> DataFrame:
    """Refresh the ``pets`` and ``nutrition`` tables under ``target_dir``; one report row per feed and page."""
    reports = {
        "pets": refresh_feed(parse_pet_documents(pets), pet_rows_out, pet_rows, f"{target_dir}/pets"),
        "nutrition": refresh_feed(parse_nutrition_documents(nutrition), food_rows_out, food_rows, f"{target_dir}/nutrition"),
    }
    pets_report, nutrition_report = (
        pages.select(F.lit(feed).alias("feed"), "source_url", "current.doc_id", "current.fetched_at",
                     F.coalesce("current.rows", F.lit(0)).cast("bigint").alias("current_rows"), "failed_since")
        for feed, pages in reports.items())
    return pets_report.unionByName(nutrition_report)


def refresh_feed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and page: the document its current rows come from, their number and the failed fetches since."""
    return refresh_feed_tables(read_table(spark, data_dir, "pet_feeds"), read_table(spark, data_dir, "nutrition_feeds"),
                               work_dir(spark, "refresh_feed_tables"))
