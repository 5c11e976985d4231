"""Mixing sources to target weights by systematic sampling. DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, row_key, stored, text_of
from .order import attach, columns_of, with_running_totals

OFFSET_STEPS = 2 ** 20


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``share`` times all words are divided by weight. A source gives at most
    ``most`` times its words; what it cannot give is divided among the others by
    weight, until none is above. Sources take the ``weights`` in turn, in code
    point order, the null source last. The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limits = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * float(most)).withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * float(share)))
    # Sources fill up in the order of limit by weight; each test leaves out those already full.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    heavier = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tested = limits.withColumn("full", F.col("full_at") <= (F.col("wanted") - earlier) / heavier)
    everyone = Window.partitionBy()
    left = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everyone), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return tested.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def plan_mix(docs: DataFrame, folder: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Every document of a source expects the same number of copies, its source's
    target by its size. These are summed along the documents in order of size,
    one offset per source is added, and a document is taken once for every whole
    number crossed. Sampling in order of size keeps the words taken within about
    one long document of the target. The offset depends on source and ``seed``
    alone, so a rerun takes the same documents.

    Returns row_key, doc_id, size (words), source_size, target and copies. A null
    text has no words; null sources form one source; repeated rows are sampled like
    others. A source without words has target 0 and gives nothing.
    """
    sizes = stored(docs.select(row_key(docs).alias("row_key"), "doc_id", "source",
                               F.regexp_count(text_of(docs), F.lit(WORD_PATTERN)).cast("long").alias("size")), folder, "words")
    targets = source_targets(sizes, weights, share, most)
    placed = with_running_totals(sizes, ["source"], ["size", "row_key"], "size", folder)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(targets["source"], F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    rates = targets.select(F.struct("source").alias("of"), "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    taken = placed.withColumn("of", F.struct("source")).join(rates, "of")
    crossed = F.floor((F.col("index") + 1) * F.col("rate") + F.col("offset")) - F.floor(F.col("index") * F.col("rate") + F.col("offset"))
    return taken.select("row_key", "doc_id", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, folder: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` takes it, with its columns."""
    planned = attach(docs, plan_mix(docs, folder, weights, share, most, seed), ["copies"])
    return (planned.select("row", F.explode(F.array_repeat(F.lit(1), F.col("given.copies"))).alias("copy"))
            .select(*columns_of("row", docs)))
