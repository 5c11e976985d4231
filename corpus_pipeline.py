"""From raw documents to training shards: the corpus operators one after another.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/shards")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermofeed.llm.decontamination import drop_contaminated
from thermofeed.llm.mixing import mix_sources
from thermofeed.llm.sharding import shard_documents
from thermofeed.llm.simhash import drop_near_duplicates
from thermofeed.llm.toxicity import drop_toxic, train_toxicity
from thermofeed.session import work_dir
from thermofeed.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, work_dir(spark, "near_duplicates"), words_in_shingle=4, distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), work_dir(spark, "decontamination"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take sources by weight; documents may come up to twice."""
    return mix_sources(docs, work_dir(spark, "source_mixing"))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and its place there."""
    return shard_documents(docs, work_dir(spark, "sharding"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
