"""Each corpus operator applied to a stored table: functions of (spark, data_dir).

The operators return texts, spans and the like; these jobs reduce them to
digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table
from .byte_pairs import Vocabulary, decode_tokens, encode_texts, read_ranks
from .decontamination import benchmark_matches
from .hard_negatives import mine_hard_negatives
from .mixing import plan_mix
from .passage_dedup import remove_repeated_passages
from .personal_data import KINDS, find_personal_data
from .sharding import plan_shards
from .simhash import near_duplicate_groups
from .source_divergence import source_divergence
from .substring_dedup import remove_repeated_bytes
from .toxicity import held_out, score_toxicity, train_toxicity
from .vector_search import largest_products


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every repeated 200-byte string is cut out."""
    result = remove_repeated_bytes(read_table(spark, data_dir, "documents"), work_dir(spark, "substring_dedup"), window=200)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every repeated passage of 35 words is cut out."""
    result = remove_repeated_passages(read_table(spark, data_dir, "documents"), work_dir(spark, "passage_dedup"), window=35)
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of each document, beside its source's size and target."""
    planned = plan_mix(read_table(spark, data_dir, "documents"), work_dir(spark, "source_mixing"), weights=(3, 1, 2), share=1.5, most=2.0)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, in 24 shards of near equal bytes."""
    planned = plan_shards(read_table(spark, data_dir, "documents"), work_dir(spark, "sharding"), shards=24)
    return planned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, against all others."""
    return largest_products(read_table(spark, data_dir, "embeddings"), work_dir(spark, "vector_search"), every=50, k=5, scale=256)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts and digest of what the fixed patterns find, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number_of(kind) for kind in KINDS], F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by fingerprints of 4-word shingles that differ in at most 4 bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), work_dir(spark, "near_duplicates"), words_in_shingle=4, distance=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), work_dir(spark, "decontamination"))
    return found.drop("row_key")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document; one in five labels is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Per fiftieth vector and each of its five best positives, the three best vectors of other labels within 50 to 95 percent of its score."""
    return mine_hard_negatives(vectors, work_dir(vectors.sparkSession, "hard_negatives"), every=50, positives=5, negatives=3, least=50, most=95)


def byte_pairs_job(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes they decode to.

    ``rank_file`` defaults to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word distances between the sources of each language, and each source's 200 most marking words."""
    return source_divergence(read_table(spark, data_dir, "documents"), work_dir(spark, "source_divergence"), least_docs=3, top_terms=200)
