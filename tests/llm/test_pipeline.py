"""The whole pipeline over stored tables: clean documents pass through every stage and end in shards."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_documents_end_in_shards(spark, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(shards.columns)
    copies = shards.groupBy("doc_id").count()
    # The mix takes a document twice at most, and leaves few out, since it asks for more words than there are.
    assert copies.agg(F.max("count")).first()[0] <= 2 and copies.count() > docs.count() / 2
    assert shards.select("doc_id", "text").exceptAll(docs.select("doc_id", "text").unionAll(docs.select("doc_id", "text"))).count() == 0
