"""The jobs over stored tables: one row per document where that is promised, and digests that match plain Python."""

import hashlib
import os

import pytest

from tests.llm.test_personal_data import plain
from thermofeed.llm import jobs

PER_DOCUMENT = [jobs.substring_dedup_job, jobs.passage_dedup_job, jobs.source_mixing_job, jobs.sharding_job, jobs.personal_data_job,
                jobs.near_duplicates_job, jobs.toxicity_job, jobs.byte_pairs_job]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_one_row_per_document(spark, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    ids = sorted(str(r.doc_id) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for job in PER_DOCUMENT:
        assert sorted(str(r.doc_id) for r in job(spark, folder).collect()) == ids, job.__name__
    assert jobs.vector_search_job(spark, folder).count() > 0 and jobs.decontamination_job(spark, folder).count() > 0


def test_personal_data_digest(spark, data_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for r in jobs.personal_data_job(spark, data_dir).collect():
        spans = plain(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
