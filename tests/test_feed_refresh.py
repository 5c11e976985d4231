"""Current documents of each page against a plain walk through its fetches."""

import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq

from thermofeed.plans import feed_refresh, feeds
from thermofeed.sources.store import VersionedTable


def _expected(data_dir, report):
    """Pages walked fetch by fetch, with each document's status and rows as the feed report states them."""
    want = set()
    for feed, table in (("pets", "pet_feeds"), ("nutrition", "nutrition_feeds")):
        pages = {}
        docs = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for d in sorted(docs, key=lambda d: (d["fetched_at"], d["doc_id"])):
            status, rows = report[(feed, d["doc_id"])]
            page = pages.setdefault(d["source_url"], [None, None, 0, 0])
            if status == "parsed":
                page[:] = [d["doc_id"], d["fetched_at"], rows, 0]
            else:
                page[3] += 1
        want |= {(feed, url, *page) for url, page in pages.items()}
    return want


def test_pages_match_a_plain_walk(spark, data_dir):
    report = {(r.feed, r.doc_id): (r.status, r.rows_out) for r in feeds.linearize_feeds_job(spark, data_dir).collect()}
    want = _expected(data_dir, report)
    got = [tuple(r) for r in feed_refresh.refresh_feed_tables_job(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_current_table_holds_the_newest_valid_fetch(spark):
    def pet(name):
        return json.dumps({"pets": [{"name": name}]})

    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    docs = spark.createDataFrame([
        (1, "a", day[2], pet("new")), (2, "a", day[0], pet("old")), (3, "a", day[3], "{"), (4, "a", day[1], "{"),
        (5, "b", day[0], pet("gone")), (6, "b", day[0], '{"pets": []}'), (7, "c", day[0], "{"), (8, "c", day[1], None),
        (9, None, None, pet("no page"))], "doc_id bigint, source_url string, fetched_at timestamp_ntz, body string")
    root = tempfile.mkdtemp(prefix="pages-")
    report = feed_refresh.refresh_feed_tables(docs, docs.limit(0), root)
    assert {tuple(r) for r in report.collect()} == {
        ("pets", "a", 1, day[2], 1, 1), ("pets", "b", 6, day[0], 0, 0), ("pets", "c", None, None, 0, 2),
        ("pets", None, 9, None, 1, 0)}
    schema = feeds.pet_rows(feeds.parse_pet_documents(docs)).schema
    current = VersionedTable(spark, f"{root}/pets", schema, partition_by=None)
    assert sorted(r.name for r in current.read().collect()) == ["new", "no page"]
