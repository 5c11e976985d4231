"""Room labels and listed pets compared with plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_exports import _brute
from thermofeed.plans import pet_history, room_labels
from thermofeed.plans.feeds import flatten_pet_feeds_job, parse_pet_documents

BOTH = pytest.mark.parametrize("which", ["data_dir", "odd_dir"])


@BOTH
def test_room_labels(spark, request, which):
    d = request.getfixturevalue(which)
    labels = [r[2] for r in _brute(d)[0]]
    for name in ("iot_readings", "increment_store", "reading_deliveries"):
        labels += pq.read_table(f"{d}/{name}.parquet", columns=["room_id"]).column(0).to_pylist()
    counts = Counter(label for label in labels if label is not None)
    rooms = defaultdict(list)
    for label in counts:
        rooms[re.sub("[ \t\n\r]+", " ", label.strip(" \t\n\r")).lower()].append(label)
    want = {(label, counts[label], min(own, key=lambda x: (-counts[x], x)), len(own)) for own in rooms.values() for label in own}
    got = room_labels.room_label_variants_job(spark, d).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_readings_in_standard_labels(spark):
    readings = spark.createDataFrame([("Room 1", 1), ("Room 1", 2), ("room  1\t", 3), ("Room 11", 4), (None, 5), ("Róom 1", 6)], "room_id string, temp long")
    variants = room_labels.room_label_variants(readings)
    got = sorted((r.temp, r.room_id) for r in room_labels.with_standard_labels(readings, variants).collect())
    assert got == [(1, "Room 1"), (2, "Room 1"), (3, "Room 1"), (4, "Room 11"), (5, None), (6, "Róom 1")]


def periods(fetches, pets):
    """Runs of each page's fetches (doc_id, url, time) by the pets of each document."""
    pages = defaultdict(list)
    for doc_id, url, at in sorted(fetches, key=lambda f: (f[2], f[0])):
        pages[url].append((doc_id, at))
    for url, docs in pages.items():
        for pet in set().union(*(pets[i] for i, _ in docs)):
            n = 0
            while n < len(docs):
                end = n
                while end < len(docs) and pet in pets[docs[end][0]]:
                    end += 1
                if end > n:
                    yield url, *pet, docs[n][0], docs[n][1], docs[end - 1][1], end - n, docs[end][1] if end < len(docs) else None
                n = end + 1


@BOTH
def test_pet_listing_periods(spark, request, which):
    d = request.getfixturevalue(which)
    feeds = spark.read.parquet(f"{d}/pet_feeds.parquet")
    fetches = [(r.doc_id, r.source_url, r.fetched_at) for r in parse_pet_documents(feeds).collect() if r.valid]
    pets = defaultdict(set)
    for r in flatten_pet_feeds_job(spark, d).collect():
        pets[r.doc_id].add(tuple(r[2:]))
    assert Counter(map(tuple, pet_history.pet_listing_periods_job(spark, d).collect())) == Counter(periods(fetches, pets))


def test_a_pet_that_comes_back_starts_a_new_run(spark):
    pet, both = '{"pets":[{"name":"a"}]}', '{"pets":[{"name":"a"},{"name":"b"},{"name":"a"}]}'
    bodies = [pet, both, "{broken", pet, "{}", both]
    feeds = spark.createDataFrame([(i, "u", dt.datetime(2018, 7, 1 + i // 3, i), b) for i, b in enumerate(bodies)],
                                  "doc_id long, source_url string, fetched_at timestamp_ntz, body string")
    got = sorted((r.name, r.first_doc_id, r.last_seen.hour, r.fetches, r.gone_at and r.gone_at.hour) for r in pet_history.pet_listing_periods(feeds).collect())
    assert got == [("a", 0, 3, 3, 4), ("a", 5, 5, 1, None), ("b", 1, 1, 1, 3), ("b", 5, 5, 1, None)]
