"""SimHash groups compared with all pairs of made-up texts."""

import random
import re
import tempfile

import numpy as np
import pytest
import xxhash

from thermofeed.llm import simhash
from thermofeed.llm.components import connected_components
from thermofeed.llm.simhash import close_pairs, drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, fingerprint string, row_key int"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, linked):
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            m = min(least[i], least[j])
            if (least[i], least[j]) != (m, m):
                least[i] = least[j] = m
                changed = True
    return least


def test_groups_match_all_pairs(spark):
    rnd = random.Random(3)
    words = [f"Word{i}É" for i in range(400)]
    texts = [None, "", " ", "One", "one\ttwo", "one two"]
    for _ in range(40):
        base = [rnd.choice(words) for _ in range(rnd.choice([3, 60, 200, 900]))]
        for _ in range(rnd.randint(1, 8)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 10, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id - 10: r for r in near_duplicate_groups(docs, tempfile.mkdtemp() + "/w").collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = roots(len(texts), linked)
    assert [got[i].component_id - 10 for i in range(len(texts))] == want
    kept = drop_near_duplicates(docs, tempfile.mkdtemp() + "/w")
    assert kept.columns == docs.columns and sorted(r.doc_id - 10 for r in kept.collect()) == sorted(set(want))


@pytest.mark.parametrize("together", [simhash.COMPARED_TOGETHER, 4])
def test_links_connect_every_close_pair(spark, monkeypatch, together):
    """Random walks in fingerprint space: many neighbours at each distance."""
    monkeypatch.setattr(simhash, "COMPARED_TOGETHER", together)
    rnd = random.Random(8)
    prints = set()
    for _ in range(30):
        p = rnd.getrandbits(64)
        for _ in range(30):
            prints.add(p)
            for b in rnd.sample(range(64), rnd.randint(1, 6)):
                p ^= 1 << b
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), tempfile.mkdtemp() + "/w").collect()
    at = {x: i for i, x in enumerate(signed)}
    found = [(at[r.a], at[r.b]) for r in links]
    assert all((prints[i] ^ prints[j]).bit_count() <= 4 for i, j in found)
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert roots(len(prints), found) == roots(len(prints), close)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(100, 160)] + [(7, 7), (500, 501), (501, 500)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), tempfile.mkdtemp() + "/w").collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 1000: 100, 500: 500, 501: 500}


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty, tempfile.mkdtemp() + "/w").collect() == []
    rows = spark.createDataFrame([(None, "a b c d e", "", 0), (None, "a b c d e", "", 0), (3, None, "", 0), (3, None, "", 0)], SCHEMA)
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(rows, tempfile.mkdtemp() + "/w").collect()) == ["3", "None"]


def test_different_texts_stay_without_ids_or_with_the_same_id(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(60)) for topic in ("river", "engine", "garden", "music")]
    rows = [(None, texts[0], "", 0), (None, texts[1], "", 0), (5, texts[2], "", 0), (5, texts[3], "", 0), (5, texts[3], "", 0)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), tempfile.mkdtemp() + "/w")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
