"""Distances between sources compared with plain Python over whole made-up documents."""

import os
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from thermofeed.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, count string"


def plain(docs, least_docs=3, top_terms=200):
    """The expected rows of (text, lang, source) documents."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def shares(counter):
            size = sum(counter[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 1) // (size + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((own[s][t] - q) ** 2 // q for t, q in own[o].items()), o) for o in sources if o != s]
            terms = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top_terms)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode()))[:most], 1):
                    yield lang, s, part, item, -value, rank


def found(spark, docs, **options):
    table = spark.createDataFrame([(i, *d, "x", "y") for i, d in enumerate(docs)], SCHEMA)
    return sorted(map(tuple, sd.source_divergence(table, tempfile.mkdtemp() + "/w", **options).collect()))


def test_odd_documents(spark):
    docs = [("The THE cat, Été É été!", "en", "a"), ("the cat", "en", "b"), ("cat the dog\x00dog", "en", "b"), (None, "en", "c"), ("", "en", None),
            ("the " * 3000 + "cat", "en", "a"), ("1 2 3", "de", "a"), ("wort", "de", "b"), ("wort wort", None, "a"), ("cat the dog", "en", "b")]
    docs += [("日本 語 straße Ωmega", "xx", f"s{i % 4}") for i in range(9)]
    assert found(spark, docs) == sorted(plain(docs))
    assert found(spark, docs, least_docs=1, top_terms=2) == sorted(plain(docs, 1, 2))
    assert found(spark, []) == []


def test_small_parts_give_the_same_result(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    docs = [(" ".join(f"w{chr(97 + x)}{chr(97 + x // 2)}" for x in rnd.geometric(0.1, 30) % 26), "en", f"s{rnd.integers(5)}") for _ in range(80)]
    for name, value in (("SPLIT_TOGETHER", 500), ("MERGED_TOGETHER", 40), ("SHARD_ROWS", 20), ("COMPARED_CELLS", 10)):
        monkeypatch.setattr(sd, name, value)
    assert found(spark, docs) == sorted(plain(docs))


def test_shares_of_very_large_counts_are_exact():
    counts, totals = np.array([[10 ** 13, 5], [0, 2 * 10 ** 10]]), np.array([10 ** 14 + 3, 3 * 10 ** 10])
    assert sd._shares(counts, totals).tolist() == [[1 + 10 ** 9 * (int(c) + 1) // int(t) for c, t in zip(row, totals)] for row in counts]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_stored_documents(spark, table_set):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{table_set}/documents.parquet")
    want = sorted(plain([(r.text, r.lang, r.source) for r in docs.collect()]))
    assert sorted(map(tuple, sd.source_divergence(docs, tempfile.mkdtemp() + "/w").collect())) == want
