"""Repeated strings and passages, compared with a count of every window."""

import random
import re
import tempfile
from collections import Counter

import pytest

from thermofeed.llm import repeats
from thermofeed.llm.passage_dedup import remove_repeated_passages
from thermofeed.llm.substring_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, spans string, kept int"


def cut(units_of_texts, window):
    """Per text: removed flags, from the number of times each window starts anywhere."""
    seen = Counter(tuple(u[i:i + window]) for u in units_of_texts for i in range(len(u) - window + 1))
    for units in units_of_texts:
        gone = [False] * len(units)
        for i in range(len(units) - window + 1):
            if seen[tuple(units[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        yield gone


def made_up_texts():
    """Invented texts with copies, edited copies, shared passages, loops and odd rows."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["été", "ß"]
    def text(n):
        return " ".join(rnd.choice(words) for _ in range(n))
    base, shared = text(300), text(60)
    edited = []
    for _ in range(12):
        w = base.split()
        for _ in range(rnd.randint(1, 4)):
            w[rnd.randrange(len(w))] = "edit" + str(rnd.random())
        edited.append(" ".join(w))
    return [base, base, *edited, text(30) + " " + shared + " " + text(20), shared + text(90), text(40) + "\n" + shared,
            "a" * 900, "b " * 300, "ab" * 300 + text(50), "the end " * 120, None, "", " \t\n", text(400), text(34), text(35)]


def brute_bytes(texts, window):
    units = [(t or "").encode() for t in texts]
    rows = []
    for i, (u, gone) in enumerate(zip(units, cut(units, window))):
        stretches = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        rows.append((i, len(u), sum(gone), stretches, bytes(b for b, g in zip(u, gone) if not g)))
    return rows


@pytest.mark.parametrize("together", [repeats.COMPARED_TOGETHER, 2])
def test_repeated_bytes_match_a_full_count(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "COMPARED_TOGETHER", together)
    monkeypatch.setattr(repeats, "FEWEST_SPLIT", together)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeated_bytes(docs, tempfile.mkdtemp() + "/w", 200).collect())
    assert got == brute_bytes(texts, 200)


def test_repeated_passages_match_a_full_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = sorted(tuple(r) for r in remove_repeated_passages(docs, tempfile.mkdtemp() + "/w", 35).collect())
    units = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    want = [(i, len(u), sum(gone), " ".join(w for w, g in zip(u, gone) if not g))
            for i, (u, gone) in enumerate(zip(units, cut(units, 35)))]
    assert got == want


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty, tempfile.mkdtemp() + "/w").collect() == []
    assert remove_repeated_passages(empty, tempfile.mkdtemp() + "/w").collect() == []
    text = " ".join(str(i) for i in range(100))
    rows = spark.createDataFrame([(None, text, "", 0), (None, text, "", 0), (1, None, None, None)], SCHEMA)
    assert sorted((r.n_removed, r.n_spans) for r in remove_repeated_bytes(rows, tempfile.mkdtemp() + "/w").collect()) == \
        [(0, 0), (len(text), 1), (len(text), 1)]
