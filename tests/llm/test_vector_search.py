"""Largest inner products compared with all products of made-up vectors."""

import math
import random
import tempfile

import numpy as np

from thermofeed.llm.vector_search import largest_products, may_reach, products

SCHEMA = "vec_id long, embedding array<float>, label int, length string, score string"


def brute(rows, every, k):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            yield from ((q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k]))


def test_results_match_all_products(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(700):
        scale = rnd.choice([0.1, 1, 1, 5])
        rows.append((i, [rnd.gauss(0, scale) * (3 if j == i % 7 else 1) for j in range(12)], 0, "", ""))
    rows += [(700 + i, rows[3][1], 0, "", "") for i in range(80)]
    rows += [(1000, None, 0, "", ""), (1050, [None] * 12, 0, "", ""), (1100, [float("nan")] * 12, 0, "", ""),
             (1150, [float("inf")] * 12, 0, "", ""), (1200, [0.0] * 12, 0, "", ""), (1250, [1.0, 2.0], 0, "", ""), (1300, [], 0, "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in largest_products(table, tempfile.mkdtemp() + "/w", block_rows=64).collect())
    assert got == sorted(brute(rows, 50, 5))


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0], 0, "", ""), (7, [2.0], 0, "", ""), (7, [2.0], 0, "", "")], SCHEMA)
    assert [tuple(r) for r in largest_products(table, tempfile.mkdtemp() + "/w").collect()] == [(0, 1, 7, 131072)]
    assert largest_products(table.limit(0), tempfile.mkdtemp() + "/w").collect() == []


def test_every_vector_of_a_repeated_id_is_a_candidate(spark):
    table = spark.createDataFrame([(0, [1.0], 0, "", ""), (7, [2.0], 0, "", ""), (7, [3.0], 0, "", ""), (8, [2.5], 0, "", "")], SCHEMA)
    got = sorted(tuple(r) for r in largest_products(table, tempfile.mkdtemp() + "/w").collect())
    assert got == [(0, 1, 7, 196608), (0, 2, 8, 163840), (0, 3, 7, 131072)]


def test_pruning_keeps_every_pair_that_reaches_the_threshold():
    rnd = np.random.default_rng(2)
    vectors = rnd.integers(-50, 50, (500, 6)) * rnd.integers(1, 9, (500, 1))
    queries = np.concatenate((rnd.integers(-50, 50, (40, 6)), vectors[:10] // 2))
    scores = products(queries, vectors)
    for rank in (1, 5, 100):
        least = np.sort(scores, 1)[:, -rank].astype(float)
        fit = may_reach(queries, vectors, least)
        assert fit[scores >= least[:, None]].all() and fit.mean() < 0.9
