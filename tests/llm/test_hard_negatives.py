"""Hard negatives compared with all products of made-up vectors."""

import math
import random
import tempfile

import numpy as np

from thermofeed.llm.hard_negatives import LOWEST, SplitTree, mine_hard_negatives
from thermofeed.llm.vector_search import products

SCHEMA = "vec_id long, embedding array<float>, label int, node string, score string"


def brute(rows, every=50):
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, q in whole:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, other, v in whole if i != anchor)
        for p, positive in [(-s, i) for s, i, other in scores if other == label][:5]:
            fit = [(i, -s) for s, i, other in scores if other != label and 50 * p <= -100 * s <= 95 * p]
            yield from ((anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fit[:3], 1))


def found(table, **options):
    return sorted(map(tuple, mine_hard_negatives(table, tempfile.mkdtemp() + "/w", **options).collect()))


def test_results_match_all_products(spark):
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    rows = []
    for i in range(900):
        scale = rnd.choice([0.1, 1, 1, 4])
        rows.append((i, [scale * (c + rnd.gauss(0, 0.7)) for c in centres[i % 6]], rnd.choice([i % 6, i % 3]), "", ""))
    rows += [(900 + i, rows[4][1], i % 2, "", "") for i in range(150)]  # copies under two labels
    rows += [(1100, None, 1, "", ""), (1150, [None] * 10, 1, "", ""), (1200, [float("nan")] * 10, 1, "", ""), (1250, [1.0] * 10, None, "", ""),
             (1300, [float("inf")] * 10, 1, "", ""), (1350, [0.0] * 10, 1, "", ""), (1400, [1.0, 2.0], 1, "", ""), (1450, [], 1, "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = sorted(brute(rows))
    assert found(table, block_rows=32, sample_rows=200) == want and len(want) > 200
    assert found(table.unionByName(table.limit(50))) == want


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0], 0, "", ""), (1, [2.0], 0, "", ""), (2, [1.5], 1, "", ""), (3, [1.9], 1, "", "")], SCHEMA)
    assert found(table) == [(0, 1, 1, 3, 131072, 124416), (0, 1, 2, 2, 131072, 98304)]
    assert found(table.filter("label = 0")) == found(table.limit(0)) == []


def test_blocks_that_hold_a_score_of_the_window_are_reached():
    rnd = np.random.default_rng(5)
    vectors = (rnd.integers(-9, 9, (8, 6)).repeat(60, 0) * 20 + rnd.integers(-9, 9, (480, 6))) * rnd.integers(1, 4, (480, 1))
    tree = SplitTree(np.arange(300), np.zeros(300), vectors[:300], (vectors ** 2).sum(1).max(), 5)
    node, leaf = tree.place(vectors)
    scores = products(vectors[::7], vectors)
    low = np.sort(scores, 1)[:, -20]
    passed = total = 0
    for n, of in sorted(set(zip(node.tolist(), leaf.tolist()))):
        block = (node == n) & (leaf == of)
        away = tree.distances(vectors[block], tree.splits(n))
        for least, most in ((low, low + 3000), (low, low), (np.full(len(low), LOWEST), low)):
            reached = tree.reached(vectors[::7], least, most, n, away.min(0), away.max(0))
            inside = (scores[:, block] >= least[:, None]) & (scores[:, block] <= most[:, None])
            assert reached[inside.any(1)].all()
            passed, total = passed + (~reached).sum(), total + len(reached)
    assert passed > total / 4
