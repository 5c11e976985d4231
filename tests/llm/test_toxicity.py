"""The recurrent network's gradients, and its accuracy on held-out made-up texts."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from thermofeed.llm.toxicity import Network, Reader, Vectors, drop_toxic, held_out, score_toxicity, train_toxicity


def test_gradients_match_differences():
    rnd = np.random.default_rng(1)
    net = Network()
    x = rnd.standard_normal((5, 7, 3)).astype(np.float32)
    filled = np.arange(7) < np.array([7, 3, 1, 5, 7])[:, None]
    y, weight = np.array([1, 0, 1, 0, 1], np.float32), np.ones(5, np.float32)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    _, gradient = net.gradients(x, filled, y, weight)
    for name, values in net.p.items():
        at = tuple(0 for _ in values.shape)
        values[at] += 1e-3
        above = net.gradients(x, filled, y, weight)[0]
        values[at] -= 2e-3
        below = net.gradients(x, filled, y, weight)[0]
        values[at] += 1e-3
        assert abs((above - below) / 2e-3 - gradient[name][at]) < 2e-3, name


def test_gradients_reach_inputs_and_vectors():
    rnd = np.random.default_rng(2)
    vectors, net = Vectors(), Network(8)
    vectors.p, net.p = ({k: v.astype(np.float64) for k, v in part.p.items()} for part in (vectors, net))
    _, *read = Reader().read([np.frombuffer(b"One word, another word and a longerword", np.uint8)])
    word, first, end, gram = read
    filled, y = np.ones((1, len(word)), bool), np.ones(1, np.float32)

    def loss():
        return net.gradients(vectors.of(*read)[None], filled, y, y)[0]

    d = net.gradients(vectors.of(*read)[None], filled, y, y)[1]["x"][0]
    gradient = vectors.gradients(word, end - first, np.concatenate([gram[a:b] for a, b in zip(first, end)]), d)
    for name, bucket in (("words", word[1]), ("grams", gram[first[3]])):
        at = bucket & (len(vectors.p[name]) - 1), rnd.integers(4)
        vectors.p[name][at] += 1e-2
        above = loss()
        vectors.p[name][at] -= 2e-2
        below = loss()
        vectors.p[name][at] += 1e-2
        assert gradient[name][at] != 0 and abs((above - below) / 2e-2 - gradient[name][at]) < 1e-4, name


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(rnd.randint(1, 3)))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rnd.choice([20, 90, 300]))]
        toxic = int(i % 4 == 0)
        if toxic:  # rude words invented for this test, in many forms
            at = rnd.randrange(len(words) - 10)
            for j in range(0, 10, 3):
                words[at + j] = rnd.choice(["grumbux", "Zonkwit"]) + rnd.choice(["", "er", "est", "!"])
        rows.append((i, " ".join(words), "toxic" if rnd.random() < 0.5 else "clean", 0.5))
        labels.append((i, 1, toxic))
    rows += [(2000, None, "", 0.0), (2001, "", "", 0.0), (None, "ka lo", None, None), (2002, "grumbux zonkwit " * 5000, "", 0.0), (5, rows[5][1], "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double").repartition(4)
    table = spark.createDataFrame([*labels, (None, 1, 1), (2000, None, None), (99999, 1, 1)], "doc_id long, quality int, toxic int")
    model = train_toxicity(docs, table)
    got = [(r.doc_id, r.score) for r in score_toxicity(docs, model).collect()]
    assert len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    apart = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert apart == sorted(r.doc_id for r in docs.filter("doc_id < 900").filter(held_out(docs["doc_id"])).select("doc_id").distinct().collect())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in apart]) > 0.95
    assert scores[2002] > 0.5 > max(scores[2000], scores[2001], scores[None])
    clean = drop_toxic(docs, model)
    assert clean.schema == docs.schema and clean.count() == sum(s < 0.5 for _, s in got)

    # Ids may be texts too.
    named, table = (df.withColumn("doc_id", F.concat(F.lit("d"), F.col("doc_id"))) for df in (docs, table))
    texts = {f"d{i}": toxic for i, _, toxic in labels}
    got = [(texts[r.doc_id], r.score >= 0.5) for r in score_toxicity(named, train_toxicity(named, table)).collect() if r.doc_id in texts]
    assert np.mean([toxic == found for toxic, found in got]) > 0.95


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [tuple(r) for r in score_toxicity(docs, model).collect()] == [(1, 0.0)]
    assert score_toxicity(docs.limit(0), model).collect() == []
