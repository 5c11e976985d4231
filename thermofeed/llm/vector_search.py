"""Exact search for the largest inner products, over buckets of vectors of similar length.

Vectors are sorted by length and cut into buckets. For a query, the k-th best
product found so far, divided by the query's length and a bucket's greatest
length, is the cosine that a vector of this bucket must reach. That local threshold
decides how a bucket is pruned: above 1 the bucket is skipped; a high threshold
leaves a narrow range for the query's heaviest coordinate; a low one only rules
out the bucket's shorter vectors. Products of what is left are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# Below this local threshold the coordinate range rules out too little to pay for itself.
COORDINATE_FROM = 0.5
# Parts into which the buckets are dealt; the queries are sent to each part once.
DEALS = 32
# Whole numbers up to this size are exact in floating point.
EXACT = 2.0 ** 53
BLOCK = "longest double, ids binary, vectors binary, least binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors (vec_id, embedding) in whole numbers, floor(scale * x): vec_id, whole, length.

    Null vectors and those with null or non-finite components are left out, and so are
    rows without an id. Equal rows count once; different vectors of one id all stay.
    """
    fine = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.filter(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole"))
            .distinct().withColumn("length", F.sqrt(squares)))


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (vec_id, whole, length, least) of similar length together, at most ``rows`` to a block, longest first."""
    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                lists = part.column("whole")
                sizes = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(sizes), max(1, int(sizes.max()))), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.record_batch([part.column("length").slice(0, 1), *(pa.array([x.tobytes()], pa.binary()) for x in (
                    part.column("vec_id").to_numpy(), matrix, part.column("least").to_numpy()))], names=["longest", "ids", "vectors", "least"])

    ranged = vectors.repartitionByRange(F.col("length").desc(), F.col("vec_id")).sortWithinPartitions(F.col("length").desc(), "vec_id")
    return ranged.select("vec_id", "whole", "length", "least").mapInArrow(pack, BLOCK)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; the shorter side counts as filled up with zeros."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    reach = np.abs(queries.astype(float)).max(initial=0) * np.abs(vectors.astype(float)).max(initial=0) * width
    if reach < EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def may_reach(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which (query, vector) pairs of one bucket may have a product of ``least`` or more."""
    width = min(queries.shape[1], vectors.shape[1])
    q_length = np.sqrt((queries.astype(float) ** 2).sum(1))
    v_length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    slack = 1e-9
    bound = q_length[:, None] * v_length[None, :]
    open_pairs = bound * (1 + slack) + slack >= least[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        threshold = least / (q_length * v_length.max(initial=0))
    for i in np.flatnonzero((threshold >= COORDINATE_FROM) & (threshold <= 1)).tolist():
        heaviest = int(np.abs(queries[i, :width]).argmax())
        q, t = queries[i, heaviest] / q_length[i], threshold[i]
        spread = np.sqrt(max(0.0, (1 - q * q) * (1 - t * t)))
        x = vectors[:, heaviest] / np.maximum(v_length, slack)
        # Vectors within the threshold's angle of the query hold this coordinate between these bounds.
        low, high = (-1.0 if q < -t else q * t - spread), (1.0 if q > t else q * t + spread)
        open_pairs[i] &= (x >= low - 1e-7) & (x <= high + 1e-7)
    return open_pairs


def best_of_block(questions, q_ids, least, vectors, ids, k: int):
    """The ``k`` best vectors of one bucket for each query that may still take one: query ids, vector ids, scores."""
    fit = may_reach(questions, vectors, least) & (q_ids[:, None] != ids[None, :])
    rows = np.flatnonzero(fit.any(0))
    fit, scores, ids = fit[:, rows], products(questions, vectors[rows]), ids[rows]
    of, found = [], []
    for i in np.flatnonzero(fit.any(1)).tolist():
        own = np.flatnonzero(fit[i])
        if len(own) > k:
            own = own[scores[i, own] >= np.partition(scores[i, own], len(own) - k)[len(own) - k]]
        own = own[np.lexsort((ids[own], ~scores[i, own]))][:k]
        of += [i] * len(own)
        found += own.tolist()
    return q_ids[of], ids[found], scores[of, found]


def largest_products(vectors: DataFrame, folder: str, every: int = 50, k: int = 5, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: query_id, rank, vec_id, score.

    Queries are the vectors whose id is divisible by ``every``, the smallest if an id has several; each is
    compared with all vectors but those of its own id, in blocks. Ties go to the smaller id. With fewer than
    ``k`` others, all are returned. ``whole_vectors`` says which rows take part; vectors of
    different dimension are filled up with zeros; scores beyond a long are cut to its range.
    """
    whole = stored(whole_vectors(vectors, scale), folder, "whole")
    blocks = stored(in_blocks(whole.withColumn("least", F.lit(0.0)), block_rows), folder, "blocks")
    asked = (whole.filter(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("whole", "length")).alias("least"))
             .select("vec_id", "least.whole", "least.length"))

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, questions, least, ids, vectors = (np.frombuffer(batch.column(c)[pair].as_py(), kind) for c, kind in (
                    ("q_ids", np.int64), ("q_vectors", np.int64), ("q_least", np.float64), ("ids", np.int64), ("vectors", np.int64)))
                questions, vectors = questions.reshape(len(q_ids), -1), vectors.reshape(len(ids), -1)
                for at in range(0, len(q_ids), 256):
                    part = slice(at, at + 256)
                    found = best_of_block(questions[part], q_ids[part], least[part], vectors, ids, k)
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    def ask(questions: DataFrame, blocks: DataFrame) -> DataFrame:
        """The best of each query over some buckets; every block of queries meets every bucket once."""
        dealt = blocks.select("ids", "vectors", F.pmod(F.xxhash64("ids"), F.lit(DEALS)).alias("deal"))
        asking = in_blocks(questions, block_rows // 4).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "least")],
                                                               F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)).cast("array<long>")).alias("deal"))
        found = dealt.join(asking, "deal").drop("deal").mapInArrow(search, "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    # The bucket of the longest vectors sets a threshold for each query; the others have to reach it.
    longest = blocks.orderBy(F.col("longest").desc(), "ids").limit(1)
    first = ask(asked.withColumn("least", F.lit(float("-inf"))), longest)
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    ready = asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return ask(stored(ready, folder, "thresholds"), blocks).select("query_id", "rank", "vec_id", "score")
