"""Hard negatives: vectors of another label that score almost as high as an anchor's own positives.

Vectors are held in a multiway tree. Each node has several split points, far apart, and every vector goes to
the nearest one; blocks of vectors, the exact leaves, keep the range of their distances to the
split points of every node on their way. The search for scores within a window is a search
for distances within an annulus around the anchor: a block is passed over if for any split point
the distances that the annulus allows miss the block's range. Products of the rest are exact.

An inner product s turns into a distance by giving every vector one more coordinate that fills
its length up to the greatest length m, and the anchor a 0 there: distance^2 = |anchor|^2 + m^2 - 2 s.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vector_search import DEALS, products

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
# Vectors in a leaf, as far as the number of split points allows; smaller leaves have narrower distance ranges.
LEAF_ROWS = 512
MOST_SPLITS = 32
# Scores looked at in one go, one cell each.
CELLS = 2_000_000
LEAF = "node int, leaf int, vec_id long, label long, whole array<long>"
BLOCK = "node int, nearest binary, farthest binary, ids binary, labels binary, vectors binary"
ASKED = "a_ids binary, a_labels binary, a_vectors binary, w_at binary, w_positive binary, w_score binary, w_low binary, w_high binary"


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors (vec_id, embedding, label) in whole numbers, floor(scale * x): vec_id, label, whole.

    Rows without an id, a label or a vector, or with a null or non-finite component, are left out.
    Equal rows count once; different vectors of one id all stay.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole")).distinct()


def as_matrix(lists, width: int = 0) -> np.ndarray:
    """The rows of an Arrow list column; shorter ones are filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), max(1, width, int(sizes.max(initial=0)))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


class SplitTree:
    """Two levels of split points, taken from a sample, and the sample itself for first thresholds."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float, arity: int):
        self.ids, self.labels, self.vectors, self.squares = ids, labels, vectors, float(longest)
        top = self._spread(np.arange(len(ids)), arity)
        nearest = self.distances(vectors, vectors[top]).argmin(1)
        self.nodes = [vectors[top], *(vectors[self._spread(np.flatnonzero(nearest == i), arity)] for i in range(len(top)))]

    def distances(self, vectors: np.ndarray, splits: np.ndarray, anchors: bool = False) -> np.ndarray:
        """Distances of vectors, or of anchors, to split points, each with the coordinate that fills up its length."""
        width = min(vectors.shape[1], splits.shape[1])
        x, y = vectors.astype(float), splits.astype(float)
        own, other = (x * x).sum(1), (y * y).sum(1)
        inner = x[:, :width] @ y[:, :width].T
        if not anchors:
            inner += np.sqrt(np.maximum(0, self.squares - own))[:, None] * np.sqrt(np.maximum(0, self.squares - other))
            own = np.full(len(x), self.squares)
        return np.sqrt(np.maximum(0, own[:, None] + self.squares - 2 * inner))

    def _spread(self, rows: np.ndarray, arity: int) -> np.ndarray:
        """Rows of the sample far from each other: each next one is the farthest from those before."""
        chosen = rows[:1]
        away = np.full(len(rows), np.inf)
        while len(chosen) < min(arity, len(rows)):
            away = np.minimum(away, self.distances(self.vectors[rows], self.vectors[chosen[-1:]])[:, 0])
            if away.max() <= 1e-6:
                break
            chosen = np.append(chosen, rows[away.argmax()])
        return chosen

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node each vector ends in, and the nearest split point there."""
        node = 1 + self.distances(vectors, self.nodes[0]).argmin(1)
        leaf = np.zeros(len(vectors), np.int64)
        for n in np.unique(node).tolist():
            leaf[node == n] = self.distances(vectors[node == n], self.nodes[n]).argmin(1)
        return node, leaf

    def splits(self, node: int) -> np.ndarray:
        """The split points on the way to the leaves of ``node``."""
        return np.concatenate((self.nodes[0], self.nodes[node]))

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, node: int, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """Anchors for which a block with these distance ranges may hold scores from ``low`` to ``high``."""
        away = self.distances(anchors, self.splits(node), anchors=True)
        own = (anchors.astype(float) ** 2).sum(1)
        inner, outer = (np.sqrt(np.maximum(0, own + self.squares - 2 * s.astype(float)))[:, None] for s in (high, low))
        slack = 1e-6 * (1 + away + outer)
        return ((np.maximum(inner - away, away - outer) <= farthest + slack) & (away + outer >= nearest - slack)).all(1)


def best_in_windows(anchors: dict, windows: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, k: int):
    """The ``k`` best vectors in each window of scores, of the anchor's label or of others: window, row and score.

    Vectors have to be in the order of their ids, since of equal scores the first one is taken.
    """
    scores = np.maximum(products(anchors["vectors"], vectors), LOWEST + 1)
    open_to = ((anchors["labels"][:, None] == labels) == same) & (anchors["ids"][:, None] != ids)
    found = []
    together = max(1, CELLS // max(1, len(ids)))
    for begin in range(0, len(windows["at"]), together):
        at, low, high = (windows[c][begin:begin + together] for c in ("at", "low", "high"))
        score = scores[at]
        score = np.where(open_to[at] & (score >= low[:, None]) & (score <= high[:, None]), score, LOWEST)
        rows = np.arange(len(at))
        for _ in range(min(k, len(ids))):
            best = score.argmax(1)
            value = score[rows, best]
            hit = value > LOWEST
            found.append((begin + rows[hit], best[hit], value[hit]))
            score[rows, best] = LOWEST
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))


def in_blocks(points: DataFrame, tree: SplitTree, rows: int) -> DataFrame:
    """The leaves of the tree: up to ``rows`` vectors of one leaf to a block, with their distance ranges to the split points."""
    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                node, leaf = tree.place(as_matrix(part.column("whole")))
                yield pa.record_batch([pa.array(node, pa.int32()), pa.array(leaf, pa.int32()), *part.columns], names=["node", "leaf", *part.schema.names])

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            node, leaf = (batch.column(c).to_numpy() for c in ("node", "leaf"))
            cuts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(leaf, prepend=-1) != 0)).tolist()
            for first, last in zip(cuts, [*cuts[1:], len(node)]):
                for at in range(first, last, rows):
                    part = batch.slice(at, min(rows, last - at))
                    vectors = as_matrix(part.column("whole"))
                    away = tree.distances(vectors, tree.splits(int(node[at])))
                    cells = away.min(0), away.max(0), part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors
                    yield pa.record_batch([pa.array(node[at:at + 1]), *(pa.array([c.tobytes()], pa.binary()) for c in cells)],
                                          names=["node", "nearest", "farthest", "ids", "labels", "vectors"])

    keys = ["node", "leaf", "vec_id"]
    return points.select("vec_id", "label", "whole").mapInArrow(place, LEAF).repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(pack, BLOCK)


def search(asked: DataFrame, blocks: DataFrame, tree: SplitTree, same: bool, k: int) -> DataFrame:
    """The ``k`` best vectors in each window of each anchor: anchor_id, positive_id, positive_score, rank, vec_id, score.

    ``asked`` (vec_id, label, whole, windows) holds windows of positive_id, positive_score, low and high.
    They first shrink to what the tree's sample leaves open. Every block of anchors meets every block of vectors once.
    """
    def ask(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                lists = part.column("windows")
                windows = lists.flatten()
                anchors = {"ids": part.column("vec_id").to_numpy(), "labels": part.column("label").to_numpy(), "vectors": as_matrix(part.column("whole"))}
                of = {"at": np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy())),
                      **{c: windows.field(c).to_numpy().copy() for c in ("positive_id", "positive_score", "low", "high")}}
                window, _, score = best_in_windows(anchors, of, tree.ids, tree.labels, tree.vectors, same, k)
                full = np.bincount(window, minlength=len(of["at"])) == k
                least = np.full(len(of["at"]), HIGHEST)
                np.minimum.at(least, window, score)
                of["low"][full] = np.maximum(of["low"], least)[full]
                yield pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in (*anchors.values(), *of.values())], names=names)

    def match(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                cell = {c: np.frombuffer(batch.column(c)[row].as_py(), np.float64 if c in ("nearest", "farthest") else np.int64) for c in read}
                a_ids, at, low, high = (cell[c] for c in ("a_ids", "w_at", "w_low", "w_high"))
                vectors = cell["vectors"].reshape(len(cell["ids"]), -1)
                anchors = cell["a_vectors"].reshape(len(a_ids), -1)
                lowest, highest = np.full(len(a_ids), HIGHEST), np.full(len(a_ids), LOWEST)
                np.minimum.at(lowest, at, low)
                np.maximum.at(highest, at, high)
                open_to = tree.reached(anchors, lowest, highest, batch.column("node")[row].as_py(), cell["nearest"], cell["farthest"])
                kept = np.flatnonzero(open_to[at])
                some = {"ids": a_ids[open_to], "labels": cell["a_labels"][open_to], "vectors": anchors[open_to]}
                window, found, score = best_in_windows(some, {"at": (np.cumsum(open_to) - 1)[at[kept]], "low": low[kept], "high": high[kept]},
                                                       cell["ids"], cell["labels"], vectors, same, k)
                window = kept[window]
                yield pa.record_batch([pa.array(x) for x in (a_ids[at[window]], cell["w_positive"][window], cell["w_score"][window], cell["ids"][found], score)],
                                      names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    names = [column.split()[0] for column in ASKED.split(", ")]
    read = [*names, *(column.split()[0] for column in BLOCK.split(", ")[1:])]
    dealt = blocks.withColumn("deal", F.pmod(F.xxhash64("ids"), F.lit(DEALS)))
    asking = asked.select("vec_id", "label", "whole", "windows").mapInArrow(ask, ASKED).withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)).cast("array<long>")))
    found = dealt.join(asking, "deal").drop("deal").mapInArrow(match, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, folder: str, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                        scale: int = 256, block_rows: int = 4096, sample_rows: int = 4096) -> DataFrame:
    """Vectors of other labels that score close below an anchor's positives.

    Anchors are the vectors whose id is divisible by ``every``, the smallest if an id has several. An anchor's
    positives are the ``positives`` other vectors of its label with the highest inner products. For each of them, the
    ``negatives`` best vectors of other labels are returned whose score is ``least`` to ``most`` percent of the
    positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Ties go to the
    smaller id. ``labelled_vectors`` says which rows take part; those of fewer components are filled up with zeros.

    The tree's split points come from at most ``sample_rows`` vectors; all vectors are searched, and the result is exact.
    """
    points = stored(labelled_vectors(vectors, scale), folder, "points")
    squares = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, longest = points.agg(F.count("*"), F.max(squares)).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "whole").limit(sample_rows).toArrow().sort_by("vec_id").combine_chunks()
    arity = int(np.clip(round((rows / LEAF_ROWS) ** 0.5), 2, MOST_SPLITS))
    tree = SplitTree(sample.column("vec_id").to_numpy(), sample.column("label").to_numpy(), as_matrix(sample.column("whole").combine_chunks()), longest, arity)
    blocks = stored(in_blocks(points, tree, block_rows), folder, "blocks")

    def window(positive_id, positive_score, low, high):
        return F.struct(positive_id.alias("positive_id"), positive_score.alias("positive_score"), low.alias("low"), high.alias("high"))

    nothing = F.lit(0).cast("long")
    anchors = (points.filter(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("whole", "label")).alias("least"))
               .select("vec_id", "least.label", "least.whole"))
    asked = anchors.withColumn("windows", F.array(window(nothing, nothing, F.lit(LOWEST), F.lit(HIGHEST))))
    own = stored(search(asked, blocks, tree, True, positives), folder, "positives")

    # Below 0, the least percentage of a score exceeds the most: such a positive has no window.
    score = F.col("score")
    low, high = F.call_function("div", score * least + 99, F.lit(100)), F.call_function("div", score * most, F.lit(100))
    windows = own.filter(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(F.col("vec_id"), score, low, high)).alias("windows"))
    found = search(anchors.join(windows, "vec_id"), blocks, tree, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
