"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node each node of ``edges`` (a long, b long) reaches: (node, root).

    Every round links each node's larger neighbours, then its smaller ones, to the
    smallest of them, until the links form stars. That takes a number of rounds
    that grows with the logarithm of the longest chain. Only sums over the links reach
    the driver; each round's links are stored, so that a lost executor costs one round.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
                   folder, "links-0")
    before, turn = None, 0
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return links.select("node", "root").unionByName(links.select(F.col("root").alias("node"), "root").distinct())
        before, turn = state, turn + 1
        both = links.select("node", F.col("root").alias("other")).unionByName(
            links.select(F.col("root").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root"))
                  .distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(smaller.filter("node <> root").unionByName(least.select("node", F.col("least").alias("root"))).distinct(),
                       folder, f"links-{turn}")
