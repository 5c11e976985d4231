"""Shards of equal size that keep equal texts together, from global prefix sums of text sizes. DataFrame operations only."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import row_key, stored, text_of
from .order import attach, columns_of, with_running_totals

# Bytes that each document takes besides its text (its length and checksum).
ROW_OVERHEAD = 8
# Texts whose copies take a larger share of a shard than this are placed first, as a whole.
LARGE_SHARE = 0.01


def place_groups(groups: list[tuple[int, int]], shards: int, room: float) -> tuple[dict[int, int], list[int]]:
    """Shards for groups (bytes, text_hash): the largest first, each into the emptiest shard.

    Returns the shard of each group and the bytes each shard then holds. A group
    for which no shard has ``room`` is left out.
    """
    shard_of, held = {}, [(0, shard) for shard in range(shards)]
    for size, text_hash in sorted(groups, reverse=True):
        filled, shard = held[0]
        if filled + size <= room:
            shard_of[text_hash] = shard
            heapq.heapreplace(held, (filled + size, shard))
    return shard_of, [filled for filled, _ in sorted(held, key=lambda x: x[1])]


def interval_of(position: Column, ends: list[int], first: int = 0) -> Column:
    """The number of the interval that holds ``position``, found by halving; all but the last end at ``ends``."""
    if not ends:
        return F.lit(first)
    middle = len(ends) // 2
    return F.when(position < ends[middle], interval_of(position, ends[:middle], first)).otherwise(
        interval_of(position, ends[middle + 1:], first + middle + 1))


def plan_shards(docs: DataFrame, folder: str, shards: int = 24) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) goes: row_key, doc_id, size, text_crc32, shard, slot.

    Texts whose copies take more than a hundredth of a shard are placed first, each as a
    whole; there are at most a hundred of them per shard. The other rows are ordered by a hash of their
    text, sizes are summed along that order, and the sums are cut where they fill each shard up to
    its equal target. A group of equal texts is split only if no shard has room for all of it, since
    sizes would then differ. ``slot`` counts from 0 within each shard.

    A null text has no bytes. Rows without an id and repeated rows each get a
    slot of their own. With fewer rows than shards, some shards stay empty.
    """
    text = text_of(docs)
    sizes = stored(docs.select(row_key(docs).alias("row_key"), "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), folder, "sizes")
    room = (sizes.agg(F.sum("size")).first()[0] or 0) / shards
    large = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > room * LARGE_SHARE)
    shard_of, filled = place_groups([(r.bytes, r.text_hash) for r in large.collect()], shards, room)
    ends = [int(end) for end in accumulate(room - held for held in filled)][:-1]

    placed = sizes.sparkSession.createDataFrame(list(shard_of.items()), "text_hash long, placed int")
    lanes = sizes.join(F.broadcast(placed), "text_hash", "left").withColumn("lane", F.coalesce("placed", F.lit(shards)))
    ordered = with_running_totals(lanes, [], ["lane", "text_hash", "row_key"], "size", folder)
    # Placed rows come first in this order; the others fill what is left.
    cut = stored(ordered.withColumn("shard", F.coalesce("placed", interval_of(F.col("before") - sum(filled), ends))), folder, "cut")
    # A cut parts one group at most, so this table has fewer rows than there are shards.
    parted = (cut.filter("placed is null").groupBy("text_hash")
              .agg(F.min("shard").alias("moved_to"), F.max("shard").alias("last"), F.sum("size").alias("bytes"))
              .filter((F.col("moved_to") < F.col("last")) & (F.col("bytes") <= room * LARGE_SHARE)).select("text_hash", "moved_to"))
    whole = cut.join(F.broadcast(parted), "text_hash", "left").withColumn("shard", F.coalesce("moved_to", "shard"))
    starts = whole.groupBy("shard").agg(F.min(F.when(F.col("placed").isNotNull(), F.col("index"))).alias("first_placed"),
                                        F.min(F.when(F.col("placed").isNull(), F.col("index"))).alias("first_other"),
                                        F.count("placed").alias("n_placed"))
    slot = F.when(F.col("placed").isNotNull(), F.col("index") - F.col("first_placed")).otherwise(
        F.col("index") - F.col("first_other") + F.col("n_placed"))
    return whole.join(F.broadcast(starts), "shard").select("row_key", "doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def shard_documents(docs: DataFrame, folder: str, shards: int = 24) -> DataFrame:
    """``docs`` with its shard and slot (see ``plan_shards``); columns of these names are replaced."""
    placed = attach(docs, plan_shards(docs, folder, shards), ["shard", "slot"])
    return placed.select(*columns_of("row", docs, without=("shard", "slot")), "given.shard", "given.slot")
