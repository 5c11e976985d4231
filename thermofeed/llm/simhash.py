"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A fingerprint is cut into a ring of five segments. If two fingerprints differ in at
most ``distance`` bits, then from some segment on, every chain of 1, 2, .. segments
differs in at most its share of these bits (rounded down). With up to four bits the first
segment of such a chain is equal and the second differs in one bit at most, so both
fingerprints hold the same key made of the first segment and the second without one
of its bits. Longer chains are checked before the whole fingerprints are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_cells, row_key, stored, text_of
from .components import connected_components
from .order import attach, columns_of

SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Shingles whose bits are counted at a time.
COUNTED_TOGETHER = 50_000
# Fingerprints of one key that are compared in one task; a key with more is split.
COMPARED_TOGETHER = 20_000


def fingerprint(text: bytes, words_in_shingle: int = 4) -> int:
    """SimHash of a text: a bit is 1 if more than half of its shingles' hashes have it.

    Shingles are runs of ``words_in_shingle`` words in lower case (A-Z), joined by one
    space, repeats included; a shorter text is one shingle, one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words_in_shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), COUNTED_TOGETHER):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[i:i + COUNTED_TOGETHER], ends[i:i + COUNTED_TOGETHER])], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = 4) -> DataFrame:
    """(row_key, doc_id, fingerprint) of each row of ``docs`` (doc_id, text)."""
    rows = docs.select(row_key(docs).alias("row_key"), "doc_id", text_of(docs).cast("binary").alias("content"))

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = np.array([fingerprint(c.tobytes(), words_in_shingle) for c in byte_cells(batch.column(2))], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                  names=["row_key", "doc_id", "fingerprint"])

    return rows.mapInArrow(score, f"row_key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def ring_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint: one per starting segment and bit left out of the next, a row each."""
    keys = []
    for i, (at, width) in enumerate(SEGMENTS):
        next_at, next_width = SEGMENTS[(i + 1) % len(SEGMENTS)]
        first = (prints >> np.uint64(at)) & np.uint64(2 ** width - 1)
        second = (prints >> np.uint64(next_at)) & np.uint64(2 ** next_width - 1)
        for bit in range(next_width):
            rest = second & ~np.uint64(1 << bit)
            keys.append((np.uint64(i * 16 + bit) << np.uint64(32)) | (first << np.uint64(16)) | rest)
    return np.stack(keys)


def _close(one: np.ndarray, others: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that pass every chain from segment ``start`` on and the whole check."""
    differ = one ^ others
    passed = np.ones(len(differ), bool)
    masks = np.array([sum((2 ** SEGMENTS[(i + j) % 5][1] - 1) << SEGMENTS[(i + j) % 5][0] for j in range(n))
                      for n in (2, 3, 4) for i in range(5)], np.uint64).reshape(3, 5)
    for n, of_start in zip((2, 3, 4), masks):
        passed &= np.bitwise_count(differ & of_start[start]) <= n * distance // 5
    return passed & (np.bitwise_count(differ) <= distance)


def _linked(prints: np.ndarray, start: int, distance: int) -> list[tuple[int, int]]:
    """Enough close pairs of one key's fingerprints to connect all that are connected."""
    links, waiting = [], prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = _close(one, waiting, np.full(len(waiting), start), distance)
            links += [(one, other) for other in waiting[near]]
            reached += list(waiting[near])
            waiting = waiting[~near]
    return links


def close_pairs(prints: DataFrame, folder: str, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fingerprint) of at most ``distance`` differing bits.

    Not every close pair is listed, but every two fingerprints that close pairs connect
    are connected by the listed ones. The fingerprints of a crowded key are cut into chunks, and
    each two chunks meet in a task of their own.
    """
    if not 0 <= distance <= 4:
        raise ValueError("segments are cut for at most 4 differing bits")

    def deal(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = batch.column(0).to_numpy()
            for i in range(0, len(found), 2000):
                keys = ring_keys(found[i:i + 2000].view(np.uint64))
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(found[i:i + 2000], len(keys)))],
                                      names=["key", "fingerprint"])

    def link(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def starts(keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
            return np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1

        def pairs(keys: np.ndarray, parts: np.ndarray, prints: np.ndarray):
            bounds = np.concatenate(([0], starts(keys, parts), [len(keys)]))
            sizes = np.diff(bounds)
            two = bounds[:-1][sizes == 2]
            near = _close(prints[two], prints[two + 1], (keys[two] >> 36).astype(np.int64), distance)
            a, b = [prints[two[near]]], [prints[two[near] + 1]]
            for at, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if links := _linked(prints[at:at + size], int(keys[at]) >> 36, distance):
                    x, y = np.array(links, np.uint64).T
                    a.append(x)
                    b.append(y)
            a, b = np.concatenate(a), np.concatenate(b)
            if len(a):
                a, b = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        # Rows come sorted by key and part; the last group of a batch may go on in the next.
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64))
            held = tuple(np.concatenate(x) for x in zip(held, new))
            if len(found := starts(*held[:2])):
                yield pairs(*(x[:found[-1]] for x in held))
                held = tuple(x[found[-1]:] for x in held)
        if len(held[0]):
            yield pairs(*held)

    dealt = prints.mapInArrow(deal, "key long, fingerprint long")
    crowded = stored(dealt.groupBy("key").count().filter(F.col("count") > COMPARED_TOGETHER).select(
        "key", F.ceil(F.col("count") * 2 / COMPARED_TOGETHER).alias("chunks")), folder, "crowded")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                           lambda other: F.least(chunk, other) * F.col("chunks") + F.greatest(chunk, other))
    parts = F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(meetings)
    met = dealt.join(crowded, "key", "left").select("key", F.explode(parts).alias("part"), "fingerprint")
    return met.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, folder: str, words_in_shingle: int = 4, distance: int = 4) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text).

    Fingerprints of at most ``distance`` differing bits are linked; documents reachable over
    links form a group, named by its smallest doc_id. Copies share a fingerprint and are
    never compared. Returns row_key, doc_id, fingerprint (16 hex digits), component_id and root.

    Texts without words (null ones too) have fingerprint 0 and are linked like any other.
    Rows without an id join their group but never name it, unless all lack one. Groups of rows
    without ids, or with repeated ones, may share a component_id; root, a fingerprint of the
    group, always tells them apart.
    """
    prints = stored(fingerprints(docs, words_in_shingle), folder, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), folder, "distinct")
    roots = connected_components(close_pairs(distinct.select("fingerprint"), folder, distance), folder)
    roots = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = roots.join(named, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint").select(
        "row_key", "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "root")


def drop_near_duplicates(docs: DataFrame, folder: str, words_in_shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest doc_id."""
    groups = near_duplicate_groups(docs, folder, words_in_shingle, distance)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    kept = attach(docs, first.select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("kept")), ["kept"])
    return kept.filter("given.kept").select(*columns_of("row", docs))
