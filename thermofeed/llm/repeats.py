"""Exact repeats of a fixed length across a corpus, found through shared anchors.

A *naming* describes how a text is read: its units (bytes or words), the length
of a window in units, and, for every window, an anchor that the window's
content alone decides. Equal windows anywhere in the corpus therefore share the
name of their anchor, so only anchors have to meet in a shuffle, not windows.

1. Count anchor names. Names seen once rule out all their windows.
2. Consecutive windows with the same anchor form a *run*. Runs that are equal
   as a whole repeat as a whole.
3. Runs that share a name without being equal (text around an edit) send the
   identifiers of their windows, which are compared within the name.

The result is exact up to collisions of 64-bit names that agree in anchor and
window at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import BitFilter, byte_cells, mix, stored

# Runs of one name that are compared in one task; names with more are compared by counting windows in a shuffle.
COMPARED_TOGETHER = 20_000
# A run with more copies than one in FREQUENT of all runs, and than FEWEST_SPLIT, is joined in several tasks.
FREQUENT, FEWEST_SPLIT = 100_000, 1000
PIECES = "array<struct<first:int,count:int>>"


class Naming(Protocol):
    window: int

    def runs(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, object]:
        """Per run of all texts: its text, anchor name, run name, first window, number of windows; and what ``context`` needs."""

    def context(self, state: object, run: int) -> bytes:
        """What ``windows`` needs to identify the windows of one run."""

    def windows(self, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of all windows of the contexts, in order, and how many each context has."""


def in_chunks(cells: list[np.ndarray], size: int = 150_000) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Texts in groups of about ``size`` bytes, so that arrays stay in the processor's cache."""
    begin, held = 0, 0
    for i, cell in enumerate(cells):
        held += len(cell)
        if held >= size:
            yield begin, cells[begin:i + 1]
            begin, held = i + 1, 0
    if begin < len(cells):
        yield begin, cells[begin:]


def _signed(x: np.ndarray):
    import pyarrow as pa

    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x)


def _joined(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def repeated_spans(docs: DataFrame, naming: Naming, folder: str, log2_bits: int = 26) -> DataFrame:
    """Where the windows of ``naming`` repeat, for rows (row_key long, content binary).

    Returns (row_key, spans), spans being an array of (first, count): windows
    starting at units first .. first + count - 1 also start somewhere else.
    Keys without repeats are absent.
    """
    def emit_names(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            names = [naming.runs(texts)[1] for _, texts in in_chunks(byte_cells(batch.column(1)))]
            yield pa.record_batch([_signed(_joined(names, np.uint64))], names=["name"])

    names = docs.mapInArrow(emit_names, "name long").groupBy("name").count().filter("count > 1")
    shared = BitFilter.of(names, "name", log2_bits)

    def emit_runs(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found, keys = [], batch.column(0).to_numpy()
            for begin, texts in in_chunks(byte_cells(batch.column(1))):
                text, name, run, first, count, _ = naming.runs(texts)
                keep = shared.has(name)
                found.append((name[keep], run[keep], keys[begin + text[keep]],
                              first[keep].astype(np.int32), count[keep].astype(np.int32)))
            if found:
                yield pa.record_batch([_signed(np.concatenate(x)) for x in zip(*found)],
                                      names=["name", "run", "row_key", "first", "count"])

    runs = stored(docs.mapInArrow(emit_runs, "name long, run long, row_key long, first int, count int"), folder, "runs")
    copies = stored(runs.groupBy("name", "run").agg(F.count("*").alias("copies")), folder, "copies")
    partly = (copies.groupBy("name").agg(F.count("*").alias("texts"), F.min("copies").alias("fewest"))
              .filter("texts > 1 and fewest = 1"))
    unequal = BitFilter.of(partly, "name", log2_bits)

    def emit_contexts(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            names, found, contexts = [], [], []
            for _, texts in in_chunks(byte_cells(batch.column(1))):
                _, name, run, _, _, state = naming.runs(texts)
                wanted = np.flatnonzero(unequal.has(name))
                names.extend(name[wanted].tolist())
                found.extend(run[wanted].tolist())
                contexts.extend(naming.context(state, i) for i in wanted.tolist())
            if names:
                yield pa.record_batch([_signed(np.array(names, np.uint64)), _signed(np.array(found, np.uint64)),
                                       pa.array(contexts, pa.binary())], names=["name", "run", "context"])

    contexts = stored(docs.mapInArrow(emit_contexts, "name long, run long, context binary").dropDuplicates(["name", "run"]),
                      folder, "contexts")
    part = _repeats_in_part(contexts, naming).join(copies.filter("copies = 1"), ["name", "run"])
    whole = copies.filter("copies > 1").withColumn("pieces", F.lit(None).cast(PIECES))
    everything = F.array(F.struct(F.lit(0).alias("first"), "count"))
    return (_join_runs(runs, whole.unionByName(part), copies).select("row_key", "first", F.explode(F.coalesce("pieces", everything)).alias("piece"))
            .groupBy("row_key").agg(F.collect_set(F.struct((F.col("first") + F.col("piece.first")).alias("first"), "piece.count")).alias("spans")))


def _join_runs(runs: DataFrame, found: DataFrame, copies: DataFrame) -> DataFrame:
    """``runs`` with the ``found`` row of their name and run. The copies of a frequent run are dealt over many tasks.

    Frequent runs have more than one in ``FREQUENT`` of all rows, so there are fewer of them than that, however large the corpus.
    """
    total = copies.agg(F.sum("copies")).first()[0] or 0
    together = max(FEWEST_SPLIT, total // FREQUENT + 1)
    deals = F.ceil(F.col("copies") / together)
    frequent = copies.filter(F.col("copies") > together).select("name", "run", deals.alias("deals"))
    dealt = (runs.join(F.broadcast(frequent), ["name", "run"], "left")
             .withColumn("deal", F.pmod(F.xxhash64("row_key", "first"), F.coalesce("deals", F.lit(1)))).drop("deals"))
    repeated = found.select("name", "run", "pieces", F.explode(F.sequence(F.lit(0).cast("long"), deals - 1)).alias("deal"))
    return dealt.join(repeated, ["name", "run", "deal"])


def _pieces(flags: np.ndarray) -> list[dict]:
    """Runs of true values as (first, count)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"first": int(b), "count": int(e - b)} for b, e in zip(edges[::2], edges[1::2])]


def _repeats_in_part(contexts: DataFrame, naming: Naming) -> DataFrame:
    """Windows that unequal runs of one name share: (name, run, pieces)."""
    sizes = contexts.groupBy("name").count()
    few = (contexts.join(sizes.filter(F.col("count").between(2, COMPARED_TOGETHER)).select("name"), "name")
           .groupBy("name").agg(F.collect_list(F.struct("run", "context")).alias("members")))

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            names = batch.column("name").to_numpy(zero_copy_only=False)
            lists = batch.column("members")
            members = lists.flatten()
            sizes_of = np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(names)), sizes_of)
            runs = members.field("run").to_numpy(zero_copy_only=False)
            ids, counts = naming.windows(byte_cells(members.field("context")))
            of = np.repeat(np.arange(len(runs)), counts)
            _, at, seen = np.unique(mix(ids, owner[of].astype(np.uint64)), return_inverse=True, return_counts=True)
            again = seen[at] > 1
            ends = np.cumsum(counts)
            hit = np.unique(of[again])
            pieces = [_pieces(again[ends[i] - counts[i]:ends[i]]) for i in hit.tolist()]
            yield pa.record_batch([pa.array(names[owner[hit]]), pa.array(runs[hit]),
                                   pa.array(pieces, pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32())])))],
                                  names=["name", "run", "pieces"])

    def list_windows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids, counts = naming.windows(byte_cells(batch.column("context")))
            of = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.record_batch([batch.column("name").take(pa.array(of)), batch.column("run").take(pa.array(of)),
                                   _signed(ids), pa.array(at.astype(np.int32))], names=["name", "run", "id", "first"])

    many = (contexts.join(sizes.filter(F.col("count") > COMPARED_TOGETHER).select("name"), "name")
            .select("name", "run", "context").mapInArrow(list_windows, "name long, run long, id long, first int"))
    again = many.groupBy("name", "id").count().filter("count > 1").select("name", "id")
    many = (many.join(again, ["name", "id"]).groupBy("name", "run")
            .agg(F.collect_list(F.struct("first", F.lit(1).alias("count"))).alias("pieces")))
    return few.mapInArrow(compare, f"name long, run long, pieces {PIECES}").unionByName(many)


def covered(spans: list[dict] | None, window: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a repeated window."""
    steps = np.zeros(length + 1, np.int32)
    for span in spans or ():
        steps[span["first"]] += 1
        steps[min(length, span["first"] + span["count"] + window - 1)] -= 1
    return np.cumsum(steps[:-1]) > 0
