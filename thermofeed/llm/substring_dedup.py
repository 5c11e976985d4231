"""Removal of long byte strings that occur more than once in a corpus.

The suffix array of the corpus is refined bucket by bucket, with bucket
identifiers standing in for ranks:

* Identifiers of q-grams are built by doubling: that of 2w bytes at i combines
  those of w bytes at i and at i + w, so each pass reuses the one before.
* The initial buckets hold the suffixes that start with the same q-gram. One
  suffix per window is enough, namely the one with the smallest identifier in
  the window, which equal windows pick alike. Buckets of one suffix are done.
* Larger buckets are refined by the identifiers at later offsets until the
  whole window length is compared (see ``repeats``).

Only equality matters here, so a bucket's order among the others is never
computed, and no task ever holds the suffixes of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MIX_A, byte_cells, mix, row_key, text_of
from .repeats import covered, repeated_spans

MULTIPLIER = 0xD1342543DE82EF95


class ByteBuckets:
    """Suffix buckets over bytes: anchors are the smallest q-gram identifiers of each window."""

    gram = 64

    def __init__(self, window: int = 200):
        if not 2 * self.gram <= window <= 4 * self.gram:
            raise ValueError(f"window must lie between {2 * self.gram} and {4 * self.gram} bytes")
        self.window = window
        self.letters = np.random.default_rng(11).integers(0, 2 ** 64, 256, dtype=np.uint64)

    def _grams(self, content: np.ndarray) -> np.ndarray:
        x, width = self.letters[content], 1
        while width < self.gram:
            y = x[:-width] * np.uint64(pow(MULTIPLIER, width, 2 ** 64))
            y += x[width:]
            x, width = y, 2 * width
        return x

    def _window_ids(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        last = self.window - self.gram
        refined = mix(grams[first], grams[first + min(self.gram, last)])
        return mix(refined, mix(grams[first + min(2 * self.gram, last)], grams[first + last]))

    def runs(self, texts: list[np.ndarray]):
        texts_of = np.flatnonzero([len(t) >= self.window for t in texts])
        if not len(texts_of):
            none = np.zeros(0, np.uint64)
            return texts_of, none, none, texts_of, texts_of, None
        texts = [texts[i] for i in texts_of.tolist()]
        content = np.concatenate(texts)
        ends = np.cumsum([len(t) for t in texts])
        starts = np.concatenate(([0], ends[:-1]))
        grams = self._grams(content)
        # The upper half orders the grams, the lower half holds the place: ties go to the first.
        least = grams * MIX_A
        least &= np.uint64(0xFFFFFFFF00000000)
        least |= np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, self.window - self.gram + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        anchor = least.astype(np.uint32)
        # Runs end where the anchor changes, where a text begins and where windows would cross into the next one.
        first = np.unique(np.concatenate((np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, starts, ends[:-1] - self.window + 1)))
        count = np.diff(np.append(first, len(anchor)))
        text = np.searchsorted(ends, first, side="right")
        inside = first + self.window <= ends[text]
        first, count, text = first[inside], count[inside], text[inside]
        anchor = anchor[first].astype(np.int64)
        name = mix(grams[anchor], grams[anchor] >> np.uint64(7))
        shape = (count * self.window + anchor - first).astype(np.uint64)
        run = mix(mix(self._window_ids(grams, first), self._window_ids(grams, first + count - 1)), shape)
        return texts_of[text], name, run, first - starts[text], count, (content, first, count)

    def context(self, state, run: int) -> bytes:
        content, first, count = state
        return content[first[run]:first[run] + count[run] + self.window - 1].tobytes()

    def windows(self, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(c) for c in contexts], dtype=np.int64)
        counts = lengths - self.window + 1
        starts = np.cumsum(lengths) - lengths
        first = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return self._window_ids(self._grams(np.concatenate(contexts)), first), counts


def remove_repeated_bytes(docs: DataFrame, folder: str, window: int = 200) -> DataFrame:
    """Cut every byte out of ``docs`` (doc_id, text) that a repeated string of ``window`` bytes covers.

    A string counts as repeated if it starts anywhere else too, in the same or
    another text; strings are judged on the input and never cross texts. Returns
    one row per input row: doc_id, n_bytes, n_removed, n_spans (removed
    stretches) and kept (the remaining bytes, which may split a character).

    A null or empty text has no bytes. Rows without an id and repeated rows are
    treated like any other: a repeated row is a copy, so all of a long text in
    it goes. Other columns are ignored. ``folder`` is a new folder that all
    executors share; it takes the intermediate tables.
    """
    keyed = docs.select(row_key(docs).alias("row_key"), text_of(docs).cast("binary").alias("content"))
    spans = repeated_spans(keyed, ByteBuckets(window), folder)
    rows = docs.select(row_key(docs).alias("row_key"), "doc_id", text_of(docs).cast("binary").alias("content"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            out = []
            for content, found in zip(byte_cells(batch.column("content")), batch.column("spans").to_pylist()):
                if not found:
                    out.append((len(content), 0, 0, content.tobytes()))
                    continue
                gone = covered(found, window, len(content))
                stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(content), int(gone.sum()), stretches, content[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(spans, "row_key", "left").select("doc_id", "content", F.col("spans"))
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))
