"""Removal of long word passages that occur more than once in a corpus, by recompression.

Rounds of recompression give equal passages equal symbols in their interior:

* A run of one symbol is named by the symbol and its length.
* Every symbol falls on the left or right side by a bit of its name; a left
  symbol followed by a right one becomes a pair, named by both.

Names are hashes of what they stand for, so all tasks of a round name globally
without exchanging a dictionary. Each symbol also keeps the stretch of words
that decided it: where that stretch lies inside a passage, every copy of the
passage holds the same symbol. Symbols of the highest such round are the anchors
at which copies meet; Spark then counts and verifies them (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from .common import byte_cells, mix, row_key, text_of
from .repeats import covered, repeated_spans

ROUNDS = 3
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    x = np.full(n, base, np.uint64)
    x[:1] = 1
    return np.multiply.accumulate(x)


def word_bounds(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word of a text."""
    inside = np.zeros(len(content) + 2, np.int8)
    inside[1:-1] = ~((content == 32) | ((content >= 9) & (content <= 13)))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def recompress(symbol, first, end, since, until, turn: int):
    """One round: name runs, then pairs. ``since`` and ``until`` bound the words that decide a symbol.

    Bounds outside the text (below 0, beyond its end) mark symbols that the
    text's own edge helped to decide.
    """
    edge = int(end[-1]) + 1
    starts = np.flatnonzero(np.concatenate(([True], symbol[1:] != symbol[:-1])))
    last = np.append(starts[1:], len(symbol)) - 1
    length = last - starts + 1
    name = np.where(length > 1, mix(symbol[starts], length.astype(np.uint64)), symbol[starts])
    since = np.concatenate(([-1], since))[starts]
    until = np.append(until, edge)[last + 1]
    first, end = first[starts], end[last]
    # Sides change with the round, so no two neighbours stay apart for good.
    right = (mix(name, np.full(len(name), turn, np.uint64)) >> np.uint64(17)) & np.uint64(1) == 1
    pair = ~right[:-1] & right[1:]
    starts_pair, ends_pair = np.append(pair, False), np.concatenate(([False], pair))
    follows = np.minimum(np.arange(len(name)) + 1, len(name) - 1)
    merged = np.where(starts_pair, mix(name, name[follows]), name)
    # A lone left symbol was decided by the one after it, a lone right symbol by the one before.
    next_until, previous_since = np.append(until[1:], edge), np.concatenate(([-1], since[:-1]))
    new_until = np.where(starts_pair | ~right, next_until, until)
    new_since = np.where(~starts_pair & right, previous_since, since)
    keep = ~ends_pair
    return merged[keep], first[keep], np.where(starts_pair, end[follows], end)[keep], new_since[keep], new_until[keep]


class WordSymbols:
    """Windows of words, anchored at a symbol of the last round that they decide alone.

    Of several such symbols a window takes the one with the smallest name, so
    that neighbouring windows tend to share their anchor.
    """

    def __init__(self, window: int = 35):
        self.window = window
        self.letters = np.random.default_rng(12).integers(0, 2 ** 64, 256, dtype=np.uint64)
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of values times powers of a base, from which ``_stretch`` names any stretch."""
        if len(self.powers) <= len(values):
            self.powers, self.inverse = _powers(BASE, 2 * len(values) + 1), _powers(INVERSE, 2 * len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return sums

    def _stretch(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[first]) * self.inverse[first], (end - first).astype(np.uint64))

    def runs(self, texts: list[np.ndarray]):
        space = np.full(1, 32, np.uint8)
        content = np.concatenate([x for t in texts for x in (t, space)])
        ends = np.cumsum([len(t) + 1 for t in texts])
        word, end = word_bounds(content)
        text = np.searchsorted(ends, word, side="right")
        n = len(word) - self.window + 1
        none = np.zeros(0, np.uint64)
        if n < 1:
            return text[:0], none, none, text[:0], text[:0], None
        names = self._stretch(self._sums(self.letters[content]), word, end)
        sums = self._sums(names)
        begin = np.arange(n)
        symbol, first, stop = names, np.arange(len(names)), np.arange(1, len(names) + 1)
        since, until = first, stop
        for turn in range(1, ROUNDS + 1):
            symbol, first, stop, since, until = recompress(symbol, first, stop, since, until, turn)
        # Symbols low .. high - 1 are decided within the window.
        low = np.cumsum(np.bincount(since + 1, minlength=n + 1))[:n]
        high = np.cumsum(np.bincount(until, minlength=n + self.window + 1))[begin + self.window]
        some = np.flatnonzero(high > low)
        a, b = begin.copy(), begin + self.window
        if len(some):
            order = (symbol & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(symbol), dtype=np.uint64)
            table = [order]
            span = high[some] - low[some]
            depth = np.frexp(span.astype(np.float32))[1] - 1
            for k in range(int(depth.max())):
                step = table[-1]
                table.append(np.minimum(step, np.append(step[1 << k:], step[:1 << k] | np.uint64(0xFFFFFFFF00000000))))
            table = np.concatenate(table)
            rows = depth * len(order)
            at = np.minimum(table[rows + low[some]], table[rows + high[some] - (1 << depth)]).astype(np.uint32)
            a[some], b[some] = since[at], until[at]
        changed = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (text[1:n] != text[:n - 1])
        inside = text[:n] == text[self.window - 1:]
        changed |= inside[1:] != inside[:-1]
        starts = np.flatnonzero(np.concatenate(([True], changed)))
        count = np.diff(np.append(starts, n))
        keep = inside[starts]
        starts, count = starts[keep], count[keep]
        a, b, text_of_run = a[starts], b[starts], text[starts]
        name = self._stretch(sums, a, b)
        # From the first word of the run's first window to the last word of its last one.
        run = mix(self._stretch(sums, starts, starts + count + self.window - 1), (count * 1000 + a - starts).astype(np.uint64))
        first_word = np.searchsorted(text, np.arange(len(texts)))
        return text_of_run, name, run, starts - first_word[text_of_run], count, (sums, starts, count)

    def context(self, state, run: int) -> bytes:
        sums, starts, count = state
        first = np.arange(starts[run], starts[run] + count[run])
        return self._stretch(sums, first, first + self.window).tobytes()

    def windows(self, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(c.tobytes() for c in contexts), np.uint64),
                np.array([len(c) // 8 for c in contexts], dtype=np.int64))


def remove_repeated_passages(docs: DataFrame, folder: str, window: int = 35) -> DataFrame:
    """Cut every word out of ``docs`` (doc_id, text) that a repeated passage of ``window`` words covers.

    A passage counts as repeated if its words also start anywhere else, in the
    same or another text; passages are judged on the input and never cross
    texts. Returns one row per input row: doc_id, n_words, n_removed and kept
    (the remaining words joined by one space).

    A null or empty text has no words. Repeated rows are copies, so all of a long
    text in them goes. Other columns are ignored. ``folder`` is a new folder that
    all executors share; it takes the intermediate tables.
    """
    keyed = docs.select(row_key(docs).alias("row_key"), text_of(docs).cast("binary").alias("content"))
    spans = repeated_spans(keyed, WordSymbols(window), folder)
    rows = docs.select(row_key(docs).alias("row_key"), "doc_id", text_of(docs).cast("binary").alias("content"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for content, found in zip(byte_cells(batch.column("content")), batch.column("spans").to_pylist()):
                words = content.tobytes().split()
                gone = covered(found, window, len(words)).tolist() if found else ()
                n_words.append(len(words))
                n_removed.append(sum(gone))
                kept.append(b" ".join([w for w, cut_out in zip(words, gone) if not cut_out] if gone else words))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(spans, "row_key", "left").select("doc_id", "content", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string"))
