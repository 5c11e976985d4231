"""Benchmark passages in a corpus, found by templates so that changed numbers and names still match.

Numbers, units after numbers, and names (capitals inside a sentence) become typed
placeholders. Windows of the resulting template are joined by hash between
documents and benchmark items. What stood in the placeholders is then compared:
in a re-parameterised question each value of the item has one counterpart throughout
an occurrence; where one value would need two, the match is a coincidence of templates.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import BitFilter, byte_cells, mix, row_key, stored, text_of
from .repeats import in_chunks

# Units of measure that count as such after a number, in lower case.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal ms s sec min h hr hrs d kb mb gb tb hz khz mhz ghz w kw v a j kj kcal "
         "c f k pa bar eur usd gbp cents dollars euros pounds percent metres meters kilometres kilometers miles feet inches grams "
         "kilograms litres liters seconds minutes hours days weeks months years degrees").split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    x = np.full(n, base, np.uint64)
    x[:1] = 1
    return np.multiply.accumulate(x)


class Templates:
    """Reads texts as template tokens and names their windows."""

    def __init__(self, window: int = 8, words: int = 5):
        self.window, self.words = window, words
        self.letters = np.random.default_rng(13).integers(0, 2 ** 64, 256, dtype=np.uint64)
        kind = np.zeros(256, np.uint8)  # 1: part of a word, 2: digit, 4: capital, 8: ends a sentence
        kind[[*range(97, 123), *range(128, 256)]] = 1
        kind[65:91], kind[48:58] = 5, 3
        kind[[ord(c) for c in "\n.!?:;|\""]] = 8
        self.kind = kind
        self.powers = self.inverse = np.zeros(0, np.uint64)
        units = b" ".join(u.encode() for u in UNITS)
        self.units = np.zeros(0, np.uint64)
        self.units = np.unique(self.tokens(units)[1])

    def tokens(self, content: np.ndarray | bytes):
        """Per token: first byte, name of the word in lower case, template name, and whether it is a capitalised word that opens a sentence."""
        content = np.frombuffer(content, np.uint8) if isinstance(content, bytes) else content
        n = len(content)
        if len(self.powers) <= n:
            self.powers, self.inverse = _powers(BASE, 2 * n + 2), _powers(INVERSE, 2 * n + 2)
        kind = self.kind[content]
        digit = kind == 3
        inside = np.zeros(n + 2, np.int8)
        inside[1:-1] = kind & 1
        # A point or comma between digits belongs to the number.
        inside[2:-2] |= digit[:-2] & digit[2:] & ((content[1:-1] == 46) | (content[1:-1] == 44))
        edges = np.diff(inside)
        first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if not len(first):
            return first, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
        # Capitals of A-Z, and of the two-byte letters from A-grave on, lie 32 before their small forms.
        accent = np.zeros(n, bool)
        accent[1:] = (content[:-1] == 0xC3) & (content[1:] < 0x9F)
        capital = (kind == 5) | accent
        lower = content + (capital * 32).astype(np.uint8)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.letters[lower] * self.powers[:n], out=sums[1:])
        word = mix((sums[end] - sums[first]) * self.inverse[first], (end - first).astype(np.uint64))
        stops = np.concatenate(([0], np.cumsum(kind == 8)))
        opens = np.concatenate(([True], stops[first[1:]] > stops[end[:-1]]))
        number = digit[first]
        capitalised = capital[first] | ((content[first] == 0xC3) & capital[np.minimum(first + 1, n - 1)])
        unit = np.concatenate(([False], number[:-1])) & np.isin(word, self.units)
        template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capitalised & ~opens, NAME, word)))
        return first, word, template, capitalised & opens & (template > 3)

    def windows(self, texts: list[np.ndarray], wanted: BitFilter | None = None, sizes: list[int] | None = None) -> Iterator[tuple]:
        """Windows of all texts: text, token position, name, tokens of a whole text (else 0), words in placeholders, which of these open a sentence.

        Windows with fewer than ``words`` plain words say too little and are left out. A capitalised
        word that opens a sentence may be a name or not, so its windows are named both ways.
        With ``sizes``, all runs of so many tokens are named by their exact words too; without, only texts
        that have no other window are, as a whole, with the name of their first words in place of slots.
        """
        gap = np.frombuffer(b"\n", np.uint8)
        content = np.concatenate([x for t in texts for x in (t, gap)])
        ends = np.cumsum([len(t) + 1 for t in texts])
        first, word, template, opening = self.tokens(content)
        text = np.searchsorted(ends, first, side="right")
        start = np.searchsorted(text, np.arange(len(texts) + 1))
        n = max(0, len(first) - self.window + 1)
        within = text[:n] == text[len(first) - n:]
        opened = np.concatenate(([0], np.cumsum(opening)))
        opened = opened[len(first) + 1 - n:] > opened[:n]
        bare = np.ones(len(texts), bool)
        for form in (template, np.where(opening, NAME, template)):
            plain = np.concatenate(([0], np.cumsum(form > 3)))
            keep = within & (plain[len(first) + 1 - n:] - plain[:n] >= self.words)
            if form is not template:
                keep &= opened
            name = form[:n]
            for i in range(1, self.window):
                name = name * np.uint64(BASE) + form[i:n + i]
            name = mix(name, name >> np.uint64(9))
            bare[text[:n][keep]] = False
            if wanted is not None:
                keep &= wanted.has(name)
            for at in np.flatnonzero(keep).tolist():
                slot = at + np.flatnonzero(form[at:at + self.window] <= 3)
                marks = opening[slot] if form is not template else np.zeros(len(slot), bool)
                yield text[at], at - start[text[at]], name[at], 0, word[slot], marks
        none = np.zeros(0, np.uint64), np.zeros(0, bool)
        if sizes is None:
            for t in np.flatnonzero(bare & (start[1:] > start[:-1])).tolist():
                size = int(start[t + 1] - start[t])
                yield t, 0, self.exact(word, start[t:t + 1], size)[0], size, self.exact(word, start[t:t + 1], min(size, self.window)), none[1]
            return
        for size in sizes:
            places = np.arange(max(0, len(first) - size + 1))
            places = places[text[places] == text[places + size - 1]]
            # Longer runs are read on only where their first words are those of an item.
            if size > self.window:
                places = places[wanted.has(self.exact(word, places, self.window))]
            name = self.exact(word, places, size)
            keep = wanted.has(name)
            for at, own in zip(places[keep].tolist(), name[keep]):
                yield text[at], at - start[text[at]], own, size, *none

    @staticmethod
    def exact(word: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Names of the runs of ``size`` words from these places on."""
        name = word[places]
        for i in range(1, size):
            name = name * np.uint64(BASE) + word[places + i]
        return mix(name, np.full(len(name), size, np.uint64))


def template_windows(rows: DataFrame, templates: Templates, wanted: BitFilter | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Windows of rows (id long, content binary): id, at, window, size, slots, opening (see ``Templates.windows``)."""
    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, texts in in_chunks(byte_cells(batch.column(1))):
                out = [(ids[begin + t], at, name.view(np.int64), size, slots.view(np.int64), opening)
                       for t, at, name, size, slots, opening in templates.windows(texts, wanted, sizes)]
                if out:
                    of, places, names, lengths, slots, opening = zip(*out)
                    yield pa.record_batch([*(pa.array(x, pa.int64()) for x in (of, places, names, lengths)), pa.array(slots, pa.list_(pa.int64())),
                                           pa.array(opening, pa.list_(pa.bool_()))], names=["id", "at", "window", "size", "slots", "opening"])

    return rows.mapInArrow(read, "id long, at long, window long, size long, slots array<long>, opening array<boolean>")


def consistent(matches: list[dict]) -> tuple[int, int]:
    """Item windows that count among these matches, and item values that they replace.

    If a value inside a sentence has two counterparts, only windows with the item's own values count. An
    opening word with two was no name: only windows that keep it count.
    """
    inside, anywhere = defaultdict(set), defaultdict(set)
    for m in matches:
        for value, other, opens in zip(m["item_slots"], m["slots"], m["opening"]):
            anywhere[value].add(other)
            if not opens:
                inside[value].add(other)
    mixed = any(len(others) > 1 for others in inside.values())
    windows, changed = set(), set()
    for m in matches:
        new = [(value, opens) for value, other, opens in zip(m["item_slots"], m["slots"], m["opening"]) if value != other]
        if not new or not mixed and not any(opens and len(anywhere[value]) > 1 for value, opens in new):
            windows.add(m["item_at"])
            changed.update(value for value, _ in new)
    return len(windows), len(changed)


def best_occurrence(matches: list[dict], item_windows: int, least_share: float, tolerance: int) -> tuple[int, int] | None:
    """Matched windows and changed values of the occurrence of an item that holds most of it, if that is enough.

    An occurrence lies along one difference between document and item position, give or take ``tolerance``
    tokens put in or left out. All matches together count as one too, for an item in scattered pieces.
    """
    least = item_windows * least_share
    if len({m["item_at"] for m in matches}) < least:
        return None
    found = [consistent(matches), consistent([m for m in matches if not any(m["opening"])])]
    matches = sorted(matches, key=lambda m: m["at"] - m["item_at"])
    shifts = [m["at"] - m["item_at"] for m in matches]
    for shift in sorted(set(shifts)):
        if (item_windows, 0) in found:
            break
        exact = matches[bisect_left(shifts, shift):bisect_right(shifts, shift)]
        near = matches[bisect_left(shifts, shift - tolerance):bisect_right(shifts, shift + tolerance)]
        if len({m["item_at"] for m in near}) < least:
            continue
        # Of an item window found at several places, the one closest to the expected place belongs here.
        place = {}
        for m in sorted(near, key=lambda m: (abs(m["at"] - m["item_at"] - shift), m["at"])):
            place.setdefault(m["item_at"], m["at"])
        found += [consistent(exact), consistent([m for m in near if place[m["item_at"]] == m["at"]])]
    best = max(found, key=lambda x: (x[0], -x[1]))
    return best if best[0] >= least else None


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 8, least_share: float = 0.4) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) hold which items of ``benchmark`` (item_id, text).

    A document matches if it holds at least ``least_share`` of an item's template windows of
    ``window`` words with consistent placeholders. Returns row_key, doc_id, item_id,
    matched_windows, item_windows and changed_values (item values that the document replaces);
    rows without a match are absent.

    Items without such windows, being short or mostly numbers and names, match where all their words
    and values follow each other, and count as one window. Null and empty texts match nothing. Repeated
    documents match alike, in one row; items without an id are left out.
    """
    templates = Templates(window)
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long").alias("id"), text_of(benchmark).cast("binary").alias("content"))
    items = stored(template_windows(items, templates).withColumnsRenamed({"id": "item_id", "at": "item_at", "slots": "item_slots"}), folder, "items")
    sizes = sorted(r["size"] for r in items.filter("size > 0").select("size").distinct().collect())
    names = items.select("window").union(items.filter("size > 0").select(F.explode("item_slots")))
    wanted = BitFilter.of(names, "window", 22)
    keyed = docs.select(row_key(docs).alias("id"), text_of(docs).cast("binary").alias("content"))
    found = template_windows(keyed, templates, wanted, sizes).drop("opening").join(items, ["window", "size"])
    pairs = found.groupBy("id", "item_id").agg(F.collect_set(F.struct("at", "item_at", "slots", "item_slots", "opening")).alias("matches"))
    windows = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))

    def judge(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids, item_ids, matches, item_windows = (batch.column(c) for c in ("id", "item_id", "matches", "item_windows"))
            rows = []
            for i in range(batch.num_rows):
                total = item_windows[i].as_py()
                if best := best_occurrence(matches[i].as_py(), total, least_share, window):
                    rows.append((ids[i].as_py(), item_ids[i].as_py(), best[0], total, best[1]))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "item_id", "matched_windows", "item_windows", "changed_values"])

    matched = stored(pairs.join(windows, "item_id").mapInArrow(judge, "id long, item_id long, matched_windows long, item_windows long, changed_values long"),
                     folder, "matched")
    ids = docs.select(row_key(docs).alias("id"), "doc_id").join(matched, "id").dropDuplicates(["id", "item_id"])
    return ids.select(F.col("id").alias("row_key"), "doc_id", "item_id", "matched_windows", "item_windows", "changed_values")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 8, least_share: float = 0.4) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item (see ``benchmark_matches``)."""
    found = benchmark_matches(docs, benchmark, folder, window, least_share).select(F.col("row_key").alias("found")).distinct()
    return docs.join(found, row_key(docs) == found["found"], "left_anti")
