"""Personal data in texts: fixed patterns, widened by boosted trees over loosely proposed spans.

Fixed patterns find e-mail and IP addresses, card and phone numbers in their usual
form. Generators with high recall also propose whatever resembles them: numbers in
any grouping, addresses with "(at)" and "dot" spelled out. For each kind, boosted trees learn
from the format what personal data looks like, without seeing the evidence by which
examples are known (plus sign, checksum, words before). A threshold set on documents
kept apart decides which proposals are selected too. Spans without evidence for or against
have no say in that threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofeed.session import work_dir

from .common import row_key, stored, text_of

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Every address or number lies within one stretch of digits and what may stand between them.
STRETCH = re.compile(r"[0-9][\x20().0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
COUNTRY = re.compile(r"^\+(?:[0-9]{1,3}[\x20.-])?")
DIGITS = re.compile(r"[0-9]+")
# One card number: a single group of digits, or the groups printed on cards.
ONE_CARD = re.compile(r"(?:[0-9]{14,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{4,5})(?![0-9])")
SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:[(\[{]at[)\]}]|\x20at\x20|@)\x20?[A-Za-z0-9-]{1,63}"
                     r"(?:\x20?(?:[(\[{]dot[)\]}]|\x20dot\x20|\.)\x20?[A-Za-z0-9-]{2,63}){1,4}", re.I)
SPELLED_MARK = re.compile(r"[(\[{](?:at|dot)[)\]}]|\x20dot\x20", re.I)
CUES = (("mail", "contact", "write to"), ("ip", "host", "server", "address"), ("card", "visa", "credit", "pay"), ("tel", "phone", "call", "fax", "mobile"))
# Words before numbers that are no phone numbers.
OTHER_NUMBERS = re.compile(r"\b(?:part|order|invoice|serial|article|item|account|isbn|issn|version|ticket|reference|ref|number|no|nr|id|sku)\b[\x20.:#]*$|[$#=\x22'€£]\x20?$", re.I)
# Features of a span, and the value from which on they count as equal.
FEATURES, LARGEST = 15, 511
# Gradients are added in units of 1 / UNITS, scores are told apart in steps of 1 / STEPS.
UNITS, STEPS = 2 ** 20, 100_000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the fixed patterns, and all stretches of digits."""
    found: list[Span] = []
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        end = DOMAIN.match(text, at + 1) if start < at else None
        if end:
            found.append(("email", start, end.end()))
        at = free = end.end() if end else at + 1
    stretches = [m.span() for m in STRETCH.finditer(text)]
    for start, end in stretches:
        if end - start < 7:
            continue
        for m in IP.finditer(text, start, end):
            if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    at = 0
    while (at := text.find("+", at)) >= 0:
        if m := PHONE.match(text, at):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
            at = m.end()
        else:
            at += 1
    return sorted(found, key=in_order), stretches


class Marks:
    """Which characters of a text some spans cover, so that a span is compared with its neighbours only."""

    def __init__(self, text: str, spans: list[Span]):
        self.spans, self.first = spans, np.zeros(len(text), np.int32)
        for number in range(len(spans), 0, -1):
            self.first[spans[number - 1][1]:spans[number - 1][2]] = number

    def add(self, span: Span) -> None:
        self.first[span[1]:span[2]] = -1

    def apart(self, span: Span) -> bool:
        """Whether a span overlaps none of the others."""
        return not self.first[span[1]:span[2]].any()

    def overlapped(self, span: Span) -> Span | None:
        """The first of the given spans that ``span`` overlaps."""
        numbers = self.first[span[1]:span[2]]
        return self.spans[numbers[numbers > 0].min() - 1] if numbers.any() else None


def side_by_side(text: str, stretches: list[tuple[int, int]], fixed: list[Span]) -> list[Span]:
    """Cards and phone numbers that the fixed patterns miss because another number follows or precedes them."""
    found: list[Span] = []
    cards_known, all_known = Marks(text, [f for f in fixed if f[0] == "card"]), Marks(text, fixed)
    for start, end in stretches:
        if end - start < 15:
            continue
        for m in CARD.finditer(text, start, end):
            if m.end() - m.start() < 15 or not cards_known.apart(("card", *m.span())):
                continue
            cards, at, whole = [], m.start(), True
            while at < m.end():
                one = ONE_CARD.match(text, at, m.end())
                if one and passes_luhn("".join(DIGITS.findall(one[0]))):
                    cards.append(("card", *one.span()))
                else:
                    one, whole = DIGITS.match(text, at, m.end()), False
                at = one.end() + 1
            # Groups of four are common; they count only if the whole run splits into cards.
            found += [c for c in cards if (whole or text[c[1]:c[2]].isdigit()) and all_known.apart(c)]
    at, starts = 0, sorted(o[1] for o in fixed + found)
    while (at := text.find("+", at)) >= 0:
        if m := PHONE.match(text, at):
            following = bisect_right(starts, at)
            end = starts[following] if following < len(starts) and starts[following] < m.end() else at
            if (one := PHONE.match(text, at, end)) and 10 <= sum(c.isdigit() for c in one[0]) <= 15:
                found.append(("phone", *one.span()))
        at = m.end() if m else at + 1
    return found


def in_order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def proposals(text: str, stretches: list[tuple[int, int]]) -> list[Span]:
    """Whatever resembles personal data; spans may overlap and a number may be of several kinds.

    Of a stretch of digits, every run of neighbouring groups is proposed.
    """
    found: list[Span] = []
    for start, end in stretches:
        end -= len(text[start:end]) - len(text[start:end].rstrip(" ().-"))
        if end - start < 7:
            continue
        groups = [m.span() for m in DIGITS.finditer(text, start, end)]
        for i, (first, _) in enumerate(groups):
            digits, first = 0, first - (text[first - 1:first] in ("(", "+"))
            for a, b in groups[i:i + 20]:
                digits += b - a
                if digits > 19:
                    break
                found += [(kind, first, b) for kind, least, most in (("card", 13, 19), ("phone", 7, 15)) if least <= digits <= most]
        if text.count(".", start, end) == 3:
            found.append(("ip", start, end))
    if SPELLED_MARK.search(text):
        found += [("email", *m.span()) for m in SPELLED.finditer(text)]
    return found


def evidence(text: str, span: Span, known: Marks) -> bool | None:
    """Whether a span is personal data of its kind, by checksums, known spans and the words before it; None if unclear."""
    kind, start, end = span
    if k := known.overlapped(span):
        if k[0] != kind:
            return False
        if k[2] == end and DIGITS.findall(COUNTRY.sub("", text[k[1]:k[2]])) == DIGITS.findall(COUNTRY.sub("", text[start:end])):
            return True if start == k[1] else None
        return kind == "email" and k[1] == start and k[2] == end
    if kind == "card":
        digits = "".join(DIGITS.findall(text[start:end]))
        return None if passes_luhn(digits) else False
    if kind == "ip":
        return False
    before = text[max(0, start - 30):start]
    if text[start - 1:start].isalnum() or text[end:end + 1].isalnum() or kind == "phone" and OTHER_NUMBERS.search(before):
        return False
    cues = CUES[KINDS.index(kind)]
    return True if re.search(rf"\b(?:{'|'.join(cues)})\w*[\x20.:]*$", before, re.I) else None


def features(text: str, span: Span) -> list[int]:
    """Format of a span and its neighbours, leaving out a country code, which the fixed pattern for phones asks for."""
    _, start, end = span
    body = COUNTRY.sub("", text[start:end])
    groups = [len(g) for g in re.split(r"[^0-9]+", body) if g] or [0]
    found = [len(body), sum(groups), len(groups), min(groups), max(groups), groups[0], groups[-1], body.count(" "), body.count("-"),
             body.count("."), body.count("("), sum(c.isalpha() for c in body), len(set(body)),
             int(text[start - 1:start].isalnum()), int(text[end:end + 1].isalnum())]
    return [min(value, LARGEST) for value in found]


class BoostedTrees:
    """Gradient boosting of two-level trees for a yes-or-no question, grown from sums over all examples."""

    def __init__(self, share: float, rate: float = 0.3, leaf: float = 1.0):
        share = min(max(share, 1e-3), 1 - 1e-3)
        self.rate, self.leaf, self.trees, self.start = rate, leaf, [], float(np.log(share / (1 - share)))

    def best_test(self, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float] | None:
        """The best test of one node, feature and limit, from its sums by feature and value."""
        below, light = np.cumsum(gradient, 1), np.cumsum(weight, 1)
        above, heavy = below[:, -1:] - below, light[:, -1:] - light
        gain = below ** 2 / (light + self.leaf) + above ** 2 / (heavy + self.leaf) - below[0, -1] ** 2 / (light[0, -1] + self.leaf)
        feature, value = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, value] <= 1e-6:
            return None
        following = value + 1 + np.flatnonzero(weight[feature, value + 1:])[:1].sum()
        return int(feature), float(value + following) / 2

    def grow(self, root: tuple[int, float], gradient: np.ndarray, weight: np.ndarray) -> None:
        """Add a tree, given its first test and the sums on both sides of it."""
        sides = []
        for g, w in zip(gradient, weight):
            feature, limit = self.best_test(g, w) or (0, np.inf)
            high = np.arange(g.shape[1]) > limit
            sides.append((feature, limit, *(self.rate * g[feature, part].sum() / (w[feature, part].sum() + self.leaf) for part in (~high, high))))
        self.trees.append((*root, *sides))

    @staticmethod
    def _one(tree, x: np.ndarray) -> np.ndarray:
        feature, limit, low, high = tree
        low, high = (np.where(x[:, f] > t, above, below) for f, t, below, above in (low, high))
        return np.where(x[:, feature] > limit, high, low)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.start + sum((self._one(t, x) for t in self.trees), np.zeros(len(x))))))


def calibrated(scores: np.ndarray, right: np.ndarray, every: np.ndarray, precision: float) -> float:
    """The lowest threshold from which on at least ``precision`` of the selected spans are right; above 1 if there is none.

    Takes distinct scores, ascending, with their numbers of right and of all spans. The threshold is not below the scores
    of all but a twentieth of the right spans: rare forms say little about others that score alike.
    """
    if not right.sum():
        return 2.0
    usual = scores[np.searchsorted(np.cumsum(right), (right.sum() - 1) // 20, side="right")]
    good = np.flatnonzero(np.cumsum(right[::-1]) >= precision * np.cumsum(every[::-1]))
    return float(max(scores[::-1][good[-1]], usual)) if len(good) else 2.0


def labelled_examples(docs: DataFrame) -> DataFrame:
    """Every proposed or known span of all documents by its kind, format and evidence; equal ones are one row with their number ``n``.

    One document in three is ``held`` apart for the threshold.
    """
    def examples(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            number: Counter = Counter()
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                fixed, stretches = fixed_spans(text)
                known = fixed + side_by_side(text, stretches, fixed)
                spans, known = set(proposals(text, stretches)) | set(known), Marks(text, known)
                number.update((KINDS.index(span[0]), key % 3 == 0, evidence(text, span, known), tuple(features(text, span))) for span in spans)
            if number:
                kinds, held, right, found = zip(*number)
                yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(held), pa.array(right, pa.bool_()), pa.array(map(list, found), pa.list_(pa.int32())),
                                       pa.array(number.values(), pa.int64())], names=["kind", "held", "right", "features", "n"])

    rows = docs.select(row_key(docs).alias("row_key"), text_of(docs).alias("text"))
    return rows.mapInArrow(examples, "kind int, held boolean, right boolean, features array<int>, n long") \
        .groupBy("kind", "held", "right", "features").agg(F.sum("n").alias("n"))


def by_kind(batches: Iterator, models: dict[int, BoostedTrees]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Features, right or not, and number of the examples in Arrow batches (kind, right, features, n), for each kind with a model."""
    for batch in batches:
        kinds, right, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
        x = batch.column(2).flatten().to_numpy().reshape(len(kinds), -1) if len(kinds) else np.zeros((0, 1), int)
        for kind in models:
            own = kinds == kind
            if own.any():
                yield kind, x[own], right[own].astype(float), n[own]


def sums_by_value(examples: DataFrame, models: dict[int, BoostedTrees], roots: dict[int, tuple[int, float]]) -> dict[int, np.ndarray]:
    """For each kind the sums of gradients and weights over all examples, by side of the first test, feature and value.

    They are whole multiples of a small unit, so that they do not depend on the order of adding.
    """
    def sums(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = {}
        for kind, x, right, n in by_kind(batches, models):
            p = models[kind].probability(x)
            feature, limit = roots.get(kind, (0, np.inf))
            width = x.shape[1]
            cells = (((x[:, feature] > limit)[:, None] * width + np.arange(width)) * (LARGEST + 1) + x).ravel()
            both = [np.bincount(cells, np.repeat(np.rint(v * UNITS) * n, width), 2 * width * (LARGEST + 1)) for v in (right - p, p * (1 - p))]
            total[kind] = total.get(kind, 0) + np.array(both).astype(np.int64)
        for kind, (gradient, weight) in total.items():
            cells = np.flatnonzero((gradient != 0) | (weight != 0))
            yield pa.record_batch([pa.array(np.full(len(cells), kind, np.int32)), pa.array(cells), pa.array(gradient[cells]), pa.array(weight[cells])],
                                  names=["kind", "cell", "gradient", "weight"])

    rows = examples.mapInArrow(sums, "kind int, cell long, gradient long, weight long") \
        .groupBy("kind", "cell").agg(F.sum("gradient"), F.sum("weight")).collect()
    found = {kind: np.zeros((2, 2 * FEATURES * (LARGEST + 1))) for kind in models}
    for kind, cell, gradient, weight in rows:
        found[kind][:, cell] = gradient / UNITS, weight / UNITS
    return {kind: both.reshape(2, 2, FEATURES, LARGEST + 1) for kind, both in found.items()}


def scores_of(examples: DataFrame, models: dict[int, BoostedTrees]) -> DataFrame:
    """Numbers of right and of all examples by kind and score, in steps of 1 / ``STEPS``."""
    def scores(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for kind, x, right, n in by_kind(batches, models):
            steps = np.floor(models[kind].probability(x) * STEPS).astype(np.int64)
            yield pa.record_batch([pa.array(np.full(len(n), kind, np.int32)), pa.array(steps), pa.array((right * n).astype(np.int64)), pa.array(n)],
                                  names=["kind", "step", "right", "n"])

    return examples.mapInArrow(scores, "kind int, step long, right long, n long").groupBy("kind", "step").agg(F.sum("right").alias("right"), F.sum("n").alias("n"))


def train_selector(docs: DataFrame, folder: str, precision: float = 0.98, least_examples: int = 20, rounds: int = 40) -> dict:
    """Trees and threshold for each kind with enough examples, learned from all documents.

    The examples stay in a table under ``folder``; each level of the trees takes one pass over it, for all kinds
    at once, and only sums by feature and value come back. Unclear spans count as wrong while the trees learn, which lowers the scores of all
    spans of a form alike, and are left out when the threshold is set.
    """
    examples = stored(labelled_examples(docs), folder, "examples")
    columns = ["kind", F.coalesce("right", F.lit(False)).alias("right"), "features", "n"]
    learned, held = examples.filter("not held").select(*columns), examples.filter("held and right is not null").select(*columns)
    counts = {r["kind"]: r for r in examples.groupBy("kind").agg(
        F.sum(F.expr("if(held, 0, n)")).alias("n"), F.sum(F.expr("if(right and not held, n, 0)")).alias("right"),
        F.sum(F.expr("if(right and held, n, 0)")).alias("held_right")).collect()}
    models = {kind: BoostedTrees(r["right"] / r["n"]) for kind, r in counts.items() if r["right"] >= least_examples and r["held_right"] >= least_examples / 4}
    growing = dict(models)
    for _ in range(rounds):
        if not growing:
            break
        roots = {kind: growing[kind].best_test(gradient[0], weight[0]) for kind, (gradient, weight) in sums_by_value(learned, growing, {}).items()}
        growing = {kind: model for kind, model in growing.items() if roots[kind]}
        if growing:
            for kind, (gradient, weight) in sums_by_value(learned, growing, roots).items():
                growing[kind].grow(roots[kind], gradient, weight)
    scores = sorted(scores_of(held, models).collect()) if models else []
    selectors = {}
    for kind, model in models.items():
        steps, right, every = np.array([r[1:] for r in scores if r[0] == kind]).T
        selectors[KINDS[kind]] = model, calibrated(steps / STEPS, right, every, precision)
    return selectors


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (doc_id, text).

    Returns doc_id, fixed and spans, both arrays of (kind, start, end) in code points, end exclusive, by
    start and kind. ``fixed`` holds what the fixed patterns find; ``spans`` also what the
    trees select beside them. A null or empty text has none; rows without an id and repeated rows
    are read like others. Where a kind has too few examples to learn from, only its fixed pattern counts.
    """
    selectors = train_selector(docs, work_dir(docs.sparkSession, "personal_data"), precision)
    rows = docs.select("doc_id", text_of(docs).alias("text"))
    kind_of_span = "array<struct<kind:string,start:int,end:int>>"

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            fixed, every, marks, proposed = [], [], [], {kind: [] for kind in selectors}
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                known, stretches = fixed_spans(text)
                fixed.append(known)
                every.append(known + side_by_side(text, stretches, known))
                marks.append(Marks(text, every[i]))
                for span in proposals(text, stretches):
                    if span[0] in selectors and marks[i].apart(span) and (span[0] != "card" or passes_luhn("".join(DIGITS.findall(text[span[1]:span[2]])))):
                        proposed[span[0]].append((i, span, features(text, span)))
            scored = []
            for kind, found in proposed.items():
                trees, threshold = selectors[kind]
                scores = trees.probability(np.array([x for *_, x in found])) if found else []
                scored += [(i, -score, span[1], -span[2], span) for (i, span, _), score in zip(found, scores) if score >= threshold]
            # Of overlapping spans the most likely one stays, then the one that starts first, then the longest.
            for i, *_, span in sorted(scored):
                if marks[i].apart(span):
                    every[i].append(span)
                    marks[i].add(span)
            fixed, every = ([[dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=in_order)] for spans in column] for column in (fixed, every))
            yield pa.record_batch([batch.column(0), pa.array(fixed, span_type), pa.array(every, span_type)], names=["doc_id", "fixed", "spans"])

    return rows.mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fixed {kind_of_span}, spans {kind_of_span}")


def redact(text: str, spans: list[Span]) -> str:
    """A text with each span replaced by its kind in brackets."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=in_order):
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(out) + text[last:]
