"""Toxicity scores from a small recurrent network, trained here in numpy.

A text is read as words. Each brings a learned vector of the word, a learned vector of
its characters (the mean over its 5-grams), and three figures: how much more often toxic
documents hold the word, and the strongest and the average such evidence of its 5-grams.
A bidirectional gated recurrent network with attention pooling scores all overlapping
windows of a text; the highest window score, calibrated, is the text's. The vectors are
trained with the network. Only texts are read: ids, languages, sources and labels are no inputs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import byte_cells, mix, text_of
from .repeats import in_chunks

WINDOW, STEP, HIDDEN = 64, 32, 8
WORD_BUCKETS, GRAM_BUCKETS = 2 ** 18, 2 ** 20
# Learned vectors of words and of grams: how many of each, which buckets share, and their length.
VECTORS, VECTOR_SIZE = 2 ** 12, 4
# Figures of evidence that each word brings.
FIGURES = 3
# The share of words whose vectors are hidden in a training step, so that the network can't learn its examples by heart.
HIDDEN_WORDS = 0.5
# Vectors learn at this share of the network's rate, and every step draws them to 0 by this share.
VECTOR_RATE, VECTOR_DECAY = 0.1, 0.003
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 2 ** 64)
# Windows scored at a time.
SCORED_TOGETHER = 2048


def _powers(base: int, n: int) -> np.ndarray:
    x = np.full(n, base, np.uint64)
    x[:1] = 1
    return np.multiply.accumulate(x)


class Reader:
    """Words and character 5-grams of texts, as numbers of buckets."""

    def __init__(self):
        lower = np.full(256, 32, np.uint8)
        lower[97:123], lower[65:91], lower[48:58], lower[128:] = range(97, 123), range(97, 123), range(48, 58), range(128, 256)
        self.lower, self.letters = lower, np.random.default_rng(14).integers(0, 2 ** 64, 256, dtype=np.uint64)
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def read(self, texts: list[np.ndarray]):
        """Per word of all texts: its text, bucket, and first and end of its grams; and the grams' buckets."""
        gap = np.full(2, 32, np.uint8)
        content = self.lower[np.concatenate([gap, *(x for t in texts for x in (t, gap)), gap])]
        n = len(content)
        if len(self.powers) <= n:
            self.powers, self.inverse = _powers(BASE, 2 * n), _powers(INVERSE, 2 * n)
        edges = np.diff((content != 32).astype(np.int8))
        first, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        sums = np.zeros(n + 1, np.uint64)
        letters = self.letters[content]
        np.cumsum(letters * self.powers[:n], out=sums[1:])
        word = mix((sums[end] - sums[first]) * self.inverse[first], (end - first).astype(np.uint64)) & np.uint64(WORD_BUCKETS - 1)
        gram = letters[:-4].copy()
        for i in range(1, 5):
            gram *= np.uint64(BASE)
            gram += letters[i:n - 4 + i]
        gram >>= np.uint64(44)
        ends = np.cumsum([len(t) + 2 for t in texts]) + 2
        # Grams take in the space on either side of the word.
        return np.searchsorted(ends, first, side="right"), word.astype(np.int64), first - 1, np.maximum(end - 3, first), gram.astype(np.int64)


def evidence(counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against clean documents per bucket, drawn to 0 where few documents hold it."""
    toxic, clean = (counts[i] + 0.5 for i in (1, 0))
    odds = np.log(toxic / (docs[1] + 1)) - np.log(clean / (docs[0] + 1))
    seen = counts.sum(0)
    return (odds * seen / (seen + 4)).astype(np.float32)


class Evidence:
    """Tables of the evidence that words and grams carry."""

    def __init__(self, reader: Reader, words: np.ndarray, grams: np.ndarray):
        self.reader, self.words, self.grams = reader, words, grams

    @classmethod
    def of(cls, reader: Reader, texts: list[np.ndarray], toxic: np.ndarray) -> Evidence:
        words, grams = np.zeros((2, WORD_BUCKETS), np.float32), np.zeros((2, GRAM_BUCKETS), np.float32)
        for text, label in zip(texts, toxic.tolist()):
            _, word, _, _, gram = reader.read([text])
            words[label, np.unique(word)] += 1
            grams[label, np.unique(gram)] += 1
        docs = np.bincount(toxic, minlength=2)
        return cls(reader, evidence(words, docs), evidence(grams, docs))

    def figures(self, word: np.ndarray, first: np.ndarray, end: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """The evidence of each word."""
        if not len(word):
            return np.zeros((0, FIGURES), np.float32)
        strength = self.grams[gram]
        bounds = np.stack((first, end), 1).ravel()
        strongest = np.maximum.reduceat(strength, bounds)[::2]
        average = np.add.reduceat(strength, bounds)[::2] / (end - first)
        return np.stack((self.words[word], strongest, average), 1).astype(np.float32)


class Vectors:
    """Learned vectors of words and of their characters."""

    def __init__(self, seed: int = 4):
        rnd = np.random.default_rng(seed)
        self.p = {name: (0.1 * rnd.standard_normal((VECTORS, VECTOR_SIZE))).astype(np.float32) for name in ("words", "grams")}

    def of(self, word: np.ndarray, first: np.ndarray, end: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """For each word its vector, then the mean vector of its grams, which lie at first .. end - 1."""
        if not len(word):
            return np.zeros((0, 2 * VECTOR_SIZE), np.float32)
        bounds, gram = np.stack((first, end), 1).ravel(), gram & (VECTORS - 1)
        letters = np.stack([np.add.reduceat(column[gram], bounds)[::2] for column in np.ascontiguousarray(self.p["grams"].T)], 1)
        return np.concatenate((self.p["words"][word & (VECTORS - 1)], letters / (end - first)[:, None]), 1).astype(np.float32)

    def gradients(self, word: np.ndarray, sizes: np.ndarray, gram: np.ndarray, d: np.ndarray) -> dict:
        """From the gradient for what ``of`` gave; ``gram`` holds the grams of one word after another."""
        def sums(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(at & (VECTORS - 1), column, VECTORS) for column in values.T], 1)

        return {"words": sums(word, d[:, :VECTOR_SIZE]), "grams": sums(gram, np.repeat(d[:, VECTOR_SIZE:] / sizes[:, None], sizes, 0))}


class Examples:
    """Labelled windows to train on: evidence, and the words and grams whose vectors are learned."""

    def __init__(self):
        self.figures, self.filled, self.words, self.sizes, self.grams, self.toxic = [], [], [], [], [], []

    def add(self, figures: np.ndarray, filled: np.ndarray, at: np.ndarray, read: tuple, toxic: int) -> None:
        """One window, whose words stand at ``at`` among the words ``read``."""
        word, first, end, gram = read
        self.figures.append(figures)
        self.filled.append(filled)
        self.words.append(word[at])
        self.sizes.append((end - first)[at])
        self.grams.append(np.concatenate([gram[:0], *(gram[first[i]:end[i]] for i in at.tolist())]))
        self.toxic.append(toxic)

    def batch(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Figures, filled places, labels, words, numbers of grams and grams of some windows."""
        return (*(np.stack([part[i] for i in rows]) for part in (self.figures, self.filled)), np.array([self.toxic[i] for i in rows], np.float32),
                *(np.concatenate([part[i] for i in rows]) for part in (self.words, self.sizes, self.grams)))


def windows(inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows: inputs, which places hold a word, and each window's text. A text without words has one empty window."""
    per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
    text = np.repeat(np.arange(len(counts)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begins = np.cumsum(counts) - counts
    at = (begins[text] + place * STEP)[:, None] + np.arange(WINDOW)
    filled = at < (begins + counts)[text][:, None]
    padded = np.concatenate((inputs, np.zeros((1, inputs.shape[1]), np.float32)))
    return padded[np.where(filled, at, len(inputs))], filled, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent units with attention pooling, for one yes-or-no question per window."""

    def __init__(self, n_inputs: int = 3, seed: int = 3):
        rnd = np.random.default_rng(seed)
        normal = lambda *shape: (rnd.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        self.p = {f"{name}{side}": value for side in "fb" for name, value in (
            ("input", normal(n_inputs, 3 * HIDDEN)), ("state", normal(HIDDEN, 3 * HIDDEN)), ("bias", zeros(3 * HIDDEN)))}
        self.p |= {"attention": normal(2 * HIDDEN, 1)[:, 0], "output": normal(2 * HIDDEN, 1)[:, 0], "offset": zeros(1)}

    def _direction(self, side: str, x: np.ndarray, memory: list | None) -> np.ndarray:
        """States after each place; x is (places, windows, inputs) in reading order."""
        given = x @ self.p["input" + side] + self.p["bias" + side]
        weights, state = self.p["state" + side], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)):
            before = state @ weights
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + before[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * before[:, 2 * HIDDEN:])
            if memory is not None:
                memory.append((state, before[:, 2 * HIDDEN:], keep, reset, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, filled: np.ndarray, memory: dict | None = None) -> np.ndarray:
        """A score (log-odds) for each window."""
        x = np.ascontiguousarray(x.transpose(1, 0, 2))
        kept = {"f": [], "b": []} if memory is not None else {"f": None, "b": None}
        states = np.concatenate((self._direction("f", x, kept["f"]), self._direction("b", x[::-1], kept["b"])[::-1]), 2)
        heed = np.where(filled.T, states @ self.p["attention"], np.float32(-1e9))
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        pooled = np.einsum("tb,tbh->bh", heed, states)
        if memory is not None:
            memory.update(x=x, kept=kept, states=states, heed=heed, pooled=pooled)
        return pooled @ self.p["output"] + self.p["offset"][0]

    def gradients(self, x: np.ndarray, filled: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, dict]:
        """Mean loss and its gradient for each parameter and, as ``x``, for the inputs."""
        m: dict = {}
        score = self.forward(x, filled, m)
        loss = float((weight * (np.logaddexp(0, score) - y * score)).mean())
        d = (weight * (_sigmoid(score) - y) / len(y)).astype(np.float32)
        g = {"output": m["pooled"].T @ d, "offset": np.array([d.sum()], np.float32)}
        d_pooled = d[:, None] * self.p["output"]
        along = np.einsum("tbh,bh->tb", m["states"], d_pooled)
        d_heed = m["heed"] * (along - (m["heed"] * along).sum(0))
        g["attention"] = np.einsum("tb,tbh->h", d_heed, m["states"])
        d_states = m["heed"][:, :, None] * d_pooled + d_heed[:, :, None] * self.p["attention"]
        d_inputs = []
        for side, ds, xs in (("f", d_states[:, :, :HIDDEN], m["x"]), ("b", d_states[::-1, :, HIDDEN:], m["x"][::-1])):
            weights = self.p["state" + side]
            d_given, d_weights = np.empty((*xs.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(weights)
            carried = np.zeros_like(ds[0])
            for t in range(len(xs) - 1, -1, -1):
                state, before_new, keep, reset, new = m["kept"][side][t]
                dh = ds[t] + carried
                d_new = dh * (1 - keep) * (1 - new * new)
                d_given[t] = np.concatenate((dh * (state - new) * keep * (1 - keep), d_new * before_new * reset * (1 - reset), d_new), 1)
                d_before = d_given[t].copy()
                d_before[:, 2 * HIDDEN:] *= reset
                d_weights += state.T @ d_before
                carried = dh * keep + d_before @ weights.T
            g["state" + side], g["bias" + side] = d_weights, d_given.sum((0, 1))
            g["input" + side] = np.einsum("tbi,tbg->ig", xs, d_given)
            d_inputs.append(d_given @ self.p["input" + side].T)
        g["x"] = (d_inputs[0] + d_inputs[1][::-1]).transpose(1, 0, 2)
        return loss, g


def train(network: Network, vectors: Vectors, examples: Examples, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
    """Fit network and vectors together, by Adam over shuffled batches."""
    rnd = np.random.default_rng(5)
    owner = {k: part.p for part in (network, vectors) for k in part.p}
    mean, square = ({k: np.zeros_like(p[k]) for k, p in owner.items()} for _ in range(2))
    turn = 0
    for epoch in range(epochs):
        order = rnd.permutation(len(examples.toxic))
        for at in range(0, len(order), batch):
            turn += 1
            figures, filled, toxic, word, sizes, gram = examples.batch(order[at:at + batch])
            ends = np.cumsum(sizes)
            shown = ((rnd.random(len(word)) >= HIDDEN_WORDS) / (1 - HIDDEN_WORDS)).astype(np.float32)[:, None]
            x = np.concatenate((figures, np.zeros((*filled.shape, 2 * VECTOR_SIZE), np.float32)), 2)
            # The last word's end has to lie inside the grams.
            x[filled, FIGURES:] = shown * vectors.of(word, ends - sizes, ends, np.append(gram, 0))
            _, g = network.gradients(x, filled, toxic, np.ones(len(toxic), np.float32))
            g |= vectors.gradients(word, sizes, gram, shown * g.pop("x")[filled, FIGURES:])
            for k, p in owner.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                square[k] = 0.999 * square[k] + 0.001 * g[k] * g[k]
                step = rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.999 ** turn)) + 1e-7)
                if p is vectors.p:
                    step = VECTOR_RATE * step + VECTOR_DECAY * p[k]
                p[k] = (p[k] - step).astype(np.float32)


class ToxicityModel:
    """Evidence tables, vectors, network and calibration."""

    def __init__(self, evidence: Evidence | None, vectors: Vectors | None, network: Network | None, slope: float, offset: float):
        self.evidence, self.vectors, self.network, self.slope, self.offset = evidence, vectors, network, slope, offset

    def numbers(self) -> dict:
        """Everything that was learned, as arrays and numbers."""
        learned = {"words": self.evidence.words, "grams": self.evidence.grams, "vectors": self.vectors.p, "weights": self.network.p} if self.network else {}
        return {"slope": self.slope, "offset": self.offset, **learned}

    @classmethod
    def from_numbers(cls, slope: float, offset: float, words: np.ndarray | None = None, grams: np.ndarray | None = None,
                     vectors: dict | None = None, weights: dict | None = None) -> ToxicityModel:
        if weights is None:
            return cls(None, None, None, slope, offset)
        learned, network = Vectors(), Network(FIGURES + 2 * VECTOR_SIZE)
        learned.p, network.p = vectors, weights
        return cls(Evidence(Reader(), words, grams), learned, network, slope, offset)

    @staticmethod
    def highest(evidence: Evidence, vectors: Vectors, network: Network, texts: list[np.ndarray]) -> np.ndarray:
        """The highest window score of each text."""
        best = np.full(len(texts), -np.inf)
        for begin, chunk in in_chunks(texts, 400_000):
            of, *read = evidence.reader.read(chunk)
            inputs = np.concatenate((evidence.figures(*read), vectors.of(*read)), 1)
            x, filled, text = windows(inputs, np.bincount(of, minlength=len(chunk)))
            for at in range(0, len(x), SCORED_TOGETHER):
                part = slice(at, at + SCORED_TOGETHER)
                np.maximum.at(best, begin + text[part], network.forward(x[part], filled[part]))
        return best

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability that each text is toxic."""
        if self.network is None:
            return np.full(len(texts), self.offset)
        return 1 / (1 + np.exp(-(self.slope * self.highest(self.evidence, self.vectors, self.network, texts) + self.offset)))


def calibrate(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the scores, by Newton's method with a light pull to slope 1."""
    x, w = np.stack((score, np.ones_like(score)), 1), np.array([1.0, 0.0])
    pull, centre = np.diag([1.0, 0.1]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (y - p)) - pull @ (w - centre))
        w = w + np.clip(step, -2, 2)
    return max(float(w[0]), 0.05), float(w[1])


def fit_model(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """A model from labelled texts, of which ``toxic_share`` would be toxic in a plain sample.

    Inputs of one half of the texts come from evidence of the other half, so that the
    network doesn't learn to trust words that only its own examples hold.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(None, None, None, 0.0, float(toxic[0]) if len(toxic) else 0.0)
    reader, half = Reader(), np.arange(len(texts)) % 2
    sides = [Evidence.of(reader, [t for t, h in zip(texts, half) if h != side], toxic[half != side]) for side in (0, 1)]
    weight = np.where(toxic == 1, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    examples = Examples()
    for i, text in enumerate(texts):
        _, *read = reader.read([text])
        places = np.arange(len(read[0]))
        figures = sides[half[i]].figures(*read)
        x, filled, _ = windows(figures, np.array([len(places)]))
        # The window with most evidence stands for a toxic text; of a clean text, that one and another.
        strong = int(np.maximum(x, 0).sum((1, 2)).argmax())
        for at in {strong} if toxic[i] else {strong, i % len(x)}:
            examples.add(x[at], filled[at], places[at * STEP:at * STEP + WINDOW], read, toxic[i])
    vectors, network = Vectors(), Network(FIGURES + 2 * VECTOR_SIZE)
    train(network, vectors, examples, epochs=max(12, min(200, 60_000 // len(examples.toxic))))
    score = np.zeros(len(texts))
    for side in (0, 1):
        rows = np.flatnonzero(half == side)
        score[rows] = ToxicityModel.highest(sides[side], vectors, network, [texts[i] for i in rows])
    return ToxicityModel(Evidence.of(reader, texts, toxic), vectors, network, *calibrate(score, toxic, weight))


def held_out(doc_id):
    """One row in five by a checksum of its id; the model never sees the labels of these."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_toxic: int = 2000, sample_clean: int = 4000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), without the held-out rows.

    It learns from at most ``sample_toxic`` toxic and ``sample_clean`` clean documents, those
    with the smallest hashes of their ids. Labels that are null or of no document are left out. Without
    both kinds of label, every text gets the score of the one there is (0 without any).
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    part = [usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
            for label, most in ((1, sample_toxic), (0, sample_clean))]
    # A fixed order that separates neighbouring ids; ids may be texts.
    number = F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("doc_id"))
    shuffled = F.pmod(F.pmod(number, F.lit(1_000_003)) * 7919, F.lit(1_000_003))
    rows = (docs.select("doc_id", text_of(docs).cast("binary").alias("content")).join(F.broadcast(part[0].unionByName(part[1])), "doc_id")
            .select(shuffled.alias("order"), F.xxhash64("doc_id", "content").alias("tie"), F.col("toxic").cast("long").alias("toxic"), "content"))

    def fit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        read = sorted((row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), byte_cells(batch.column(3)))),
                      key=lambda row: row[:3])
        model = fit_model([row[3] for row in read], np.array([row[2] for row in read], np.int64), share)
        yield pa.record_batch([pa.array([pickle.dumps(model.numbers())], pa.binary())], names=["model"])

    # The sample goes to one task, which its bounds allow; only the model comes back to the driver.
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return ToxicityModel.from_numbers(**pickle.loads(fitted.model)) if fitted else fit_model([], np.zeros(0, np.int64), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each row of ``docs`` (doc_id, text): 0 to 1, higher for texts likelier toxic.

    Whole texts are read; null and empty ones get the score of a window without words.
    """
    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(byte_cells(batch.column(1))), pa.float64())], names=["doc_id", "score"])

    rows = docs.select("doc_id", text_of(docs).cast("binary").alias("content"))
    return rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose score reaches ``limit``."""
    def keep(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            clean = model.scores(byte_cells(batch.column(batch.num_columns - 1))) < limit
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(clean))

    return docs.select("*", text_of(docs).cast("binary").alias("content read")).mapInArrow(keep, docs.schema)
