"""Byte-level BPE: texts to token ids and back, in time linear in the text.

A rank file lists the tokens as bytes; merging bytes by ascending rank defines the encoding of
a piece of text. No merge is carried out here. Of all ways to cut a piece into tokens, the
merges produce the only one in which every two neighbours are *compatible*: encoding the
two together gives these two again. So the longest token is tried first at each place, and a
token that fits no neighbour gives way to the next shorter one. A place that turned out to lead nowhere is
never entered again, which keeps the search linear. The longest match at a place comes from an
Aho-Corasick automaton over the bytes, each written as the Latin-1 character of that number.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame

from .common import text_of

# How the rank files' tokenizer cuts a text before it encodes each piece on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces, and pairs of tokens, that a task remembers before it starts afresh.
REMEMBERED = 300_000
# Bytes of tokens handed on at a time.
TOGETHER = 8_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``<token in base64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """The two tokens whose merge completes ``token``; None if merging its bytes never gives it."""
    parts, last = [token[i:i + 1] for i in range(len(token))], None
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) + 256), i) for i in range(len(parts) - 1))
        if parts[at] + parts[at + 1] not in ranks:
            return None
        last = ranks[parts[at]], ranks[parts[at + 1]]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return last


class Vocabulary:
    """The tokens of a rank file, how each was merged, and the encoder built from both.

    Every single byte has to be a token, and a token's rank has to exceed those of its halves,
    as in every vocabulary that was learned by merging.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.pattern = ranks, pattern
        merges = ((rank, last_merge(token, ranks)) for token, rank in ranks.items() if len(token) > 1)
        self.halves = {rank: halves for rank, halves in merges if halves}
        if any(max(halves) >= rank for rank, halves in self.halves.items()):
            raise ValueError("a token ranks before what it is merged from")


class Encoder(dict):
    """The encoder of one task: a dictionary of pieces and their ids, packed, which fills itself."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        super().__init__()
        self.ranks, self.halves = vocabulary.ranks, vocabulary.halves
        self.content = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.cut = regex.compile(vocabulary.pattern)
        self.seen: dict[tuple[int, int], bool] = {}
        # Tokens that merging never gives only stand for whole pieces.
        self.merged = {token.decode("latin-1"): rank for token, rank in self.ranks.items() if len(token) == 1 or rank in self.halves}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.merged.items():
            self.automaton.add_word(token, rank)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.cut.findall(text)))

    def __missing__(self, piece: str) -> bytes:
        content = piece.encode("utf-8")
        ids = [self.ranks[content]] if content in self.ranks else self.tokens(content.decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(content) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def tokens(self, piece: str) -> list[int]:
        """The ids that merging the bytes of ``piece``, given in Latin-1, would end in."""
        path: list[int] = []
        barren = set()  # places from which no path leads to the end
        at = size = 0
        while at < len(piece):
            # No token that starts here is longer than what the automaton can follow.
            size = size or self.automaton.longest_prefix(piece[at:at + self.longest])
            while size:
                token = self.merged.get(piece[at:at + size])
                if token is not None and at + size not in barren and (not path or self.compatible(path[-1], token)):
                    break
                size -= 1
            if size:
                path.append(token)
                at, size = at + size, 0
                continue
            barren.add(at)
            while not size:
                size = len(self.content[path.pop()])
                at, size = at - size, size - 1
                if not size:
                    barren.add(at)
        return path

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens together ends in these two."""
        answer = self.seen.get((left, right))
        if answer is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            answer = self.seen[left, right] = self._stay_apart(left, right)
        return answer

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undoes the merges of both tokens, last one first: that of higher rank, or the right one of two equal ones. The
        # pieces then at the seam must not have merged with each other before the merge just undone.
        limit = None
        while True:
            across = self.ranks.get(self.content[left] + self.content[right])
            if across is not None and (limit is None or across < limit):
                return False
            if left in self.halves and (left > right or right not in self.halves):
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            else:
                return True


def _in_parts(rows: Iterator[tuple], names: list[str], types: list) -> Iterator:
    """Arrow batches of about ``TOGETHER`` bytes from rows whose last cell holds most of them."""
    import pyarrow as pa

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= TOGETHER:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, tokens) of each row of ``docs`` (doc_id, text): token ids as little-endian unsigned 32-bit numbers.

    Whole texts are encoded; null and empty ones have no tokens. Special tokens are ordinary
    text. Letters and digits newer than Unicode 16 count as the installed ``regex`` classes them.
    """
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = Encoder(vocabulary)
        for batch in batches:
            ids, texts = batch.columns
            rows = ((i.as_py(), encoder.encode(t.as_py())) for i, t in zip(ids, texts))
            yield from _in_parts(rows, ["doc_id", "tokens"], [ids.type, pa.binary()])

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens binary")


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of ``encode_texts`` with ``content``, the bytes that the tokens stand for; without tokens there are none."""
    content = {rank: token for token, rank in vocabulary.ranks.items()}

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids, tokens = batch.columns
            cells = ((i.as_py(), t.as_py() or b"") for i, t in zip(ids, tokens))
            rows = ((i, t, b"".join(map(content.__getitem__, memoryview(t).cast("I")))) for i, t in cells)
            yield from _in_parts(rows, ["doc_id", "tokens", "content"], [ids.type, pa.binary(), pa.binary()])

    return encoded.select("doc_id", "tokens").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens binary, content binary")
