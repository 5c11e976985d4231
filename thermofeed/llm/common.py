"""What the corpus operators share: row keys, stored intermediate tables, Arrow cells, bit filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: the space and the bytes 0x09 to 0x0D.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

MIX_A, MIX_B, MIX_C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The text of a row; a null text counts as empty."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """A 64-bit key of a document row, from its id and text: equal rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks of one step.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit names into one, order mattering."""
    x = a * MIX_A
    x += b * MIX_B
    x ^= x >> np.uint64(32)
    x *= MIX_C
    x ^= x >> np.uint64(29)
    return x


def byte_cells(column) -> list[np.ndarray]:
    """Views of the cells of an Arrow binary column without nulls, one byte array each."""
    import pyarrow as pa

    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return [content[b:e] for b, e in zip(ends[:-1].tolist(), ends[1:].tolist())]


class BitFilter:
    """A set of 64-bit keys as a bit array of fixed size.

    It may hold keys that were never added, never the reverse, so it only
    thins rows out ahead of an exact join or count. Its size is a parameter and
    does not grow with the data, which bounds what is sent to the tasks.
    """

    def __init__(self, bits: np.ndarray, log2_bits: int):
        self.bits, self.mask = bits, np.uint64(2 ** log2_bits - 1)

    @classmethod
    def of(cls, keys: DataFrame, column: str, log2_bits: int = 26) -> BitFilter:
        position = F.col(column).bitwiseAND(F.lit(2 ** log2_bits - 1))
        rows = (keys.select(F.shiftright(position, 15).alias("block"), position.bitwiseAND(F.lit(32767)).alias("bit"))
                .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator())
        bits = np.zeros(2 ** log2_bits // 8, dtype=np.uint8)
        for block, chunk in rows:
            bits[block * 4096:(block + 1) * 4096] = np.frombuffer(bytes(chunk), dtype=np.uint8)
        return cls(bits, log2_bits)

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], dtype=np.int64).view(np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.mask
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
