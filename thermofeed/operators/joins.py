"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofeed.session import ensure_checkpointing

# A side with at most this many rows is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast only if it has at most ``max_rows`` rows.

    Beyond the bound it is returned unmarked and the join falls back to a
    shuffle join that adaptive execution may still re-plan at run time.
    """
    small = materialize(df)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its size allows."""
    return big.join(checked_small(small, max_rows), on=on, how=how)
