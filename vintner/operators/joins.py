"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every executor. Sides built from
# the ledger (one row per batch), the catalogue (one row per series) or the dimensions stay far
# below it; anything bigger falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows (counts at most ``limit + 1`` of them)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger sides stay shuffle-joinable.

    The count runs one small job on a side that is small by design (ledger, catalogue,
    dimensions, per-batch or per-geography summaries). Adaptive execution can still turn an
    unmarked side into a broadcast at runtime when its measured size allows.
    """
    if fits_broadcast(df, limit):
        return F.broadcast(df)
    return df
