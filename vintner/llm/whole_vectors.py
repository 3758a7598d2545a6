"""Vectors as whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Steps per unit of a component.
STEPS = 256


def whole_numbers(vector: Column, limit: float) -> Column:
    """``floor(256 * component)`` of every component, as array<long>.

    Null for vectors that are null or empty, hold null or non-finite components, or reach ``limit`` steps.
    """
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("double"))
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double") * STEPS) < limit))
    return F.when(F.coalesce(usable, F.lit(False)), steps.cast("array<long>"))


def matrices(lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and a matrix for each length among lists without nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.asarray(lists.value_lengths(), np.int64)
    flat, starts = np.asarray(lists.flatten()), np.cumsum(lengths) - lengths
    found = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        found.append((rows, flat[starts[rows][:, None] + np.arange(length)]))
    return found
