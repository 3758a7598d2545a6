"""Cuts Arrow batches so that few texts at a time are held as Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

# Bytes of a slice. A batch has a fixed number of rows, so its size follows the length of the texts.
SLICE_BYTES = 8_000_000

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slices(batches: Iterable[Batch], size: int = SLICE_BYTES) -> Iterator[Batch]:
    """All rows of the batches in order, in slices of about ``size`` bytes; a longer row is a slice of its own."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
