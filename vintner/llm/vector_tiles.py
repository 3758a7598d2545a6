"""Compares a set of query vectors with all stored vectors in tiles of bounded size.

Stored vectors are packed into blocks inside the tasks that read them, and the blocks are dealt over
shards; queries are packed likewise and dealt over tiles. Every pair of a tile and a shard meets in one
task, which returns only the best few of the shard for each query. Shards and tiles have about the same
size whatever the number of vectors, and since blocks are dealt by number and not by key, vectors or ids
that repeat very often do not gather anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 4096


def usable(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows by vector length: pairs of row numbers and their vectors in double precision.

    Leaves out rows whose vector is null, empty, zero, or holds null or non-finite components.
    """
    rows = np.flatnonzero(~np.asarray(vectors.is_null()))
    kept = vectors.drop_null()
    lengths = np.asarray(kept.value_lengths(), np.int64)
    flat = kept.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        of = np.flatnonzero(lengths == length)
        matrix = flat[starts[of][:, None] + np.arange(length)]
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        groups.append((rows[of[good]], matrix[good]))
    return groups


def _is_usable(vector: Column) -> Column:
    """Whether ``usable`` keeps a vector."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))  # NaN counts as larger than infinity

    return F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _blocks(vectors: DataFrame, parts: int, other_parts: int, name: str, other: str) -> DataFrame:
    """Blocks of (id, vector) rows dealt over ``parts`` and repeated for each of ``other_parts``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, matrix in usable(batch.column(1)):
                for begin in range(0, len(rows), BLOCK_ROWS):
                    part = slice(begin, begin + BLOCK_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number % parts], pa.int32()), pa.array([matrix.shape[1]], pa.int32()),
                         pa.array([ids[rows[part]].astype("<i8").tobytes()]), pa.array([matrix[part].astype("<f8").tobytes()])],
                        [name, "width", "ids", "vectors"])
                    number += 1

    return vectors.mapInArrow(pack, f"{name} int, width int, ids binary, vectors binary").withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))


def _unpacked(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a table of blocks, by vector length."""
    found: dict[int, list] = {}
    for width, ids, vectors in zip(*(table.column(c).to_pylist() for c in ("width", "ids", "vectors"))):
        found.setdefault(width, []).append((np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, width)))
    return {w: (np.concatenate([i for i, _ in b]), np.concatenate([v for _, v in b])) for w, b in found.items()}


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def nearest(queries: DataFrame, vectors: DataFrame, search: Search, k: int, measure: str, kind: str,
            largest: bool, shard_rows: int = 16_384, tile_rows: int = 4_096) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``: query_id, rank, vec_id and the measure.

    Both frames have an integer id and an array column, in this order. ``search`` gets the ids and vectors
    of some queries and of a shard and returns query ids, ids and measures of at least the shard's ``k``
    best for each query; a query's own id is never among them. Ties go to the smaller id. Rows without a
    usable vector or id take no part; vectors are compared only with those of the same length. A repeated
    query id counts once, by its smallest usable vector; repeated stored rows each count.
    """
    key, vector = queries.columns
    once = queries.where(F.col(key).isNotNull() & _is_usable(F.col(vector))).groupBy(key).agg(F.min(vector).alias(vector))
    shards = max(1, -(-vectors.count() // shard_rows))
    tiles = max(1, -(-queries.count() // tile_rows))
    left = _blocks(once, tiles, shards, "tile", "shard")
    right = _blocks(vectors.where(F.col(vectors.columns[0]).isNotNull()), shards, tiles, "shard", "tile")

    def compare(some: pa.Table, stored: pa.Table) -> pa.Table:
        ours, theirs, found = _unpacked(some), _unpacked(stored), []
        for width in ours.keys() & theirs.keys():
            found.append(search(*ours[width], *theirs[width]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        types = [pa.int64(), pa.int64(), {"double": pa.float64(), "int": pa.int32()}[kind]]
        return pa.table([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types)],
                        ["query_id", "vec_id", measure])

    best = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInArrow(
        compare, f"query_id long, vec_id long, {measure} {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc(measure) if largest else F.asc(measure), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", measure)
