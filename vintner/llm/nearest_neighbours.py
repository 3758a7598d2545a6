"""Nearest neighbours by cosine, as a block matrix join with bounded rounding errors.

Unit vectors are rounded to 8-bit integers. The product of a block of queries and a block of stored
vectors in these integers gives every cosine with a known error bound, so most pairs can be ruled out:
those whose highest possible cosine lies below the k-th lowest possible one. Only the rest is computed in
double precision and merged into a heap per query. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame

from vintner.llm.vector_tiles import nearest

CANDIDATE_ROWS = 2_048

# Beyond any rounding error of double-precision sums of products of unit vectors.
SLACK = 1e-9


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Integer codes of the unit vectors, the codes' scale and length, and the length of the error."""
    unit = vectors / lengths(vectors)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    near = codes * scale[:, None]
    return codes.astype(np.int8), scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, safe from overflow; equal vectors have equal lengths wherever they stand."""
    top = np.abs(vectors).max(axis=1)
    return top * np.sqrt(((vectors / top[:, None]) ** 2).sum(axis=1))


def search_block(k: int):
    """A search of some queries in a shard for the ``k`` largest cosines."""
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        # Products of 8-bit codes sum exactly in single precision up to 1040 components.
        exact = np.float32 if queries.shape[1] <= 1040 else np.float64
        codes, scale, _, error = quantised(queries)
        unit = queries / lengths(queries)[:, None]
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        for begin in range(0, len(ids), CANDIDATE_ROWS):
            own, stored = ids[begin:begin + CANDIDATE_ROWS], vectors[begin:begin + CANDIDATE_ROWS]
            codes_b, scale_b, length_b, error_b = quantised(stored)
            unit_b = stored / lengths(stored)[:, None]
            for first in range(0, len(query_ids), 512):
                part = slice(first, first + 512)
                about = (codes[part].astype(exact) @ codes_b.astype(exact).T) * scale[part, None] * scale_b
                bound = error_b + error[part, None] * length_b + SLACK
                same = query_ids[part, None] == own
                lowest = np.where(same, -np.inf, about - bound)
                floor = np.partition(lowest, -k, axis=1)[:, -k] if len(own) > k else np.full(len(lowest), -np.inf)
                for i, heap in enumerate(heaps[part]):
                    least = max(floor[i], heap[0][0] - SLACK if len(heap) == k else -np.inf)
                    rest = np.flatnonzero((about[i] + bound[i] >= least) & ~same[i])
                    cosines = (unit[first + i] * unit_b[rest]).sum(axis=1)
                    best = np.lexsort((own[rest], -cosines))[:k]
                    for score, vec in zip(cosines[best].tolist(), own[rest[best]].tolist()):
                        if len(heap) < k:
                            heapq.heappush(heap, (score, -vec))
                        else:
                            heapq.heappushpop(heap, (score, -vec))
        found = [(q, -v, s) for q, heap in zip(query_ids.tolist(), heaps) for s, v in heap]
        return tuple(np.array(c) for c in zip(*found)) if found else (np.empty(0),) * 3

    return search


def nearest_by_cosine(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` stored vectors with the largest cosine to each query: query_id, rank, vec_id, score.

    See ``vector_tiles.nearest`` for ties, repeated ids and unusable vectors.
    """
    return nearest(queries, vectors, search_block(k), k, "score", "double", largest=True)
