"""Exact search for the nearest binary codes by Hamming distance, with several hash tables.

A code is cut into segments of 16 bits, each with a table from segment value to codes. A code within
distance d of the query differs by few bits in at least one segment, so looking up all segment values
within a small radius finds it. The search grows the radius of one segment at a time and verifies what it
newly finds. With the first j of m segments at radius r and the others at r - 1, every code within
m * r + j - 1 has been found; the search of a query ends once its k-th verified distance lies within that.

Equal codes are searched once and stand for their smallest ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from vintner.llm.vector_tiles import nearest

SEGMENT = 16


@lru_cache(maxsize=1)
def _flips() -> list[np.ndarray]:
    """All segment-wide masks by the number of bits that they flip."""
    masks = np.arange(1 << SEGMENT, dtype=np.int64)
    bits = np.bitwise_count(masks)
    return [masks[bits == r] for r in range(SEGMENT + 1)]


def sign_codes(vectors: np.ndarray) -> np.ndarray:
    """Binary codes of vectors, one bit per component (set if positive), as rows of 16-bit segments."""
    bits = np.packbits(vectors > 0, axis=1)
    padded = np.zeros((len(bits), -(-bits.shape[1] // 2) * 2), np.uint8)
    padded[:, :bits.shape[1]] = bits
    return padded.view(np.uint16)


class SegmentIndex:
    """Distinct codes with a table for each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        counts = [np.bincount(column, minlength=1 << SEGMENT) for column in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(c)]) for c in counts]

    def within(self, segment: int, values: np.ndarray) -> np.ndarray:
        """The codes with one of these values in a segment."""
        first, last = self.starts[segment][values], self.starts[segment][values + 1]
        some = last > first
        first, sizes = first[some], (last - first)[some]
        if not len(first):
            return first
        places = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return self.order[places, segment]

    def search(self, code: np.ndarray, sizes: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codes that together stand for ``wanted`` rows, and all as near as the last; distances."""
        segments = len(code)
        seen = np.zeros(len(self.codes), bool)
        at_distance = np.zeros(segments * SEGMENT + 1, np.int64)
        found, distances = [], []
        for radius in range(SEGMENT + 1):
            for segment in range(segments):
                new = self.within(segment, int(code[segment]) ^ _flips()[radius])
                new = np.unique(new[~seen[new]])
                seen[new] = True
                distance = np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)
                np.add.at(at_distance, distance, sizes[new])
                found.append(new)
                distances.append(distance)
                proven = segments * radius + segment
                if at_distance[:proven + 1].sum() >= wanted:
                    break
            else:
                continue
            break
        found, distances = np.concatenate(found), np.concatenate(distances)
        reach = np.searchsorted(np.cumsum(at_distance), wanted)
        near = distances <= reach
        return found[near], distances[near]


def search_codes(k: int):
    """A search of some queries in a shard for the ``k`` smallest distances between sign codes."""
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        codes, group = np.unique(sign_codes(vectors[by_id]), axis=0, return_inverse=True)
        members = np.argsort(group.ravel(), kind="stable")  # by code, then id
        sizes = np.bincount(group.ravel(), minlength=len(codes))
        starts = np.cumsum(sizes) - sizes
        index = SegmentIndex(codes)
        asked, which = np.unique(sign_codes(queries), axis=0, return_inverse=True)
        found = []
        for number, code in enumerate(asked):
            same = query_ids[which.ravel() == number]
            # One more than wanted: a query's own row is among them. Its id may repeat, hence the widening.
            wanted = k + 1
            while True:
                near, distance = index.search(code, sizes, wanted)
                rows = [(d, i) for c, d in zip(near.tolist(), distance.tolist())
                        for i in ids[by_id[members[starts[c]:starts[c] + min(sizes[c], wanted)]]].tolist()]
                rows.sort()
                short = [q for q in same.tolist() if sum(i != q for _, i in rows[:wanted]) < min(k, (ids != q).sum())]
                if not short:
                    break
                wanted *= 2
            for q in same.tolist():
                found += [(q, i, d) for d, i in [r for r in rows[:wanted] if r[1] != q][:k]]
        return tuple(np.array(c) for c in zip(*found)) if found else (np.empty(0),) * 3

    return search


def nearest_codes(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` stored vectors whose sign codes are nearest to each query's: query_id, rank, vec_id, distance.

    See ``vector_tiles.nearest`` for ties, repeated ids and unusable vectors.
    """
    return nearest(queries, vectors, search_codes(k), k, "distance", "int", largest=False, shard_rows=65_536)
