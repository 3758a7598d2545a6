"""Hard negatives: rows of another label that score high against an anchor, but safely below its positives.

Each positive of an anchor allows negatives in a window of scores below its own, and the windows of one anchor overlap.
So the upper limits of the windows cut the scores into disjoint slots. Tasks keep the best few rows per slot, which
merge across tasks, and going through the slots from the lowest up gives the best few below every limit at
once. What lies under a window's lower limit goes at the end: no better row can have been left out for it.

Scores are inner products of vectors in whole numbers (``whole_vectors``), so they are the same in any order of
computing. Anchors and rows meet in tiles of bounded size. Rows are dealt by a hash of their id, so labels or vectors
that are very common gather nowhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintner.llm.links import stored
from vintner.llm.whole_vectors import matrices, whole_numbers

# Whole numbers beyond this count as non-finite, so that scores of 256 components, in percent, fit 64 bits.
LIMIT = 2.0 ** 24

# Anchors and rows that meet in one task.
TILE_ANCHORS = 65_536
SHARD_ROWS = 262_144

# Scores held at once.
BLOCK_ANCHORS, BLOCK_ROWS = 512, 8_192


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, exactly, in the fastest type that holds every partial sum."""
    most = anchors.shape[1] * int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0))
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def first_of(k: int, groups: list[np.ndarray], score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions of each group's ``k`` highest scores, highest first, ties by smaller id."""
    order = np.lexsort((ids, -score, *groups[::-1]))
    new = np.ones(len(order), bool)
    new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def best_per_slot(score: np.ndarray, allowed: np.ndarray, limits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Anchor position, slot, row position of the ``k`` best allowed rows per anchor and slot.

    ``limits`` holds each anchor's upper limits, falling; slot j has the scores up to limit j and above limit j + 1.
    """
    lowest = limits[:, -1:]
    none = -np.inf if score.dtype.kind == "f" else np.iinfo(score.dtype).min
    below = np.where(allowed & (score <= lowest), score, none)
    # Most rows fall into the last slot; of them only those that reach its k-th best are looked at.
    least = np.partition(below, -k, axis=1)[:, -k, None] if score.shape[1] > k else none
    anchor, row = np.nonzero(allowed & (score <= limits[:, :1]) & ((score > lowest) | (below >= least)))
    found = score[anchor, row]
    slot = (limits[anchor] >= found[:, None]).sum(axis=1) - 1
    kept = first_of(k, [anchor, slot], found, ids[row])
    return anchor[kept], slot[kept], row[kept]


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and slot among those of the same label or of others: anchor_id, slot, id, score.

    ``anchors`` has (id, label, vector, limits), ``rows`` (id, label, vector).
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    stored_rows = rows.count()
    shards = max(-(-stored_rows // SHARD_ROWS), min(2 * parallel, -(-stored_rows // BLOCK_ROWS)), 1)
    tiles = max(1, -(-anchors.count() // TILE_ANCHORS))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = anchors.withColumn("tile", dealt(tiles)).withColumn("shard", every(shards))
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns)).withColumn("shard", dealt(shards)).withColumn("tile", every(tiles))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and others.num_rows:
            ids, labels = (others.column(c).to_numpy() for c in ("id", "label"))
            own_ids, own_labels = (some.column(c).to_numpy() for c in ("id", "label"))
            limits = np.asarray(some.column("limits").combine_chunks().flatten()).reshape(some.num_rows, -1)
            by_width = {m.shape[1]: (at, m) for at, m in matrices(others.column("vector"))}
            for at, matrix in matrices(some.column("vector")):
                theirs, vectors = by_width.get(matrix.shape[1], (np.empty(0, int), matrix[:0]))
                for a in range(0, len(at), BLOCK_ANCHORS):
                    ours = at[a:a + BLOCK_ANCHORS]
                    for b in range(0, len(theirs), BLOCK_ROWS):
                        block = theirs[b:b + BLOCK_ROWS]
                        score = scores(matrix[a:a + BLOCK_ANCHORS], vectors[b:b + BLOCK_ROWS])
                        allowed = (own_labels[ours, None] == labels[block]) == same_label
                        allowed &= own_ids[ours, None] != ids[block]
                        anchor, slot, row = best_per_slot(score, allowed, limits[ours], ids[block], k)
                        found.append((own_ids[ours[anchor]], slot, ids[block[row]], score[anchor, row].astype(np.int64)))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        if found:
            best = first_of(k, columns[:2], columns[3], columns[2])
            columns = [c[best] for c in columns]
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])

    found = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInArrow(
        compare, "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _merge_slots(k: int, lowest: int):
    """Answers all windows of each anchor from its slots, the lowest slot first."""
    def merge(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                slots: dict[int, list] = {}
                for entry in row["slots"]:  # those of the limits repeated to fill up belong to the last positive
                    slots.setdefault(min(entry["slot"], len(row["positives"]) - 1), []).append((-entry["score"], entry["id"]))
                best: list[tuple[int, int]] = []
                for slot in range(len(row["positives"]) - 1, -1, -1):
                    best = sorted(best + slots.get(slot, []))[:k]
                    positive = row["positives"][slot]
                    inside = [(-s, i) for s, i in best if -s * 100 >= lowest * positive["score"]]
                    found += [(row["anchor_id"], positive["id"], rank, i, positive["score"], s)
                              for rank, (s, i) in enumerate(inside, 1)]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return merge


def hard_negatives(rows: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in the positive's window of scores.

    ``rows`` has an integer id, an integer label and an array, in this order; ``anchor_ids`` has the ids of those to use as
    anchors. An anchor's positives are its ``positives`` best other rows of the same label. A negative has another label
    and from ``lowest`` to ``highest`` percent of the positive's score. Higher scores come first, ties by smaller id.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, a null label or an unusable vector take no part, and vectors are compared only with those of the
    same length. A repeated id counts once, by its smallest label and vector. A positive with a negative score has
    no window and so no negatives.
    """
    key, label, vector = (F.col(f"`{c}`") for c in rows.columns)
    usable = rows.select(key.alias("id"), label.cast("long").alias("label"),
                         whole_numbers(vector, LIMIT).cast("array<int>").alias("vector")).dropna()
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector"), "whole-vectors")
    anchors = usable.join(anchor_ids.select(F.col(f"`{anchor_ids.columns[0]}`").alias("id")).distinct(), "id", "left_semi")

    top = F.array(F.lit(2 ** 63 - 1))
    best = _best_rows(anchors.withColumn("limits", top), usable, True, positives).where("score >= 0")
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))), lambda p: F.struct(p["id"], p["score"]))
    chosen = stored(best.groupBy(F.col("anchor_id").alias("id")).agg(ranked.alias("positives")), "positives")
    # Anchors with fewer positives repeat their lowest limit, so that all have as many slots.
    limit = F.expr(f"transform(positives, p -> p.score * {int(highest)} div 100)")
    padded = F.slice(F.concat(limit, F.array_repeat(F.element_at(limit, -1), positives)), 1, positives)
    found = _best_rows(anchors.join(chosen.select("id", padded.alias("limits")), "id"), usable, False, negatives)
    slots = found.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "id", "score")).alias("slots"))
    return slots.join(chosen.withColumnRenamed("id", "anchor_id"), "anchor_id").select("anchor_id", "slots", "positives").mapInArrow(
        _merge_slots(negatives, lowest),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
