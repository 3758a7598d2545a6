"""Versioned points: committed rows, per-point version history, latest versions and vintages.

A *point* is one (vector_id, ref_period). Every load batch that lands a point adds a *version*.
The version history is clustered once by series, and every per-point question (latest version,
change detection, vintages, revision log) is a window over that clustering, so the landed history
is shuffled exactly once however many of these are asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import row_hash, same_figure
from vintner.operators.joins import broadcast_if_small

POINT = ["vector_id", "ref_period"]
SUCCEEDED = "succeeded"


def committed_batch_ids(ledger: DataFrame) -> DataFrame:
    """Batch ids whose ledger status is exactly ``succeeded`` (the latest status row wins)."""
    return effective_ledger(ledger).where(F.col("status") == F.lit(SUCCEEDED)).select("batch_id")


def effective_ledger(ledger: DataFrame) -> DataFrame:
    """One row per batch: when a ledger holds several status rows for a batch (a ``running``
    row followed by its outcome), the last recorded one counts.

    Ledgers without a ``recorded_at`` column hold one row per batch already.
    """
    if "recorded_at" not in ledger.columns:
        return ledger
    w = Window.partitionBy("batch_id").orderBy(F.col("recorded_at").desc())
    return ledger.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "recorded_at")


# Rows of the history that one task sorts: about 100 MB of memory.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Landed:
    """What a batch landed: its number of rows, and whether it may hold a point twice."""

    rows: int
    repeats: bool


def sound_batches(observations: DataFrame, ledger: DataFrame, known: dict[int, Landed] | None = None) -> dict[int, Landed]:
    """Committed batches that hold rows and kept their key, with what each landed.

    A batch is committed when the ledger says ``succeeded``. One that holds two differing rows for one point broke its
    key and does not count, as a failed load would not. Only batches that may hold a point twice are compared row by
    row. The result has one number per ledger entry, by which later reads of the history choose their rows. ``known`` is
    what ``landed_batches`` gave for all batches, where that was asked already.
    """
    committed = [r["batch_id"] for r in committed_batch_ids(ledger).distinct().collect()]
    landed = observations.where(F.col("batch_id").isin(committed))
    found = landed_batches(landed) if known is None else {b: known[b] for b in committed if b in known}
    if doubtful := [batch for batch, held in found.items() if held.repeats]:
        key = ["batch_id", *POINT]
        rows = landed.where(F.col("batch_id").isin(doubtful))
        copies = differing_copies(rows.repartition(tasks_for(rows, found, doubtful), *key), key)
        for row in copies.select("batch_id").distinct().collect():
            del found[row["batch_id"]]
    return found


def intact_batches(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids of committed batches that hold rows and kept their key: those that ``committed_rows`` returns."""
    return observations.sparkSession.createDataFrame([(b,) for b in sound_batches(observations, ledger)], "batch_id bigint")


def landed_batches(observations: DataFrame) -> dict[int, Landed]:
    """What every batch of the given rows landed: one entry per batch."""
    return {r["batch_id"]: Landed(r["rows"], r["repeats"]) for r in batch_repeats(observations).collect()}


def batch_repeats(observations: DataFrame) -> DataFrame:
    """Every landed batch with its ``rows``, and ``repeats``: false only where it surely holds each point once.

    Spells of 28 days are noted as bits, so the rows of a series in a batch shrink to a few before they are shuffled. First
    days of months never share a spell. Fewer bits than rows mean that a spell is there twice, with the same day or another.
    """
    spell = F.expr("floor(unix_date(ref_period) / 28D)")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(spell, F.lit(64)).cast("int"))
    spells = observations.groupBy("batch_id", "vector_id", F.floor(spell / 64).alias("_span")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_bits"))
    return spells.groupBy("batch_id").agg(
        F.sum("_rows").alias("rows"), F.max(F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0))).alias("repeats"))


def differing_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by rows that differ in any other column, NULLs compared as values; the rows come clustered by key."""
    others = [c for c in rows.columns if c not in key]
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.min(c).eqNullSafe(F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
    return rows.groupBy(*key).agg(differs.alias("_differs")).where("_differs").drop("_differs")


def committed_rows(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed rows of committed batches that kept their key (see ``sound_batches``), exact repeats once."""
    return rows_of(observations, sound_batches(observations, ledger))


def committed_history(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of ``committed_rows``, clustered by series for ``point_versions``."""
    batches = sound_batches(observations, ledger)
    return by_series(rows_of(observations, batches), batches)


def tasks_for(rows: DataFrame, batches: dict[int, Landed], chosen: Iterable[int]) -> int:
    """Over how many tasks to deal the rows of the ``chosen`` batches.

    The history compresses so well that a partition of the usual size in bytes holds far more rows than a task can sort or
    compare in memory, so their number decides.
    """
    tasks = math.ceil(sum(batches[batch].rows for batch in chosen) / ROWS_PER_TASK)
    return max(tasks, rows.sparkSession.sparkContext.defaultParallelism)


def by_series(rows: DataFrame, batches: dict[int, Landed]) -> DataFrame:
    """Rows of the given batches clustered by series, over as many tasks as their number asks for."""
    return rows.repartition(tasks_for(rows, batches, batches), "vector_id")


def rows_of(observations: DataFrame, batches: dict[int, Landed]) -> DataFrame:
    """The rows of the given batches, exact repeats once; only batches that may repeat rows are shuffled for that."""
    once = observations.where(F.col("batch_id").isin([b for b, held in batches.items() if not held.repeats]))
    repeated = [b for b, held in batches.items() if held.repeats]
    if not repeated:
        return once
    copies = observations.where(F.col("batch_id").isin(repeated))
    return once.unionByName(copies.repartition(tasks_for(copies, batches, repeated), "batch_id", *POINT).distinct())


def point_versions(committed: DataFrame) -> DataFrame:
    """The committed versions of every point that changed it, and its latest one, in batch order.

    Versions in between repeat the one before them and are left out, before anything is derived from them. Rows that are
    clustered by series (see ``committed_history``) stay so: a series holds its months times its batches at most, and what
    follows per point or series needs no other shuffle.

    Added columns:

    - ``row_hash``: change hash of the version
    - ``prev_value``: the preceding version's value (NULL for the first)
    - ``changed``: the hash differs from the preceding version's (never true for the first)
    - ``starts_vintage``: first version or ``changed``
    - ``first_batch``: batch of the point's first version
    - ``vintage_batch`` / ``vintage_release_time``: batch and release time of the version that
      started the vintage this version belongs to
    - ``prior_vintage_release_time``: release time of the version that started the previous vintage
    - ``is_latest``: no later version exists
    """
    w = Window.partitionBy(*POINT).orderBy("batch_id")
    upto_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = w.rowsBetween(Window.unboundedPreceding, -1)
    later = F.col("_prev_batch").isNotNull()
    tracked = (
        committed
        .withColumn("_prev_batch", F.lag("batch_id").over(w))
        .withColumn("prev_value", F.lag("value").over(w))
        .withColumn("_prev_status", F.lag("status_code").over(w))
        .withColumn("_prev_symbol", F.lag("symbol_code").over(w))
        .withColumn("is_latest", F.lead("batch_id").over(w).isNull())
        .withColumn("changed", later & ~(
            same_figure("value", "prev_value") & F.col("status_code").eqNullSafe(F.col("_prev_status"))
            & F.col("symbol_code").eqNullSafe(F.col("_prev_symbol"))))
        .withColumn("starts_vintage", ~later | F.col("changed"))
        .drop("_prev_batch", "_prev_status", "_prev_symbol")
        .where(F.col("starts_vintage") | F.col("is_latest"))
    )
    start = F.when(F.col("starts_vintage"), F.struct(F.col("batch_id").alias("b"), F.col("release_time").alias("t")))
    return (
        tracked
        .withColumn("first_batch", F.first("batch_id").over(upto_here))
        .withColumn("_vintage", F.last(start, ignorenulls=True).over(upto_here))
        .withColumn("_prior", F.last(start, ignorenulls=True).over(before_here))
        .withColumn("vintage_batch", F.col("_vintage.b"))
        .withColumn("vintage_release_time", F.col("_vintage.t"))
        .withColumn("prior_vintage_release_time", F.col("_prior.t"))
        .drop("_vintage", "_prior")
        .withColumn("row_hash", row_hash())
    )


LATEST_VERSION_COLUMNS = [
    "vector_id", "ref_period", "batch_id", "value", "status_code", "symbol_code", "release_time", "row_hash",
]


def latest_version(versions: DataFrame) -> DataFrame:
    """The version of the highest committed batch per point, even when its value is NULL."""
    return versions.where("is_latest").select(*LATEST_VERSION_COLUMNS)


def vintages(versions: DataFrame) -> DataFrame:
    """Maximal runs of equal-hash consecutive versions; A, B, A gives three vintages.

    ``valid_to_batch`` is the batch that started the next vintage, NULL for the current one.
    """
    w = Window.partitionBy(*POINT).orderBy("batch_id")
    return (
        versions.where("starts_vintage")
        .withColumn("valid_to_batch", F.lead("batch_id").over(w))
        .select(
            "vector_id", "ref_period", F.col("batch_id").alias("valid_from_batch"), "valid_to_batch",
            "value", "status_code", "symbol_code", "release_time",
        )
    )


def snapshot_as_of(committed: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Each point as known at ``as_of``: only committed batches finished by then count."""
    known = broadcast_if_small(
        effective_ledger(ledger).where(F.col("finished_at") <= F.lit(as_of).cast("timestamp")).select("batch_id")
    )
    w = Window.partitionBy(*POINT).orderBy(F.col("batch_id").desc())
    return (
        committed.join(known, "batch_id", "left_semi")
        .withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select("vector_id", "ref_period", "batch_id", "value", "status_code", "symbol_code", "release_time")
    )
