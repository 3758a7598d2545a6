"""Withdraws a committed batch that proves bad after loading, as if it had failed."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.columns import date_key, date_key_to_month, is_month_start
from vintner.operators.changes import DIMENSION_KEYS, FACT_COLUMNS, FACT_KEY, catalogue_keys
from vintner.operators.dimensions import month_spine
from vintner.operators.joins import broadcast_if_small
from vintner.operators.versions import POINT, SUCCEEDED, by_series, rows_of, sound_batches
from vintner.plans.load import Warehouse
from vintner.plans.warehouse import Star, point_changes, replayed_fact, replayed_revisions

RETRACTION_SCHEMA = (
    "vector_id bigint, date_key int, action string, old_value double, new_value double, old_first_batch bigint, "
    "new_first_batch bigint, old_last_batch bigint, new_last_batch bigint"
)

# Points of a batch that are sent to every task, about 40 MB; more are joined by a shuffle.
BROADCAST_POINTS = 500_000


def retract_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Mark a succeeded batch as failed and restore fact, revision log and month dimension without it.

    Only the points that the batch brought in or changed are replayed, from their versions in the remaining batches; all
    other facts and revisions are copied. Values that later batches landed again survive, credited to those batches. The landed
    rows stay stored. The new tables become current with the ledger event that marks the batch, so a retraction
    that stops half-way changes nothing and can be repeated.

    Returns, and keeps under ``retractions``, one row per fact that changed or went. There are none, and nothing changes,
    when the batch is not a succeeded one.
    """
    spark = wh.spark
    ledger = wh.ledger()
    entry = ledger.where((F.col("batch_id") == batch_id) & (F.col("status") == SUCCEEDED)).first()
    if entry is None:
        return spark.createDataFrame([], RETRACTION_SCHEMA)
    base = time.time_ns()
    before, landed = wh.star(), wh.observations()
    remaining = ledger.where(F.col("batch_id") != batch_id)
    intact = sound_batches(landed, remaining)
    remaining = remaining.where(F.col("batch_id").isin(list(intact)))

    _credited(before, landed, batch_id).write.parquet(wh.path(f"staging/touched_of={base}"))
    touched = spark.read.parquet(wh.path(f"staging/touched_of={base}"))
    points = touched.select("vector_id", date_key_to_month("date_key").alias("ref_period"))
    versions = by_series(rows_of(landed.join(broadcast_if_small(points, BROADCAST_POINTS), POINT, "left_semi"), intact), intact)
    # A series that has left the catalogue keeps its facts, so it keeps their dimension keys too.
    listed = catalogue_keys(before.catalogue, before.dim_geography, before.dim_indicator, before.dim_industry)
    unlisted = before.fact.select("vector_id", *DIMENSION_KEYS).join(listed, "vector_id", "left_anti").dropDuplicates(["vector_id"])
    point_changes(versions, listed.unionByName(unlisted)).write.parquet(wh.path(f"staging/replayed_of={base}"))
    replayed = spark.read.parquet(wh.path(f"staging/replayed_of={base}"))

    spans = landed.groupBy("batch_id").agg(F.array(F.min("ref_period"), F.max("ref_period")).alias("span")).join(
        remaining, "batch_id", "left_semi")
    wh.write_base(base, replace(
        before, dim_date=month_spine(spans.select(F.explode("span").alias("ref_period"))),
        fact=before.fact.join(touched, FACT_KEY, "left_anti").unionByName(replayed_fact(replayed)),
        revisions=before.revisions.join(touched, FACT_KEY, "left_anti").unionByName(replayed_revisions(replayed))))

    _differences(before.fact.join(touched, FACT_KEY, "left_semi"), replayed_fact(replayed)).write.mode("overwrite").parquet(
        wh.path(f"retractions/batch_id={batch_id}"))
    newest = ledger.agg(F.max("batch_id")).first()[0]
    wh.record(batch_id, "failed", entry["mode"], entry["latest_n"], entry["fetch_id"], entry["started_at"], entry["finished_at"],
              base=(base, newest))
    return spark.read.schema(RETRACTION_SCHEMA).parquet(wh.path(f"retractions/batch_id={batch_id}"))


def _credited(star: Star, landed: DataFrame, batch_id: int) -> DataFrame:
    """Keys of the facts that may hold something of a batch: those among its points that it revised, or that were not loaded before it.

    Where a batch repeats what was known, neither the fact nor the revision log shows a trace of it. A series that joins the
    catalogue late is loaded from its history, so a fact first loaded by a later batch may still hold this one's value.
    """
    own = landed.where((F.col("batch_id") == batch_id) & is_month_start("ref_period")).select(
        "vector_id", date_key("ref_period").alias("date_key"))
    shown = star.fact.where(F.col("first_loaded_batch") >= batch_id).select(*FACT_KEY).unionByName(
        star.revisions.where(F.col("batch_id") == batch_id).select(*FACT_KEY))
    return shown.distinct().join(own, FACT_KEY, "left_semi")


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facts that differ in any column, NULL equal to NULL, or that only the old ones hold."""
    others = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    joined = old.select(*FACT_KEY, F.struct(*others).alias("old")).join(
        new.select(*FACT_KEY, F.struct(*others).alias("new")), FACT_KEY, "left")
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *FACT_KEY, F.when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")).alias("action"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
        F.col("old.first_loaded_batch").alias("old_first_batch"), F.col("new.first_loaded_batch").alias("new_first_batch"),
        F.col("old.last_changed_batch").alias("old_last_batch"), F.col("new.last_changed_batch").alias("new_last_batch"))
