"""Copies of the warehouse for elsewhere: the history without its weekly repeats, and what changed since a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.operators.joins import broadcast_if_small
from vintner.operators.versions import POINT, by_series, effective_ledger, intact_batches, rows_of, sound_batches
from vintner.plans.warehouse import Star

VERSION_COLUMNS = ["value", "decimals", "scalar_factor_code", "symbol_code", "status_code", "release_time"]


def batch_sequence(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """The committed batches that hold rows, numbered from 1 in ascending order: one row per batch."""
    return intact_batches(observations, ledger).select(
        "batch_id", F.row_number().over(Window.orderBy("batch_id")).alias("place"))


def compact_history(committed: DataFrame, sequence: DataFrame) -> DataFrame:
    """Stretches of neighbouring batches that hold a point with the same version.

    Every landed column counts. A batch of the sequence without the point ends a stretch. Rows clustered by series stay where
    they are.
    """
    order = Window.partitionBy(*POINT).orderBy("batch_id")
    placed = committed.join(broadcast_if_small(sequence), "batch_id")
    version = F.struct(*VERSION_COLUMNS)
    continues = (F.lag("place").over(order) == F.col("place") - 1) & F.lag(version).over(order).eqNullSafe(version)
    stretches = placed.withColumn("_starts", ~F.coalesce(continues, F.lit(False))).withColumn(
        "_stretch", F.count(F.when(F.col("_starts"), F.lit(1))).over(order))
    # Which of a stretch's versions is taken makes no difference: they are equal.
    return stretches.groupBy(*POINT, "_stretch").agg(
        F.min("batch_id").alias("from_batch"), F.max("batch_id").alias("to_batch"), *[F.first(c).alias(c) for c in VERSION_COLUMNS],
    ).select(*POINT, "from_batch", "to_batch", *VERSION_COLUMNS)


def restored_history(archive: DataFrame, sequence: DataFrame) -> DataFrame:
    """The committed rows that an archive stands for: each stretch once per batch of the sequence."""
    places = broadcast_if_small(sequence)
    first = places.select(F.col("batch_id").alias("from_batch"), F.col("place").alias("_first"))
    last = places.select(F.col("batch_id").alias("to_batch"), F.col("place").alias("_last"))
    each = archive.join(first, "from_batch").join(last, "to_batch").withColumn("place", F.explode(F.sequence("_first", "_last")))
    return each.join(places, "place").select("batch_id", *POINT, *VERSION_COLUMNS)


def fingerprint(rows: DataFrame) -> tuple:
    """The number of rows and two sums of their hashes: the same for equal rows in any order."""
    columns = sorted(rows.columns)
    sums = [F.sum(F.xxhash64(*salt, *columns).cast("decimal(38,0)")) for salt in ([], [F.lit("again")])]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def write_archive(observations: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """Write the compacted history and its batch sequence under ``folder``, and check that they restore every row.

    The landed history stays as it is. Raises when the written archive does not restore it.
    """
    spark = observations.sparkSession
    batch_sequence(observations, ledger).write.parquet(f"{folder}/sequence")
    sequence = spark.read.parquet(f"{folder}/sequence")
    batches = sound_batches(observations, ledger)
    committed = rows_of(observations, batches).select("batch_id", *POINT, *VERSION_COLUMNS)
    compact_history(by_series(committed, batches), sequence).write.parquet(f"{folder}/stretches")
    archive = spark.read.parquet(f"{folder}/stretches")
    if fingerprint(restored_history(archive, sequence)) != fingerprint(committed):
        raise RuntimeError(f"the archive in {folder} does not restore the landed history")
    return archive


CHANGE_COLUMNS = ["value", "status_code", "symbol_code", "release_time", "first_loaded_batch", "last_changed_batch"]


def changes_since(star: Star, since: int) -> DataFrame:
    """The facts inserted or changed after batch ``since``, with their labels.

    Replacing or adding these rows in the fact as of ``since`` gives today's fact; facts are never deleted. A point that
    changed and changed back is sent too.
    """
    new = F.col("first_loaded_batch") > since
    return (
        star.fact.where(F.col("last_changed_batch") > since)
        .join(star.dim_geography, "geography_key").join(star.dim_indicator, "indicator_key").join(star.dim_industry, "industry_key")
        .select(
            F.when(new, F.lit("insert")).otherwise(F.lit("update")).alias("operation"), "vector_id", "date_key",
            F.col("geography_name").alias("geography"), F.col("indicator_name").alias("indicator"),
            F.col("industry_name").alias("industry"), *CHANGE_COLUMNS)
    )


def write_changes(star: Star, ledger: DataFrame, since: int, folder: str) -> tuple[DataFrame, int]:
    """Write the changes since a batch; returns them with the newest batch they cover, the next time's ``since``."""
    changes_since(star, since).write.parquet(f"{folder}/changes")
    succeeded = effective_ledger(ledger).where(F.col("status") == "succeeded")
    succeeded.agg(F.coalesce(F.max("batch_id"), F.lit(since)).cast("long").alias("covers_upto")).write.parquet(f"{folder}/covers")
    spark = star.fact.sparkSession
    return spark.read.parquet(f"{folder}/changes"), spark.read.parquet(f"{folder}/covers").first()["covers_upto"]
