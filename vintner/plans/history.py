"""Questions about the landed history and its versions: snapshots, vintages, revision statistics,
coverage profiles and constraint checks.

Per-point questions read the version history, which is clustered by point once; per-batch and
per-series questions are aggregates with partial (map-side) aggregation, so a hot series or batch
is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import date_key, is_month_start, key_text, month_index, round_half_away, row_hash
from vintner.operators.versions import (
    POINT, batch_repeats, by_series, effective_ledger, landed_batches, rows_of, snapshot_as_of, sound_batches, vintages,
)


def as_of_snapshot(committed: DataFrame, ledger: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Every point as known at ``as_of`` (UTC): only committed batches finished by then count."""
    return snapshot_as_of(committed, ledger, as_of)


def point_vintages(versions: DataFrame) -> DataFrame:
    return vintages(versions)


def revision_triangle(versions: DataFrame) -> DataFrame:
    """The long form of each point's vintage triangle: one row per published vintage.

    ``vintage`` numbers a point's distinct consecutive publications from 1 (the first release);
    ``months_after`` is the publication lag, whole calendar months from the reference month to
    the release time that started the vintage (NULL without a release time). ``change_from_first``
    and ``change_from_previous`` are the value's distance from the first release and from the
    preceding vintage (NULL for the first vintage or a NULL value). A cell of the dense triangle
    between two rows holds the earlier row's value, so no per-batch rows are expanded.
    """
    w = Window.partitionBy(*POINT).orderBy("valid_from_batch")
    first_value = F.first("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        vintages(versions)
        .withColumn("vintage", F.row_number().over(w))
        .withColumn("_first", first_value)
        .withColumn("_previous", F.lag("value").over(w))
        .select(
            *POINT, "vintage", "valid_from_batch", "valid_to_batch", "release_time",
            (month_index(F.to_date("release_time")) - month_index("ref_period")).cast("int").alias("months_after"),
            "value",
            F.when(F.col("vintage") > 1, F.col("value") - F.col("_first")).alias("change_from_first"),
            (F.col("value") - F.col("_previous")).alias("change_from_previous"),
        )
    )


def first_vs_latest_release(versions: DataFrame) -> DataFrame:
    """Each point's first and latest committed value, and how many consecutive versions changed hash."""
    return versions.groupBy(*POINT).agg(
        F.min("batch_id").alias("first_batch"),
        F.min_by("value", "batch_id").alias("first_value"),
        F.max("batch_id").alias("latest_batch"),
        F.max_by("value", "batch_id").alias("latest_value"),
        F.sum(F.col("changed").cast("int")).cast("int").alias("changes"),
    ).select(
        *POINT, "first_batch", "first_value", "latest_batch", "latest_value", "changes",
        (F.col("latest_value") - F.col("first_value")).alias("total_revision"),
    )


def suppression_events(versions: DataFrame) -> DataFrame:
    """Consecutive version pairs where a value is suppressed (to NULL) or restored (from NULL)."""
    event = (
        F.when(F.col("changed") & F.col("prev_value").isNotNull() & F.col("value").isNull(), F.lit("suppressed"))
        .when(F.col("changed") & F.col("prev_value").isNull() & F.col("value").isNotNull(), F.lit("restored"))
    )
    return versions.withColumn("event", event).where(F.col("event").isNotNull()).select(
        *POINT, "batch_id", "event", F.col("prev_value").alias("value_before"), F.col("value").alias("value_after"))


def revision_chains(versions: DataFrame, series: DataFrame) -> DataFrame:
    """Fact keys revised at least twice, flagged when a published version came back (A to B to A).

    ``series`` holds the ids whose points reach the fact; the revisions of these points are their changed versions. Few
    points are revised twice, so the others are left out, in the order the versions have anyway, before anything is hashed.
    """
    revisions = F.count(F.when(F.col("changed"), F.lit(1)))
    batch = F.when(F.col("changed"), F.col("batch_id"))
    return (
        versions.drop("row_hash").where(F.col("starts_vintage") & is_month_start("ref_period"))
        .withColumn("_revisions", revisions.over(Window.partitionBy(*POINT))).where("_revisions >= 2")
        .withColumn("row_hash", row_hash())
        .join(series.select("vector_id"), "vector_id", "left_semi")
        .groupBy("vector_id", date_key("ref_period").alias("date_key")).agg(
            revisions.alias("revisions"), F.min(batch).alias("first_revision_batch"), F.max(batch).alias("last_revision_batch"),
            (F.count(F.lit(1)) > F.size(F.collect_set("row_hash"))).alias("returned"))
    )


def _labelled(revisions: DataFrame, catalogue: DataFrame) -> DataFrame:
    return revisions.join(catalogue.select("vector_id", "indicator"), "vector_id")


def revision_stats_by_batch(revisions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per batch and indicator: revisions by kind and the mean absolute size of value changes."""
    old, new = F.col("old_value"), F.col("new_value")
    value_change = old.isNotNull() & new.isNotNull() & (old != new)
    return _labelled(revisions, catalogue).groupBy("batch_id", "indicator").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(value_change, F.lit(1))).alias("value_changes"),
        F.count(F.when(old.isNotNull() & new.isNull(), F.lit(1))).alias("suppressed"),
        F.count(F.when(old.isNull() & new.isNotNull(), F.lit(1))).alias("restored"),
        F.count(F.when(old.eqNullSafe(new), F.lit(1))).alias("code_only"),
        F.avg(F.when(value_change, F.abs(new - old))).alias("mean_abs_change"),
    )


def approx_revision_quantiles(revisions: DataFrame, catalogue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per indicator: approximate median, 90th and 99th percentile of revision sizes.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and combines them, so
    the whole revision log is read with no sampling and no sort; each answer is an element of the
    sample whose rank is within ``n / accuracy`` of the exact one.
    """
    old, new = F.col("old_value"), F.col("new_value")
    sizes = _labelled(revisions, catalogue).where(old.isNotNull() & new.isNotNull() & (old != new)).select(
        "indicator", F.abs(new - old).alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("indicator").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "indicator", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_series_per_batch(observations: DataFrame, ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landed batch: its ledger status, exact row count and an estimate of its distinct series.

    The estimate is a HyperLogLog++ sketch merged across partitions (relative standard deviation
    ``rsd``), so counting distinct series never shuffles the series ids themselves.
    """
    per_batch = observations.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("vector_id", rsd).cast("long").alias("approx_series"),
    )
    status = effective_ledger(ledger).select("batch_id", "status")
    return per_batch.join(status, "batch_id", "left").select("batch_id", "status", "rows", "approx_series")


def series_coverage(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per landed series: catalogue membership, span, months present, suppressed, holes, off-month periods."""
    on_month = is_month_start("ref_period")
    listed = catalogue.select("vector_id").distinct().withColumn("_listed", F.lit(True))
    per_series = latest.groupBy("vector_id").agg(
        F.min(F.when(on_month, F.col("ref_period"))).alias("first_month"),
        F.max(F.when(on_month, F.col("ref_period"))).alias("last_month"),
        F.count(F.when(on_month, F.lit(1))).alias("months"),
        F.count(F.when(on_month & F.col("value").isNull(), F.lit(1))).alias("null_latest"),
        F.count(F.when(~on_month, F.lit(1))).alias("off_month_points"),
    )
    span = month_index("last_month") - month_index("first_month") + 1
    return per_series.join(listed, "vector_id", "left").select(
        "vector_id", F.coalesce("_listed", F.lit(False)).alias("in_catalogue"), "first_month", "last_month",
        F.col("months").cast("long"), F.col("null_latest").cast("long"),
        F.coalesce(span - F.col("months"), F.lit(0)).cast("long").alias("missing_months"),
        F.col("off_month_points").cast("long"),
    )


def orphan_observations(committed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Landed series that no catalogue entry lists: they stay landed but never reach the fact."""
    return (
        committed.join(catalogue.select("vector_id"), "vector_id", "left_anti")
        .groupBy("vector_id")
        .agg(
            F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
            F.count_distinct("ref_period").alias("points"), F.count(F.lit(1)).alias("landed_rows"),
        )
    )


def off_spine_periods(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct landed rows whose period is not a first day of month, with their batch's status."""
    status = effective_ledger(ledger).select("batch_id", F.col("status").alias("batch_status"))
    return (
        observations.where(~is_month_start("ref_period")).distinct()
        .join(status, "batch_id", "left")
        .select("batch_id", "vector_id", "ref_period", "value", "batch_status")
    )


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of ``keys`` held by more than one row: ``n`` rows, ``identical`` when all are equal.

    Exact and fixed-width: rows are all equal exactly when every other column has one value and is
    NULL in none or all of them.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    grouped = df.groupBy(*keys).agg(*aggs).where(F.col("n") > 1)
    same = F.lit(True)
    for c in others:
        nn = F.col(f"_nn_{c}")
        same = same & F.coalesce(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.lit(True)) & ((nn == 0) | (nn == F.col("n")))
    return grouped.select(*keys, "n", same.alias("identical"))


def duplicate_points_in_batch(observations: DataFrame) -> DataFrame:
    """Points landed more than once in a batch; only batches that may hold one are shuffled, row by row."""
    doubtful = [r["batch_id"] for r in batch_repeats(observations).where("repeats").collect()]
    rows = observations.where(F.col("batch_id").isin([b for b in doubtful if b is not None]) | (
        F.col("batch_id").isNull() if None in doubtful else F.lit(False)))
    return repeated_groups(rows.repartition("batch_id", *POINT), ["batch_id", *POINT])


OBSERVATION_REQUIRED = ["batch_id", "vector_id", "ref_period"]
DEFINITION_REQUIRED = ["vector_id", "group_name", "table_id", "geography", "indicator"]


def constraint_violations(observations: DataFrame, ledger: DataFrame, definitions: DataFrame) -> DataFrame:
    """Repeated keys, missing required values and orphan batch references, one row per violation."""

    def duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    key_text(*keys).alias("key_text"), "n")
        )

    def nulls(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        counted = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
        stacked = counted.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("key_text"), F.col(c).alias("n")) for c in cols])).alias("s"))
        return stacked.where(F.col("s.n") > 0).select(
            F.lit(table).alias("table_name"), F.lit("null_required").alias("rule"), "s.key_text", "s.n")

    known = effective_ledger(ledger).select("batch_id").distinct()
    orphans = (
        observations.where(F.col("batch_id").isNotNull())
        .join(known, "batch_id", "left_anti")
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("observations").alias("table_name"), F.lit("orphan_reference").alias("rule"),
                key_text("batch_id").alias("key_text"), "n")
    )
    parts = [
        duplicates(observations, "observations", OBSERVATION_REQUIRED),
        duplicates(definitions, "series_definitions", ["vector_id"]),
        nulls(observations, "observations", OBSERVATION_REQUIRED),
        nulls(definitions, "series_definitions", DEFINITION_REQUIRED),
        orphans,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "key_text", F.col("n").cast("long"))


def scale_breaks(observations: DataFrame, ledger: DataFrame, factor: float = 3.0) -> DataFrame:
    """Series whose values in a batch typically jump by more than ``factor`` against what was known before.

    Every landed row, committed or not, is compared with its point's version in the newest committed batch before its own:
    a running lookup over each point's rows in batch order, without pairing versions. The median ratio per batch
    and series decides, so a single odd month does not count.
    """
    landed = landed_batches(observations.where("batch_id is not null"))
    intact = observations.sparkSession.createDataFrame(
        [(b, True) for b in sound_batches(observations, ledger, landed)], "batch_id bigint, committed boolean")
    rows = by_series(rows_of(observations, landed), landed).join(F.broadcast(intact), "batch_id", "left")
    earlier = Window.partitionBy(*POINT).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    known = F.last(F.when(F.col("committed"), F.struct("value")), ignorenulls=True).over(earlier)
    ratios = rows.withColumn("known", known).where((F.col("known.value") != 0) & F.col("value").isNotNull())
    # Most figures stay as they were. Equal ratios are counted first, so that the median has few values to gather.
    counted = ratios.groupBy("batch_id", "vector_id", F.coalesce("committed", F.lit(False)).alias("committed"),
                             (F.col("value") / F.col("known.value")).alias("ratio")).agg(F.count(F.lit(1)).alias("n"))
    typical = counted.groupBy("batch_id", "vector_id", "committed").agg(
        F.sum("n").alias("compared"), F.percentile("ratio", 0.5, F.col("n")).alias("typical_ratio"))
    return typical.where((F.col("typical_ratio") > factor) | (F.col("typical_ratio") < 1 / factor)).select(
        "batch_id", "vector_id", "compared", "typical_ratio", "committed")


def first_release_bias(committed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How often, how much and in which direction each series' first releases are revised later.

    Only points first seen live count: when they appeared, the series had rows in earlier batches, all of earlier
    months. History that came with a series' first batch, or was filled in later, says nothing about first releases.
    """
    points = committed.where(is_month_start("ref_period")).groupBy(*POINT).agg(
        F.min("batch_id").alias("batch_id"), F.min_by("value", "batch_id").alias("first"), F.max_by("value", "batch_id").alias("last"))
    # The newest month a series had before each batch that brought it points.
    before = Window.partitionBy("vector_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    known = points.groupBy("vector_id", "batch_id").agg(F.max("ref_period").alias("newest")).select(
        "vector_id", "batch_id", F.max("newest").over(before).alias("known_upto"))
    revision = F.col("last") - F.col("first")
    live = points.join(known, ["vector_id", "batch_id"]).where(F.col("known_upto") < F.col("ref_period")).select(
        "vector_id", revision.alias("revision")).where(F.col("revision").isNotNull())
    return live.groupBy("vector_id").agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("revision") > 0, F.lit(1))).alias("raised"),
        F.count(F.when(F.col("revision") < 0, F.lit(1))).alias("lowered"),
        round_half_away(F.avg("revision"), 6).alias("mean_revision"),
        round_half_away(F.avg(F.abs("revision")), 6).alias("mean_abs_revision"),
    ).join(catalogue.select("vector_id", "geography", "indicator", "industry"), "vector_id").select(
        "vector_id", "geography", "indicator", "industry", "points", "raised", "lowered", "mean_revision", "mean_abs_revision")
