"""Named jobs: each reads the stored tables in ``folder`` and returns its result as a DataFrame.

Every function takes ``(spark, folder)`` and applies the documented defaults; the functions they
call take the parameters. Jobs that the warehouse must persist write into a fresh folder under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.operators import changes, versions
from vintner.plans import catalogue as cat
from vintner.plans import archive, history, load, publish, quality, reports, retraction
from vintner.plans.warehouse import Star, ranked_catalogue, read_star, rebuild, stored_catalogue, write_star
from vintner.session import run_folder
from vintner.sources import responses, tables
from vintner.streaming import loads as streams

_log = logging.getLogger("vintner")


def _star(spark: SparkSession, folder: str, **kwargs) -> Star:
    return rebuild(tables.observations(spark, folder), tables.ledger(spark, folder),
                   tables.definitions(spark, folder), **kwargs)


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_series(_star(spark, folder))


# Catalogue ---------------------------------------------------------------------------------------


def build_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The series catalogue; fails when an id is listed twice, as the loads do."""
    return cat.validated_catalogue(tables.definitions(spark, folder))


def derive_series_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return cat.derive_series_attributes(cat.validated_catalogue(tables.definitions(spark, folder)))


def duplicate_series_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.duplicate_series_ids(tables.definitions(spark, folder))


def verify_series_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatched titles against the newest metadata snapshot."""
    return cat.verify_series_titles(cat.validated_catalogue(tables.definitions(spark, folder)),
                                    tables.title_responses(spark, folder))


# Versions ----------------------------------------------------------------------------------------


def committed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return versions.committed_rows(tables.observations(spark, folder), tables.ledger(spark, folder))


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.point_versions(versions.committed_history(tables.observations(spark, folder), tables.ledger(spark, folder)))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_version(_versions(spark, folder))


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    from vintner.functions.columns import row_hash as hash_of
    return (
        tables.observations(spark, folder).select("value", "status_code", "symbol_code").distinct()
        .withColumn("row_hash", hash_of())
    )


# Star schema -------------------------------------------------------------------------------------


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_dimension(spark, folder, "dim_geography")


def dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_dimension(spark, folder, "dim_indicator")


def dim_industry(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_dimension(spark, folder, "dim_industry")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_dimension(spark, folder, "dim_date")


def _stored_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Build a dimension from an empty warehouse, store it (insert-only) and read it back."""
    star = _star(spark, folder)
    out = run_folder(spark, name)
    getattr(star, name).write.mode("append").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def conform_observations(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    keys = changes.catalogue_keys(star.catalogue, star.dim_geography, star.dim_indicator, star.dim_industry)
    return changes.conform(latest_version(spark, folder), keys)


def history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild dimensions, revision log and fact from every committed batch; store them; return the fact."""
    out = run_folder(spark, "warehouse")
    write_star(_star(spark, folder), out)
    return read_star(spark, out).fact


def _merge_inputs(spark: SparkSession, folder: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The fact of the batches before ``batch_id``, and that batch's conformed rows: none when it is not committed.

    Points that the batch did not land are in the fact as they were, so only its own rows are compared.
    """
    before = _star(spark, folder, below_batch=batch_id)
    landed = tables.observations(spark, folder).where(F.col("batch_id") == batch_id)
    staged = versions.latest_version(versions.point_versions(versions.committed_history(landed, tables.ledger(spark, folder))))
    keys = changes.catalogue_keys(before.catalogue, before.dim_geography, before.dim_indicator, before.dim_industry)
    return before.fact, changes.conform(staged, keys)


def merge_facts(spark: SparkSession, folder: str, batch_id: int = 56) -> DataFrame:
    """Upsert batch ``batch_id`` into the fact of the batches before it; store and return the merged fact."""
    merged = changes.merge_facts(*_merge_inputs(spark, folder, batch_id), batch_id)
    out = run_folder(spark, "fact")
    merged.write.mode("overwrite").parquet(f"{out}/fact")
    return spark.read.parquet(f"{out}/fact")


def detect_revisions(spark: SparkSession, folder: str, batch_id: int = 56) -> DataFrame:
    """Revisions of merging batch ``batch_id``, read against the fact before it; appended to a stored log."""
    found = changes.detect_revisions(*_merge_inputs(spark, folder, batch_id), batch_id)
    out = run_folder(spark, "revisions")
    found.write.mode("append").parquet(f"{out}/revisions")
    return spark.read.parquet(f"{out}/revisions")


# Reports -----------------------------------------------------------------------------------------


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder)


def geography_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geography_gap(_monthly(spark, folder))


def rates_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rates_feed(geography_gap(spark, folder))


def headline_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_series(_monthly(spark, folder))


def rolling_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_trend(_monthly(spark, folder))


def rolling_trend_all_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_trend_all_series(_monthly(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_comparison(_monthly(spark, folder))


def period_comparison_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_comparison_by_geography(_monthly(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revision_history(_star(spark, folder), tables.ledger(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_revisions(revision_history(spark, folder))


def top_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_revisions(revision_history(spark, folder))


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_status(_star(spark, folder), tables.ledger(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    ms = _monthly(spark, folder)
    return reports.kpi_snapshot(reports.geography_gap(ms), ms)


def trailing_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trailing_years(_monthly(spark, folder))


def recent_months_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_months_table(geography_gap(spark, folder))


def regional_gap_panel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_gap_panel(_monthly(spark, folder))


def sector_employment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sector_employment(_monthly(spark, folder))


def latest_value_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_value_per_series(_star(spark, folder))


def export_long(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_long(_monthly(spark, folder))


def export_wide_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_wide_rates(geography_gap(spark, folder))


def export_wide_rates_all_geographies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_wide_rates_all_geographies(_monthly(spark, folder))


def export_industry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_industry(period_comparison(spark, folder))


def growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.growth_ranking(period_comparison(spark, folder))


def export_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_revisions(revision_history(spark, folder))


# Checks ------------------------------------------------------------------------------------------


def fact_grain_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_grain_unique(_star(spark, folder).fact)


def series_fully_loaded(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return quality.series_fully_loaded(star.catalogue, star.fact)


def monthly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.monthly_gaps(_star(spark, folder).fact)


def rates_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rates_in_range(_monthly(spark, folder))


def unemployment_rate_consistent(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unemployment_rate_consistent(_monthly(spark, folder))


def industries_sum_to_total(spark: SparkSession, folder: str) -> DataFrame:
    return quality.industries_sum_to_total(_monthly(spark, folder))


def industries_sum_all_geographies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.industries_sum_all_geographies(_monthly(spark, folder))


def data_is_current(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    return quality.data_is_current(_monthly(spark, folder), as_of)


def stale_series(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    star = _star(spark, folder)
    return quality.stale_series(star.catalogue, star.fact, as_of)


def _stored_star(spark: SparkSession, folder: str) -> Star:
    """The rebuilt star written once and read back, for jobs that query it many times."""
    out = run_folder(spark, "warehouse")
    write_star(_star(spark, folder), out)
    return read_star(spark, out)


def check_summary(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    """Run and store every check; a run with violated error checks is reported as failed in the log."""
    out = run_folder(spark, "checks")
    quality.check_summary(_stored_star(spark, folder), as_of=as_of).coalesce(1).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary").orderBy("check_name")
    quality.report_failures(quality.failed_checks(summary))
    return summary


def star_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check the key, NULL and reference rules of the stored star; broken ones are reported in the log."""
    out = run_folder(spark, "constraints")
    quality.star_constraint_violations(_stored_star(spark, folder)).coalesce(1).write.parquet(f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    quality.report_failures(rules.where("violations > 0").select(F.concat_ws(" ", "table_name", "rule", "key_columns")))
    return rules


def quality_gate(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    return quality.quality_gate(check_summary(spark, folder, as_of))


def replace_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored catalogue with the current definitions and read it back."""
    out = run_folder(spark, "catalogue")
    stored_catalogue(tables.definitions(spark, folder)).write.mode("overwrite").parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


# Ingest ------------------------------------------------------------------------------------------


def unwrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes of fetches whose every status is SUCCESS.

    Each failed fetch is reported (count of bad envelopes and the first three of them) in the log
    and in a stored ``failed_fetches`` table; its envelopes are not returned.
    """
    saved = tables.data_responses(spark, folder)
    out = run_folder(spark, "envelopes")
    responses.failed_fetch_report(saved).write.mode("overwrite").parquet(f"{out}/failed_fetches")
    for row in spark.read.parquet(f"{out}/failed_fetches").collect():
        _log.warning("fetch %s failed: %s bad envelopes, first %s", row["fetch_id"], row["bad_envelopes"],
                     [(r["vector_id"], r["status"]) for r in row["first_bad"]])
    return responses.unwrap_responses(saved)


def flatten_points(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_points(unwrap_responses(spark, folder))


def latest_n_periods(spark: SparkSession, folder: str, n: int = load.INCREMENTAL_N) -> DataFrame:
    return responses.latest_n_periods(flatten_points(spark, folder), tables.definitions(spark, folder), n)


def quarantine_invalid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid envelopes and points with reasons, written to a stored quarantine table and read back."""
    saved = tables.data_responses(spark, folder)
    found = responses.quarantine_invalid_points(saved, tables.definitions(spark, folder))
    out = run_folder(spark, "quarantine")
    found.write.mode("append").parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    responses.valid_points(saved, quarantined).write.mode("overwrite").parquet(f"{out}/valid_points")
    return quarantined


# Loads -------------------------------------------------------------------------------------------


def _warehouse(spark: SparkSession, folder: str) -> load.Warehouse:
    """A stored warehouse rebuilt from the landed history, ledger and catalogue in ``folder``."""
    return load.start_from_history(spark, run_folder(spark, "warehouse"), tables.observations(spark, folder),
                                   tables.ledger(spark, folder), tables.definitions(spark, folder))


def plan_load(spark: SparkSession, folder: str, full_refresh: bool = False) -> DataFrame:
    return load.plan_load(tables.ledger(spark, folder), _star(spark, folder).fact, full_refresh)


def land_batch(spark: SparkSession, folder: str, fetch_id: int = 1) -> DataFrame:
    """Land one passing fetch's newest 36 months as the next batch; return the whole landed history."""
    wh = load.Warehouse(spark, run_folder(spark, "warehouse"), tables.observations(spark, folder),
                        tables.ledger(spark, folder))
    fetch = tables.data_responses(spark, folder).where(F.col("fetch_id") == fetch_id)
    load.land(wh, fetch, fetch_id, tables.definitions(spark, folder), load.INCREMENTAL_N)
    return wh.observations()


def change_classification(spark: SparkSession, folder: str, fetch_id: int = 1) -> DataFrame:
    """Classify a fetch's newest 36 months against the rebuilt fact: new, revised, unchanged, not conformed."""
    star = _star(spark, folder)
    fetch = tables.data_responses(spark, folder).where(F.col("fetch_id") == fetch_id)
    trimmed = responses.latest_n_periods(responses.flatten_points(responses.unwrap_responses(fetch)),
                                         star.catalogue, load.INCREMENTAL_N)
    return load.classify_incoming(trimmed, star)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Verify titles, replace the catalogue and load every saved fetch in order on the rebuilt warehouse."""
    return _load_all(_warehouse(spark, folder), folder)


def _load_all(wh: load.Warehouse, folder: str) -> DataFrame:
    return load.incremental_load(wh, tables.definitions(wh.spark, folder), tables.title_responses(wh.spark, folder),
                                 tables.data_responses(wh.spark, folder))


def full_refresh_load(spark: SparkSession, folder: str, fetch_id: int = 2) -> DataFrame:
    """Load one saved fetch as a forced full refresh (every month it returned) on the rebuilt warehouse."""
    wh = _warehouse(spark, folder)
    return load.incremental_load(wh, tables.definitions(spark, folder), tables.title_responses(spark, folder),
                                 tables.data_responses(spark, folder), fetch_ids=[fetch_id], full_refresh=True)


def bootstrap_load(spark: SparkSession, folder: str) -> DataFrame:
    """Start a new warehouse from the saved fetches alone; what it holds after each of them."""
    return load.bootstrap(spark, run_folder(spark, "warehouse"), tables.definitions(spark, folder),
                          tables.title_responses(spark, folder), tables.data_responses(spark, folder))


def retract_batch(spark: SparkSession, folder: str, batch_id: int = 27) -> DataFrame:
    """Withdraw a bad batch from the rebuilt warehouse; the facts that change or go."""
    return retraction.retract_batch(_warehouse(spark, folder), batch_id)


def batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load.batch_ledger(tables.ledger(spark, folder), tables.observations(spark, folder), _star(spark, folder))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Record stopped batches as failed in a stored ledger and report each batch with the next id."""
    wh = load.Warehouse(spark, run_folder(spark, "warehouse"), tables.observations(spark, folder),
                        tables.ledger(spark, folder))
    return load.resume_report(load.resume_after_stop(wh), tables.ledger(spark, folder),
                              tables.observations(spark, folder))


# History and versions ----------------------------------------------------------------------------


def as_of_snapshot(spark: SparkSession, folder: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return history.as_of_snapshot(committed_rows(spark, folder), tables.ledger(spark, folder), as_of)


def point_vintages(spark: SparkSession, folder: str) -> DataFrame:
    return history.point_vintages(_versions(spark, folder))


def revision_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return history.revision_triangle(_versions(spark, folder))


def first_vs_latest_release(spark: SparkSession, folder: str) -> DataFrame:
    return history.first_vs_latest_release(_versions(spark, folder))


def suppression_events(spark: SparkSession, folder: str) -> DataFrame:
    return history.suppression_events(_versions(spark, folder))


def revision_chains(spark: SparkSession, folder: str) -> DataFrame:
    series = ranked_catalogue(stored_catalogue(tables.definitions(spark, folder)))
    return history.revision_chains(_versions(spark, folder), series)


def revision_stats_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return history.revision_stats_by_batch(star.revisions, star.catalogue)


def approx_revision_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return history.approx_revision_quantiles(star.revisions, star.catalogue)


def approx_distinct_series_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_distinct_series_per_batch(tables.observations(spark, folder), tables.ledger(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return history.series_coverage(latest_version(spark, folder), tables.definitions(spark, folder))


def orphan_observations(spark: SparkSession, folder: str) -> DataFrame:
    return history.orphan_observations(committed_rows(spark, folder), tables.definitions(spark, folder))


def off_spine_periods(spark: SparkSession, folder: str) -> DataFrame:
    return history.off_spine_periods(tables.observations(spark, folder), tables.ledger(spark, folder))


def duplicate_points_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_points_in_batch(tables.observations(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return history.constraint_violations(tables.observations(spark, folder), tables.ledger(spark, folder),
                                         tables.definitions(spark, folder))


def scale_breaks(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    return history.scale_breaks(tables.observations(spark, folder), tables.ledger(spark, folder), factor)


def first_release_bias(spark: SparkSession, folder: str) -> DataFrame:
    return history.first_release_bias(committed_rows(spark, folder), cat.build_catalogue(tables.definitions(spark, folder)))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the landed history without its weekly repeats, checked to restore every committed row."""
    return archive.write_archive(tables.observations(spark, folder), tables.ledger(spark, folder), run_folder(spark, "archive"))


def export_changes_since(spark: SparkSession, folder: str, since: int = 52) -> DataFrame:
    """Write what changed in the fact after batch ``since``; the log names the batch to continue from."""
    found, upto = archive.write_changes(_star(spark, folder), tables.ledger(spark, folder), since, run_folder(spark, "changes"))
    _log.info("changes since batch %s cover all batches up to %s", since, upto)
    return found


# Publishing --------------------------------------------------------------------------------------


def _exports(star: Star, ledger: DataFrame) -> dict[str, DataFrame]:
    ms = reports.monthly_series(star)
    return {
        "monthly_long.csv": reports.export_long(ms),
        "rates_wide.csv": reports.export_wide_rates(reports.geography_gap(ms)),
        "industry_comparison.csv": reports.export_industry(reports.period_comparison(ms)),
        "revisions.csv": reports.export_revisions(reports.revision_history(star, ledger)),
    }


def _datasets(star: Star, ledger: DataFrame, checks: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    ms = reports.monthly_series(star)
    history_rows = reports.revision_history(star, ledger)
    return {
        "rates": (reports.rates_feed(reports.geography_gap(ms)), False),
        "employment": (reports.headline_series(ms), False),
        "industries": (reports.export_industry(reports.period_comparison(ms)), False),
        "revisions": (reports.top_revisions(history_rows).drop("position", "label"), False),
        "status": (reports.load_status(star, ledger), True),
        "checks": (checks.select("check_name", "severity", "passed", "description"), False),
    }


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four downloads (long values, wide rates, industry comparison, revisions) as CSV files."""
    star = _stored_star(spark, folder)
    return publish.write_csv(_exports(star, tables.ledger(spark, folder)), run_folder(spark, "downloads"))


def write_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard datasets as one JSON document and the last load's summary as its own file."""
    wh = _warehouse(spark, folder)
    star = wh.star_before_loads()
    loads = _load_all(wh, folder)
    summary = loads.orderBy(F.col("batch_id").desc()).limit(1)
    return publish.write_json(_datasets(star, tables.ledger(spark, folder), quality.check_summary(star)),
                              run_folder(spark, "dashboard"), summary=summary)


def publish_dashboard_data(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    """Run the quality gate; publish the dashboard document and CSV downloads only when it passes."""
    star = _stored_star(spark, folder)
    ledger = tables.ledger(spark, folder)
    out = run_folder(spark, "publish")
    # The checks run once, for the gate and for the document.
    quality.check_summary(star, as_of=as_of).coalesce(1).write.parquet(f"{out}/checks")
    checks = spark.read.parquet(f"{out}/checks").orderBy("check_name")
    gate = quality.quality_gate(checks)
    gate.write.mode("overwrite").parquet(f"{out}/gate")
    gate = spark.read.parquet(f"{out}/gate")
    quality.report_failures(gate.where("label = 'FAIL'").select("check_name"))
    passed = bool(gate.agg(F.min(F.col("run_passed").cast("int"))).collect()[0][0])
    datasets = _datasets(star, ledger, checks)
    exports = _exports(star, ledger)
    if passed:
        json_rows = publish.write_json(datasets, out).select(
            F.col("dataset").alias("name"), F.lit("json").alias("kind"), "rows")
        csv_rows = publish.write_csv(exports, out).select(
            F.col("file_name").alias("name"), F.lit("csv").alias("kind"), F.col("data_rows").alias("rows"))
    else:
        json_rows = _counts({n: (F.lit(1) if single else None, df) for n, (df, single) in datasets.items()}, "json")
        csv_rows = _counts({n: (None, df) for n, df in exports.items()}, "csv")
    return json_rows.unionByName(csv_rows).withColumn("published", F.lit(passed))


def _counts(items: dict, kind: str) -> DataFrame:
    parts = []
    for name, (fixed, df) in items.items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        if fixed is not None:
            rows = rows.select(F.least(F.col("rows"), fixed).alias("rows"))
        parts.append(rows.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Streams -----------------------------------------------------------------------------------------


def stream_response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate saved responses as a stream, appending quarantined rows with reasons; return them."""
    root = run_folder(spark, "validation")
    stream = streams.response_stream(spark, folder, "data_responses.parquet")
    streams.validate_stream(stream, tables.definitions(spark, folder), root)
    return streams.quarantined(spark, root)


def stream_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load saved fetches as a stream, one batch per fetch, on the rebuilt warehouse; return the fact."""
    wh = _warehouse(spark, folder)
    stream = streams.response_stream(spark, folder, "data_responses.parquet")
    streams.load_stream(wh, stream, tables.definitions(spark, folder), tables.title_responses(spark, folder),
                        wh.root, input_complete=True)
    return wh.star().fact


def record_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_extremes(_monthly(spark, folder))


def decade_averages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decade_averages(_monthly(spark, folder))


def unemployment_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unemployment_change_drivers(_monthly(spark, folder))
