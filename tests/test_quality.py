"""Checks, rules and small reports on a tiny star with planted faults. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import logging
import tempfile

import pytest
from pyspark.sql import functions as F

from vintner.operators import versions
from vintner.operators.versions import committed_rows, intact_batches, point_versions
from vintner.plans import archive, catalogue, history, load, publish, quality
from vintner.plans.warehouse import FACT_SCHEMA, REVISION_SCHEMA, Star, rebuild
from tests.test_loads import DEFS_SCHEMA

CATALOGUE_SCHEMA = ("vector_id bigint, table_id string, geography string, indicator string, industry string, naics_code string, "
                    "sector string, unit string, is_rate boolean")
OBSERVATIONS_SCHEMA = ("batch_id bigint, vector_id bigint, ref_period date, value double, decimals int, scalar_factor_code int, "
                       "symbol_code int, status_code int, release_time timestamp_ntz")


def fact_row(vector, key, value, geography=1, indicator=1, first=1, last=1):
    return vector, key, geography, indicator, 1, value, 0, 0, None, "h", first, last


@pytest.fixture
def star(spark):
    """Series 1 lacks a month and has a value out of range, series 2 repeats a key, series 3 has no fact."""
    facts = [fact_row(1, 202601, 50.0), fact_row(1, 202603, 120.0), fact_row(2, 202601, 5.0, indicator=2),
             fact_row(2, 202601, 6.0, indicator=2), fact_row(2, 202602, None, geography=7, indicator=2, last=3)]
    months = [(202600 + m, dt.date(2026, m, 1), 2026, 1, m, "name", f"2026-{m:02}") for m in (1, 2, 3)]
    return Star(
        catalogue=spark.createDataFrame([
            (1, "t", "North", "Employment rate", "All industries", None, None, "Percent", True),
            (2, "t", "North", "Employment", "All industries", None, None, "Persons (thousands)", False),
            (3, "t", "South", "Employment", "All industries", None, None, "Persons (thousands)", False)], CATALOGUE_SCHEMA),
        dim_geography=spark.createDataFrame([(1, "North"), (2, "South"), (2, None)], load.DIMENSION_SCHEMAS["dim_geography"]),
        dim_indicator=spark.createDataFrame([(1, "Employment rate", "Percent", True), (2, "Employment", "Persons (thousands)", False)],
                                            load.DIMENSION_SCHEMAS["dim_indicator"]),
        dim_industry=spark.createDataFrame([(1, "All industries", None, None)], load.DIMENSION_SCHEMAS["dim_industry"]),
        dim_date=spark.createDataFrame(months, load.DIMENSION_SCHEMAS["dim_date"]),
        fact=spark.createDataFrame(facts, FACT_SCHEMA),
        revisions=spark.createDataFrame([(2, 202602, 3, 4.0, None, None, None)] * 2, REVISION_SCHEMA))


def test_each_planted_violation_of_a_star_rule_is_counted(star):
    rules = quality.star_constraint_violations(star).collect()
    assert len(rules) == 26 + 11 + 4 and {r.table_name: r.rows_checked for r in rules} == {
        "dim_date": 3, "dim_geography": 3, "dim_indicator": 2, "dim_industry": 1, "fact": 5, "revision_log": 2}
    assert {(r.table_name, r.rule, r.key_columns): r.violations for r in rules if r.violations} == {
        ("dim_geography", "duplicate_key", "geography_key"): 1, ("dim_geography", "null_required", "geography_name"): 1,
        ("fact", "duplicate_key", "vector_id|date_key"): 1, ("fact", "duplicate_key", "date_key|geography_key|indicator_key|industry_key"): 1,
        ("fact", "orphan_reference", "geography_key"): 1, ("revision_log", "duplicate_key", "vector_id|date_key|batch_id"): 1}


def test_checks_count_and_sample_their_violations(star, caplog):
    summary = quality.check_summary(star, as_of=dt.date(2026, 12, 1))
    found = {r.check_name: (r.violations, r.passed, json.loads(r.sample)) for r in summary.collect()}
    assert found == {
        "data_is_current": (1, False, [{"latest_month": "2026-03-01"}]),
        "fact_grain_unique": (1, False, [{"date_key": 202601, "geography_key": 1, "indicator_key": 2, "industry_key": 1, "n": 2}]),
        "industries_sum_to_total": (0, True, []),
        "monthly_gaps": (1, False, [{"vector_id": 1, "missing_month": "2026-02-01"}]),
        "rates_in_range": (1, False, [{"geography": "North", "indicator": "Employment rate", "month_start": "2026-03-01", "value": 120.0}]),
        "series_fully_loaded": (1, False, [{"vector_id": 3, "geography": "South", "indicator": "Employment", "industry": "All industries"}]),
        "unemployment_rate_consistent": (0, True, []),
    }
    gate = {r.check_name: (r.label, r.run_passed) for r in quality.quality_gate(summary).collect()}
    assert gate["data_is_current"] == ("WARN", False) and gate["monthly_gaps"] == ("FAIL", False) and gate["industries_sum_to_total"][0] == "PASS"
    with caplog.at_level(logging.ERROR, "vintner"):
        assert quality.report_failures(quality.failed_checks(summary)) == [
            "fact_grain_unique", "monthly_gaps", "rates_in_range", "series_fully_loaded"]
    assert "monthly_gaps" in caplog.text and "data_is_current" not in caplog.text


def test_samples_hold_the_first_rows_with_blanks_first(spark, star):
    rows = spark.createDataFrame([(None if n == 7 else n, -n) for n in range(100, 0, -1)], "a int, b int")
    check = quality.Check("many", quality.WARN, "", lambda *_: rows)
    found = quality.check_summary(star, [check]).first()
    assert found.violations == 100 and [r["a"] for r in json.loads(found.sample)] == [None, 1, 2, 3, 4]


def test_stale_series_have_old_or_no_months(star):
    found = quality.stale_series(star.catalogue, star.fact, dt.date(2026, 5, 10)).collect()
    assert {(r.vector_id, r.last_month) for r in found} == {(2, dt.date(2026, 2, 1)), (3, None)}


def test_a_catalogue_with_repeated_ids_names_them(spark):
    entry = (1, "labour_force", "t", "North", "Employment", None, None, None)
    listed = spark.createDataFrame([entry, (2, *entry[1:]), entry], DEFS_SCHEMA)
    assert [tuple(r) for r in catalogue.duplicate_series_ids(listed).collect()] == [(1, 2)]
    with pytest.raises(ValueError, match="more than once: 1$"):
        catalogue.validated_catalogue(listed)


def test_titles_that_differ_or_miss_are_listed(spark):
    entries = [(n, "labour_force", "t", "North", "Employment", None, None, None) for n in (1, 2, 3)]
    right = "North;Employment;Total - Gender;15 years and over;Estimate;Seasonally adjusted"
    answers = [(1, right), (2, right.lower())]
    titles = spark.createDataFrame([(n, dt.datetime(2026, 8, 1), "SUCCESS", json.dumps({"vectorId": n, "SeriesTitleEn": t})) for n, t in answers],
                                   "vector_id bigint, fetched_at timestamp, status string, object_json string")
    found = catalogue.verify_series_titles(catalogue.validated_catalogue(spark.createDataFrame(entries, DEFS_SCHEMA)), titles)
    assert {tuple(r) for r in found.collect()} == {(2, right, right.lower()), (3, right, None)}


@pytest.fixture
def landed(spark):
    """Six batches: 3 failed, 5 broke its key. Point 1 has a gap in batch 4, point 2 jumps by ten in batch 6."""
    rows = []

    def add(batch, vector, month, value, release=1):
        rows.append((batch, vector, dt.date(2026, month, 1), value, 1, 0, 0, 0, dt.datetime(2026, 8, release)))

    for batch in (1, 2, 3, 4, 6):
        if batch != 4:
            add(batch, 1, 1, 5.0)
        add(batch, 2, 1, 40.0 if batch == 6 else 4.0)
        add(batch, 2, 2, None if batch == 2 else 4.5 * (10 if batch == 6 else 1))
    add(2, 1, 1, 5.0)  # an exact repeat
    add(5, 1, 1, 1.0)
    add(5, 1, 1, 2.0)
    ledger = [(b, dt.datetime(2026, 8, b), dt.datetime(2026, 8, b, 1), "full", 36, "failed" if b == 3 else "succeeded") for b in range(1, 7)]
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA), spark.createDataFrame(
        ledger, "batch_id bigint, started_at timestamp, finished_at timestamp, mode string, latest_n int, status string")


def test_an_archive_restores_every_committed_row(landed):
    observations, ledger = landed
    folder = tempfile.mkdtemp(prefix="archive-") + "/archive"
    stored = archive.write_archive(observations, ledger, folder)
    assert sorted(r.batch_id for r in intact_batches(observations, ledger).collect()) == [1, 2, 4, 6]
    assert {(r.vector_id, r.ref_period.month, r.from_batch, r.to_batch, r.value) for r in stored.collect()} == {
        (1, 1, 1, 2, 5.0), (1, 1, 6, 6, 5.0), (2, 1, 1, 4, 4.0), (2, 1, 6, 6, 40.0),
        (2, 2, 1, 1, 4.5), (2, 2, 2, 2, None), (2, 2, 4, 4, 4.5), (2, 2, 6, 6, 45.0)}
    sequence = observations.sparkSession.read.parquet(f"{folder}/sequence")
    restored = archive.restored_history(stored, sequence)
    committed = committed_rows(observations, ledger).select(*restored.columns)
    assert restored.exceptAll(committed).count() == committed.exceptAll(restored).count() == 0
    assert archive.fingerprint(restored) != archive.fingerprint(restored.limit(3))


def test_series_that_jump_in_a_batch_are_found(landed):
    found = history.scale_breaks(*landed).collect()
    assert [(r.batch_id, r.vector_id, r.compared, round(r.typical_ratio, 6), r.committed) for r in found if r.batch_id != 5] == [
        (6, 2, 2, 10.0, True)]
    assert [(r.vector_id, r.compared, round(r.typical_ratio, 6), r.committed) for r in found if r.batch_id == 5] == [(1, 2, 0.3, False)]


def test_changes_since_a_batch_bring_an_older_fact_up_to_date(spark, landed):
    observations, ledger = landed
    listed = spark.createDataFrame([(n, "labour_force", "t", "North", name, None, None, None) for n, name in ((1, "Employment"), (2, "Labour force"))],
                                   DEFS_SCHEMA)
    today, older = rebuild(observations, ledger, listed), rebuild(observations, ledger, listed, upto_batch=2)
    sent, upto = archive.write_changes(today, ledger, 2, tempfile.mkdtemp(prefix="changes-") + "/out")
    columns = ["vector_id", "date_key", *archive.CHANGE_COLUMNS]
    kept = older.fact.select(*columns).join(sent, ["vector_id", "date_key"], "left_anti")
    assert upto == 6 and {r.operation for r in sent.collect()} == {"update"}
    assert sorted(map(tuple, kept.unionByName(sent.select(*columns)).collect())) == sorted(map(tuple, today.fact.select(*columns).collect()))
    assert archive.changes_since(today, 0).where("operation = 'insert'").count() == today.fact.count()


def test_estimates_per_batch_and_of_revision_sizes(spark, landed, star):
    found = {r.batch_id: (r.status, r.rows, r.approx_series) for r in history.approx_distinct_series_per_batch(*landed).collect()}
    assert found[1] == ("succeeded", 3, 2) and found[3] == ("failed", 3, 2) and found[5] == ("succeeded", 2, 1)
    log = spark.createDataFrame([(2, 202601, n, 0.0, float(n), None, None) for n in range(1, 101)] + [(2, 202601, 101, 1.0, None, None, None)],
                                REVISION_SCHEMA)
    assert [tuple(r) for r in history.approx_revision_quantiles(log, star.catalogue).collect()] == [("Employment", 100, 50.0, 90.0, 99.0)]


def test_first_releases_seen_live_show_their_bias(spark):
    rows = []

    def add(batch, month, value):
        rows.append((batch, 1, dt.date(2026, month, 1), value, 1, 0, 0, 0, None))

    for batch, months in ((1, {1: 1.0, 2: 2.0}), (2, {2: 2.5, 3: 3.0}), (3, {3: 3.5, 4: 4.0}), (4, {4: 3.0, 5: None, 1: 9.0}), (5, {5: 5.0})):
        for month, value in months.items():
            add(batch, month, value)
    star_like = spark.createDataFrame([(1, "North", "Employment", "All industries")], "vector_id bigint, geography string, indicator string, industry string")
    found = history.first_release_bias(spark.createDataFrame(rows, OBSERVATIONS_SCHEMA), star_like)
    # Months 3 and 4 were seen live; 1 and 2 came with the first batch, and 5 was suppressed at first.
    assert [tuple(r)[4:] for r in found.collect()] == [(2, 1, 1, -0.25, 0.75)]


def test_incoming_points_are_classified_and_batches_reported(spark, landed, star):
    incoming = spark.createDataFrame([(1, v, dt.date(2026, m, d), x, None, None, None, None, None) for v, m, d, x in (
        (1, 1, 1, 50.0), (1, 2, 1, 3.0), (1, 3, 15, 1.0), (8, 1, 1, 1.0))],
        "fetch_id int, vector_id bigint, ref_period date, value double, decimals int, scalar_factor_code int, symbol_code int, status_code int, "
        "release_time timestamp_ntz")
    found = {(r.vector_id, r.ref_period.month): r["class"] for r in load.classify_incoming(incoming, star).collect()}
    assert found == {(1, 1): "revised", (1, 2): "new", (1, 3): "not_conformed", (8, 1): "not_conformed"}
    observations, ledger = landed
    recorded = ledger.withColumn("status", F.when(F.col("batch_id") == 6, "running").otherwise(F.col("status")))
    report = load.resume_report(recorded.replace("running", "failed"), recorded, observations)
    assert {(r.batch_id, r.recorded_status, r.effective_status, r.landed_rows, r.visible, r.next_batch_id) for r in report.where("batch_id > 4").collect()} == {
        (5, "succeeded", "succeeded", 2, True, 7), (6, "running", "failed", 3, False, 7)}


def test_the_dashboard_document_reads_back(spark):
    rates = spark.createDataFrame([("2026-01", 5.5), ("2026-02", None)], "month string, value double").coalesce(1)
    status = spark.createDataFrame([(3, None)], "facts int, last_run string")
    folder = tempfile.mkdtemp(prefix="json-")
    report = publish.write_json({"rates": (rates, False), "status": (status, True)}, folder, summary=status)
    assert {tuple(r) for r in report.collect()} == {("rates", 2), ("status", 1), ("summary", 1)}
    text = open(f"{folder}/dashboard.json", encoding="utf-8").read()
    assert json.loads(text) == {"rates": [{"month": "2026-01", "value": 5.5}, {"month": "2026-02", "value": None}],
                                "status": {"facts": 3, "last_run": None}}
    assert text.index('"rates"') < text.index('"status"') and text.index('"month"') < text.index('"value"')
    assert json.load(open(f"{folder}/summary.json", encoding="utf-8")) == {"facts": 3, "last_run": None}


def test_versions_of_broken_batches_do_not_count(landed):
    latest = point_versions(committed_rows(*landed)).where("is_latest and vector_id = 1").first()
    assert (latest.batch_id, latest.value) == (6, 5.0)


def test_revision_chains_come_from_one_pass_over_the_versions(spark, capsys):
    # Made-up figures: series 1 returns to its first value, series 2 does not, series 3 is revised once, series 4 is not listed.
    values = {1: (1.0, 2.0, 1.0), 2: (1.0, 2.0, 3.0), 3: (1.0, 1.0, 2.0), 4: (1.0, 2.0, 1.0)}
    rows = [(batch, vid, dt.date(2026, 1, 1), value, 0, 0, None) for vid, held in values.items() for batch, value in enumerate(held, 1)]
    committed = spark.createDataFrame(rows, "batch_id long, vector_id long, ref_period date, value double, status_code int, "
                                            "symbol_code int, release_time timestamp_ntz")
    found = history.revision_chains(point_versions(committed), spark.range(1, 4).withColumnRenamed("id", "vector_id"))
    found.explain()
    assert capsys.readouterr().out.count("ExistingRDD[batch_id") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 202601, 2, 2, 3, True), (2, 202601, 2, 2, 3, False)]


def test_the_history_is_searched_for_repeats_once(landed, monkeypatch):
    asked = []
    monkeypatch.setattr(versions, "batch_repeats", lambda rows, real=versions.batch_repeats: asked.append(1) or real(rows))
    history.scale_breaks(*landed[:2])
    assert len(asked) == 1
