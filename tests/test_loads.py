"""Load scenarios on a three-series warehouse built here, from saved responses made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vintner.functions.columns import row_hash
from vintner.operators import changes
from vintner.plans import load, publish, quality, reports, retraction
from vintner.plans.warehouse import FACT_SCHEMA, rebuild
from vintner.sources import responses

DEFS_SCHEMA = (
    "vector_id bigint, group_name string, table_id string, geography string, indicator string, industry string, "
    "naics_code string, sector string"
)
DATA_SCHEMA = "fetch_id int, vector_id bigint, fetched_at timestamp, requested_n int, status string, object_json string"
TITLE_SCHEMA = "vector_id bigint, fetched_at timestamp, status string, object_json string"

# Made-up series and figures for the test.
SERIES = {11: "Labour force", 12: "Unemployment", 13: "Unemployment rate"}
FIGURES = {
    11: {"2026-06-01": 300.0, "2026-07-01": 302.0, "2026-08-01": 301.0},
    12: {"2026-06-01": 24.6, "2026-07-01": 27.3, "2026-08-01": 25.9},
    13: {"2026-06-01": 8.2, "2026-07-01": 9.0, "2026-08-01": 8.6},
}
GEOGRAPHY = "Testland"


def definitions(spark):
    rows = [(vid, "labour_force", "t-1", GEOGRAPHY, ind, None, None, None) for vid, ind in SERIES.items()]
    return spark.createDataFrame(rows, DEFS_SCHEMA)


def titles(spark, overrides=None):
    overrides = overrides or {}
    rows = []
    for vid, ind in SERIES.items():
        title = overrides.get(vid, f"{GEOGRAPHY};{ind};Total - Gender;15 years and over;Estimate;Seasonally adjusted")
        obj = {"vectorId": vid, "SeriesTitleEn": title}
        rows.append((vid, dt.datetime(2026, 9, 1, 9), "SUCCESS", json.dumps(obj)))
    return spark.createDataFrame(rows, TITLE_SCHEMA)


def envelope(vid, figures, status="SUCCESS"):
    points = [{"refPer": p, "value": v, "decimals": 1, "scalarFactorCode": 0, "symbolCode": 0, "statusCode": 0,
               "releaseTime": "2026-09-04T08:30", "refPer2": ""} for p, v in figures.items()]
    return status, json.dumps({"vectorId": vid, "productId": 1, "vectorDataPoint": points})


def fetch_rows(spark, fetch_id, figures=FIGURES, statuses=None):
    statuses = statuses or {}
    rows = []
    for vid, figs in figures.items():
        status, obj = envelope(vid, figs, statuses.get(vid, "SUCCESS"))
        rows.append((fetch_id, vid, dt.datetime(2026, 9, fetch_id, 10), 36, status, obj))
    return rows


def warehouse(spark):
    return load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))


def run(spark, wh, rows):
    data = spark.createDataFrame(rows, DATA_SCHEMA)
    return {r["fetch_id"]: r.asDict() for r in
            load.incremental_load(wh, definitions(spark), titles(spark), data).collect()}


def test_first_load_and_rerun(spark):
    wh = warehouse(spark)
    first = run(spark, wh, fetch_rows(spark, 1))[1]
    assert (first["mode"], first["latest_n"], first["rows_landed"], first["facts_inserted"], first["facts_revised"]) \
        == ("full", 1000, 9, 9, 0)
    assert wh.star().dim_date.count() == 3
    summary = quality.check_summary(wh.star(), as_of=dt.date(2026, 10, 1)).collect()
    assert all(r["passed"] for r in summary if r["severity"] == "error")
    again = run(spark, wh, fetch_rows(spark, 2))[2]
    assert (again["mode"], again["rows_landed"], again["facts_inserted"], again["facts_revised"], again["changed"]) \
        == ("incremental", 9, 0, 0, False)
    assert wh.star().fact.agg(F.max("last_changed_batch")).collect()[0][0] == 1
    assert spark.read.parquet(wh.path("fact/batch_id=2")).count() == 0  # nothing changed, nothing written
    assert wh.observations().count() == 18


def test_revision_suppression_and_new_month(spark):
    wh = warehouse(spark)
    run(spark, wh, fetch_rows(spark, 1))
    edited = {11: FIGURES[11], 12: FIGURES[12], 13: {"2026-06-01": 8.4, "2026-07-01": None, "2026-08-01": 8.6}}
    second = run(spark, wh, fetch_rows(spark, 2, edited))[2]
    assert (second["facts_inserted"], second["facts_revised"]) == (0, 2)
    log = {(r.date_key, r.batch_id): (r.old_value, r.new_value) for r in wh.star().revisions.collect()}
    assert log == {(202606, 2): (8.2, 8.4), (202607, 2): (9.0, None)}
    september = {vid: {"2026-09-01": figs["2026-08-01"]} for vid, figs in FIGURES.items()}
    third = run(spark, wh, fetch_rows(spark, 3, september))[3]
    assert (third["facts_inserted"], third["facts_revised"]) == (3, 0)
    assert wh.star().dim_date.agg(F.max("date_key")).collect()[0][0] == 202609


def test_failed_fetch_lands_nothing_and_keeps_its_id(spark):
    wh = warehouse(spark)
    run(spark, wh, fetch_rows(spark, 1))
    failed = run(spark, wh, fetch_rows(spark, 2, statuses={12: "FAILED"}))[2]
    assert (failed["status"], failed["rows_landed"], failed["changed"]) == ("failed", None, None)
    assert wh.observations().where("batch_id = 2").count() == 0
    after = run(spark, wh, fetch_rows(spark, 3))[3]
    assert after["batch_id"] == 3 and after["status"] == "succeeded"


def test_a_load_stopped_in_the_merge_shows_none_of_its_members(spark, monkeypatch):
    wh = warehouse(spark)
    with monkeypatch.context() as broken:
        broken.setattr(load, "merged_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(spark, wh, fetch_rows(spark, 1))
    load.resume_after_stop(wh)
    star = wh.star()
    assert [star.dim_geography.count(), star.dim_date.count(), star.fact.count()] == [0, 0, 0]
    assert run(spark, wh, fetch_rows(spark, 2))[2]["facts_inserted"] == 9
    assert [r.geography_key for r in wh.star().dim_geography.collect()] == [1]


def test_title_mismatch_stops_before_any_write(spark):
    wh = warehouse(spark)
    data = spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA)
    wrong = titles(spark, {13: "Elsewhere;All-items"})
    with pytest.raises(load.TitleMismatch):
        load.incremental_load(wh, definitions(spark), wrong, data)
    assert wh.ledger().count() == 0


def test_flatten_rules(spark):
    # Made-up envelopes: one missing status, one point without a value key, one object without points.
    good = fetch_rows(spark, 1)
    no_value = (2, 11, dt.datetime(2026, 9, 2), 36, "SUCCESS",
                json.dumps({"vectorId": 11, "vectorDataPoint": [{"refPer": "2026-06-01"}]}))
    empty = (3, 12, dt.datetime(2026, 9, 3), 36, "SUCCESS", json.dumps({"vectorId": 12, "vectorDataPoint": []}))
    no_status = (4, 13, dt.datetime(2026, 9, 4), 36, None, json.dumps({"vectorId": 13, "vectorDataPoint": []}))
    data = spark.createDataFrame(good + [no_value, empty, no_status], DATA_SCHEMA)
    unwrapped = responses.unwrap_responses(data)
    assert sorted({r.fetch_id for r in unwrapped.collect()}) == [1, 2, 3]
    points = responses.flatten_points(unwrapped)
    assert sorted({r.fetch_id for r in points.collect()}) == [1]
    assert points.count() == 9
    reasons = {(r.fetch_id, r.reason) for r in
               responses.quarantine_invalid_points(data, definitions(spark)).collect()}
    assert reasons == {(2, "missing_value_key"), (3, "no_points"), (4, "bad_status")}


def test_failed_fetches_are_reported_with_their_first_three_bad_envelopes(spark):
    # Made-up envelopes that all failed.
    rows = [(fetch, vid, dt.datetime(2026, 9, 1, 20 - vid), 36, "FAILED", None) for fetch in (1, None) for vid in range(1, 6)]
    report = responses.failed_fetch_report(spark.createDataFrame(rows, DATA_SCHEMA)).collect()
    assert {(r.fetch_id, r.bad_envelopes, tuple(e.vector_id for e in r.first_bad)) for r in report} == {
        (1, 5, (5, 4, 3)), (None, 5, (5, 4, 3))}


def test_latest_n_keeps_newest_periods_per_series(spark):
    figures = {11: {f"2026-0{m}-01": float(m) for m in range(1, 10)}}
    data = spark.createDataFrame(fetch_rows(spark, 1, figures), DATA_SCHEMA)
    points = responses.flatten_points(responses.unwrap_responses(data))
    kept = responses.latest_n_periods(points, definitions(spark), 3)
    assert sorted(r.ref_period.month for r in kept.collect()) == [7, 8, 9]


def test_csv_export_round_trip(spark):
    wh = warehouse(spark)
    run(spark, wh, fetch_rows(spark, 1))
    star = wh.star()
    export = reports.export_long(reports.monthly_series(star))
    folder = tempfile.mkdtemp(prefix="csv-")
    report = publish.write_csv({"monthly_long.csv": export}, folder).collect()[0]
    assert report.header == "month,geography,indicator,industry,sector,unit,value"
    assert report.data_rows == 9
    back = spark.read.option("header", True).csv(os.path.join(folder, "monthly_long.csv"))
    got = [(r.month, r.indicator, float(r.value)) for r in back.collect()]
    expected = [(r.month, r.indicator, r.value) for r in export.collect()]
    assert got == expected


def test_a_new_member_with_two_attribute_sets_fails_the_fetch(spark):
    # Made-up catalogue: one industry comes with two codes.
    extra = [(21, "employment_by_industry", "t-2", GEOGRAPHY, "Employment", "Mining", "11", "Goods"),
             (22, "employment_by_industry", "t-2", GEOGRAPHY, "Employment", "Mining", "12", "Goods")]
    listed = definitions(spark).unionByName(spark.createDataFrame(extra, DEFS_SCHEMA))
    names = titles(spark).unionByName(spark.createDataFrame([
        (vid, dt.datetime(2026, 9, 1, 9), "SUCCESS",
         json.dumps({"vectorId": vid, "SeriesTitleEn": f"{GEOGRAPHY};Mining;Estimate;Seasonally adjusted"})) for vid in (21, 22)], TITLE_SCHEMA))
    grown = load.bootstrap(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", listed, names, spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA))
    assert [tuple(r) for r in grown.collect()] == [(1, 1, "full", 1000, "failed", 0, 0, 0, 0, 0, 0, 0)]


def test_bootstrap_grows_from_nothing_and_failed_fetches_leave_nothing(spark):
    edited = {**FIGURES, 13: {"2026-06-01": 8.4, "2026-07-01": 9.0, "2026-08-01": 8.6, "2026-09-01": 8.5}}
    unreadable = {**FIGURES, 11: {"2026-06-01": 1.0, "soon": 2.0}}
    rows = fetch_rows(spark, 1, statuses={12: "FAILED"}) + fetch_rows(spark, 2) + fetch_rows(spark, 3, unreadable) + fetch_rows(spark, 4, edited)
    data = spark.createDataFrame(rows, DATA_SCHEMA)
    grown = load.bootstrap(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark), titles(spark), data)
    assert sorted(tuple(r) for r in grown.collect()) == [
        (1, 1, "full", 1000, "failed", 0, 0, 0, 0, 0, 0, 0),
        (2, 2, "full", 1000, "succeeded", 9, 3, 1, 3, 1, 9, 0),
        (3, 3, "incremental", 36, "failed", 9, 3, 1, 3, 1, 9, 0),
        (4, 4, "incremental", 36, "succeeded", 19, 4, 1, 3, 1, 10, 1),
    ]
    root = tempfile.mkdtemp(prefix="wh-") + "/wh"
    wrong = load.bootstrap(spark, root, definitions(spark), titles(spark, {11: "Elsewhere;All-items"}), data)
    twice = load.bootstrap(spark, root, definitions(spark).unionByName(definitions(spark)), titles(spark), data)
    assert wrong.columns == twice.columns == grown.columns
    assert wrong.count() == twice.count() == 0 and not os.path.exists(root)


def stored_rows(wh):
    star = wh.star()
    return [sorted(tuple(r) for r in t.select(*sorted(t.columns)).collect()) for t in (star.fact, star.revisions, star.dim_date)]


def test_a_retracted_batch_leaves_what_the_others_give(spark):
    def later(change, month="2026-08-01"):
        return {vid: {**figures, month: round(figures["2026-08-01"] + change, 1)} for vid, figures in FIGURES.items()}

    # Batch 2 revises August and brings a month of its own, batch 3 lands its values again, batch 4 adds another month.
    bad = {vid: {**figures, "2025-01-01": 1.0} for vid, figures in later(5.0).items()}
    fetches = [fetch_rows(spark, 1), fetch_rows(spark, 2, bad), fetch_rows(spark, 3, later(5.0)), fetch_rows(spark, 4, later(0.5, "2026-10-01"))]
    wh = warehouse(spark)
    run(spark, wh, [r for f in fetches for r in f])
    changed = {(r.vector_id, r.date_key): tuple(r)[2:] for r in retraction.retract_batch(wh, 2).collect()}
    assert changed == {(vid, 202501): ("removed", 1.0, None, 2, None, 2, None) for vid in SERIES}
    # Of the points that batch 2 landed, those that it repeated are left alone.
    assert {r.ref_period.isoformat() for r in spark.read.parquet(wh.path("staging/replayed_of=*")).collect()} == {"2026-08-01"}
    rebuilt = rebuild(wh.observations(), wh.ledger(), definitions(spark))
    assert stored_rows(wh) == [sorted(tuple(r) for r in t.select(*sorted(t.columns)).collect()) for t in (
        rebuilt.fact, rebuilt.revisions, rebuilt.dim_date)]
    assert {r.batch_id for r in wh.star().revisions.where("date_key = 202608").collect()} == {3, 4}
    before = stored_rows(wh)
    assert retraction.retract_batch(wh, 2).count() == 0 and retraction.retract_batch(wh, 99).count() == 0
    assert stored_rows(wh) == before and wh.observations().where("batch_id = 2").count() == 12
    # The warehouse goes on: another batch goes, and a new one loads on top.
    assert retraction.retract_batch(wh, 4).where("action = 'removed'").count() == 3
    assert run(spark, wh, fetch_rows(spark, 5, later(0.5, "2026-10-01")))[5]["facts_inserted"] == 3
    assert wh.star().fact.agg(F.max("last_changed_batch")).first()[0] == 5


def test_a_merge_broadcasts_neither_the_fact_nor_the_batch(spark, capsys):
    # Made-up figures, stored first: repeated values take up few bytes, so both sides look small.
    folder = tempfile.mkdtemp(prefix="merge-")
    spark.range(1000).select(F.col("id").alias("vector_id"), F.lit(dt.date(2026, 1, 1)).alias("ref_period"), F.lit(1.0).alias("value"),
                             *[F.lit(0).alias(c) for c in ("status_code", "symbol_code")], F.lit(None).cast("timestamp_ntz").alias("release_time"),
                             F.lit("h").alias("row_hash")).write.parquet(f"{folder}/batch")
    batch = spark.read.parquet(f"{folder}/batch")
    keys = spark.range(1000).select(F.col("id").alias("vector_id"), *[F.lit(1).alias(k) for k in changes.DIMENSION_KEYS])
    conformed = changes.conform(batch, keys)
    changes.merged_fact(changes.compare_to_fact(spark.createDataFrame([], FACT_SCHEMA), conformed), 1).write.parquet(f"{folder}/fact")
    compared = changes.compare_to_fact(spark.read.parquet(f"{folder}/fact"), conformed, how="right_outer")
    compared.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in compared.groupBy("change").count().collect()] == [("unchanged", 1000)]


def test_a_merge_reads_figures_and_hashes_only_its_result(spark, capsys):
    # Made-up figures: series 1 is revised, series 2 stays, series 3 is new.
    folder = tempfile.mkdtemp(prefix="merge-")
    keys = spark.range(1, 4).select(F.col("id").alias("vector_id"), *[F.lit(1).alias(k) for k in changes.DIMENSION_KEYS])

    def batch(values):
        rows = [(vid, dt.date(2026, 1, 1), value, 0, None, None) for vid, value in values.items()]
        staged = spark.createDataFrame(rows, "vector_id long, ref_period date, value double, status_code int, symbol_code int, "
                                             "release_time timestamp_ntz")
        return changes.conform(staged.withColumn("row_hash", row_hash()), keys)

    changes.merge_facts(spark.createDataFrame([], FACT_SCHEMA), batch({1: 1.0, 2: None}), 1).write.parquet(f"{folder}/fact")
    merged = changes.merge_facts(spark.read.parquet(f"{folder}/fact"), batch({1: 2.0, 2: None, 3: 3.0}), 2)
    merged.explain()
    assert "row_hash:string" not in capsys.readouterr().out
    assert {(r.vector_id, r.value, r.first_loaded_batch, r.last_changed_batch) for r in merged.collect()} == {
        (1, 2.0, 1, 2), (2, None, 1, 1), (3, 3.0, 2, 2)}
    assert merged.where(F.col("row_hash") == row_hash()).count() == 3


def test_objects_are_parsed_once_however_their_points_are_read(spark, capsys):
    data = spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA)
    points = responses.flatten_points(responses.unwrap_responses(data))
    points.explain()
    assert "from_json" not in capsys.readouterr().out
    assert points.count() == 9


def test_every_reason_for_quarantine_reads_the_same_parsed_points(spark, capsys):
    data = spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA)
    found = responses.quarantine_invalid_points(data, definitions(spark))
    found.explain()
    assert "from_json" not in capsys.readouterr().out
    assert found.count() == 0


def test_the_newest_periods_are_dealt_out_once(spark, capsys):
    data = spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA)
    points = responses.flatten_points(responses.unwrap_responses(data))
    responses.latest_n_periods(points, definitions(spark), 1).explain()
    plan = capsys.readouterr().out
    assert "from_json" not in plan and "REPARTITION_BY_COL" not in plan


def test_envelopes_stored_together_are_parsed_apart(spark):
    data = spark.createDataFrame(fetch_rows(spark, 1), DATA_SCHEMA).coalesce(1)
    plan = responses.points_with_problems(data)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("from_json") < plan.index("RepartitionByExpression [fetch_id")
