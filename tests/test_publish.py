"""Published CSV files give back what was written."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vintner import jobs
from vintner.plans import archive, load, publish, quality, reports


def test_csv_keeps_blanks_quotes_and_line_breaks(spark):
    labels = [" lead", "trail ", "a,b", 'say "x"', "two\nlines"]
    frame = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "n int, label string").coalesce(1)
    path = publish.write_csv_file(frame, tempfile.mkdtemp(prefix="csv-"), "labels.csv")
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as lines:
        assert [row["label"] for row in csv.DictReader(lines)] == labels


def test_a_download_is_sorted_by_many_tasks_and_keeps_its_order(spark):
    # Every row notes the task partition that turned it into text.
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("n")).repartition(8).orderBy("n").select("n", F.spark_partition_id().alias("part"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = publish.write_csv_file(rows, tempfile.mkdtemp(prefix="csv-"), "numbers.csv")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as lines:
        found = list(csv.DictReader(lines))
    assert [int(row["n"]) for row in found] == list(range(5000))
    assert len({row["part"] for row in found}) > 1


def test_the_headline_series_is_shuffled_before_it_is_sorted(spark, capsys):
    rows = [(dt.date(2026, m, 1), "Here", "Employment", "All industries", float(m)) for m in (3, 1, 2)]
    ms = spark.createDataFrame(rows, "month_start date, geography string, indicator string, industry string, value double")
    found = reports.headline_series(ms, "Here")
    assert [tuple(r) for r in found.collect()] == [("2026-01", 1.0), ("2026-02", 2.0), ("2026-03", 3.0)]
    found.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_stretches_of_equal_versions_are_combined_without_another_sort(spark, capsys):
    versions = "value double, decimals int, scalar_factor_code int, symbol_code int, status_code int, release_time timestamp_ntz"
    day = dt.date(2026, 1, 1)
    rows = [(batch, 1, day, value, 1, 3, 0, 0, None) for batch, value in ((1, 5.0), (2, 5.0), (3, 6.0))]
    committed = spark.createDataFrame(rows, f"batch_id bigint, vector_id bigint, ref_period date, {versions}")
    sequence = spark.createDataFrame([(b, b) for b in (1, 2, 3)], "batch_id bigint, place int")
    found = archive.compact_history(committed, sequence)
    assert sorted((r.from_batch, r.to_batch, r.value) for r in found.collect()) == [(1, 2, 5.0), (3, 3, 6.0)]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_publishing_runs_the_checks_once(spark, small, monkeypatch):
    asked = []
    monkeypatch.setattr(quality, "check_summary", lambda *a, real=quality.check_summary, **k: asked.append(1) or real(*a, **k))
    assert {r.name for r in jobs.publish_dashboard_data(spark, small).select("name").collect()} >= {"checks", "rates", "revisions.csv"}
    assert len(asked) == 1


def test_the_json_files_and_the_load_share_one_rebuilt_star(spark, small, monkeypatch):
    asked = []
    for module in (jobs, load):
        monkeypatch.setattr(module, "rebuild", lambda *a, real=module.rebuild, **k: asked.append(1) or real(*a, **k))
    monkeypatch.setattr(load, "incremental_load", lambda wh, *_: wh.ledger())
    assert {r.dataset for r in jobs.write_json(spark, small).collect()} >= {"rates", "checks", "summary"}
    assert len(asked) == 1
