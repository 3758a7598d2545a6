"""Streamed loads and validation equal their batch forms, across restarts and split micro-batches.

Inputs are the made-up three-series responses of the load tests, saved as one file per arrival.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from vintner.plans import load
from vintner.sources import responses
from vintner.streaming import loads as streams
from tests.test_loads import DATA_SCHEMA, FIGURES, definitions, fetch_rows, titles


def save(spark, rows, folder, name):
    spark.createDataFrame(rows, DATA_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{name}")
    part = [f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_{name}/{part}", f"{folder}/{name}.parquet")


def fetches(spark):
    edited = {11: FIGURES[11], 12: FIGURES[12], 13: {"2026-06-01": 8.4, "2026-07-01": None, "2026-08-01": 8.6}}
    return [fetch_rows(spark, 1), fetch_rows(spark, 2, edited), fetch_rows(spark, 3, statuses={12: "FAILED"}),
            fetch_rows(spark, 4, {vid: {"2026-09-01": f["2026-08-01"]} for vid, f in FIGURES.items()})]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_load_equals_ordered_batch_load_across_a_restart(spark):
    all_rows = [r for f in fetches(spark) for r in f]
    batch = load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))
    load.incremental_load(batch, definitions(spark), titles(spark), spark.createDataFrame(all_rows, DATA_SCHEMA))

    inbox = tempfile.mkdtemp(prefix="arrivals-")
    streamed = load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))
    parts = fetches(spark)
    save(spark, parts[0], inbox, "data_responses_1")
    save(spark, parts[1], inbox, "data_responses_2")
    streams.load_stream(streamed, streams.response_stream(spark, inbox, files_per_trigger=1), definitions(spark),
                        titles(spark), streamed.root)
    save(spark, parts[2], inbox, "data_responses_3")
    save(spark, parts[3], inbox, "data_responses_4")
    streams.load_stream(streamed, streams.response_stream(spark, inbox, files_per_trigger=1), definitions(spark),
                        titles(spark), streamed.root)

    assert sorted_rows(streamed.star().fact) == sorted_rows(batch.star().fact)
    assert sorted_rows(streamed.star().revisions) == sorted_rows(batch.star().revisions)
    columns = ["batch_id", "fetch_id", "status", "rows_landed", "facts_inserted", "facts_revised"]
    assert sorted_rows(streamed.ledger().select(*columns)) == sorted_rows(batch.ledger().select(*columns))


def test_a_split_fetch_and_an_interrupted_load_lose_nothing(spark, monkeypatch):
    rows = fetch_rows(spark, 1)
    batch = load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))
    load.incremental_load(batch, definitions(spark), titles(spark), spark.createDataFrame(rows, DATA_SCHEMA))

    inbox = tempfile.mkdtemp(prefix="arrivals-")
    streamed = load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))

    def run():
        streams.load_stream(streamed, streams.response_stream(spark, inbox), definitions(spark), titles(spark), streamed.root)

    save(spark, rows[:2], inbox, "data_responses_1")
    run()
    assert streamed.star().fact.count() == 0  # one series has not answered yet
    save(spark, rows[2:], inbox, "data_responses_2")
    with monkeypatch.context() as broken:
        broken.setattr(load, "merged_fact", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run()
    run()
    assert sorted_rows(streamed.star().fact) == sorted_rows(batch.star().fact)
    columns = ["batch_id", "fetch_id", "status", "rows_landed", "facts_inserted", "facts_revised"]
    assert sorted_rows(streamed.ledger().select(*columns)) == sorted_rows(batch.ledger().select(*columns))


def test_stream_validation_finds_duplicates_split_across_micro_batches(spark):
    inbox = tempfile.mkdtemp(prefix="arrivals-")
    first = fetch_rows(spark, 1)
    # The same envelope saved again, later, in its own file: its points are duplicates of fetch 1.
    late_copy = [(1, 11, dt.datetime(2026, 9, 5, 10), 36, "SUCCESS", first[0][5])]
    bad = [(2, 12, dt.datetime(2026, 9, 2, 10), 36, "ERROR", json.dumps("unavailable"))]
    save(spark, first, inbox, "data_responses_a")
    save(spark, late_copy, inbox, "data_responses_b")
    save(spark, bad, inbox, "data_responses_c")
    root = tempfile.mkdtemp(prefix="validation-")
    streams.validate_stream(streams.response_stream(spark, inbox, files_per_trigger=1), definitions(spark), root)
    streams.validate_stream(streams.response_stream(spark, inbox, files_per_trigger=1), definitions(spark), root)
    got = streams.quarantined(spark, root)
    expected = responses.quarantine_invalid_points(spark.createDataFrame(first + late_copy + bad, DATA_SCHEMA),
                                                   definitions(spark))
    assert sorted_rows(got) == sorted_rows(expected)
    assert {r.reason for r in got.collect()} == {"duplicate_point", "bad_status"}


def test_a_late_answer_of_an_old_fetch_keeps_the_newer_values(spark):
    inbox = tempfile.mkdtemp(prefix="arrivals-")
    wh = load.start_empty(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", definitions(spark))
    edited = {**FIGURES, 13: {"2026-06-01": 8.4, "2026-07-01": 9.0, "2026-08-01": 8.6}}
    # The late envelope answers for a series outside the catalogue; made up for the test.
    late = [(1, 99, dt.datetime(2026, 9, 9), 36, "SUCCESS", fetch_rows(spark, 1)[0][5].replace('"vectorId": 11', '"vectorId": 99'))]
    for name, rows in (("1", fetch_rows(spark, 1)), ("2", fetch_rows(spark, 2, edited)), ("3", late)):
        save(spark, rows, inbox, f"data_responses_{name}")
        streams.load_stream(wh, streams.response_stream(spark, inbox), definitions(spark), titles(spark), wh.root)
    assert wh.ledger().count() == 3
    assert {r.date_key: r.value for r in wh.star().fact.where("vector_id = 13").collect()} == {202606: 8.4, 202607: 9.0, 202608: 8.6}


def test_unreadable_periods_are_not_duplicates(spark):
    # Made-up points whose periods cannot be read.
    points = [{"refPer": "soon", "value": 1.0}, {"refPer": "later", "value": 2.0}]
    rows = [(1, 11, dt.datetime(2026, 9, 1), 36, "SUCCESS", json.dumps({"vectorId": 11, "vectorDataPoint": points}))]
    found = responses.quarantine_invalid_points(spark.createDataFrame(rows, DATA_SCHEMA), definitions(spark))
    assert [tuple(r) for r in found.collect()] == [(1, 11, None, "bad_period")]


def test_responses_saved_as_a_folder_of_files_are_read_like_a_single_file(spark):
    found = []
    for saved_as_folder in (False, True):
        inbox = tempfile.mkdtemp(prefix="arrivals-")
        rows = [r for f in fetches(spark) for r in f]
        if saved_as_folder:
            spark.createDataFrame(rows, DATA_SCHEMA).repartition(3).write.parquet(f"{inbox}/data_responses.parquet")
        else:
            save(spark, rows, inbox, "data_responses")
        root = tempfile.mkdtemp(prefix="validation-")
        streams.validate_stream(streams.response_stream(spark, inbox, "data_responses.parquet"), definitions(spark), root)
        found.append(sorted(map(str, streams.quarantined(spark, root).collect())))
    assert found[0] and found[0] == found[1]
