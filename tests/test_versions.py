"""Version rules on small histories built here: hashing, vintages, revisions, committed batches,
and the single-pass rebuild checked against replaying one merge per batch."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintner.functions.columns import decimal_text, row_hash
from vintner.operators import changes, versions
from vintner.operators.versions import committed_rows, point_versions, vintages
from vintner.plans.warehouse import rebuild

OBS_SCHEMA = (
    "batch_id bigint, vector_id bigint, ref_period date, value double, decimals int, scalar_factor_code int, "
    "symbol_code int, status_code int, release_time timestamp_ntz"
)
LEDGER_SCHEMA = "batch_id bigint, started_at timestamp, finished_at timestamp, mode string, latest_n int, status string"
DEFS_SCHEMA = (
    "vector_id bigint, group_name string, table_id string, geography string, indicator string, industry string, "
    "naics_code string, sector string"
)

JAN = dt.date(2026, 1, 1)
FEB = dt.date(2026, 2, 1)


def release(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 8, 30)


def obs(batch, vid, period, value, status=0, symbol=0, rel=1):
    return (batch, vid, period, value, 1, 3, symbol, status, release(rel))


def ledger_rows(statuses: dict[int, str]):
    return [(b, dt.datetime(2026, 3, b), dt.datetime(2026, 3, b, 1), "incremental", 36, s)
            for b, s in sorted(statuses.items())]


DEFINITIONS = [
    (1, "labour_force", "t1", "Here", "Unemployment rate", None, None, None),
    (2, "labour_force", "t1", "Here", "Employment", None, None, None),
]


def frames(spark, rows, statuses, definitions=DEFINITIONS):
    return (spark.createDataFrame(rows, OBS_SCHEMA), spark.createDataFrame(ledger_rows(statuses), LEDGER_SCHEMA),
            spark.createDataFrame(definitions, DEFS_SCHEMA))


def python_decimal_text(x: float) -> str:
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**15) + 1, 10**15 - 1), st.integers(-14, 12)), min_size=1, max_size=40))
def test_decimal_text_is_shortest_positional_up_to_15_digits(spark, parts):
    values = [float(Decimal(m).scaleb(e)) for m, e in parts]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    for v, g in zip(values, got):
        if v == 0:
            assert g in ("0.0", "-0.0")
        else:
            assert g == python_decimal_text(v), (v, g)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_decimal_text_reads_back_as_the_same_double(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    for v, g in zip(values, got):
        assert "E" not in g and "e" not in g
        assert float(g) == v, (v, g)


def test_row_hash_spells_null_and_ignores_release(spark):
    df = spark.createDataFrame([(265.6, 0, 0), (None, 1, None), (1e-4, 0, 0), (12345678.9, 0, 0)],
                               "value double, status_code int, symbol_code int")
    got = [r[0] for r in df.select(row_hash()).collect()]
    import hashlib
    expected = [hashlib.md5(t.encode()).hexdigest() for t in ("265.6|0|0", "null|1|null", "0.0001|0|0", "12345678.9|0|0")]
    assert got == expected


def test_revision_rules(spark):
    rows = [
        obs(1, 1, JAN, 8.2), obs(2, 1, JAN, 8.4), obs(3, 1, JAN, 8.2),          # A -> B -> A: two revisions
        obs(1, 1, FEB, 9.3), obs(2, 1, FEB, None), obs(3, 1, FEB, 9.3),        # suppressed and restored
        obs(1, 2, JAN, 100.0), obs(2, 2, JAN, 100.0, status=1),                # code-only change
        obs(1, 2, FEB, 50.0, rel=1), obs(2, 2, FEB, 50.0, rel=9),              # release time only: no revision
    ]
    star = rebuild(*frames(spark, rows, {1: "succeeded", 2: "succeeded", 3: "succeeded"}))
    revs = {(r.vector_id, r.date_key, r.batch_id): (r.old_value, r.new_value)
            for r in star.revisions.collect()}
    assert revs == {
        (1, 202601, 2): (8.2, 8.4), (1, 202601, 3): (8.4, 8.2),
        (1, 202602, 2): (9.3, None), (1, 202602, 3): (None, 9.3),
        (2, 202601, 2): (100.0, 100.0),
    }
    fact = {(r.vector_id, r.date_key): r for r in star.fact.collect()}
    assert fact[(2, 202602)].release_time == release(1)          # fact keeps the older release time
    assert fact[(2, 202602)].last_changed_batch == 1
    assert fact[(1, 202601)].last_changed_batch == 3 and fact[(1, 202601)].first_loaded_batch == 1
    vins = point_versions(committed_rows(*frames(spark, rows, {1: "succeeded", 2: "succeeded", 3: "succeeded"})[:2]))
    assert vintages(vins).where("vector_id = 1 AND ref_period = DATE'2026-01-01'").count() == 3


def test_committed_rows_rules(spark):
    rows = [
        obs(1, 1, JAN, 1.0), obs(1, 1, JAN, 1.0),                 # exact repeat counts once
        obs(2, 1, JAN, 2.0), obs(2, 1, JAN, 3.0),                 # conflicting copies: batch 2 is broken
        obs(2, 2, JAN, 5.0),                                      # ... and dropped in full
        obs(3, 1, JAN, 4.0),                                      # failed
        obs(4, 1, JAN, 6.0),                                      # running
        obs(5, 1, JAN, 7.0),                                      # not in the ledger
    ]
    o, led, _ = frames(spark, rows, {1: "succeeded", 2: "succeeded", 3: "failed", 4: "running"})
    got = sorted((r.batch_id, r.vector_id, r.value) for r in committed_rows(o, led).collect())
    assert got == [(1, 1, 1.0)]


def sequential_replay(spark, rows, statuses):
    """Brute force: merge one committed batch at a time with the upsert operator."""
    o, led, defs = frames(spark, rows, statuses)
    full = rebuild(o, led, defs)
    keys = full.catalogue.select("vector_id").join(
        full.fact.select("vector_id", "geography_key", "indicator_key", "industry_key").distinct(), "vector_id")
    fact = spark.createDataFrame([], full.fact.schema)
    logged = []
    for b in sorted(b for b, s in statuses.items() if s == "succeeded"):
        staged = point_versions(committed_rows(o.where(F.col("batch_id") <= b), led)).where("is_latest")
        conformed = changes.conform(staged, keys)
        logged += changes.detect_revisions(fact, conformed, b).collect()
        fact = spark.createDataFrame(changes.merge_facts(fact, conformed, b).collect(), full.fact.schema)
    return full, fact, logged


@pytest.mark.parametrize("seed", [3, 11])
def test_single_pass_rebuild_equals_batch_by_batch_merges(spark, seed):
    rnd = random.Random(seed)
    statuses = {b: rnd.choice(["succeeded", "succeeded", "succeeded", "failed"]) for b in range(1, 7)}
    rows = []
    for b in statuses:
        for vid in (1, 2):
            for period in (JAN, FEB, dt.date(2026, 3, 1)):
                if rnd.random() < 0.7:
                    rows.append(obs(b, vid, period, rnd.choice([1.0, 2.0, None]), status=rnd.choice([0, 0, 1]),
                                    rel=rnd.randint(1, 5)))
    full, replayed, logged = sequential_replay(spark, rows, statuses)
    assert sorted(map(tuple, full.fact.collect())) == sorted(map(tuple, replayed.collect()))
    assert sorted(map(tuple, full.revisions.collect())) == sorted(map(tuple, logged))


def test_only_exact_repeats_are_dropped_and_versions_in_between_left_out(spark):
    rows = [obs(b, 1, JAN, v) for b, v in ((1, 0.0), (2, 0.0), (3, -0.0), (4, None), (5, None), (6, None))]
    rows += [obs(2, 1, dt.date(2026, 1, 15), 9.0), obs(6, 1, JAN, None)]  # another day of the month; an exact repeat
    o, led, _ = frames(spark, rows, {b: "succeeded" for b in range(1, 7)})
    committed = committed_rows(o, led)
    assert committed.count() == 7
    found = point_versions(committed).where(F.col("ref_period") == JAN).orderBy("batch_id").collect()
    assert [(r.batch_id, r.changed, r.is_latest, r.vintage_batch, r.first_batch) for r in found] == [
        (1, False, False, 1, 1), (3, True, False, 3, 1), (4, True, False, 4, 1), (6, False, True, 4, 1)]


def test_a_longer_history_is_sorted_by_more_tasks(spark, monkeypatch):
    rows = [obs(1, vid, JAN, float(vid)) for vid in range(40)]
    observations, ledger, _ = frames(spark, rows, {1: "succeeded"})
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 2)
    history = versions.committed_history(observations, ledger)
    assert point_versions(history).rdd.getNumPartitions() == 20
    assert history.count() == 40


def test_repeated_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    rows = [obs(1, vid, JAN, 1.0) for vid in range(200)] * 2
    observations, ledger, _ = frames(spark, rows, {1: "succeeded"})
    parts = committed_rows(observations, ledger).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 200 and max(r["count"] for r in parts) < 40
