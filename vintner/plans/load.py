"""Batch loads into a stored warehouse: plan, land, stage, extend dimensions, log revisions, merge.

Storage is append-only Parquet under one root folder, so a load never rewrites landed history:

- ``landed/batch_id=N``     landed observations of batch N (on top of an optional seed history)
- ``ledger/``               ledger events; the last event of a batch is its status
- ``catalogue/version=T``   a version of the catalogue; the newest counts
- ``base/T/``               a whole star (dimensions, fact, revisions) that later batches build on
- ``dim_*/batch_id=N``      dimension members that batch N added
- ``revisions/batch_id=N``  revision-log rows of batch N
- ``fact/batch_id=N``       fact rows that batch N inserted or changed; a point's newest row counts

A warehouse starts from base 0. A batch becomes visible only when its ``succeeded``
ledger event is written, which is the last write of a load; files of failed batches stay invisible
because readers follow the ledger. Withdrawing a batch writes a new base, which the ledger event that marks the
batch as failed makes current; files of the batches before that event are then no longer read.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintner.functions.columns import row_hash
from vintner.operators.changes import (
    DIMENSION_KEYS, FACT_COLUMNS, FACT_KEY, catalogue_keys, compare_to_fact, conform, merged_fact, revisions_of,
)
from vintner.operators.dimensions import extend_date_dimension
from vintner.operators.versions import committed_history, effective_ledger, latest_version, point_versions
from vintner.plans.catalogue import duplicate_series_ids, verify_series_titles
from vintner.plans.warehouse import (
    FACT_SCHEMA, REVISION_SCHEMA, Star, by_month, empty_star, member_dimensions, rebuild, settled, stored_catalogue,
)
from vintner.sources import responses
from vintner.sources.tables import OBSERVATION_COLUMNS

FULL_N = 1000
INCREMENTAL_N = 36

LEDGER_SCHEMA = (
    "batch_id bigint, started_at timestamp, finished_at timestamp, mode string, latest_n int, status string, "
    "fetch_id int, rows_landed bigint, facts_inserted bigint, facts_revised bigint, base bigint, base_batch bigint, "
    "recorded_at timestamp"
)
# The stored revision log: one folder per batch, the batch id in the folder name.
DIMENSION_SCHEMAS = {
    "dim_geography": "geography_key int, geography_name string",
    "dim_indicator": "indicator_key int, indicator_name string, unit string, is_rate boolean",
    "dim_industry": "industry_key int, industry_name string, naics_code string, sector string",
    "dim_date": "date_key int, month_start date, year int, quarter int, month int, month_name string, year_month string",
}
LOAD_RESULT_COLUMNS = [
    "fetch_id", "batch_id", "mode", "latest_n", "rows_landed", "facts_inserted", "facts_revised", "status", "changed",
]


class TitleMismatch(RuntimeError):
    """Published titles differ from the expected ones; the load stops before any write."""


def plan_load(ledger: DataFrame, fact: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Next batch id (greatest ledger id + 1, failed and running included), mode and months requested."""
    next_id = ledger.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("long").alias("batch_id"))
    has_fact = fact.limit(1).count() > 0
    full = full_refresh or not has_fact
    return next_id.select(
        "batch_id",
        F.lit("full" if full else "incremental").alias("mode"),
        F.lit(FULL_N if full else INCREMENTAL_N).cast("int").alias("latest_n"),
    )


class Warehouse:
    """A stored warehouse under ``root``, optionally on top of a seed history and ledger."""

    def __init__(self, spark: SparkSession, root: str, seed_observations: DataFrame | None = None,
                 seed_ledger: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_observations = seed_observations
        self.seed_ledger = seed_ledger

    # storage helpers -----------------------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def _read(self, name: str, schema: str | None = None) -> DataFrame | None:
        if self._exists(name):
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(self.path(name))
        return self.spark.createDataFrame([], schema) if schema else None

    # tables ------------------------------------------------------------------------------------

    def ledger_events(self) -> DataFrame:
        own = self._read("ledger", LEDGER_SCHEMA)
        if self.seed_ledger is None:
            return own
        seed = self.seed_ledger.select(
            "batch_id", "started_at", "finished_at", "mode", "latest_n", "status",
            F.lit(None).cast("int").alias("fetch_id"), F.lit(None).cast("long").alias("rows_landed"),
            F.lit(None).cast("long").alias("facts_inserted"), F.lit(None).cast("long").alias("facts_revised"),
            F.lit(None).cast("long").alias("base"), F.lit(None).cast("long").alias("base_batch"),
            F.lit(None).cast("timestamp").alias("recorded_at"),
        )
        return seed.unionByName(own)

    def ledger(self) -> DataFrame:
        """One row per batch: its last recorded event."""
        events = self.ledger_events().withColumn("recorded_at", F.coalesce("recorded_at", F.lit(_dt.datetime(1970, 1, 1))))
        return effective_ledger(events)

    def observations(self) -> DataFrame:
        own = self._read("landed")
        if own is not None:
            own = own.withColumn("batch_id", F.col("batch_id").cast("long")).select(*OBSERVATION_COLUMNS)
        if self.seed_observations is None:
            return own if own is not None else self.spark.createDataFrame(
                [], "batch_id bigint, vector_id bigint, ref_period date, value double, decimals int, "
                    "scalar_factor_code int, symbol_code int, status_code int, release_time timestamp_ntz")
        return self.seed_observations.unionByName(own) if own is not None else self.seed_observations

    def catalogue(self) -> DataFrame:
        versions = self.spark.read.parquet(self.path("catalogue"))
        newest = versions.agg(F.max("version")).first()[0]
        return versions.where(F.col("version") == F.lit(newest)).drop("version")

    def star(self, visible: tuple[int, list[int]] | None = None) -> Star:
        """The visible warehouse; ``visible`` is what ``visible_batches`` gave, where that is known already."""
        base, batches = visible or self.visible_batches()
        newest_first = Window.partitionBy(*FACT_KEY).orderBy(F.desc("batch_id"))
        # The newest row of every point counts. A filter on the month reaches the stored files.
        fact = self._stacked(base, "fact", FACT_SCHEMA, batches).withColumn(
            "_version", F.row_number().over(newest_first)).where("_version = 1").select(*FACT_COLUMNS)
        return Star(catalogue=self.catalogue(), fact=fact, revisions=self._stacked(base, "revisions", REVISION_SCHEMA, batches),
                    **{name: self.dimension(name, base, batches) for name in DIMENSION_SCHEMAS})

    def star_before_loads(self) -> Star:
        """The star that the warehouse started from, whatever is loaded on top of it."""
        names = (*DIMENSION_SCHEMAS, "fact", "revisions")
        return Star(catalogue=self.spark.read.parquet(self.path("catalogue/version=0")),
                    **{name: self.spark.read.parquet(self.path(f"base/0/{name}")) for name in names})

    def dimension(self, name: str, base: int, batches: list[int]) -> DataFrame:
        return self._stacked(base, name, DIMENSION_SCHEMAS[name], batches).drop("batch_id")

    def visible_batches(self) -> tuple[int, list[int]]:
        """The current base and the succeeded batches after it: one number per ledger entry, by which folders are chosen."""
        rows = self.ledger().select("batch_id", "status", "base", "base_batch").collect()
        base, newest = max(((r["base"], r["base_batch"]) for r in rows if r["base"] is not None), default=(0, 0))
        return base, [r["batch_id"] for r in rows if r["status"] == "succeeded" and r["batch_id"] > newest]

    def _stacked(self, base: int, name: str, schema: str, batches: list[int]) -> DataFrame:
        """A table's base rows and those of later batches; base rows of a table without ``batch_id`` have batch 0."""
        start = self.spark.read.schema(schema).parquet(self.path(f"base/{base}/{name}"))
        if "batch_id" not in start.columns:
            start = start.withColumn("batch_id", F.lit(0).cast("long"))
            schema = f"{schema}, batch_id bigint"
        if not batches or not self._exists(name):
            return start
        later = self.spark.read.schema(schema).parquet(self.path(name))
        return start.unionByName(later.where(F.col("batch_id").isin(batches)))

    def fact_changes(self, visible: tuple[int, list[int]] | None = None) -> DataFrame:
        """Every visible version of every fact row, with the batch that wrote it."""
        base, batches = visible or self.visible_batches()
        return self._stacked(base, "fact", FACT_SCHEMA, batches)

    # writes ------------------------------------------------------------------------------------

    def record(self, batch_id: int, status: str, mode: str, latest_n: int, fetch_id: int | None,
               started_at: _dt.datetime, finished_at: _dt.datetime | None = None,
               counts: tuple[int | None, int | None, int | None] = (None, None, None),
               base: tuple[int | None, int | None] = (None, None)) -> None:
        rows = [(batch_id, started_at, finished_at, mode, latest_n, status, fetch_id, *counts, *base,
                 _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("ledger"))

    def replace_catalogue(self, definitions: DataFrame, members_agree: bool = True) -> None:
        """Write a new version; until it is complete, readers see the one before."""
        stored_catalogue(definitions, members_agree).write.parquet(self.path(f"catalogue/version={time.time_ns()}"))

    def series_with_history(self) -> DataFrame:
        """Ids that have landed rows (one row per series), kept so loads never rescan the history."""
        return self.spark.read.schema("vector_id bigint").parquet(self.path("landed_series")).distinct()

    def seed_from(self, star: Star) -> None:
        """Write a star as the base the warehouse starts from; a rebuilt one reads the history once."""
        seed = self.seed_observations
        series = self.spark.createDataFrame([], "vector_id bigint") if seed is None else seed.select("vector_id").distinct()
        series.write.mode("overwrite").parquet(self.path("landed_series"))
        star.catalogue.write.mode("overwrite").parquet(self.path("catalogue/version=0"))
        self.write_base(0, settled(star, self.path("staging/start")))

    def write_base(self, base: int, star: Star) -> None:
        for name in (*DIMENSION_SCHEMAS, "revisions"):
            getattr(star, name).write.mode("overwrite").parquet(self.path(f"base/{base}/{name}"))
        by_month(star.fact).write.mode("overwrite").parquet(self.path(f"base/{base}/fact"))


def staged_versions(wh: Warehouse, landed_batch: DataFrame, star: Star, loaded: DataFrame) -> DataFrame:
    """Latest versions to merge: the new batch's rows, plus the committed history of catalogued
    series that have no fact yet (newly catalogued or back in the catalogue).

    ``loaded`` holds the series that have facts. Only when such series exist is the landed history read,
    and then only for them.
    """
    staged = landed_batch.withColumn("row_hash", row_hash()).select(
        "vector_id", "ref_period", "batch_id", "value", "status_code", "symbol_code", "release_time", "row_hash")
    missing = (
        star.catalogue.select("vector_id").join(loaded, "vector_id", "left_anti")
        .join(wh.series_with_history(), "vector_id", "left_semi")
    )
    if missing.limit(1).count() == 0:
        return staged
    history = committed_history(wh.observations().join(missing, "vector_id", "left_semi"), wh.ledger())
    older = latest_version(point_versions(history)).join(staged.select("vector_id", "ref_period").hint("merge"),
                                                         ["vector_id", "ref_period"], "left_anti")
    return staged.unionByName(older)


def growing_members(star: Star) -> dict[str, int]:
    """The member dimensions that lack a name of the catalogue, with the most attribute sets a new name has."""
    found = []
    for label, attributes in (("geography", []), ("indicator", ["unit", "is_rate"]), ("industry", ["naics_code", "sector"])):
        known = getattr(star, f"dim_{label}").select(F.col(f"{label}_name").alias("name"))
        members = star.catalogue.where(F.col(label).isNotNull()).select(F.col(label).alias("name"), *attributes).distinct()
        sets = members.join(known, "name", "left_anti").groupBy("name").agg(F.count(F.lit(1)).alias("sets"))
        found.append(sets.agg(F.max("sets").alias("sets")).select(F.lit(f"dim_{label}").alias("dimension"), "sets"))
    rows = found[0].unionByName(found[1]).unionByName(found[2]).where(F.col("sets").isNotNull()).collect()
    return {r["dimension"]: r["sets"] for r in rows}


def load_fetch(wh: Warehouse, fetch: DataFrame, fetch_id: int, full_refresh: bool = False,
               resume: dict | None = None, newer: list[int] | None = None) -> dict:
    """Load one saved fetch as the next batch. Returns the batch's audit row as a dict.

    ``resume`` (batch_id, mode, latest_n, started_at of a batch left ``running`` for this fetch)
    re-runs that batch under its own id; every write of a batch replaces its own folders, so a
    re-run after a stop neither duplicates nor skips anything. Points that the batches ``newer`` landed are left
    out: these hold later fetches, whose values must win over those of a fetch completed late.
    """
    spark = wh.spark
    visible = wh.visible_batches()
    star = wh.star(visible)
    if resume is None:
        plan = plan_load(wh.ledger(), wh.fact_changes(visible), full_refresh).collect()[0]
        batch_id, mode, n = int(plan["batch_id"]), plan["mode"], int(plan["latest_n"])
        started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        wh.record(batch_id, "running", mode, n, fetch_id, started)
    else:
        batch_id, mode, n, started = resume["batch_id"], resume["mode"], resume["latest_n"], resume["started_at"]

    # An execution error leaves the batch running, to be resumed under its id; only bad data fail it.
    trimmed = trimmed_fetch(fetch, star.catalogue, n, wh.path(f"staging/batch_id={batch_id}"))
    growing = {} if trimmed is None else growing_members(star)
    if trimmed is None or max(growing.values(), default=0) > 1:
        wh.record(batch_id, "failed", mode, n, fetch_id, started, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
        return dict(fetch_id=fetch_id, batch_id=batch_id, mode=mode, latest_n=n, rows_landed=None,
                    facts_inserted=None, facts_revised=None, status="failed", changed=None)
    if newer:
        later = wh.observations().where(F.col("batch_id").isin(newer)).select("vector_id", "ref_period")
        trimmed = trimmed.join(later.hint("merge"), ["vector_id", "ref_period"], "left_anti")
    trimmed.select(*OBSERVATION_COLUMNS[1:]).write.mode("overwrite").parquet(wh.path(f"landed/batch_id={batch_id}"))
    landed = spark.read.parquet(wh.path(f"landed/batch_id={batch_id}")).withColumn(
        "batch_id", F.lit(batch_id).cast("long")).select(*OBSERVATION_COLUMNS)
    landed.select("vector_id").distinct().write.mode("append").parquet(wh.path("landed_series"))

    staged = staged_versions(wh, landed, star, wh.fact_changes(visible).select("vector_id").distinct())
    spans = staged.select(F.lit("staged").alias("of"), F.trunc("ref_period", "month").alias("month"), F.col("batch_id").alias("batch")).unionByName(
        star.dim_date.select(F.lit("known").alias("of"), F.col("month_start").alias("month"), F.lit(None).cast("long").alias("batch")))
    span = {r["of"]: r for r in spans.groupBy("of").agg(
        F.min("month").alias("low"), F.max("month").alias("high"), F.count(F.when(F.col("batch") == batch_id, F.lit(1))).alias("landed")).collect()}
    months, known = span.get("staged"), span.get("known")
    if months and not (known and known["low"] <= months["low"] and months["high"] <= known["high"]):
        growing["dim_date"] = 1
    extend_dimensions(wh, star, staged, batch_id, growing)
    # A load sees the members that it adds itself.
    star = replace(star, **{name: wh.dimension(name, visible[0], [*visible[1], batch_id]) for name in growing})
    keys = catalogue_keys(star.catalogue, star.dim_geography, star.dim_indicator, star.dim_industry)
    # Only facts of the months that the batch touches are read, and only changes are written.
    touched = star.fact.where(F.col("date_key").between(*((m.year * 100 + m.month) for m in (months["low"], months["high"])) if months else (0, 0)))
    compare_to_fact(touched, conform(staged, keys), how="right_outer").where(
        F.col("change").isin("inserted", "revised")).write.mode("overwrite").parquet(wh.path(f"staging/changes_of={batch_id}"))
    changes = spark.read.parquet(wh.path(f"staging/changes_of={batch_id}"))
    merged_fact(changes, batch_id).select(*FACT_COLUMNS).write.mode("overwrite").parquet(wh.path(f"fact/batch_id={batch_id}"))
    revisions_of(changes, batch_id).drop("batch_id").write.mode("overwrite").parquet(wh.path(f"revisions/batch_id={batch_id}"))
    inserted, revised = changes.agg(F.count(F.when(F.col("change") == "inserted", F.lit(1))),
                                    F.count(F.when(F.col("change") == "revised", F.lit(1)))).first()
    finished = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows_landed = months["landed"] if months else 0
    wh.record(batch_id, "succeeded", mode, n, fetch_id, started, finished, (rows_landed, inserted, revised))
    return dict(fetch_id=fetch_id, batch_id=batch_id, mode=mode, latest_n=n, rows_landed=rows_landed,
                facts_inserted=inserted, facts_revised=revised, status="succeeded",
                changed=(inserted + revised) > 0)


def extend_dimensions(wh: Warehouse, star: Star, staged: DataFrame, batch_id: int, growing: dict[str, int]) -> None:
    """Write the members that the catalogue and the staged months add to the ``growing`` dimensions, under the
    batch that needs them."""
    if not growing:
        return
    dims = member_dimensions(wh.spark, star.catalogue, {
        "dim_geography": star.dim_geography, "dim_indicator": star.dim_indicator, "dim_industry": star.dim_industry})
    dims["dim_date"] = extend_date_dimension(star.dim_date, staged, "ref_period")
    for name in growing:
        key = DIMENSION_SCHEMAS[name].split()[0]
        dims[name].join(getattr(star, name).select(key), key, "left_anti").write.mode("overwrite").parquet(
            wh.path(f"{name}/batch_id={batch_id}"))


def load_results(wh: Warehouse, batch_ids: list[int]) -> DataFrame:
    """The audit rows of the given batches, read back from the stored ledger."""
    rows = wh.ledger().where(F.col("batch_id").isin(batch_ids))
    return rows.select(
        "fetch_id", "batch_id", "mode", "latest_n", "rows_landed", "facts_inserted", "facts_revised", "status",
        F.when(F.col("status") == "succeeded", (F.col("facts_inserted") + F.col("facts_revised")) > 0).alias("changed"),
    ).orderBy("batch_id")


def start_from_history(spark: SparkSession, root: str, observations: DataFrame, ledger: DataFrame,
                       definitions: DataFrame) -> Warehouse:
    """A warehouse whose base is the star rebuilt from the landed history and ledger given."""
    wh = Warehouse(spark, root, seed_observations=observations, seed_ledger=ledger)
    wh.seed_from(rebuild(observations, ledger, definitions))
    return wh


def incremental_load(wh: Warehouse, definitions: DataFrame, title_responses: DataFrame,
                     data_responses: DataFrame, fetch_ids: list[int] | None = None,
                     full_refresh: bool = False) -> DataFrame:
    """Load each pending saved fetch in fetch order: verify titles, replace the catalogue, then one
    batch per fetch. Returns one audit row per fetch.
    """
    mismatches = verify_series_titles(stored_catalogue(definitions), title_responses)
    if mismatches.limit(1).count() > 0:
        raise TitleMismatch("published titles differ from the catalogue; nothing was written")
    wh.replace_catalogue(definitions)
    if fetch_ids is None:
        fetch_ids = [r["fetch_id"] for r in data_responses.select("fetch_id").distinct().orderBy("fetch_id").collect()]
    batches = []
    for fetch_id in fetch_ids:
        fetch = data_responses.where(F.col("fetch_id") == fetch_id)
        result = load_fetch(wh, fetch, fetch_id, full_refresh)
        batches.append(result["batch_id"])
    report_checks(wh)
    return load_results(wh, batches)


def report_checks(wh: Warehouse, as_of=None) -> DataFrame:
    """Run the quality checks on the loaded warehouse and store their summary under ``checks``.

    Checks run after the loads and never undo them; the stored summary is what a caller reports.
    """
    from vintner.plans.quality import check_summary
    star = wh.star()
    # The newest row of every point is picked once for all checks.
    star.fact.select(*FACT_KEY, *DIMENSION_KEYS, "value").write.mode("overwrite").parquet(wh.path("staging/checked"))
    star = replace(star, fact=wh.spark.read.parquet(wh.path("staging/checked")))
    check_summary(star, as_of=as_of).write.mode("overwrite").parquet(wh.path("checks"))
    return wh.spark.read.parquet(wh.path("checks"))


def resume_after_stop(wh: Warehouse) -> DataFrame:
    """Record batches still ``running`` as failed; they stay invisible and keep their ids."""
    ledger = wh.ledger()
    stopped = ledger.where(F.col("status") == "running").collect()
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    for row in stopped:
        wh.record(int(row["batch_id"]), "failed", row["mode"], int(row["latest_n"]), row["fetch_id"],
                  row["started_at"], now)
    return wh.ledger()


def batch_ledger(ledger: DataFrame, observations: DataFrame, star: Star) -> DataFrame:
    """Each ledger batch's audit row; counts only for succeeded batches."""
    landed = observations.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    inserted = star.fact.groupBy(F.col("first_loaded_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("ins"))
    revised = star.revisions.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rev"))
    good = F.col("status") == "succeeded"
    joined = (
        effective_ledger(ledger)
        .join(landed, "batch_id", "left").join(inserted, "batch_id", "left").join(revised, "batch_id", "left")
    )
    ins = F.coalesce("ins", F.lit(0)).cast("long")
    rev = F.coalesce("rev", F.lit(0)).cast("long")
    return joined.select(
        "batch_id", "started_at", "finished_at", "mode", "latest_n", "status",
        F.when(good, F.coalesce("rows", F.lit(0)).cast("long")).alias("rows_landed"),
        F.when(good, ins).alias("facts_inserted"),
        F.when(good, rev).alias("facts_revised"),
        F.when(good, (ins + rev) > 0).alias("changed"),
    )



def trimmed_fetch(fetch: DataFrame, catalogue: DataFrame, n: int, staging: str) -> DataFrame | None:
    """A fetch's points trimmed to its newest ``n`` months per catalogued series, or None when the
    fetch fails (a bad envelope, an incomplete object or point, an unreadable month, or a point given twice).

    The objects are parsed once into ``staging``; every check then reads the staged rows.
    """
    if responses.bad_envelopes(fetch).limit(1).count() > 0:
        return None
    responses.points_with_problems(responses.unwrap_responses(fetch)).write.mode("overwrite").parquet(staging)
    staged = fetch.sparkSession.read.parquet(staging)
    bad = F.col("problem") | (F.col("has_point") & F.col("ref_period").isNull())
    found = staged.groupBy("vector_id", "ref_period").agg(F.max(bad).alias("bad"), F.count(F.when(F.col("has_point"), F.lit(1))).alias("points"))
    if found.where(F.col("bad") | (F.col("points") > 1)).limit(1).count() > 0:
        return None
    points = staged.where("has_point").select(*responses.POINT_COLUMNS)
    return responses.latest_n_periods(points, catalogue, n)


def land(wh: Warehouse, fetch: DataFrame, fetch_id: int, definitions: DataFrame, n: int = INCREMENTAL_N) -> int:
    """Append one passing fetch's trimmed points under the next batch id, changed or not.

    Returns the number of rows landed (0 for an empty or failed fetch, which appends nothing).
    The batch is recorded as ``running`` with its row count; a load completes it.
    """
    batch_id = int(wh.ledger().agg(F.coalesce(F.max("batch_id"), F.lit(0))).collect()[0][0]) + 1
    trimmed = trimmed_fetch(fetch, stored_catalogue(definitions), n, wh.path(f"staging/batch_id={batch_id}"))
    if trimmed is None:
        return 0
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    trimmed.select(*OBSERVATION_COLUMNS[1:]).write.mode("overwrite").parquet(wh.path(f"landed/batch_id={batch_id}"))
    rows = wh.spark.read.parquet(wh.path(f"landed/batch_id={batch_id}")).count()
    wh.record(batch_id, "running", "incremental" if n == INCREMENTAL_N else "full", n, fetch_id, started,
              counts=(rows, None, None))
    return rows


def classify_incoming(trimmed: DataFrame, star: Star) -> DataFrame:
    """Each distinct incoming point against the fact: ``not_conformed``, ``new``, ``revised`` or ``unchanged``.

    A point given twice with differing rows fails the fetch: no rows.
    """
    rows = trimmed.drop("fetch_id").dropDuplicates()
    if rows.groupBy("vector_id", "ref_period").count().where(F.col("count") > 1).limit(1).count() > 0:
        return trimmed.select("vector_id", "ref_period").where(F.lit(False)).select(
            "vector_id", "ref_period", F.lit(None).cast("string").alias("class"),
            F.lit(None).cast("string").alias("old_hash"), F.lit(None).cast("string").alias("new_hash"))
    keys = catalogue_keys(star.catalogue, star.dim_geography, star.dim_indicator, star.dim_industry)
    incoming = rows.withColumn("new_hash", row_hash()).withColumn(
        "date_key", (F.year("ref_period") * 100 + F.month("ref_period")).cast("int"))
    catalogued = keys.select("vector_id", F.lit(True).alias("_catalogued"))
    fact = star.fact.select("vector_id", "date_key", F.col("row_hash").alias("old_hash"))
    joined = incoming.join(catalogued, "vector_id", "left").join(fact, ["vector_id", "date_key"], "left")
    conformable = F.col("_catalogued").isNotNull() & (F.dayofmonth("ref_period") == 1)
    klass = (
        F.when(~conformable, F.lit("not_conformed"))
        .when(F.col("old_hash").isNull(), F.lit("new"))
        .when(F.col("old_hash") != F.col("new_hash"), F.lit("revised"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "vector_id", "ref_period", klass.alias("class"),
        F.when(conformable, F.col("old_hash")).alias("old_hash"), "new_hash",
    )


def resume_report(ledger_after: DataFrame, recorded: DataFrame, observations: DataFrame) -> DataFrame:
    """Per ledger batch: recorded and effective status, landed rows, visibility and the next batch id."""
    landed = observations.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    effective = ledger_after.select("batch_id", F.col("status").alias("_after"))
    next_id = F.max("batch_id").over(Window.partitionBy()) + 1
    eff = F.when(F.col("_after") == "succeeded", F.lit("succeeded")).otherwise(F.lit("failed"))
    return (
        recorded.select("batch_id", F.col("status").alias("recorded_status"))
        .join(effective, "batch_id", "left")
        .join(landed, "batch_id", "left")
        .select(
            "batch_id", "recorded_status", eff.alias("effective_status"),
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            (eff == "succeeded").alias("visible"), next_id.cast("long").alias("next_batch_id"),
        )
    )


def start_empty(spark: SparkSession, root: str, definitions: DataFrame, members_agree: bool = True) -> Warehouse:
    """A warehouse with the catalogue and nothing loaded; its first load is a full one."""
    wh = Warehouse(spark, root)
    wh.seed_from(empty_star(spark, stored_catalogue(definitions, members_agree)))
    return wh


STORED_COUNTS_SCHEMA = (
    "batch_id bigint, observations bigint, months bigint, geographies bigint, indicators bigint, industries bigint, "
    "facts bigint, revisions bigint"
)


def stored_counts(wh: Warehouse, batch_id: int) -> tuple[int, ...]:
    """What the warehouse holds once a batch has ended: rows of visible batches, in the order of the schema."""
    star = wh.star()
    visible = wh.ledger().where(F.col("status") == "succeeded").select("batch_id")
    tables = [wh.observations().join(visible, "batch_id", "left_semi"), star.dim_date, star.dim_geography, star.dim_indicator,
              star.dim_industry, star.fact, star.revisions]
    return batch_id, *(t.count() for t in tables)


def bootstrap(spark: SparkSession, root: str, definitions: DataFrame, title_responses: DataFrame,
              data_responses: DataFrame) -> DataFrame:
    """Grow a new warehouse under ``root`` from saved fetches alone, and return what it held after each.

    Loads are full ones until one succeeds and brings in every catalogue member, then incremental ones. A failed
    fetch leaves nothing behind but its ledger row. Nothing is written and no row returned when the catalogue lists an id
    twice or a published title differs from the expected one.
    """
    catalogue = stored_catalogue(definitions, members_agree=False)
    invalid = duplicate_series_ids(definitions).limit(1).count() or verify_series_titles(catalogue, title_responses).limit(1).count()
    if invalid:
        return spark.createDataFrame([], f"fetch_id int, mode string, latest_n int, status string, {STORED_COUNTS_SCHEMA}").select(
            *BOOTSTRAP_COLUMNS)
    wh = start_empty(spark, root, definitions, members_agree=False)
    wh.replace_catalogue(definitions, members_agree=False)
    for row in data_responses.select("fetch_id").distinct().orderBy("fetch_id").collect():
        loaded = load_fetch(wh, data_responses.where(F.col("fetch_id") == row["fetch_id"]), row["fetch_id"])
        spark.createDataFrame([stored_counts(wh, loaded["batch_id"])], STORED_COUNTS_SCHEMA).write.mode("append").parquet(
            wh.path("stored_counts"))
    report_checks(wh)
    counts = spark.read.schema(STORED_COUNTS_SCHEMA).parquet(wh.path("stored_counts"))
    return wh.ledger().join(counts, "batch_id").select(*BOOTSTRAP_COLUMNS)


BOOTSTRAP_COLUMNS = [
    "fetch_id", "batch_id", "mode", "latest_n", "status", "observations", "months", "geographies", "indicators", "industries",
    "facts", "revisions",
]
