"""The star schema rebuilt from the landed history, and its storage.

Replaying committed batches one merge at a time gives the same fact and revision log as a single
pass over each point's versions in batch order: a merge only ever changes a point whose latest
version changes hash. So the rebuild is one clustered pass over the committed history (see
:mod:`vintner.operators.versions`) rather than one job per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintner.functions.columns import date_key, is_month_start
from vintner.operators.changes import FACT_COLUMNS, REVISION_COLUMNS
from vintner.operators.dimensions import (
    DATE_SCHEMA, GEOGRAPHY_SCHEMA, INDICATOR_SCHEMA, INDUSTRY_SCHEMA, empty_dimension, extend_dimension,
    month_spine,
)
from vintner.operators.versions import committed_history, point_versions
from vintner.plans.catalogue import STORED_CATALOGUE_COLUMNS, build_catalogue, with_attributes

MEMBER_DIMENSIONS = ("dim_geography", "dim_indicator", "dim_industry")
FACT_SCHEMA = (
    "vector_id bigint, date_key int, geography_key int, indicator_key int, industry_key int, value double, "
    "status_code int, symbol_code int, release_time timestamp_ntz, row_hash string, "
    "first_loaded_batch bigint, last_changed_batch bigint"
)
REVISION_SCHEMA = (
    "vector_id bigint, date_key int, batch_id bigint, old_value double, new_value double, "
    "old_release_time timestamp_ntz, new_release_time timestamp_ntz"
)


@dataclass
class Star:
    """The catalogue, the four dimensions, the fact table and the revision log."""

    catalogue: DataFrame
    dim_geography: DataFrame
    dim_indicator: DataFrame
    dim_industry: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    revisions: DataFrame
    # The narrowed version rows that month dimension, fact and revision log are projected from, when
    # the star was rebuilt from history.
    point_changes: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "catalogue": self.catalogue, "dim_geography": self.dim_geography,
            "dim_indicator": self.dim_indicator, "dim_industry": self.dim_industry,
            "dim_date": self.dim_date, "fact": self.fact, "revisions": self.revisions,
        }


def stored_catalogue(definitions: DataFrame, members_agree: bool = True) -> DataFrame:
    """Catalogue rows with unit and rate flag, as the warehouse stores them.

    Evaluating the result fails the job, as it would stop a load, when an id is listed twice or
    one industry name carries two (code, sector) pairs. The id check is a window per id (a
    partition holds the copies of one id); the industry check is a grouped count joined back, so
    an industry with most of the series is combined map-side instead of landing in one task.
    Without ``members_agree``, industries are left to the loads, which fail on them one by one.
    """
    catalogue = with_attributes(build_catalogue(definitions))
    if not members_agree:
        return catalogue.select(*STORED_CATALOGUE_COLUMNS)
    pairs = catalogue.groupBy(F.col("industry").alias("_industry")).agg(
        F.count_distinct(F.struct("naics_code", "sector")).alias("_pairs"))
    checked = (
        catalogue.withColumn("_listed", F.count(F.lit(1)).over(Window.partitionBy("vector_id")))
        .join(pairs, F.col("industry").eqNullSafe(F.col("_industry")), "left")
    )
    valid = (
        F.when(F.col("_listed") > 1, F.raise_error(
            F.concat(F.lit("series id listed more than once: "), F.col("vector_id").cast("string"))))
        .when(F.col("_pairs") > 1, F.raise_error(
            F.concat(F.lit("industry has more than one code and sector: "), F.col("industry"))))
        .otherwise(F.lit(True))
    )
    return checked.where(valid).select(*STORED_CATALOGUE_COLUMNS)


def _ranked_names(catalogue: DataFrame, label: str, key: str) -> DataFrame:
    names = catalogue.select(label).where(F.col(label).isNotNull()).distinct()
    return names.withColumn(key, F.row_number().over(Window.orderBy(label)).cast("int"))


def ranked_catalogue(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with the surrogate keys an empty warehouse gives their members.

    From empty, a member's key is the rank of its name among all names in code-point order. Only
    the distinct names are ranked (their number is the label cardinality, not the series count)
    and the keys are joined back to the entries. An entry without a label has no member and so
    never reaches the fact.
    """
    ranked = catalogue
    for label, key in (("geography", "geography_key"), ("indicator", "indicator_key"), ("industry", "industry_key")):
        ranked = ranked.join(_ranked_names(catalogue, label, key), label)
    return ranked


def fresh_dimensions(ranked: DataFrame) -> dict[str, DataFrame]:
    """The three member dimensions of an empty warehouse loaded with ``ranked``'s catalogue."""
    return {
        "dim_geography": ranked.select("geography_key", F.col("geography").alias("geography_name")).distinct(),
        "dim_indicator": ranked.select("indicator_key", F.col("indicator").alias("indicator_name"), "unit",
                                       "is_rate").distinct(),
        "dim_industry": ranked.select("industry_key", F.col("industry").alias("industry_name"), "naics_code",
                                      "sector").distinct(),
    }


def member_dimensions(spark: SparkSession, catalogue: DataFrame,
                      existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Extend (or, from empty, build) the geography, indicator and industry dimensions."""
    existing = existing or {}
    geo = existing.get("dim_geography")
    ind = existing.get("dim_indicator")
    sec = existing.get("dim_industry")
    geo = geo if geo is not None else empty_dimension(spark, GEOGRAPHY_SCHEMA)
    ind = ind if ind is not None else empty_dimension(spark, INDICATOR_SCHEMA)
    sec = sec if sec is not None else empty_dimension(spark, INDUSTRY_SCHEMA)
    return {
        "dim_geography": extend_dimension(
            geo, catalogue.where(F.col("geography").isNotNull()).select(F.col("geography").alias("geography_name")), "geography_name", "geography_key"),
        "dim_indicator": extend_dimension(
            ind, catalogue.where(F.col("indicator").isNotNull()).select(F.col("indicator").alias("indicator_name"), "unit", "is_rate"),
            "indicator_name", "indicator_key", ["unit", "is_rate"]),
        "dim_industry": extend_dimension(
            sec, catalogue.where(F.col("industry").isNotNull()).select(F.col("industry").alias("industry_name"), "naics_code", "sector"),
            "industry_name", "industry_key", ["naics_code", "sector"]),
    }


def rebuild(observations: DataFrame, ledger: DataFrame, definitions: DataFrame,
            below_batch: int | None = None, upto_batch: int | None = None) -> Star:
    """Rebuild the star from an empty warehouse by replaying every committed batch in order.

    ``below_batch`` / ``upto_batch`` restrict the replay to committed batches ``< n`` / ``<= n``.
    Everything is lazy except the small dimension numbering.
    """
    catalogue = stored_catalogue(definitions)
    ranked = ranked_catalogue(catalogue)
    dims = fresh_dimensions(ranked)
    if below_batch is not None:
        observations = observations.where(F.col("batch_id") < below_batch)
    if upto_batch is not None:
        observations = observations.where(F.col("batch_id") <= upto_batch)
    keys = ranked.select("vector_id", "geography_key", "indicator_key", "industry_key")
    changes = point_changes(committed_history(observations, ledger), keys)
    return _star_of(changes, catalogue, dims)


def point_changes(committed: DataFrame, keys: DataFrame) -> DataFrame:
    """What a replay of committed rows leaves behind: every point's latest version, and the hash changes of
    points that reach the fact, with the dimension keys of their series (NULL when not catalogued).

    The month dimension spans all committed points, so latest versions of all of them are kept.
    """
    versions = point_versions(committed)
    return (
        versions.where(F.col("is_latest") | (F.col("changed") & is_month_start("ref_period")))
        .join(keys, "vector_id", "left")
    )


def replayed_fact(changes: DataFrame) -> DataFrame:
    """The fact rows of replayed points."""
    return changes.where(F.col("is_latest") & F.col("geography_key").isNotNull() & is_month_start("ref_period")).select(
        "vector_id", date_key("ref_period").alias("date_key"), "geography_key", "indicator_key",
        "industry_key", "value", "status_code", "symbol_code",
        F.col("vintage_release_time").alias("release_time"), "row_hash",
        F.col("first_batch").alias("first_loaded_batch"), F.col("vintage_batch").alias("last_changed_batch"),
    ).select(*FACT_COLUMNS)


def replayed_revisions(changes: DataFrame) -> DataFrame:
    """The revision-log rows of replayed points."""
    return changes.where(F.col("changed") & F.col("geography_key").isNotNull() & is_month_start("ref_period")).select(
        "vector_id", date_key("ref_period").alias("date_key"), "batch_id",
        F.col("prev_value").alias("old_value"), F.col("value").alias("new_value"),
        F.col("prior_vintage_release_time").alias("old_release_time"),
        F.col("release_time").alias("new_release_time"),
    ).select(*REVISION_COLUMNS)


def _star_of(changes: DataFrame, catalogue: DataFrame, members: dict[str, DataFrame]) -> Star:
    return Star(catalogue=catalogue, **members, dim_date=month_spine(changes.where("is_latest"), "ref_period"),
                fact=replayed_fact(changes), revisions=replayed_revisions(changes), point_changes=changes)


def settled(star: Star, folder: str) -> Star:
    """A rebuilt star whose point changes are written to ``folder`` once, so that its tables read those
    (about one row per fact) instead of replaying the history once each. Other stars return as they are.
    """
    if star.point_changes is None:
        return star
    star.point_changes.write.mode("overwrite").parquet(folder)
    members = {name: getattr(star, name) for name in MEMBER_DIMENSIONS}
    return _star_of(star.point_changes.sparkSession.read.parquet(folder), star.catalogue, members)


def by_month(fact: DataFrame) -> DataFrame:
    """Fact rows dealt over files by month, so that a filter on months skips most files. A month may fill many."""
    return fact.repartitionByRange("date_key", "vector_id").sortWithinPartitions("date_key", "vector_id")


def write_star(star: Star, folder: str) -> None:
    """Write every table of the star under ``folder`` (one Parquet dataset each), in one pass over the history."""
    for name, df in settled(star, f"{folder}/point_changes").tables().items():
        (by_month(df) if name == "fact" else df).write.mode("overwrite").parquet(f"{folder}/{name}")


def read_star(spark: SparkSession, folder: str) -> Star:
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in (
        "catalogue", "dim_geography", "dim_indicator", "dim_industry", "dim_date", "fact", "revisions")}
    return Star(**tables)


def empty_star(spark: SparkSession, catalogue: DataFrame) -> Star:
    """A warehouse with the catalogue and nothing loaded."""
    return Star(
        catalogue=catalogue,
        dim_geography=empty_dimension(spark, GEOGRAPHY_SCHEMA),
        dim_indicator=empty_dimension(spark, INDICATOR_SCHEMA),
        dim_industry=empty_dimension(spark, INDUSTRY_SCHEMA),
        dim_date=empty_dimension(spark, DATE_SCHEMA),
        fact=spark.createDataFrame([], FACT_SCHEMA),
        revisions=spark.createDataFrame([], REVISION_SCHEMA),
    )
