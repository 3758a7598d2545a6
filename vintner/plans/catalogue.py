"""The series catalogue: built from definition groups, with derived attributes and title checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.operators.joins import broadcast_if_small

# Names of the two definition groups and the member that stands for all industries.
HEADLINE_GROUP = "labour_force"
INDUSTRY_GROUP = "employment_by_industry"
TOTAL_INDUSTRY = "All industries"

# Indicators published as percentages; every other indicator counts persons in thousands.
RATE_INDICATORS = ("Unemployment rate", "Participation rate", "Employment rate")
RATE_UNIT = "Percent"
COUNT_UNIT = "Persons (thousands)"

# Publisher title templates: the total-industry form names the indicator, the industry form does not.
TOTAL_TITLE_SUFFIX = ["Total - Gender", "15 years and over", "Estimate", "Seasonally adjusted"]
INDUSTRY_TITLE_SUFFIX = ["Estimate", "Seasonally adjusted"]

CATALOGUE_COLUMNS = ["vector_id", "table_id", "geography", "indicator", "industry", "naics_code", "sector"]
STORED_CATALOGUE_COLUMNS = CATALOGUE_COLUMNS + ["unit", "is_rate"]


def build_catalogue(definitions: DataFrame) -> DataFrame:
    """One row per definition entry; headline entries get the total industry with no code or sector.

    Industry entries keep their labels, code and sector exactly (NULL stays NULL).
    """
    headline = F.col("group_name") == F.lit(HEADLINE_GROUP)
    return definitions.select(
        F.col("vector_id").cast("long").alias("vector_id"),
        "table_id",
        "geography",
        "indicator",
        F.when(headline, F.lit(TOTAL_INDUSTRY)).otherwise(F.col("industry")).alias("industry"),
        F.when(headline, F.lit(None).cast("string")).otherwise(F.col("naics_code")).alias("naics_code"),
        F.when(headline, F.lit(None).cast("string")).otherwise(F.col("sector")).alias("sector"),
    )


def duplicate_series_ids(definitions: DataFrame) -> DataFrame:
    """Ids listed more than once, with their number of rows. No rows means the catalogue is valid."""
    return (
        definitions.groupBy("vector_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("vector_id").cast("long"), F.col("n").cast("long"))
    )


def validated_catalogue(definitions: DataFrame) -> DataFrame:
    """The catalogue; an error that names the first ids listed more than once makes it unusable."""
    repeated = duplicate_series_ids(definitions).orderBy("vector_id").limit(10).collect()
    if repeated:
        raise ValueError(f"series ids listed more than once: {', '.join(str(r['vector_id']) for r in repeated)}")
    return build_catalogue(definitions)


def with_attributes(catalogue: DataFrame) -> DataFrame:
    """Add ``is_rate``, ``unit`` and ``expected_title`` to catalogue rows."""
    is_rate = F.col("indicator").isin(*RATE_INDICATORS)
    # Labels are inserted verbatim; an entry lacking one has no expected title (NULL), which
    # verification then reports as a mismatch.
    total_title = _joined(F.col("geography"), F.col("indicator"), *[F.lit(s) for s in TOTAL_TITLE_SUFFIX])
    industry_title = _joined(F.col("geography"), F.col("industry"), *[F.lit(s) for s in INDUSTRY_TITLE_SUFFIX])
    return catalogue.select(
        "*",
        is_rate.alias("is_rate"),
        F.when(is_rate, F.lit(RATE_UNIT)).otherwise(F.lit(COUNT_UNIT)).alias("unit"),
        F.when(F.col("industry") == F.lit(TOTAL_INDUSTRY), total_title).otherwise(industry_title).alias("expected_title"),
    )


def _joined(*parts):
    """``;``-joined parts, NULL when any part is NULL."""
    pieces = [parts[0]]
    for p in parts[1:]:
        pieces += [F.lit(";"), p]
    return F.concat(*pieces)


def derive_series_attributes(catalogue: DataFrame) -> DataFrame:
    return with_attributes(catalogue).select("vector_id", "is_rate", "unit", "expected_title")


def published_titles(title_responses: DataFrame, snapshot_day=None) -> tuple[DataFrame, DataFrame]:
    """Titles of one metadata snapshot (the envelopes saved on one day; default the newest day).

    Returns ``(titles, bad_envelopes)``: ``titles`` has ``vector_id, title`` from each good
    object (identical repeats once); ``bad_envelopes`` lists envelopes whose status is not
    exactly ``SUCCESS``. Any bad envelope fails the snapshot.
    """
    saved = title_responses.withColumn("_day", F.to_date("fetched_at"))
    if snapshot_day is None:
        snapshot_day = saved.agg(F.max("_day").alias("d")).collect()[0]["d"]
    snapshot = saved.where(F.col("_day") == F.lit(snapshot_day).cast("date"))
    bad = snapshot.where(~F.col("status").eqNullSafe(F.lit("SUCCESS")))
    parsed = snapshot.select(
        F.from_json("object_json", "vectorId long, SeriesTitleEn string").alias("o")
    )
    titles = parsed.select(F.col("o.vectorId").alias("vector_id"), F.col("o.SeriesTitleEn").alias("title")).distinct()
    return titles, bad


class SnapshotFailed(ValueError):
    """A metadata snapshot holds an envelope whose status is not ``SUCCESS``."""


def verify_series_titles(catalogue: DataFrame, title_responses: DataFrame, snapshot_day=None) -> DataFrame:
    """Catalogue entries whose published title is missing or not exactly the expected one.

    Comparison is exact: case, spaces and Unicode normal form all matter. Published ids outside the
    catalogue are ignored. A snapshot holding a bad envelope raises :class:`SnapshotFailed`.
    """
    titles, bad = published_titles(title_responses, snapshot_day)
    if bad.limit(1).count() > 0:
        raise SnapshotFailed("metadata snapshot holds an envelope whose status is not SUCCESS")
    expected = with_attributes(catalogue).select("vector_id", F.col("expected_title").alias("expected"))
    return (
        expected.join(broadcast_if_small(titles), "vector_id", "left")
        .where(~F.col("expected").eqNullSafe(F.col("title")))
        .select("vector_id", "expected", F.col("title").alias("got"))
    )
