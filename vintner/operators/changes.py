"""Conforming staged versions to the star schema and merging them into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.columns import date_key, is_month_start, row_hash, same_figure

FACT_KEY = ["vector_id", "date_key"]
DIMENSION_KEYS = ["geography_key", "indicator_key", "industry_key"]
FIGURES = ["value", "status_code", "symbol_code", "release_time"]
MEASURES = [*FIGURES, "row_hash"]
CONFORMED_COLUMNS = FACT_KEY + DIMENSION_KEYS + MEASURES
FACT_COLUMNS = CONFORMED_COLUMNS + ["first_loaded_batch", "last_changed_batch"]
REVISION_COLUMNS = [
    "vector_id", "date_key", "batch_id", "old_value", "new_value", "old_release_time", "new_release_time",
]


def catalogue_keys(catalogue: DataFrame, dim_geography: DataFrame, dim_indicator: DataFrame,
                   dim_industry: DataFrame) -> DataFrame:
    """Resolve every catalogue entry's labels to its three dimension keys.

    All four inputs are one row per series or member; the joins run on that small side before the
    result meets any fact-sized data.
    """
    return (
        catalogue.select("vector_id", "geography", "indicator", "industry")
        .join(dim_geography, F.col("geography") == F.col("geography_name"))
        .join(dim_indicator, F.col("indicator") == F.col("indicator_name"))
        .join(dim_industry, F.col("industry") == F.col("industry_name"))
        .select("vector_id", *DIMENSION_KEYS)
    )


def conform(staged: DataFrame, keys: DataFrame) -> DataFrame:
    """Staged versions of catalogued series on first-of-month periods, with their four keys.

    Uncatalogued ids and off-month periods are left out without error; they stay landed and join
    once their id is catalogued. The month dimension spans every staged month without holes, so a
    first-of-month period always has its ``date_key``.

    Stored figures take up so few bytes that a batch of millions of rows looks small enough to broadcast; the merge hint
    keeps it spread.
    """
    return (
        staged.where(is_month_start("ref_period")).hint("merge")
        .join(keys, "vector_id")
        .select(
            "vector_id", date_key("ref_period").alias("date_key"), *DIMENSION_KEYS,
            "value", "status_code", "symbol_code", "release_time", "row_hash",
        )
    )


def compare_to_fact(fact: DataFrame, conformed: DataFrame, how: str = "full_outer") -> DataFrame:
    """Outer join of the fact and incoming conformed rows on the fact key, classified.

    ``change`` is ``inserted`` (key only incoming), ``revised`` (hashes differ), ``unchanged``
    (equal hashes, whatever the release times) or ``kept`` (key only in the fact). Fact columns keep
    their names; incoming ones are prefixed ``in_``. A ``right_outer`` join leaves out the ``kept`` rows. Neither side is
    ever broadcast, however few bytes it takes up in storage.

    Hashes do not compress and would be most of what is shuffled, so the figures that they are made of are compared.
    """
    incoming = conformed.select(*FACT_KEY, *[F.col(c).alias(f"in_{c}") for c in DIMENSION_KEYS + FIGURES])
    joined = fact.drop("row_hash").join(incoming.hint("merge"), FACT_KEY, how)
    same = same_figure("value", "in_value") & F.col("status_code").eqNullSafe(F.col("in_status_code")) & F.col(
        "symbol_code").eqNullSafe(F.col("in_symbol_code"))
    change = (
        F.when(F.col(DIMENSION_KEYS[0]).isNull(), F.lit("inserted"))
        .when(F.col(f"in_{DIMENSION_KEYS[0]}").isNull(), F.lit("kept"))
        .when(~same, F.lit("revised"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change", change)


def merged_fact(compared: DataFrame, batch_id: int) -> DataFrame:
    """The fact after upserting one batch: new keys inserted, changed hashes updated, nothing deleted.

    An update takes the incoming measures and sets ``last_changed_batch``; dimension keys and
    ``first_loaded_batch`` stay. Equal hashes leave the row untouched, its older release time included.
    """
    n = F.lit(batch_id).cast("long")
    inserted = F.col("change") == "inserted"
    revised = F.col("change") == "revised"
    cols = [F.col(k) for k in FACT_KEY]
    for c in DIMENSION_KEYS:
        cols.append(F.when(inserted, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c))
    for c in FIGURES:
        cols.append(F.when(inserted | revised, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(inserted, n).otherwise(F.col("first_loaded_batch")).alias("first_loaded_batch"))
    cols.append(F.when(inserted | revised, n).otherwise(F.col("last_changed_batch")).alias("last_changed_batch"))
    return compared.select(*cols).withColumn("row_hash", row_hash()).select(*FACT_COLUMNS)


def revisions_of(compared: DataFrame, batch_id: int) -> DataFrame:
    """Revision-log rows of one merge: keys already in the fact whose hash changes."""
    return compared.where(F.col("change") == "revised").select(
        "vector_id", "date_key", F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("value").alias("old_value"), F.col("in_value").alias("new_value"),
        F.col("release_time").alias("old_release_time"), F.col("in_release_time").alias("new_release_time"),
    )


def merge_facts(fact: DataFrame, conformed: DataFrame, batch_id: int) -> DataFrame:
    return merged_fact(compare_to_fact(fact, conformed), batch_id)


def detect_revisions(fact: DataFrame, conformed: DataFrame, batch_id: int) -> DataFrame:
    """Revisions of one merge, reading the fact as it was before the merge."""
    incoming = conformed.select(
        *FACT_KEY, F.col("value").alias("new_value"), F.col("release_time").alias("new_release_time"),
        F.col("row_hash").alias("in_row_hash"),
    )
    return (
        fact.join(incoming, FACT_KEY)
        .where(F.col("row_hash") != F.col("in_row_hash"))
        .select(
            "vector_id", "date_key", F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("value").alias("old_value"), "new_value",
            F.col("release_time").alias("old_release_time"), "new_release_time",
        )
    )
