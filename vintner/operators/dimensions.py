"""Insert-only dimensions with stable surrogate keys, and the month dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def extend_dimension(existing: DataFrame, members: DataFrame, name: str, key: str,
                     attributes: Sequence[str] = ()) -> DataFrame:
    """Add unseen member names to a dimension; existing members are never renumbered or changed.

    ``members`` holds the candidate rows with columns ``name`` and ``attributes`` (already named as
    in the dimension). New names get keys after the current greatest key, in ascending code-point
    order of the name (Spark compares strings by UTF-8 bytes, which is code-point order). A new name
    seen with two attribute sets fails the job when the dimension is evaluated.

    The plan stays lazy. Numbering is a window over the dimension itself, whose size is bounded by
    the number of distinct labels in the catalogue, not by the data volume.
    """
    candidates = members.select(name, *attributes).distinct()
    fresh = candidates.join(existing.select(name), name, "left_anti")
    if attributes:
        sets = F.count(F.lit(1)).over(Window.partitionBy(name))
        fresh = fresh.withColumn("_sets", sets).where(
            F.when(F.col("_sets") > 1, F.raise_error(F.concat(F.lit(f"{name} has more than one attribute set: "), F.col(name))))
            .otherwise(F.lit(True))
        ).drop("_sets")
    combined = existing.withColumn("_new", F.lit(False)).unionByName(
        fresh.withColumn(key, F.lit(None).cast("int")).withColumn("_new", F.lit(True))
    )
    offset = F.coalesce(F.max(key).over(Window.partitionBy()), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("_new").orderBy(name))
    return combined.withColumn(key, F.coalesce(F.col(key), (offset + rank).cast("int"))).select(*existing.columns)


def empty_dimension(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


GEOGRAPHY_SCHEMA = T.StructType([
    T.StructField("geography_key", T.IntegerType()), T.StructField("geography_name", T.StringType()),
])
INDICATOR_SCHEMA = T.StructType([
    T.StructField("indicator_key", T.IntegerType()), T.StructField("indicator_name", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("is_rate", T.BooleanType()),
])
INDUSTRY_SCHEMA = T.StructType([
    T.StructField("industry_key", T.IntegerType()), T.StructField("industry_name", T.StringType()),
    T.StructField("naics_code", T.StringType()), T.StructField("sector", T.StringType()),
])
DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()), T.StructField("month_start", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("year_month", T.StringType()),
])


def month_spine(periods: DataFrame, column: str = "ref_period") -> DataFrame:
    """Every month from the month of the smallest to that of the greatest ``column``, inclusive.

    The bounds are one global aggregate; the spine holds one row per calendar month, so it stays
    small whatever the data volume. No rows when ``periods`` is empty.
    """
    bounds = periods.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(F.col("lo").isNotNull())
    months = bounds.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("month_start")
    )
    return months.select(
        (F.year("month_start") * 100 + F.month("month_start")).cast("int").alias("date_key"),
        "month_start",
        F.year("month_start").cast("int").alias("year"),
        F.quarter("month_start").cast("int").alias("quarter"),
        F.month("month_start").cast("int").alias("month"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
    )


def extend_date_dimension(existing: DataFrame, periods: DataFrame, column: str = "ref_period") -> DataFrame:
    """Add the months that the dimension lacks, so it spans its own months and ``periods``' without holes."""
    span = periods.select(F.col(column).alias("_d")).unionByName(existing.select(F.col("month_start").alias("_d")))
    spine = month_spine(span, "_d")
    fresh = spine.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))
