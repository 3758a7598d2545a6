"""Saved publisher responses: envelope checks, point flattening, request trimming and quarantine.

A saved data response is one envelope per requested series: a status and the object as JSON text.
The object holds ``vectorId`` and the array ``vectorDataPoint``. Points are parsed as JSON maps so
that an absent key (which fails a fetch) is told apart from a key holding ``null`` (a suppressed
value). Whole-fetch failures are found with a small per-fetch aggregate and applied with an
anti join, so a fetch holding most of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import is_month_start
from vintner.session import run_folder

SUCCESS = "SUCCESS"

# Keys a point must carry, and the optional keys that become columns.
VALUE_KEY = "value"
PERIOD_KEY = "refPer"
OPTIONAL_INT_KEYS = {
    "decimals": "decimals",
    "scalarFactorCode": "scalar_factor_code",
    "symbolCode": "symbol_code",
    "statusCode": "status_code",
}
RELEASE_KEY = "releaseTime"
RELEASE_FORMAT = "yyyy-MM-dd'T'HH:mm"
PERIOD_FORMAT = "yyyy-MM-dd"

OBJECT_SCHEMA = "vectorId string, vectorDataPoint array<map<string,string>>"

POINT_COLUMNS = [
    "fetch_id", "vector_id", "ref_period", "value", "decimals", "scalar_factor_code", "symbol_code",
    "status_code", "release_time",
]


def bad_envelopes(responses: DataFrame) -> DataFrame:
    """Envelopes whose status is not exactly ``SUCCESS`` (NULL included; case and blanks matter)."""
    return responses.where(~F.col("status").eqNullSafe(F.lit(SUCCESS)))


def failed_fetch_report(responses: DataFrame) -> DataFrame:
    """Per failed fetch: the number of bad envelopes and the first three of them (by save time, id)."""
    bad = bad_envelopes(responses)
    by_time = Window.partitionBy("fetch_id").orderBy("fetched_at", "vector_id", "status")
    first = bad.withColumn("_place", F.row_number().over(by_time)).where("_place <= 3").groupBy(
        F.col("fetch_id").alias("_fetch")).agg(
        F.sort_array(F.collect_list(F.struct("fetched_at", "vector_id", "status"))).alias("first_bad"))
    counts = bad.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("bad_envelopes"))
    return counts.join(first, F.col("fetch_id").eqNullSafe(F.col("_fetch"))).select("fetch_id", "bad_envelopes", "first_bad")


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Envelopes of fetches whose every status is ``SUCCESS``; one bad envelope fails its fetch.

    Repeated envelopes are kept. The failed-fetch set holds one row per fetch, so it is broadcast: dealing out the
    envelopes by their few fetches would send most of them to a handful of tasks.
    """
    failed = bad_envelopes(responses).select("fetch_id").distinct()
    return (
        responses.join(F.broadcast(failed), "fetch_id", "left_anti")
        .select("fetch_id", "vector_id", "object_json")
    )


def _parsed(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their object ``o`` parsed.

    Saved objects compress so well that a stored file, or a part that is read at once, may hold most of them. They are dealt out
    by series before they are parsed, which takes far longer than reading them.
    """
    return envelopes.repartition("fetch_id", "vector_id").select(
        "fetch_id", F.col("vector_id").alias("requested_id"),
        F.from_json("object_json", OBJECT_SCHEMA).alias("o"),
    )


def _typed_point(p: str = "p") -> list:
    m = F.col(p)
    return [
        F.call_function("try_to_date", m[PERIOD_KEY], F.lit(PERIOD_FORMAT)).alias("ref_period"),
        m[VALUE_KEY].try_cast("double").alias("value"),
        *[m[k].try_cast("int").alias(c) for k, c in OPTIONAL_INT_KEYS.items()],
        F.call_function("try_to_timestamp", m[RELEASE_KEY], F.lit(RELEASE_FORMAT)).cast("timestamp_ntz")
        .alias("release_time"),
    ]


def points_with_problems(envelopes: DataFrame) -> DataFrame:
    """Every object's points, typed, with ``problem`` set on rows that fail their fetch: an object
    lacking ``vectorId`` or a point lacking ``value`` or ``refPer``. An object without points keeps
    one row with ``has_point`` false so that its own problems still show."""
    # What a point needs of its object is taken first, so that the object with all its points is not carried along by each.
    objects = _parsed(envelopes).select(
        "fetch_id",
        F.col("o.vectorId").try_cast("long").alias("vector_id"),
        (F.col("o").isNull() | F.col("o.vectorId").isNull()).alias("bad_object"),
        F.col("o.vectorDataPoint").alias("points"),
    )
    rows = objects.select("fetch_id", "vector_id", "bad_object", F.explode_outer("points").alias("p"))
    incomplete = F.col("p").isNotNull() & (
        ~F.map_contains_key("p", VALUE_KEY) | ~F.map_contains_key("p", PERIOD_KEY)
        | F.col("p").getItem(PERIOD_KEY).isNull()
    )
    return rows.select(
        "fetch_id", "vector_id", (F.col("bad_object") | incomplete).alias("problem"),
        F.col("p").isNotNull().alias("has_point"), *_typed_point(),
    )


def parsed_once(points: DataFrame) -> DataFrame:
    """Parsed points written to a new folder and read back.

    Parsing the objects costs far more than anything done with their points, and each reader asks for other columns, so
    that Spark would parse the objects anew for every one of them.
    """
    folder = run_folder(points.sparkSession, "parsed-points")
    points.write.parquet(folder)
    return points.sparkSession.read.parquet(folder)


def flatten_points(envelopes: DataFrame) -> DataFrame:
    """One typed row per point of the given (passing) envelopes.

    An object lacking ``vectorId``, or a point lacking the ``value`` or ``refPer`` key, fails its
    whole fetch, which then gives no rows. Absent optional keys give NULL; unknown keys are ignored;
    any day of month is kept; repeated envelopes give repeated rows.
    """
    points = parsed_once(points_with_problems(envelopes))
    failed = points.where("problem").select("fetch_id").distinct()
    # One row per failed fetch, so it is broadcast and the points stay where they are.
    return (
        points.where("has_point")
        .join(F.broadcast(failed), "fetch_id", "left_anti")
        .select(*POINT_COLUMNS)
    )


def latest_n_periods(points: DataFrame, catalogue_ids: DataFrame, n: int = 36) -> DataFrame:
    """Keep, per (fetch, catalogued series), the rows of its ``n`` greatest distinct periods.

    Uncatalogued ids are dropped; rows sharing a period are kept or dropped together. The window
    is one series within one fetch, bounded by the size of its responses.
    """
    ids = catalogue_ids.select("vector_id").distinct()
    rank = F.dense_rank().over(Window.partitionBy("fetch_id", "vector_id").orderBy(F.col("ref_period").desc()))
    return (
        points.join(ids, "vector_id", "left_semi")
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .select(*POINT_COLUMNS)
    )


QUARANTINE_COLUMNS = ["fetch_id", "vector_id", "ref_period", "reason"]


def valid_points(responses: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Points of passing fetches that no quarantine row names, ready for trimming and landing.

    A fetch with a bad envelope or an incomplete object or point does not pass; within passing
    fetches, points named by a quarantine row (same fetch, requested id and period) are held back.
    """
    points = flatten_points(unwrap_responses(responses)).where(F.col("ref_period").isNotNull())
    named = quarantined.where(F.col("ref_period").isNotNull()).select("fetch_id", "vector_id", "ref_period").distinct()
    return points.join(named, ["fetch_id", "vector_id", "ref_period"], "left_anti")


def quarantine_invalid_points(responses: DataFrame, catalogue_ids: DataFrame) -> DataFrame:
    """Every invalid envelope or point of every fetch, with a reason, instead of failing.

    Reasons: ``bad_status`` (envelope status not exactly ``SUCCESS``; its object is not read),
    ``no_points`` (empty or absent point array), ``missing_value_key``, ``bad_period`` (``refPer``
    absent, unreadable or not a first day of month), ``duplicate_point`` (a fetch gives the same
    series and period more than once) and ``uncatalogued``. ``vector_id`` is the requested id; a
    point with several problems gives one row per reason; each distinct row once.
    """
    null_date = F.lit(None).cast("date")
    bad = bad_envelopes(responses).select(
        "fetch_id", "vector_id", null_date.alias("ref_period"), F.lit("bad_status").alias("reason"))
    good = responses.where(F.col("status").eqNullSafe(F.lit(SUCCESS)))
    rows = parsed_once(
        _parsed(good)
        .select("fetch_id", F.col("requested_id").alias("vector_id"),
                F.coalesce(F.size("o.vectorDataPoint"), F.lit(-1)).alias("n_points"),
                F.explode_outer("o.vectorDataPoint").alias("p"))
        .select(
            "fetch_id", "vector_id", "n_points", F.col("p").isNotNull().alias("has_point"),
            F.call_function("try_to_date", F.col("p").getItem(PERIOD_KEY), F.lit(PERIOD_FORMAT)).alias("ref_period"),
            F.coalesce(F.map_contains_key("p", VALUE_KEY), F.lit(False)).alias("has_value"),
        )
    )
    empty = rows.where(F.col("n_points") <= 0).select(
        "fetch_id", "vector_id", null_date.alias("ref_period"), F.lit("no_points").alias("reason"))
    points = rows.where("has_point")
    missing_value = points.where(~F.col("has_value")).select(
        "fetch_id", "vector_id", "ref_period", F.lit("missing_value_key").alias("reason"))
    bad_period = points.where(F.col("ref_period").isNull() | ~is_month_start("ref_period")).select(
        "fetch_id", "vector_id", "ref_period", F.lit("bad_period").alias("reason"))
    duplicate = (
        points.where(F.col("ref_period").isNotNull())  # unreadable periods are not known to be the same one
        .groupBy("fetch_id", "vector_id", "ref_period").count().where(F.col("count") > 1)
        .select("fetch_id", "vector_id", "ref_period", F.lit("duplicate_point").alias("reason"))
    )
    uncatalogued = points.join(catalogue_ids.select("vector_id").distinct(), "vector_id", "left_anti").select(
        "fetch_id", "vector_id", "ref_period", F.lit("uncatalogued").alias("reason"))
    out = bad
    for part in (empty, missing_value, bad_period, duplicate, uncatalogued):
        out = out.unionByName(part)
    return out.distinct().select(*QUARANTINE_COLUMNS)
