"""Data-quality checks over the star, their summary and the quality gate.

A check is a function returning its violating rows; no rows means it passed. The summary counts
violations on the executors and brings back at most five sample rows per check.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import date_key_to_month
from vintner.operators.series import parts_sum_to_total, ratio_consistent
from vintner.plans.catalogue import TOTAL_INDUSTRY
from vintner.plans.reports import EMPLOYMENT, FOCUS, monthly_series
from vintner.plans.warehouse import Star

_log = logging.getLogger("vintner")

ERROR = "error"
WARN = "warn"

# Names of the indicators the unemployment-rate identity relates.
LABOUR_FORCE = "Labour force"
UNEMPLOYMENT = "Unemployment"
UNEMPLOYMENT_RATE = "Unemployment rate"


def fact_grain_unique(fact: DataFrame) -> DataFrame:
    keys = ["date_key", "geography_key", "indicator_key", "industry_key"]
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def series_fully_loaded(catalogue: DataFrame, fact: DataFrame) -> DataFrame:
    """Catalogue entries with no fact row at all; a single row, even a NULL one, passes."""
    return (
        catalogue.join(fact.select("vector_id").distinct(), "vector_id", "left_anti")
        .select("vector_id", "geography", "indicator", "industry")
    )


def monthly_gaps(fact: DataFrame) -> DataFrame:
    """Months missing strictly inside each series' own span; a NULL value is present, not missing.

    Each row is compared with the series' next month (one window per series, bounded by its
    months) and only the holes are expanded, so no range join against a month spine is needed.
    """
    w = Window.partitionBy("vector_id").orderBy("date_key")
    month = date_key_to_month("date_key")
    nxt = F.lead(month).over(w)
    holes = fact.select("vector_id", month.alias("m"), nxt.alias("next_m")).where(
        F.col("next_m") > F.add_months("m", 1))
    return holes.select(
        "vector_id",
        F.explode(F.sequence(F.add_months("m", 1), F.add_months("next_m", -1), F.expr("INTERVAL 1 MONTH")))
        .alias("missing_month"),
    )


def rates_in_range(ms: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    return ms.where(F.col("is_rate") & ((F.col("value") < lo) | (F.col("value") > hi))).select(
        "geography", "indicator", "month_start", "value")


def unemployment_rate_consistent(ms: DataFrame, tolerance: float = 0.1) -> DataFrame:
    totals = ms.where(F.col("industry") == F.lit(TOTAL_INDUSTRY))
    found = ratio_consistent(totals, ["geography", "month_start"], "indicator", UNEMPLOYMENT_RATE,
                             UNEMPLOYMENT, LABOUR_FORCE, tolerance)
    return found.select("geography", "month_start", "rate", F.col("numerator").alias("unemployed"),
                        F.col("denominator").alias("labour_force"), "derived_rate")


def industries_sum_to_total(ms: DataFrame, geography: str = FOCUS, indicator: str = EMPLOYMENT,
                            tolerance: float = 0.005) -> DataFrame:
    rows = ms.where((F.col("geography") == geography) & (F.col("indicator") == indicator))
    return parts_sum_to_total(rows, ["month_start"], "industry", TOTAL_INDUSTRY, tolerance).select(
        "month_start", "industry_sum", "total", "diff_pct")


def industries_sum_all_geographies(ms: DataFrame, indicator: str = EMPLOYMENT, tolerance: float = 0.005) -> DataFrame:
    rows = ms.where(F.col("indicator") == indicator)
    return parts_sum_to_total(rows, ["geography", "month_start"], "industry", TOTAL_INDUSTRY, tolerance).select(
        "geography", "month_start", "industry_sum", "total", "diff_pct")


def data_is_current(ms: DataFrame, as_of: _dt.date | None = None, lag_days: int = 75) -> DataFrame:
    """One row with the newest month when it is older than ``as_of - lag_days``; ``as_of`` defaults to today."""
    cutoff = F.date_sub(F.lit(as_of).cast("date") if as_of else F.current_date(), lag_days)
    return ms.agg(F.max("month_start").alias("latest_month")).where(F.col("latest_month") < cutoff)


def stale_series(catalogue: DataFrame, fact: DataFrame, as_of: _dt.date | None = None, lag_days: int = 75) -> DataFrame:
    """Catalogued series whose own newest month is older than ``as_of - lag_days``, or that have no fact."""
    cutoff = F.date_sub(F.lit(as_of).cast("date") if as_of else F.current_date(), lag_days)
    last = fact.groupBy("vector_id").agg(F.max("date_key").alias("_k"))
    return (
        catalogue.join(last, "vector_id", "left")
        .withColumn("last_month", date_key_to_month("_k"))
        .where(F.col("last_month").isNull() | (F.col("last_month") < cutoff))
        .select("vector_id", "geography", "indicator", "industry", "last_month")
    )


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    description: str
    run: Callable[[Star, DataFrame], DataFrame]


def default_checks(as_of: _dt.date | None = None) -> list[Check]:
    """The warehouse's checks, in name order. ``as_of`` feeds the freshness check (default today)."""
    return [
        Check("data_is_current", WARN, "Newest month is within the publication lag of the as-of date",
              lambda star, ms: data_is_current(ms, as_of)),
        Check("fact_grain_unique", ERROR, "At most one fact per month, geography, indicator and industry",
              lambda star, ms: fact_grain_unique(star.fact)),
        Check("industries_sum_to_total", ERROR, "Focus industries sum to the published total within half a percent",
              lambda star, ms: industries_sum_to_total(ms)),
        Check("monthly_gaps", ERROR, "No month is missing inside a series' own span",
              lambda star, ms: monthly_gaps(star.fact)),
        Check("rates_in_range", ERROR, "Rates lie between 0 and 100",
              lambda star, ms: rates_in_range(ms)),
        Check("series_fully_loaded", ERROR, "Every catalogued series has at least one fact",
              lambda star, ms: series_fully_loaded(star.catalogue, star.fact)),
        Check("unemployment_rate_consistent", ERROR, "Unemployment rate matches unemployed over labour force",
              lambda star, ms: unemployment_rate_consistent(ms)),
    ]


SAMPLE_ROWS = 5
SAMPLE_GROUPS = 64


def _summarise(check: Check, violations: DataFrame) -> DataFrame:
    """A check's number of violations and its first rows, from one evaluation of the check.

    Violations are counted and ranked in groups dealt by hash; only each group's count and first rows meet.
    """
    rows = violations.select(F.struct(*violations.columns).alias("row")).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(SAMPLE_GROUPS)))
    group = Window.partitionBy("group")
    ranked = rows.withColumn("place", F.row_number().over(group.orderBy("row"))).withColumn("size", F.count(F.lit(1)).over(group))
    first = ranked.where(F.col("place") <= SAMPLE_ROWS).agg(
        F.coalesce(F.sum(F.when(F.col("place") == 1, F.col("size"))), F.lit(0)).alias("violations"),
        F.slice(F.sort_array(F.collect_list("row")), 1, SAMPLE_ROWS).alias("rows"))
    return first.select(
        F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity"), F.lit(check.description).alias("description"),
        "violations", (F.col("violations") == 0).alias("passed"),
        F.to_json("rows", {"ignoreNullFields": "false"}).alias("sample"),
    )


def check_summary(star: Star, checks: list[Check] | None = None, as_of: _dt.date | None = None) -> DataFrame:
    """One row per check in name order: severity, description, violations, passed, up to 5 samples.

    The samples are the first rows, ascending by the check's columns with NULLs first, as a JSON array.
    """
    ms = monthly_series(star)
    checks = sorted(checks or default_checks(as_of), key=lambda c: c.name)
    parts = [_summarise(c, c.run(star, ms)) for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("check_name")


def report_failures(failed: DataFrame) -> list[str]:
    """Log the run as failed when there are rows, naming the broken rules they hold; returns these names.

    ``failed`` has one column and should come from a stored result, so that the checks do not run again.
    """
    names = sorted(row[0] for row in failed.collect())
    if names:
        _log.error("run failed: violations found by %s", ", ".join(names))
    return names


def failed_checks(summary: DataFrame) -> DataFrame:
    """Names of the error checks that found violations; warnings do not fail a run."""
    return summary.where((F.col("severity") == ERROR) & ~F.col("passed")).select("check_name")


def quality_gate(summary: DataFrame) -> DataFrame:
    """PASS, FAIL or WARN per check; the run passes unless an error check failed."""
    label = (
        F.when(F.col("passed"), F.lit("PASS"))
        .when(F.col("severity") == ERROR, F.lit("FAIL"))
        .otherwise(F.lit("WARN"))
    )
    labelled = summary.select("check_name", "severity", label.alias("label"))
    run_passed = F.min(F.when(F.col("label") == "FAIL", F.lit(0)).otherwise(F.lit(1))).over(Window.partitionBy()) == 1
    return labelled.select("check_name", "severity", "label", run_passed.alias("run_passed")).orderBy("check_name")


# Rules of the stored star: unique keys, and the dimensions that fact keys refer to. All columns are required but these.
OPTIONAL_COLUMNS = {
    "naics_code", "sector", "value", "old_value", "new_value", "status_code", "symbol_code", "release_time", "old_release_time",
    "new_release_time",
}
UNIQUE_KEYS = {
    "dim_date": [["date_key"], ["month_start"]],
    "dim_geography": [["geography_key"], ["geography_name"]],
    "dim_indicator": [["indicator_key"], ["indicator_name"]],
    "dim_industry": [["industry_key"], ["industry_name"]],
    "fact": [["vector_id", "date_key"], ["date_key", "geography_key", "indicator_key", "industry_key"]],
    "revision_log": [["vector_id", "date_key", "batch_id"]],
}
REFERENCES = {"date_key": "dim_date", "geography_key": "dim_geography", "indicator_key": "dim_indicator", "industry_key": "dim_industry"}


def star_constraint_violations(star: Star) -> DataFrame:
    """Every key, NULL and reference rule of the star with its number of violations, 0 when it holds.

    ``duplicate_key`` counts the keys without NULL that several rows share, ``null_required`` the rows without a required
    value, ``orphan_reference`` the facts whose key its dimension lacks. One pass per table finds its rows and NULLs.
    """
    tables = {name: star.revisions if name == "revision_log" else getattr(star, name) for name in UNIQUE_KEYS}
    parts = []
    for name, table in tables.items():
        required = [c for c in table.columns if c not in OPTIONAL_COLUMNS]
        nulls = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in required])
        rules = F.array(*[F.struct(F.lit(c).alias("key_columns"), F.col(c).alias("violations")) for c in required])
        parts.append(nulls.select("rows", F.explode(rules).alias("rule")).select(
            F.lit(name).alias("table_name"), F.lit("null_required").alias("rule"), "rule.key_columns", "rows", "rule.violations"))
        for key in UNIQUE_KEYS[name]:
            shared = table.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            parts.append(_rule(shared.agg(F.count(F.lit(1)).alias("violations")), name, "duplicate_key", key))
    for key, dimension in REFERENCES.items():
        # Counted per key before the join, so that a key held by most facts is a single row there.
        used = star.fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = used.join(tables[dimension].select(key), key, "left_anti")
        parts.append(_rule(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")), "fact", "orphan_reference", [key]))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("table_name", "rule", "key_columns", F.max("rows").over(Window.partitionBy("table_name")).alias("rows_checked"),
                        "violations")


def _rule(violations: DataFrame, table: str, rule: str, key: list[str]) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit("|".join(key)).alias("key_columns"),
                             F.lit(None).cast("long").alias("rows"), "violations")
