"""Reports over the star: the long monthly view and everything the dashboard and exports read.

Every report is a lazy DataFrame. Per-series windows partition by the series key, whose rows are
bounded by the number of months; per-geography or per-month results are small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import date_key_to_month, month_index, round_half_up_tenths, year_month
from vintner.operators.series import (
    conditional_pivot, geography_gap as gap_operator, period_comparison as comparison_operator,
    rolling_window,
)
from vintner.operators.versions import effective_ledger
from vintner.plans.catalogue import TOTAL_INDUSTRY
from vintner.plans.warehouse import Star

# The focus region and the benchmark it is compared with, and the indicators the dashboard shows.
FOCUS = "Kelmoor Coast"
BENCHMARK = "Arvenia"
EMPLOYMENT = "Employment"
UNEMPLOYMENT_RATE = "Unemployment rate"
PARTICIPATION_RATE = "Participation rate"
EMPLOYMENT_RATE = "Employment rate"
RATES = (UNEMPLOYMENT_RATE, PARTICIPATION_RATE, EMPLOYMENT_RATE)

MONTHLY_SERIES_COLUMNS = [
    "month_start", "year_month", "geography", "indicator", "industry", "sector", "unit", "is_rate", "value",
]


def monthly_series(star: Star, with_vector_id: bool = False) -> DataFrame:
    """Every fact with its month, geography, indicator and industry labels, in long format.

    Dimensions hold one row per label, so they are broadcast. Dealing out the facts by a key would send most of them to a
    few tasks: the total industry alone has half of the series.
    """
    dims_joined = (
        star.fact
        .join(F.broadcast(star.dim_geography), "geography_key")
        .join(F.broadcast(star.dim_indicator), "indicator_key")
        .join(F.broadcast(star.dim_industry), "industry_key")
    )
    month = date_key_to_month("date_key")
    cols = [
        month.alias("month_start"), year_month(month).alias("year_month"),
        F.col("geography_name").alias("geography"), F.col("indicator_name").alias("indicator"),
        F.col("industry_name").alias("industry"), "sector", "unit", "is_rate", "value",
    ]
    if with_vector_id:
        cols = ["vector_id", "date_key", *cols]
    return dims_joined.select(*cols)


def total_rates(ms: DataFrame) -> DataFrame:
    return ms.where(F.col("is_rate") & (F.col("industry") == F.lit(TOTAL_INDUSTRY)))


def geography_gap(ms: DataFrame, focus: str = FOCUS, benchmark: str = BENCHMARK) -> DataFrame:
    """Focus and benchmark total-industry rates side by side per month and indicator, with the gap."""
    return gap_operator(total_rates(ms), ["month_start", "indicator"], "geography", focus, benchmark)


def rates_feed(gap: DataFrame) -> DataFrame:
    return gap.orderBy("month_start", "indicator").select(
        year_month("month_start").alias("month"), "indicator", "focus_value", "benchmark_value",
    )


def headline_series(ms: DataFrame, geography: str = FOCUS, indicator: str = EMPLOYMENT) -> DataFrame:
    return (
        ms.where((F.col("geography") == geography) & (F.col("indicator") == indicator)
                 & (F.col("industry") == F.lit(TOTAL_INDUSTRY)))
        # Sorting looks at its input twice; a shuffle of the few rows that are left keeps it from replaying the history twice.
        .repartition("month_start").orderBy("month_start")
        .select(year_month("month_start").alias("month"), "value")
    )


def rolling_trend(ms: DataFrame, indicator: str = UNEMPLOYMENT_RATE) -> DataFrame:
    """One indicator's trailing 12-row mean and change from 12 rows earlier, per series."""
    rows = ms.where(F.col("indicator") == indicator)
    rolled = rolling_window(rows, ["geography", "industry"], "month_start", "value", rows_back=12)
    return rolled.select(
        "month_start", "geography", "industry", F.col("value").alias("unemployment_rate"),
        F.col("avg_12").alias("rate_12m_avg"), F.col("change_12").alias("yoy_change_pts"),
    )


def rolling_trend_all_series(ms: DataFrame) -> DataFrame:
    rolled = rolling_window(ms, ["geography", "indicator", "industry"], "month_start", "value", rows_back=12)
    return rolled.select("month_start", "geography", "indicator", "industry", "value", "avg_12", "change_12")


def industry_rows(ms: DataFrame, indicator: str = EMPLOYMENT) -> DataFrame:
    return ms.where((F.col("indicator") == indicator) & (F.col("industry") != F.lit(TOTAL_INDUSTRY)))


def period_comparison(ms: DataFrame, geography: str = FOCUS, indicator: str = EMPLOYMENT,
                      lags: tuple[int, int] = (12, 120), window: int = 12) -> DataFrame:
    """One geography's industries on trailing mean employment: level, share and changes."""
    rows = industry_rows(ms, indicator).where(F.col("geography") == geography)
    return comparison_operator(rows, ["geography"], ["industry", "sector"], "month_start", "value",
                               window=window, lags=lags).drop("geography")


def period_comparison_by_geography(ms: DataFrame, indicator: str = EMPLOYMENT,
                                   lags: tuple[int, int] = (12, 120), window: int = 12) -> DataFrame:
    rows = industry_rows(ms, indicator)
    return comparison_operator(rows, ["geography"], ["industry", "sector"], "month_start", "value",
                               window=window, lags=lags)


def revision_history(star: Star, ledger: DataFrame) -> DataFrame:
    """Each logged revision of a currently catalogued series, labelled, with its detection time."""
    detected = effective_ledger(ledger).select("batch_id", F.col("finished_at").alias("detected_at"))
    return (
        star.revisions
        .join(star.catalogue.select("vector_id", "geography", "indicator", "industry"), "vector_id")
        .join(detected, "batch_id", "left")
        .select(
            "batch_id", "detected_at", "geography", "indicator", "industry",
            date_key_to_month("date_key").alias("month_start"), "old_value", "new_value",
            (F.col("new_value") - F.col("old_value")).alias("change"),
        )
    )


def late_revisions(history: DataFrame, min_age_months: int = 12) -> DataFrame:
    age = (month_index(F.to_date("detected_at")) - month_index("month_start")).cast("int")
    return (
        history.where(F.col("detected_at").isNotNull())
        .withColumn("age_months", age)
        .where(F.col("age_months") > min_age_months)
        .select("batch_id", "geography", "indicator", "industry", "month_start", "age_months",
                "old_value", "new_value", "change")
    )


def top_revisions(history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent revisions, largest changes first within a detection time, labelled."""
    order = [
        F.col("detected_at").desc_nulls_last(), F.abs("change").desc_nulls_last(),
        F.col("geography").asc(), F.col("indicator").asc(), F.col("industry").asc(), F.col("month_start").asc(),
    ]
    top = history.orderBy(*order).limit(n)
    label = F.concat(
        F.col("geography"), F.lit(", "),
        F.when(F.col("industry") == F.lit(TOTAL_INDUSTRY), F.col("indicator")).otherwise(F.col("industry")),
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.date_format("detected_at", "yyyy-MM-dd").alias("detected"), "geography", "indicator", "industry",
        year_month("month_start").alias("month"), "old_value", "new_value", label.alias("label"),
    ).orderBy("position")


def load_status(star: Star, ledger: DataFrame) -> DataFrame:
    """One status row: tracking start, last good run, newest release, and table counts."""
    good = effective_ledger(ledger).where(F.col("status") == "succeeded")
    none_ts = F.lit(None).cast("timestamp")
    none_ntz = F.lit(None).cast("timestamp_ntz")
    none_n = F.lit(None).cast("long")
    parts = [
        good.agg(F.min("started_at").alias("a"), F.max("finished_at").alias("b"),
                 none_ntz.alias("c"), none_n.alias("f"), none_n.alias("s"), none_n.alias("r")),
        star.fact.agg(none_ts.alias("a"), none_ts.alias("b"), F.max("release_time").alias("c"),
                      F.count(F.lit(1)).alias("f"), none_n.alias("s"), none_n.alias("r")),
        star.catalogue.agg(none_ts.alias("a"), none_ts.alias("b"), none_ntz.alias("c"), none_n.alias("f"),
                           F.count(F.lit(1)).alias("s"), none_n.alias("r")),
        star.revisions.agg(none_ts.alias("a"), none_ts.alias("b"), none_ntz.alias("c"), none_n.alias("f"),
                           none_n.alias("s"), F.count(F.lit(1)).alias("r")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    one = union.agg(*[F.max(c).alias(c) for c in "abcfsr"])
    return one.select(
        F.date_format("a", "yyyy-MM-dd").alias("tracking_since"),
        F.concat(F.date_format("b", "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("last_run"),
        F.date_format("c", "yyyy-MM-dd").alias("last_release"),
        F.col("f").alias("facts"), F.col("s").alias("series"), F.col("r").alias("revisions"),
    )


def kpi_snapshot(gap: DataFrame, ms: DataFrame, focus: str = FOCUS) -> DataFrame:
    """Headline tiles: latest focus value per indicator, change from 12 rows earlier, and whether it is good."""
    rates = gap.where(F.col("indicator").isin(*RATES)).select(
        "indicator", "month_start", F.col("focus_value").alias("value"), "benchmark_value")
    employment = (
        ms.where((F.col("geography") == focus) & (F.col("indicator") == EMPLOYMENT)
                 & (F.col("industry") == F.lit(TOTAL_INDUSTRY)))
        .select(F.lit(EMPLOYMENT).alias("indicator"), "month_start", "value",
                F.lit(None).cast("double").alias("benchmark_value"))
    )
    rows = rates.unionByName(employment)
    from_end = F.row_number().over(Window.partitionBy("indicator").orderBy(F.col("month_start").desc()))
    ranked = rows.withColumn("_k", from_end).where(F.col("_k").isin(1, 13))
    tiles = ranked.groupBy("indicator").agg(
        F.max(F.when(F.col("_k") == 1, F.col("month_start"))).alias("m"),
        F.max(F.when(F.col("_k") == 1, F.col("value"))).alias("value"),
        F.max(F.when(F.col("_k") == 1, F.col("benchmark_value"))).alias("benchmark_value"),
        F.max(F.when(F.col("_k") == 13, F.col("month_start"))).alias("ym"),
        F.max(F.when(F.col("_k") == 13, F.col("value"))).alias("year_ago_value"),
    )
    delta = round_half_up_tenths(F.col("value") - F.col("year_ago_value"))
    good = (
        F.when(F.col("delta").isNull() | (F.col("delta") == 0), F.lit(None).cast("boolean"))
        .when(F.col("indicator") == F.lit(UNEMPLOYMENT_RATE), F.col("delta") < 0)
        .otherwise(F.col("delta") > 0)
    )
    return (
        tiles.withColumn("delta", delta)
        .select(
            "indicator", year_month("m").alias("month"), "value", year_month("ym").alias("year_ago_month"),
            "delta", good.alias("good"), "benchmark_value",
        )
    )


def trailing_years(ms: DataFrame, years: int = 25) -> DataFrame:
    """Each series' rows within ``years`` whole years ending at its own last month (0 keeps all)."""
    if years == 0:
        return ms.select(*MONTHLY_SERIES_COLUMNS)
    series = Window.partitionBy("geography", "indicator", "industry")
    last = F.max(month_index("month_start")).over(series)
    return (
        ms.withColumn("_last", last)
        .where(month_index("month_start") > F.col("_last") - 12 * years)
        .select(*MONTHLY_SERIES_COLUMNS)
    )


def recent_months_table(feed_gap: DataFrame, months: int = 24) -> DataFrame:
    """The last ``months`` unemployment-rate months, newest first, beside participation rates."""
    unemployment = feed_gap.where(F.col("indicator") == UNEMPLOYMENT_RATE).orderBy(F.col("month_start").desc()).limit(months)
    participation = feed_gap.where(F.col("indicator") == PARTICIPATION_RATE).select(
        "month_start", F.col("focus_value").alias("focus_participation"),
        F.col("benchmark_value").alias("benchmark_participation"))
    return (
        unemployment.join(participation, "month_start", "left")
        .select(
            F.row_number().over(Window.orderBy(F.col("month_start").desc())).cast("int").alias("position"),
            year_month("month_start").alias("month"),
            F.col("focus_value").alias("focus_unemployment"), F.col("benchmark_value").alias("benchmark_unemployment"),
            "focus_participation", "benchmark_participation",
        )
        .orderBy("position")
    )


def regional_gap_panel(ms: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Every geography's total-industry rates against the benchmark, ranked by gap per month."""
    rates = total_rates(ms)
    bench = rates.where(F.col("geography") == benchmark).select(
        "indicator", "month_start", F.col("value").alias("benchmark_value"))
    others = rates.where(F.col("geography") != benchmark).select("geography", "indicator", "month_start", "value")
    gap = F.col("value") - F.col("benchmark_value")
    ranked = F.dense_rank().over(Window.partitionBy("indicator", "month_start").orderBy(F.col("gap_pts").desc()))
    joined = others.join(bench, ["indicator", "month_start"], "left").withColumn("gap_pts", gap)
    return joined.select(
        "geography", "indicator", "month_start", "value", "benchmark_value", "gap_pts",
        F.when(F.col("gap_pts").isNotNull(), ranked).cast("int").alias("gap_rank"),
    )


def sector_employment(ms: DataFrame) -> DataFrame:
    """Industry employment summed by sector per geography and month, beside the published total."""
    rows = ms.where(F.col("indicator") == EMPLOYMENT)
    part = F.col("industry") != F.lit(TOTAL_INDUSTRY)
    return (
        rows.groupBy("geography", "month_start")
        .agg(
            F.sum(F.when(part & (F.col("sector") == "Goods"), F.col("value"))).alias("goods"),
            F.sum(F.when(part & (F.col("sector") == "Services"), F.col("value"))).alias("services"),
            F.sum(F.when(part & F.col("sector").isNull(), F.col("value"))).alias("other"),
            F.sum(F.when(part, F.col("value"))).alias("industry_sum"),
            F.count(F.when(part, F.col("value"))).alias("parts"),
            F.max(F.when(~part, F.col("value"))).alias("total"),
            F.count(F.when(part, F.lit(1))).alias("_members"),
        )
        .where(F.col("_members") > 0)
        .drop("_members")
    )


def latest_value_per_series(star: Star) -> DataFrame:
    """Each catalogued series' newest non-NULL value and the value twelve calendar months before."""
    known = star.fact.where(F.col("value").isNotNull())
    latest = known.groupBy("vector_id").agg(
        F.max("date_key").alias("latest_key"), F.max_by("value", "date_key").alias("latest_value"))
    year_ago = star.fact.select("vector_id", F.col("date_key").alias("_ya_key"), F.col("value").alias("year_ago_value"))
    return (
        latest.join(star.catalogue.select("vector_id", "geography", "indicator", "industry"), "vector_id")
        .join(year_ago, (latest["vector_id"] == year_ago["vector_id"]) & (F.col("_ya_key") == F.col("latest_key") - 100), "left")
        .select(
            latest["vector_id"], "geography", "indicator", "industry",
            date_key_to_month("latest_key").alias("latest_month"), "latest_value", "year_ago_value",
            (F.col("latest_value") - F.col("year_ago_value")).alias("change_12m"),
        )
    )


# Exports ----------------------------------------------------------------------------------------


def export_long(ms: DataFrame) -> DataFrame:
    return ms.orderBy("geography", "indicator", "industry", "month_start").select(
        F.col("year_month").alias("month"), "geography", "indicator", "industry", "sector", "unit", "value")


def export_wide_rates(gap: DataFrame) -> DataFrame:
    wide = conditional_pivot(
        gap, ["month_start"], "indicator",
        {"unemployment_rate": UNEMPLOYMENT_RATE, "participation_rate": PARTICIPATION_RATE,
         "employment_rate": EMPLOYMENT_RATE},
        {"focus": "focus_value", "benchmark": "benchmark_value"},
    )
    return wide.orderBy("month_start").select(
        year_month("month_start").alias("month"),
        "focus_unemployment_rate", "benchmark_unemployment_rate",
        "focus_participation_rate", "benchmark_participation_rate",
        "focus_employment_rate", "benchmark_employment_rate",
    )


def export_wide_rates_all_geographies(ms: DataFrame) -> DataFrame:
    rates = total_rates(ms)
    wide = rates.groupBy("geography", "month_start").agg(
        F.max(F.when(F.col("indicator") == UNEMPLOYMENT_RATE, F.col("value"))).alias("unemployment_rate"),
        F.max(F.when(F.col("indicator") == PARTICIPATION_RATE, F.col("value"))).alias("participation_rate"),
        F.max(F.when(F.col("indicator") == EMPLOYMENT_RATE, F.col("value"))).alias("employment_rate"),
    )
    return wide.orderBy("geography", "month_start").select(
        "geography", year_month("month_start").alias("month"), "unemployment_rate", "participation_rate",
        "employment_rate")


INDUSTRY_EXPORT_COLUMNS = [
    "window_end", "industry", "sector", "employment_k", "share_pct", "change_1y_k", "change_10y_k", "change_10y_pct",
]


def export_industry(comparison: DataFrame) -> DataFrame:
    return (
        comparison.orderBy(F.col("employment_k").desc_nulls_last(), F.col("industry").asc())
        .withColumn("window_end", year_month("window_end"))
        .select(*INDUSTRY_EXPORT_COLUMNS)
    )


def growth_ranking(comparison: DataFrame) -> DataFrame:
    order = [F.col("change_10y_k").desc_nulls_last(), F.col("industry").asc()]
    return comparison.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "industry", "sector", "employment_k", "share_pct", "change_1y_k", "change_10y_k", "change_10y_pct",
        year_month("window_end").alias("window_end"),
    ).orderBy("position")


def export_revisions(history: DataFrame) -> DataFrame:
    return (
        history.orderBy(F.col("detected_at").asc_nulls_last(), "month_start", "geography", "indicator", "industry")
        .select(
            F.date_format("detected_at", "yyyy-MM-dd").alias("detected"), "geography", "indicator", "industry",
            year_month("month_start").alias("month"), "old_value", "new_value", "change",
        )
    )



SERIES_LABELS = ["geography", "indicator", "industry"]


def record_extremes(ms: DataFrame) -> DataFrame:
    """Per series: the record low and high published values and the first month each was reached.

    The first month of every value a series had comes first, then the extremes of those. Both aggregates hold plain numbers
    and dates, so rows are combined as they come, without sorting them; ties go to the earliest month.
    """
    values = ms.where(F.col("value").isNotNull()).groupBy(*SERIES_LABELS, "value").agg(
        F.min("month_start").alias("first_month"), F.count(F.lit(1)).alias("months"))
    return values.groupBy(*SERIES_LABELS).agg(
        F.min("value").alias("record_low"), F.min_by("first_month", "value").alias("record_low_month"),
        F.max("value").alias("record_high"), F.max_by("first_month", "value").alias("record_high_month"),
        F.sum("months").alias("months"),
    )


def decade_averages(ms: DataFrame) -> DataFrame:
    """Per series and calendar decade: the mean of its published values and how many months it covers."""
    decade = (F.floor(F.year("month_start") / 10) * 10).cast("int")
    return (
        ms.where(F.col("value").isNotNull())
        .groupBy(*SERIES_LABELS, decade.alias("decade"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("months"))
    )


def unemployment_change_drivers(ms: DataFrame, years: int = 10) -> DataFrame:
    """Each geography's change in unemployment rate, split between employment and participation.

    The rate follows from both: u(e, p) = 100 * (1 - e / p). Each part is its factor's effect averaged over both
    orders of change, so swapping the two windows of 12 months flips every sign.
    """
    rows = ms.where((F.col("industry") == TOTAL_INDUSTRY) & F.col("indicator").isin(EMPLOYMENT_RATE, PARTICIPATION_RATE)).select(
        "geography", "indicator", "month_start", "value")
    ends = rows.groupBy("geography").agg(F.max("month_start").alias("window_end"))
    age = month_index("window_end") - month_index("month_start")

    def mean(indicator: str, months_back: int) -> Column:
        inside = (F.col("indicator") == indicator) & age.between(months_back, months_back + 11)
        return F.avg(F.when(inside, F.col("value")))

    def rate(employment: str, participation: str) -> Column:
        return 100 * (1 - F.try_divide(F.col(employment), F.col(participation)))

    means = rows.join(ends, "geography").groupBy("geography", "window_end").agg(
        mean(EMPLOYMENT_RATE, 0).alias("e1"), mean(PARTICIPATION_RATE, 0).alias("p1"),
        mean(EMPLOYMENT_RATE, 12 * years).alias("e0"), mean(PARTICIPATION_RATE, 12 * years).alias("p0"))
    employment = (rate("e1", "p0") - rate("e0", "p0") + rate("e1", "p1") - rate("e0", "p1")) / 2
    return means.select(
        "geography", "window_end", rate("e0", "p0").alias("rate_then"), rate("e1", "p1").alias("rate_now"),
        (rate("e1", "p1") - rate("e0", "p0")).alias("change"), employment.alias("employment_part"),
    ).withColumn("participation_part", F.col("change") - F.col("employment_part"))
