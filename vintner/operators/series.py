"""Generic operators over panels of monthly series in long format.

Each takes column names as parameters so it works for any panel, not one set of labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.columns import round_half_away


def geography_gap(rows: DataFrame, keys: Sequence[str], member: str, focus: str, benchmark: str,
                  value: str = "value") -> DataFrame:
    """Focus and benchmark values side by side per ``keys``, with ``focus - benchmark``.

    One row per key where either member has a row; a missing or NULL side gives NULL values and gap.
    """
    pair = rows.where(F.col(member).isin(focus, benchmark))
    return (
        pair.groupBy(*keys)
        .agg(
            F.max(F.when(F.col(member) == focus, F.col(value))).alias("focus_value"),
            F.max(F.when(F.col(member) == benchmark, F.col(value))).alias("benchmark_value"),
        )
        .withColumn("gap_pts", F.col("focus_value") - F.col("benchmark_value"))
    )


def rolling_window(rows: DataFrame, series: Sequence[str], order: str, value: str, rows_back: int = 12) -> DataFrame:
    """Per series in ``order``: mean of non-NULL values over this row and the ``rows_back - 1`` before it
    (``avg_12``) and the change from ``rows_back`` rows earlier (``change_12``).

    Offsets count rows, not months. The partition is one series, bounded by its number of months.
    """
    w = Window.partitionBy(*series).orderBy(order)
    trailing = w.rowsBetween(-(rows_back - 1), Window.currentRow)
    return rows.select(
        "*",
        F.avg(value).over(trailing).alias("avg_12"),
        (F.col(value) - F.lag(value, rows_back).over(w)).alias("change_12"),
    )


def period_comparison(rows: DataFrame, group: Sequence[str], members: Sequence[str], period: str, value: str,
                      window: int = 12, lags: tuple[int, int] = (12, 120)) -> DataFrame:
    """Compare members on their trailing ``window``-month mean against the same window ``lags`` months earlier.

    Per ``group`` (e.g. geography), ``m`` is the greatest ``period`` over its rows, NULL values
    counted. Per member: ``now`` is the mean of non-NULL values with period in ``(m - window, m]``,
    and the earlier windows shift by each lag. Output, rounded half away from zero to one decimal
    last: ``employment_k``, ``share_pct`` (share of the sum of all members' ``now``),
    ``change_1y_k``, ``change_10y_k`` and ``change_10y_pct``; NULL on NULL input or zero divisor.

    ``m`` comes from a per-group aggregate joined back (one row per group), so a group holding a
    large share of rows never lands in one task; the share uses a window over the aggregated
    members only.
    """
    short, long = lags
    ends = rows.groupBy(*group).agg(F.max(period).alias("window_end"))
    # One row per group; adaptive execution broadcasts it once its measured size is under the
    # broadcast threshold and keeps the shuffle join otherwise.
    joined = rows.join(ends, list(group))

    def within(months_back: int):
        hi = F.add_months("window_end", -months_back)
        lo = F.add_months("window_end", -(months_back + window))
        return (F.col(period) > lo) & (F.col(period) <= hi)

    means = joined.groupBy(*group, *members, "window_end").agg(
        F.avg(F.when(within(0), F.col(value))).alias("now"),
        F.avg(F.when(within(short), F.col(value))).alias("then_short"),
        F.avg(F.when(within(long), F.col(value))).alias("then_long"),
    )
    total = F.sum("now").over(Window.partitionBy(*group))
    return means.select(
        *group, "window_end", *members,
        round_half_away(F.col("now"), 1).alias("employment_k"),
        round_half_away(F.try_divide(100 * F.col("now"), total), 1).alias("share_pct"),
        round_half_away(F.col("now") - F.col("then_short"), 1).alias("change_1y_k"),
        round_half_away(F.col("now") - F.col("then_long"), 1).alias("change_10y_k"),
        round_half_away(100 * (F.try_divide(F.col("now"), F.col("then_long")) - 1), 1).alias("change_10y_pct"),
    )


def conditional_pivot(rows: DataFrame, keys: Sequence[str], pivot: str, values: Mapping[str, str],
                      measures: Mapping[str, str]) -> DataFrame:
    """Pivot ``pivot`` values into columns named ``{measure}_{value}`` in one aggregation pass."""
    aggs = []
    for suffix, pivot_value in values.items():
        for prefix, measure in measures.items():
            aggs.append(F.max(F.when(F.col(pivot) == pivot_value, F.col(measure))).alias(f"{prefix}_{suffix}"))
    return rows.groupBy(*keys).agg(*aggs)


def ratio_consistent(rows: DataFrame, keys: Sequence[str], member: str, rate: str, numerator: str,
                     denominator: str, tolerance: float = 0.1, value: str = "value") -> DataFrame:
    """Groups whose published rate is more than ``tolerance`` from ``100 * numerator / denominator``.

    A zero denominator is flagged when all inputs are present; any NULL input passes.
    """
    wide = rows.groupBy(*keys).agg(
        F.max(F.when(F.col(member) == rate, F.col(value))).alias("rate"),
        F.max(F.when(F.col(member) == numerator, F.col(value))).alias("numerator"),
        F.max(F.when(F.col(member) == denominator, F.col(value))).alias("denominator"),
    )
    derived = F.try_divide(100 * F.col("numerator"), F.col("denominator"))
    complete = F.col("rate").isNotNull() & F.col("numerator").isNotNull() & F.col("denominator").isNotNull()
    bad = (F.col("denominator") == 0) | (F.abs(F.col("rate") - derived) > tolerance)
    return wide.where(complete & bad).withColumn(
        "derived_rate", F.when(F.col("denominator") != 0, round_half_away(derived, 2)))


def parts_sum_to_total(rows: DataFrame, keys: Sequence[str], member: str, total_member: str,
                       tolerance: float = 0.005, value: str = "value") -> DataFrame:
    """Groups where the non-total members' sum misses the total by more than ``tolerance`` (relative).

    Only groups with both a sum and a total are judged; a zero total is flagged with NULL ``diff_pct``.
    """
    part = F.col(member) != F.lit(total_member)
    wide = rows.groupBy(*keys).agg(
        F.sum(F.when(part, F.col(value))).alias("industry_sum"),
        F.max(F.when(~part, F.col(value))).alias("total"),
    )
    ratio = F.try_divide(F.col("industry_sum"), F.col("total"))
    complete = F.col("industry_sum").isNotNull() & F.col("total").isNotNull()
    bad = (F.col("total") == 0) | (F.abs(ratio - 1) > tolerance)
    return wide.where(complete & bad).withColumn(
        "diff_pct", F.when(F.col("total") != 0, round_half_away(100 * (ratio - 1), 2)))
