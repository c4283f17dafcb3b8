"""Step duration trends. Durations are bucketed by the UTC hour, day or week in which the step started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.chain import Chain
from steplens.functions.clock import HOUR_MS, period_start, utc_date, week_start
from steplens.operators.matrix import compute_long_durations
from steplens.operators.quantiles import (
    SUMMARY_COLUMNS,
    compute_distribution,
    compute_rolling_distribution,
)
from steplens.operators.running import preceding_sum, add_running_aggregates


def dated_durations(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Return step durations with their ``start_date``."""
    return compute_long_durations(matrix, chain).withColumn(
        "start_date", utc_date("from_ms")
    )


def daily_summary(durations: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the count, min, max, mean and exact percentiles of :func:`dated_durations` per date and step."""
    return compute_distribution(
        durations, ["start_date", "step_code"], "duration_ms", weight=weight
    ).selectExpr("start_date", "step_code", "count AS runs", *SUMMARY_COLUMNS)


def hourly_medians(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Aggregate positive durations by step and hour, returning ``step_code, hour_ms, runs, median_ms``."""
    durations = compute_long_durations(matrix, chain).filter("duration_ms > 0")
    hourly = durations.withColumn("hour_ms", period_start("from_ms", HOUR_MS))
    return compute_distribution(
        hourly, ["step_code", "hour_ms"], "duration_ms", [50]
    ).selectExpr("step_code", "hour_ms", "count AS runs", "percentile50 AS median_ms")


def weekly_regressions(
    matrix: DataFrame, chain: Chain, factor: float = 1.25
) -> DataFrame:
    """Compare step medians week over week, flagging those above ``factor`` times the previous week's median."""
    weekly = dated_durations(matrix, chain).withColumn(
        "week_start", week_start("start_date")
    )
    medians = compute_distribution(
        weekly, ["step_code", "week_start"], "duration_ms", [50]
    ).selectExpr(
        "step_code", "week_start", "count AS runs", "percentile50 AS median_ms"
    )
    prev_week_window = (
        Window.partitionBy("step_code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    prev_median = F.col("previous_median_ms")
    return medians.withColumn(
        "previous_median_ms", F.max("median_ms").over(prev_week_window)
    ).withColumn(
        "regressed",
        F.coalesce(
            (prev_median > 0) & (F.col("median_ms") > factor * prev_median),
            F.lit(False),
        ),
    )


def rolling_percentiles(matrix: DataFrame, chain: Chain, days: int = 7) -> DataFrame:
    """Compute each step's exact p50 and p90 over the trailing ``days``, for every date that has durations."""
    durations = dated_durations(matrix, chain).withColumnRenamed(
        "start_date", "end_date"
    )
    return compute_rolling_distribution(
        durations, ["step_code"], "end_date", days, "duration_ms", (50, 90)
    ).selectExpr(
        "step_code", "end_date", "count AS runs", "percentile50", "percentile90"
    )


def compare_steps(base: DataFrame, live: DataFrame, chain: Chain) -> DataFrame:
    """Compare the duration distributions of the steps present in both state matrices.

    ``distance`` is the Kolmogorov-Smirnov statistic. ``slower_share`` is the fraction of (base, live) duration pairs
    in which the live duration is longer, with ties counting as half. Both metrics and the exact medians are computed
    from cumulative counts over the distinct durations, which avoids a cross join.
    """
    combined = base.withColumn("is_live", F.lit(False)).unionByName(
        live.withColumn("is_live", F.lit(True))
    )
    grouped = compute_long_durations(combined, chain).groupBy(
        "step_code", "duration_ms"
    )
    cumulative_counts = add_running_aggregates(
        grouped.agg(
            F.expr("count_if(NOT is_live) AS base"), F.expr("count_if(is_live) AS live")
        ),
        ["step_code"],
        "duration_ms",
        {"base_below": preceding_sum("base"), "live_below": preceding_sum("live")},
        totals={"base_runs": "base", "live_runs": "live"},
    )

    def median(side: str) -> Column:
        mid_indices = (f"({side}_runs - 1) DIV 2", f"{side}_runs DIV 2")
        low, high = (
            F.expr(
                f"max(duration_ms) FILTER (WHERE {side} > 0 AND {side}_below <= {i})"
            )
            for i in mid_indices
        )
        return (low / 2 + high / 2).alias(f"{side}_median_ms")

    return (
        cumulative_counts.filter("base_runs > 0 AND live_runs > 0")
        .groupBy("step_code", "base_runs", "live_runs")
        .agg(
            median("base"),
            median("live"),
            F.expr(
                "max(abs((base_below + base) / base_runs - (live_below + live) / live_runs)) AS distance"
            ),
            F.expr(
                "sum(live * (base_below + base / 2)) / base_runs / live_runs AS slower_share"
            ),
        )
    )


def detect_latency_incidents(
    matrix: DataFrame, chain: Chain, factor: float = 3.0, min_runs: int = 3
) -> DataFrame:
    """Find streaks of consecutive hours in which a step's median exceeded ``factor`` times its overall median.

    Hours with fewer than ``min_runs`` positive durations are never flagged as slow.
    """
    positive_durations = compute_long_durations(matrix, chain).filter("duration_ms > 0")
    baseline = compute_distribution(
        positive_durations, ["step_code"], "duration_ms", [50], few_groups=True
    )
    slow_hours = (
        hourly_medians(matrix, chain)
        .join(F.broadcast(baseline.select("step_code", "percentile50")), "step_code")
        .filter(
            (F.col("runs") >= min_runs)
            & (F.col("median_ms") > factor * F.col("percentile50"))
        )
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive slow hours.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("step_code").orderBy("hour_ms"))
        .cast("bigint")
    )
    return (
        slow_hours.withColumn("series", F.col("hour_ms") - row_number * HOUR_MS)
        .groupBy("step_code", "series")
        .agg(
            F.expr("min(hour_ms) AS start_ms"),
            F.expr("count(*) AS slow_hours"),
            F.expr("sum(runs) AS runs"),
            F.expr("max(median_ms) AS worst_median_ms"),
        )
        .drop("series")
    )
