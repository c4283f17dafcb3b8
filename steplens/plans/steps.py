"""Duration queries for the declared steps in the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.analysis import latency, sketches, trends, workload
from steplens.operators.matrix import (
    build_document_matrix,
    span_durations,
    compute_wide_durations,
)
from steplens.operators.ranking import FASTEST, SLOWEST
from steplens.plans.inputs import load_all_runs, load_identified_runs
from steplens.sources.dataset import read_events, read_table


def step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and exact percentiles of each declared step's durations."""
    return latency.step_summary(*load_all_runs(spark, data_dir))


def pivot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state matrix in one pass: one row per run and one first-visit timestamp column per declared state."""
    matrix, _ = load_all_runs(spark, data_dir)
    return matrix


def slowest_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest runs of each step in the feed, including ties."""
    return latency.top_runs_per_step(*load_all_runs(spark, data_dir), [SLOWEST]).drop(
        "direction"
    )


def fastest_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest runs of each step in the feed, including ties."""
    return latency.top_runs_per_step(*load_all_runs(spark, data_dir), [FASTEST]).drop(
        "direction"
    )


def step_durations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with one duration column per step."""
    return compute_wide_durations(*load_all_runs(spark, data_dir))


def step_durations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per run and step, including steps that a run never completed."""
    return latency.labelled_durations(*load_all_runs(spark, data_dir))


def span_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest processing spans with formatted timestamps, duration in minutes and a report line."""
    return latency.longest_spans(span_durations(read_events(spark, data_dir)))


def state_pair_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed-time statistics for every pair of states in the chain."""
    return latency.state_pair_summary(*load_identified_runs(spark, data_dir))


def step_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a duration histogram per step, with power-of-two buckets and cumulative shares."""
    return latency.duration_histogram(*load_identified_runs(spark, data_dir))


def step_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's rank and percent rank by duration within each step."""
    return latency.rank_durations(*load_identified_runs(spark, data_dir))


def step_outlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extremely slow runs in each step, based on that step's interquartile range."""
    return latency.find_outliers(*load_identified_runs(spark, data_dir))


def run_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's slowest step and its share of the run's total duration."""
    return latency.find_bottlenecks(*load_identified_runs(spark, data_dir))


def slow_tail_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the excess latency of the slowest 10% of complete runs by step."""
    return latency.tail_attribution(*load_identified_runs(spark, data_dir))


def step_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of log durations across runs for each pair of steps."""
    return latency.correlations(*load_identified_runs(spark, data_dir))


def weekly_step_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each step's median duration week over week and flag regressions."""
    return trends.weekly_regressions(*load_identified_runs(spark, data_dir))


def step_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and direction of each step's duration drift from the archived baseline to the feed."""
    live_matrix, chain = load_identified_runs(spark, data_dir)
    baseline_matrix = build_document_matrix(
        read_table(spark, data_dir, "run_docs"), chain.time_columns
    ).filter("run_id IS NOT NULL")
    return trends.compare_steps(baseline_matrix, live_matrix, chain)


def rolling_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's exact median and 90th percentile over a trailing seven-day window."""
    return trends.rolling_percentiles(*load_identified_runs(spark, data_dir))


def slow_step_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of consecutive hours in which a step's latency was far above its overall median."""
    return trends.detect_latency_incidents(*load_identified_runs(spark, data_dir))


def peak_step_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per step and day."""
    return workload.peak_concurrency(*load_identified_runs(spark, data_dir))


def approx_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles for each step, up to p99."""
    return sketches.approx_percentiles(*load_identified_runs(spark, data_dir))
