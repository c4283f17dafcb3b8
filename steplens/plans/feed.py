"""Queries that analyze runs in the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.analysis import process, quality, sketches, workload
from steplens.operators import discovery, matrix, sequences
from steplens.sources.dataset import read_chain, read_events


def first_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, first logged timestamp and earliest timestamp per run and state."""
    return matrix.first_visits(read_events(spark, data_dir))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the previous state in their run and the time elapsed since that state."""
    return sequences.gaps(read_events(spark, data_dir))


def asof_span_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each processing end to the latest start logged before it in the same run (as-of join)."""
    return sequences.span_pairs(read_events(spark, data_dir))


def paired_span_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each run's processing time across retries, returning 0 for runs with no start/end pair."""
    return sequences.span_totals(read_events(spark, data_dir))


def total_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from the first to the last logged event for each run with at least two events."""
    return matrix.elapsed_times(read_events(spark, data_dir))


def span_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first logged processing start and end, and the duration between them."""
    return matrix.span_durations(read_events(spark, data_dir))


def occurrence_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each step occurrence, matching start and end states by visit number."""
    return sequences.compute_visit_durations(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def state_timestamp_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the timestamps for each run and state in arrival order."""
    return sequences.timestamp_lists(read_events(spark, data_dir))


def state_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states, numbered in order of first appearance."""
    return discovery.get_state_order(read_events(spark, data_dir))


def discover_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the step chain from the order in which states first appear."""
    return discovery.derive_steps(state_order(spark, data_dir))


def pivot_discovered_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed to one row per run, with a first-visit timestamp column for each observed state."""
    return discovery.pivot_all_states(read_events(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all runs, runs with an ID, and runs with both a processing start and end."""
    return span_duration(spark, data_dir).selectExpr(
        "count(*) AS runs",
        "count(run_id) AS runs_with_id",
        "count(start_ms, end_ms) AS runs_with_span",
    )


def state_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that reach each chain state and the runs that drop off there."""
    return process.funnel(read_events(spark, data_dir), read_chain(spark, data_dir))


def transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed state transitions with their frequency, timing and count of negative time gaps."""
    return process.transitions(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def chain_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for missing, repeated, undeclared and out-of-order states."""
    return process.check_conformance(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split runs into attempts and return each attempt's duration, outcome and preceding wait time."""
    return process.split_attempts(read_events(spark, data_dir))


def completion_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of successful completion and the expected remaining transitions from each state."""
    return process.estimate_goal_probabilities(read_events(spark, data_dir))


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, late and out-of-order events per day."""
    return quality.feed_quality(read_events(spark, data_dir))


def state_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than 30 minutes in which no events were received for a chain state."""
    return workload.detect_outages(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def state_outages_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each chain state's events where the weekly load profile predicts at least 20 events."""
    return workload.detect_outages_by_load(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def fast_clock_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with clock skew, where event time is more than a minute ahead of arrival time."""
    return quality.detect_clock_skew(read_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and states that differ from their most common spelling only in case, padding or Unicode form."""
    return quality.find_spelling_variants(read_events(spark, data_dir))


def hourly_queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs enqueued, dequeued and still waiting per hour."""
    return workload.queue_backlog(read_events(spark, data_dir))


def completion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to completion, treating unfinished runs as censored."""
    return workload.survival_curve(read_events(spark, data_dir))


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that are idle in a non-terminal state, along with that state."""
    return workload.find_stalled_runs(read_events(spark, data_dir))


def approx_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct runs per chain state for each day and its trailing seven-day window."""
    return sketches.estimate_active_runs(
        read_events(spark, data_dir), read_chain(spark, data_dir)
    )


def approx_noisiest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's heavy-hitter run IDs with estimated row counts."""
    return sketches.find_heavy_hitter_runs(read_events(spark, data_dir))
