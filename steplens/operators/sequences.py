"""Operators that process each run's deduplicated events in arrival order."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steplens.chain import PROCESSING_SPAN, Chain, Span
from steplens.operators.events import (
    filter_complete_events,
    filter_by_states,
    state_number,
)
from steplens.operators.matrix import compute_long_durations
from steplens.operators.running import (
    RunningAggregate,
    merge_segment_prefixes,
    compute_segment_prefixes,
    preceding_last,
    preceding_sum,
    scans,
)
from steplens.operators.skew import (
    is_tiny,
    estimate_salt_buckets_per_key,
    get_salt_bucket_count,
    sample_for_skew,
    spread,
    estimate_task_count,
)
from steplens.sources.workspace import materialize

HOT_RUNS_SETTING = "spark.steplens.hotRuns"


def scan_runs(
    events: DataFrame, aggs: Mapping[str, RunningAggregate], within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events and add running aggregates per run in ``seq`` order, using one shuffle and one sort.

    Hot runs are split into ``seq`` ranges that are scanned in parallel and then merged. ``within`` lists additional
    grouping columns within a run, such as the state. Pass only the required columns in ``events``.
    """
    return scan_run_segments(events, aggs, within).drop("stretch")


def scan_run_segments(
    events: DataFrame, aggs: Mapping[str, RunningAggregate], within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`scan_runs`, but keep the segment id column ``stretch``, which is null unless the run is hot.

    The output stays partitioned by ``run_id`` and ``stretch``, so downstream operations can reuse the partitioning.
    """
    by = ["run_id", *within]
    segmented_df, hot_df = _segment_hot_runs(events)
    if hot_df is None:
        return _deduplicate_and_scan(spread(events, "run_id"), by, aggs).withColumn(
            "stretch", F.lit(None).cast("int")
        )

    keys = [*by, "stretch"]
    if any(agg.counts_repeats for agg in aggs.values()):
        hot_df = _deduplicate_and_scan(hot_df, keys, {})
    prefixes = materialize(compute_segment_prefixes(hot_df, by, "stretch", "seq", aggs))
    scanned_df = _deduplicate_and_scan(
        spread(segmented_df, "run_id", "stretch"), keys, aggs
    )
    return merge_segment_prefixes(scanned_df, prefixes, keys, aggs)


def _deduplicate_and_scan(
    events: DataFrame, by: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Deduplicate adjacent rows in ``seq`` order and add ``aggs``, deferring only the duplicate-sensitive ones."""
    pre_dedup_aggs = {name: agg for name, agg in aggs.items() if not agg.counts_repeats}
    post_dedup_aggs = {name: agg for name, agg in aggs.items() if agg.counts_repeats}
    previous_seq = F.lag("seq").over(Window.partitionBy(*by).orderBy("seq"))
    deduped_df = events.withColumns(
        {"_previous": previous_seq, **scans(by, "seq", pre_dedup_aggs)}
    ).filter("NOT _previous <=> seq")
    return deduped_df.drop("_previous").withColumns(scans(by, "seq", post_dedup_aggs))


def _segment_hot_runs(events: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split hot runs into ``seq`` ranges and return a pair: all events, and only the events of hot runs.

    ``stretch`` holds the segment id for hot runs and null otherwise. If no run is hot, return ``(events, None)``.
    """
    configured_runs = _get_configured_hot_runs(events.sparkSession)
    if configured_runs == [] or is_tiny(events):
        return events, None
    candidates = (
        events
        if configured_runs is None
        else events.filter(_run_id_filter(configured_runs))
    )
    sample = sample_for_skew(candidates.select("run_id", "seq")).persist()
    try:
        run_buckets = estimate_salt_buckets_per_key(sample, ["run_id"])
        if run_buckets is None:
            return events, None
        hot_runs = (
            sample.filter(run_buckets > 1)
            .agg(F.collect_set(F.struct(F.col("run_id").cast("string"))))
            .first()[0]
        )
        seq_buckets = estimate_salt_buckets_per_key(sample, ["seq"])
        # Split at quantiles to keep segments evenly sized despite gaps in the sequence numbers.
        num_segments = max(
            get_salt_bucket_count(events.sparkSession), estimate_task_count(events)
        )
        hot_seqs = sample.filter(run_buckets > 1).select("seq").distinct()
        splits = hot_seqs.approxQuantile(
            "seq",
            [i / num_segments for i in range(1, num_segments)],
            0.1 / num_segments,
        )
    finally:
        sample.unpersist()

    if seq_buckets is not None:
        # Duplicates of an event always land in one segment, so deduplicate heavily repeated events before the shuffle.
        events = events.filter(seq_buckets == 1).unionByName(
            events.filter(seq_buckets > 1).distinct()
        )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *splits, math.inf}),
        inputCol="seq",
        outputCol="stretch",
    )
    is_hot = _run_id_filter([run_id for (run_id,) in hot_runs])
    segmented_df = bucketizer.transform(events).withColumn(
        "stretch", F.when(is_hot, F.col("stretch").cast("int"))
    )
    return segmented_df, segmented_df.filter(is_hot)


def _get_configured_hot_runs(spark: SparkSession) -> list[str | None] | None:
    """Return the candidate hot run ids from the session config, if set. Skew detection then skips all other runs."""
    run_ids = json.loads(spark.conf.get(HOT_RUNS_SETTING, "null"))
    if run_ids is not None and not (
        isinstance(run_ids, list)
        and all(isinstance(run_id, str | None) for run_id in run_ids)
    ):
        raise ValueError(
            f"{HOT_RUNS_SETTING} must be a JSON array of quoted run ids, not {run_ids!r}"
        )
    return run_ids


def _run_id_filter(run_ids: Sequence[str | None]) -> Column:
    """Build a predicate on ``run_id`` rather than its hash, so it can be pushed down to the scan for data skipping."""
    is_listed = (
        F.col("run_id")
        .cast("string")
        .isin([run_id for run_id in run_ids if run_id is not None])
    )
    return is_listed | F.isnull("run_id") if None in run_ids else is_listed


def gaps(events: DataFrame) -> DataFrame:
    """Return each complete event after a run's first, with the previous state and the time since that event."""
    lag_aggs = {
        "prev_state": preceding_last("state"),
        "prev_ms": preceding_last("ts_ms"),
    }
    lagged_df = scan_runs(
        filter_complete_events(events).select("seq", "run_id", "state", "ts_ms"),
        lag_aggs,
    )
    return lagged_df.filter("prev_ms IS NOT NULL").selectExpr(
        "seq", "run_id", "prev_state", "state", "ts_ms - prev_ms AS gap_ms"
    )


def span_pairs(events: DataFrame, span: Span = PROCESSING_SPAN) -> DataFrame:
    """Pair each span end with the nearest preceding start in its run. Multiple ends may match the same start."""
    boundary_events = filter_by_states(
        filter_complete_events(events), [span.start, span.end]
    ).select(
        "seq",
        "run_id",
        F.when(F.col("state") == span.start, F.col("ts_ms")).alias("started_ms"),
        F.when(F.col("state") == span.end, F.col("ts_ms")).alias("end_ms"),
    )
    return (
        scan_runs(boundary_events, {"start_ms": preceding_last("started_ms")})
        .filter("end_ms IS NOT NULL AND start_ms IS NOT NULL")
        .selectExpr(
            "seq", "run_id", "start_ms", "end_ms", "end_ms - start_ms AS span_ms"
        )
    )


def span_totals(
    events: DataFrame, span: Span = PROCESSING_SPAN, runs: DataFrame | None = None
) -> DataFrame:
    """Return the count and total duration of :func:`span_pairs` per run; both are 0 for a run with no pairs.

    ``runs`` lists the run ids to report and defaults to all runs with a complete event.
    """
    runs = (filter_complete_events(events) if runs is None else runs).select("run_id")
    return (
        span_pairs(events, span)
        .select("run_id", "span_ms")
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.expr("count(span_ms) AS pairs"),
            F.expr("zeroifnull(sum(span_ms)) AS processing_ms"),
        )
    )


def compute_visit_durations(events: DataFrame, chain: Chain) -> DataFrame:
    """Compute each step occurrence's duration, from a run's nth visit to one state to its nth visit to the next."""
    visits = filter_by_states(filter_complete_events(events), chain.states).select(
        "seq",
        "run_id",
        state_number(chain.states).alias("state_no"),
        "ts_ms",
        F.lit(1).alias("visit"),
    )
    numbered_visits = scan_runs(
        visits, {"earlier_visits": preceding_sum("visit")}, within=["state_no"]
    )
    time_exprs = [
        F.expr(f"max(ts_ms) FILTER (WHERE state_no = {state_index}) AS {name}")
        for state_index, name in enumerate(chain.time_columns, start=1)
    ]
    occurrences = numbered_visits.groupBy(
        "run_id", F.expr("earlier_visits + 1 AS occurrence")
    ).agg(*time_exprs)
    return compute_long_durations(occurrences, chain).select(
        "run_id", "step_code", "occurrence", "duration_ms"
    )


def timestamp_lists(events: DataFrame) -> DataFrame:
    """Return the number of ``visits`` and their comma-separated ``timestamps`` in arrival order, per run and state.

    Hot runs are sorted and serialized per segment, so the final task only concatenates strings. A single string
    cannot exceed 2 GB, about 150 million visits; :func:`build_timestamp_list_parts` has no such limit.
    """
    run_lists, segment_lists = _collect_timestamps_by_segment(events)
    if segment_lists is None:
        return run_lists
    return run_lists.unionByName(
        segment_lists.groupBy("run_id", "state").agg(
            F.expr("sum(visits) AS visits"),
            F.expr(
                "array_join(sort_array(collect_list(struct(stretch, timestamps))).timestamps, ',') AS timestamps"
            ),
        )
    )


def build_timestamp_list_parts(events: DataFrame) -> DataFrame:
    """Like :func:`timestamp_lists`, but keep hot runs split into segments, numbered in order from 1 in ``part``."""
    run_lists, segment_lists = _collect_timestamps_by_segment(events)
    single_part_lists = run_lists.withColumn("part", F.lit(1))
    if segment_lists is None:
        return single_part_lists
    part_number = F.row_number().over(
        Window.partitionBy("run_id", "state").orderBy("stretch")
    )
    return single_part_lists.unionByName(
        segment_lists.withColumn("part", part_number).drop("stretch")
    )


def _collect_timestamps_by_segment(
    events: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return full timestamp lists for regular runs and per-segment lists for hot runs (``None`` if no run is hot)."""
    events = filter_complete_events(events).select("seq", "run_id", "state", "ts_ms")
    segmented_df, hot_df = _segment_hot_runs(events)
    if hot_df is None:
        return _collect_timestamps(events, ["run_id", "state"]), None
    run_lists = _collect_timestamps(
        segmented_df.filter("stretch IS NULL"), ["run_id", "state"]
    )
    return run_lists, _collect_timestamps(hot_df, ["run_id", "state", "stretch"])


def _collect_timestamps(events: DataFrame, by: Sequence[str]) -> DataFrame:
    visits = (
        events.repartition(*by)
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_set(struct(seq, ts_ms))) AS visits"))
    )
    return visits.selectExpr(
        *by,
        "CAST(size(visits) AS BIGINT) AS visits",
        "array_join(CAST(visits.ts_ms AS ARRAY<STRING>), ',') AS timestamps",
    )
