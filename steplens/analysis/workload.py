"""Workload analysis: concurrency, queue backlog, outages, and unfinished or stalled runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.chain import FINAL_STATES, PROCESSING_SPAN, QUEUE_SPAN, Chain, Span
from steplens.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    WEEK_MS,
    period_start,
    utc_date,
    whole_periods,
)
from steplens.operators.events import (
    filter_complete_events,
    filter_by_states,
    union_batches,
)
from steplens.operators.matrix import compute_long_durations, state_matrix
from steplens.operators.running import (
    preceding_max,
    preceding_sum,
    preceding_rows_window,
    add_running_aggregates,
)
from steplens.sources.workspace import materialize

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS


def peak_concurrency(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Return the peak concurrency per step and day, measured at entry times, and when it was first reached.

    Uses a sweep line over entries and exits. The sweep is partitioned by hour, with at most 3.6 million distinct
    timestamps each, and only the hourly net changes are accumulated across the whole step.
    """
    intervals = compute_long_durations(matrix, chain).filter("duration_ms > 0")
    deltas = (
        intervals.selectExpr(
            "step_code",
            "stack(2, from_ms, 1, from_ms + duration_ms, -1) AS (at_ms, change)",
        )
        .groupBy("step_code", "at_ms")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS entered"))
        .withColumn("hour_ms", period_start("at_ms", HOUR_MS))
    )
    running_delta = F.col("change") + F.zeroifnull(
        F.sum("change").over(preceding_rows_window(["step_code", "hour_ms"], "at_ms"))
    )
    hourly_stats = (
        deltas.withColumn("rise", running_delta)
        .groupBy("step_code", "hour_ms")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("sum(entered) AS entered"),
            F.expr(
                "max(struct(rise, -at_ms AS earliness)) FILTER (WHERE entered > 0) AS best"
            ),
        )
    )
    runs_at_hour_start = F.zeroifnull(
        F.sum("change").over(preceding_rows_window(["step_code"], "hour_ms"))
    )
    return (
        hourly_stats.withColumn("runs", runs_at_hour_start + F.col("best.rise"))
        .filter("entered > 0")
        .groupBy("step_code", utc_date("hour_ms").alias("start_date"))
        .agg(
            F.expr("sum(entered) AS entered"),
            F.expr("max(struct(runs, best.earliness)) AS peak"),
        )
        .selectExpr(
            "step_code",
            "start_date",
            "entered",
            "peak.runs AS peak_runs",
            "-peak.earliness AS peak_ms",
        )
    )


def _started_runs(events: DataFrame, span: Span) -> DataFrame:
    boundary_events = filter_by_states(
        filter_complete_events(events), [span.start, span.end]
    )
    return state_matrix(boundary_events, span.time_columns).filter(
        "start_ms IS NOT NULL"
    )


def queue_backlog(events: DataFrame, queue: Span = QUEUE_SPAN) -> DataFrame:
    """Count the runs enqueued and dequeued in each hour, and the backlog at the end of that hour.

    Dequeue times earlier than the enqueue time are clamped to it, so the backlog is never negative.
    """
    dequeue_time = "if(end_ms < start_ms, start_ms, end_ms)"
    hourly_counts = (
        _started_runs(events, queue)
        .selectExpr(f"stack(2, start_ms, 1, {dequeue_time}, -1) AS (at_ms, change)")
        .filter("at_ms IS NOT NULL")
        .groupBy(whole_periods("at_ms", HOUR_MS).alias("hour"))
        .agg(
            F.expr("count_if(change > 0) AS entered"),
            F.expr("count_if(change < 0) AS picked_up"),
        )
        .withColumn("growth", F.expr("entered - picked_up"))
    )
    return add_running_aggregates(
        hourly_counts, [], "hour", {"waiting": preceding_sum("growth")}
    ).selectExpr(
        f"hour * {HOUR_MS} AS hour_ms",
        "entered",
        "picked_up",
        "waiting + growth AS backlog",
    )


def survival_curve(events: DataFrame, span: Span = PROCESSING_SPAN) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of runs still unfinished at each age, in whole seconds.

    Runs that never finished are right-censored at the latest event time in the feed.
    """
    censor_time = filter_complete_events(events).select(F.max("ts_ms")).scalar()
    age_counts = (
        _started_runs(events, span)
        .withColumn(
            "age_s",
            whole_periods(
                F.coalesce("end_ms", censor_time) - F.col("start_ms"), SECOND_MS
            ),
        )
        .filter("age_s >= 0")
        .groupBy("age_s")
        .agg(F.expr("count(*) AS leaving"), F.expr("count(end_ms) AS finished"))
    )
    risk_table = add_running_aggregates(
        age_counts,
        [],
        "age_s",
        {"left": preceding_sum("leaving")},
        totals={"runs": "leaving"},
    ).selectExpr(
        "age_s",
        "runs - `left` AS at_risk",
        "finished",
        "leaving - finished AS censored",
    )
    # Compute the cumulative product as a sum of logs. Only the last factor can be zero, and it is applied directly.
    log_factors = risk_table.withColumn(
        "log_factor", F.expr("log1p(-finished / at_risk)")
    )
    return add_running_aggregates(
        log_factors, [], "age_s", {"log_share": preceding_sum("log_factor")}
    ).selectExpr(
        *risk_table.columns,
        "exp(log_share) * (1 - finished / at_risk) AS unfinished_share",
    )


def detect_outages(
    events: DataFrame, chain: Chain, min_gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Find gaps longer than ``min_gap_ms`` between consecutive ``received_at`` times for each chain state.

    Such a gap cannot fit inside a bucket of that length, so only each bucket's first and last arrivals are compared.
    """
    received_ms = F.unix_millis("received_at")
    buckets = (
        filter_by_states(events, chain.states)
        .groupBy("state", whole_periods(received_ms, min_gap_ms).alias("period"))
        .agg(F.min(received_ms).alias("end_ms"), F.max(received_ms).alias("last_ms"))
    )
    return (
        add_running_aggregates(
            buckets, ["state"], "period", {"start_ms": preceding_max("last_ms")}
        )
        .selectExpr("state", "start_ms", "end_ms", "end_ms - start_ms AS silent_ms")
        .filter(F.col("silent_ms") > min_gap_ms)
    )


def detect_outages_by_load(
    events: DataFrame, chain: Chain, min_expected: int = 20
) -> DataFrame:
    """Find gaps in which at least ``min_expected`` events were expected, for each chain state.

    A gap lies between consecutive event times of a state, across all runs. An ``ongoing`` gap extends from the state's
    last event to the feed's latest arrival. The expected load for each hour of the week is its median event count over
    the observed dates, including zeros, so a short gap at peak time can be flagged while a long off-peak gap is not.
    """
    grouped = filter_by_states(filter_complete_events(events), chain.states).groupBy(
        "state", "ts_ms"
    )
    ts_counts = grouped.agg(
        F.expr("count(DISTINCT seq) AS events"),
        F.expr("unix_millis(max(received_at)) AS received_ms"),
    )
    ts_counts = materialize(
        ts_counts.withColumn("hour", whole_periods("ts_ms", HOUR_MS))
    )
    hourly_stats = materialize(
        ts_counts.groupBy("state", "hour").agg(
            F.expr("sum(events) AS events"),
            F.expr("min(ts_ms) AS first_ms"),
            F.expr("max(ts_ms) AS last_ms"),
            F.expr("max(received_ms) AS received_ms"),
        )
    )

    # Each hourly window partition has at most 3.6 million distinct timestamps, regardless of event volume.
    prev_ts_in_hour = F.lag("ts_ms").over(
        Window.partitionBy("state", "hour").orderBy("ts_ms")
    )
    cross_hour_gaps = add_running_aggregates(
        hourly_stats, ["state"], "hour", {"start_ms": preceding_max("last_ms")}
    )
    latest = hourly_stats.groupBy("state").agg(F.expr("max(last_ms) AS start_ms"))
    gaps = union_batches(
        ts_counts.select(
            "state", prev_ts_in_hour.alias("start_ms"), F.col("ts_ms").alias("end_ms")
        ),
        cross_hour_gaps.selectExpr("state", "start_ms", "first_ms AS end_ms"),
        latest.withColumns(
            {
                "end_ms": hourly_stats.select(F.max("received_ms")).scalar(),
                "ongoing": F.lit(True),
            }
        ),
    )
    expected_load = _cumulative_load("end_ms") - _cumulative_load("start_ms")
    return (
        gaps.filter("start_ms < end_ms")
        .join(F.broadcast(_weekly_loads(hourly_stats, chain)), "state")
        .filter(expected_load >= min_expected * 2 * HOUR_MS)
        .withColumn("expected_events", expected_load.cast("double") / (2 * HOUR_MS))
        .selectExpr(
            "state",
            "start_ms",
            "end_ms",
            "expected_events",
            "ongoing IS NOT NULL AS ongoing",
        )
    )


def _weekly_loads(hourly_stats: DataFrame, chain: Chain) -> DataFrame:
    """Return one row per chain state with its hour-of-week ``loads`` and their exclusive prefix ``sums``.

    Loads are doubled so that medians are integers and threshold comparisons are exact. A weekday that was never
    observed has zero load.
    """
    day_starts = hourly_stats.select(period_start("hour", 24).alias("first")).distinct()
    observed_hours = day_starts.selectExpr(
        "explode(sequence(first, first + 23)) AS hour", "0L AS if_silent"
    )
    week_spine = hourly_stats.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour"
    )
    loads = (
        union_batches(
            observed_hours, week_spine.subtract(observed_hours.select("hour"))
        )
        .withColumn("state", F.explode(F.lit(list(chain.states))))
        .join(hourly_stats, ["state", "hour"], "left")
        .groupBy("state", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.expr(
                "CAST(2 * zeroifnull(median(coalesce(events, if_silent))) AS BIGINT) AS load"
            )
        )
        .withColumn(
            "sum",
            F.zeroifnull(F.sum("load").over(preceding_rows_window(["state"], "slot"))),
        )
    )
    sorted_slots = F.sort_array(F.collect_list(F.struct("slot", "load", "sum")))
    return loads.groupBy("state").agg(
        sorted_slots["load"].alias("loads"),
        sorted_slots["sum"].alias("sums"),
        F.expr("sum(load) AS weekly"),
    )


def _cumulative_load(ts_col: str) -> Column:
    """Integrate :func:`_weekly_loads` from the epoch to ``ts_col``, in units of load times milliseconds."""
    slot = F.pmod(whole_periods(ts_col, HOUR_MS), F.lit(_HOURS_PER_WEEK)).cast("int")
    full_hours_load = (
        whole_periods(ts_col, WEEK_MS).cast("decimal(11)") * F.col("weekly")
        + F.col("sums")[slot]
    )
    return full_hours_load * HOUR_MS + F.col("loads")[slot] * F.pmod(
        ts_col, F.lit(HOUR_MS)
    )


def find_stalled_runs(
    events: DataFrame,
    idle_ms: int = HOUR_MS,
    final_states: Sequence[str] = FINAL_STATES,
) -> DataFrame:
    """Find runs whose latest event is not final and occurred more than ``idle_ms`` before the feed's latest arrival."""
    events = filter_complete_events(events)
    as_of_ms = events.select(F.unix_millis(F.max("received_at"))).scalar()
    return (
        events.groupBy("run_id")
        .agg(F.expr("max(struct(ts_ms, seq, state)) AS latest"))
        .selectExpr("run_id", "latest.state", "latest.ts_ms AS last_ms")
        .withColumn("idle_ms", as_of_ms - F.col("last_ms"))
        .filter(~F.col("state").isin(list(final_states)) & (F.col("idle_ms") > idle_ms))
    )
