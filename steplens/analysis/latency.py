"""Step latency analyses over a state matrix, which can be built from files, a feed or a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.chain import Chain
from steplens.functions.clock import ms_to_minutes, format_utc
from steplens.functions.text import SPAN_LINE_TEMPLATE, format_report_line, map_lookup
from steplens.operators.joins import lookup
from steplens.operators.matrix import compute_long_durations
from steplens.operators.quantiles import SUMMARY_COLUMNS, compute_distribution
from steplens.operators.ranking import (
    DIRECTIONS,
    TOP_K,
    get_first_rows,
    get_top_k_per_group,
    get_top_k_rows,
)
from steplens.operators.running import preceding_sum, add_running_aggregates
from steplens.sources.dataset import create_literal_df


def step_summary(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Compute the count, min, max, mean and exact percentiles per step, including steps that no run completed."""
    steps = create_literal_df(
        matrix.sparkSession,
        step_index=range(len(chain)),
        step=[step.coded_label for step in chain],
    )
    stats = compute_distribution(
        compute_long_durations(matrix, chain),
        ["step_index"],
        "duration_ms",
        few_groups=True,
    )
    return steps.join(F.broadcast(stats), "step_index", "left").select(
        "step",
        F.zeroifnull("count").alias("runs"),
        *SUMMARY_COLUMNS,
        "ceil10",
        "ceil50",
        "ceil90",
    )


def labelled_durations(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Return one row per run and step, with a null duration where the run did not complete the step."""
    label = map_lookup("step_code", {step.code: step.label for step in chain})
    durations = compute_long_durations(matrix, chain, keep_missing=True)
    return durations.select("run_id", "step_code", label.alias("step"), "duration_ms")


def top_runs_per_step(
    matrix: DataFrame,
    chain: Chain,
    directions: Sequence[str] = DIRECTIONS,
    k: int = TOP_K,
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the top ``k`` runs per step, including ties. ``keep_nulls`` ranks incomplete steps as fastest."""
    durations = compute_long_durations(matrix, chain, keep_missing=keep_nulls)
    label = map_lookup("step_code", {step.code: step.coded_label for step in chain})
    return get_top_k_per_group(
        durations, "step_code", "duration_ms", directions, k, keep_nulls=keep_nulls
    ).select("direction", label.alias("step"), "run_id", "duration_ms", "rank")


def top_durations(
    matrix: DataFrame,
    chain: Chain,
    directions: Sequence[str] = DIRECTIONS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` longest or shortest durations across all steps. ``line_no`` orders them by step."""
    top_rows = get_top_k_rows(
        labelled_durations(matrix, chain),
        "duration_ms",
        ["run_id", "step"],
        directions,
        k,
    )
    line_no = (
        F.row_number()
        .over(Window.partitionBy("direction").orderBy("step", "place"))
        .cast("bigint")
    )
    return top_rows.select(
        "direction", "place", line_no.alias("line_no"), "run_id", "step", "duration_ms"
    )


def longest_spans(spans: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` longest spans with formatted UTC times, the duration in minutes and a report line."""
    sort_order = [F.desc("processing_ms"), F.asc_nulls_last("run_id")]
    return get_first_rows(
        spans.filter("processing_ms IS NOT NULL"), sort_order, k
    ).select(
        "place",
        "run_id",
        format_utc("start_ms").alias("start_utc"),
        format_utc("end_ms").alias("end_utc"),
        "processing_ms",
        ms_to_minutes("processing_ms").alias("processing_minutes"),
        format_report_line(SPAN_LINE_TEMPLATE, "run_id", "processing_ms"),
    )


def state_pair_summary(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Compute the :func:`step_summary` statistics for the time from each chain state to every later state."""
    states = chain.time_columns
    pairs = list(combinations(states, 2))
    labels = create_literal_df(
        matrix.sparkSession,
        pair=range(len(pairs)),
        from_state=[states[start] for start, _ in pairs],
        to_state=[states[end] for _, end in pairs],
    )
    spans_sql = ", ".join(f"{end} - {start}" for start, end in pairs)
    spans = matrix.selectExpr(f"posexplode(array({spans_sql})) AS (pair, span_ms)")
    stats = compute_distribution(spans, ["pair"], "span_ms", few_groups=True)
    return labels.join(F.broadcast(stats), "pair", "left").select(
        "from_state", "to_state", F.zeroifnull("count").alias("runs"), *SUMMARY_COLUMNS
    )


def duration_histogram(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Count each step's durations in buckets starting at powers of two. Bucket -1 holds negatives and 0 holds zeros."""
    bucket_sql = "if(duration_ms > 0, shiftleft(1L, length(bin(duration_ms)) - 1), greatest(duration_ms, -1)) AS bucket_ms"
    buckets = (
        compute_long_durations(matrix, chain)
        .groupBy("step_code", F.expr(bucket_sql))
        .agg(F.expr("count(*) AS runs"))
    )
    step_window = Window.partitionBy("step_code")
    cumulative_share = F.sum("runs").over(step_window.orderBy("bucket_ms")) / F.sum(
        "runs"
    ).over(step_window)
    return buckets.withColumn("cumulative_share", cumulative_share)


def rank_durations(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Rank each duration within its step in both directions, with the share of other runs that were faster.

    Distinct durations are ranked and then joined back, which avoids sorting all rows of a step.
    """
    durations = compute_long_durations(matrix, chain)
    counts = durations.groupBy("step_index", "duration_ms").agg(
        F.expr("count(*) AS ties")
    )
    ranks = add_running_aggregates(
        counts,
        ["step_index"],
        "duration_ms",
        {"faster": preceding_sum("ties")},
        totals={"runs": "ties"},
    )
    return lookup(
        durations, ranks, ["step_index", "duration_ms"], spread_by="run_id"
    ).selectExpr(
        "run_id",
        "step_code",
        "duration_ms",
        "faster + 1 AS fast_rank",
        "runs - faster - ties + 1 AS slow_rank",
        "faster / greatest(runs - 1, 1) AS faster_share",
    )


def find_outliers(
    matrix: DataFrame, chain: Chain, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find durations more than ``iqr_multiplier`` interquartile ranges above their step's upper quartile."""
    durations = compute_long_durations(matrix, chain)
    q1 = F.col("percentile25")
    q3 = F.col("percentile75")
    thresholds = compute_distribution(
        durations, ["step_index"], "duration_ms", (25, 75), few_groups=True
    ).select("step_index", (q3 + iqr_multiplier * (q3 - q1)).alias("limit_ms"))
    return (
        durations.join(F.broadcast(thresholds), "step_index")
        .filter("duration_ms > limit_ms")
        .select("run_id", "step_code", "duration_ms", "limit_ms")
    )


def find_bottlenecks(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Find each run's longest step (the earliest on a tie) and its share of the run's positive durations."""
    clamped_durations = [f"greatest({step.duration}, 0)" for step in chain]
    run_durations = matrix.selectExpr(
        "run_id",
        f"array({', '.join(clamped_durations)}) AS steps",
        f"{' + '.join(clamped_durations)} AS total_ms",
    )
    max_duration = F.array_max("steps")
    step_code = F.element_at(
        F.lit([step.code for step in chain]),
        F.array_position("steps", max_duration).cast("int"),
    )
    return run_durations.filter("total_ms > 0").select(
        "run_id",
        step_code.alias("step_code"),
        max_duration.alias("duration_ms"),
        "total_ms",
        (max_duration / F.col("total_ms")).alias("time_share"),
    )


def tail_attribution(
    matrix: DataFrame, chain: Chain, percentile: int = 90
) -> DataFrame:
    """Compute each step's contribution to the excess latency of slow runs.

    Only runs that completed every step are included. A run is slow if at least ``percentile`` percent were faster.
    """
    total_ms = F.col(chain.steps[-1].to_column) - F.col(chain.steps[0].from_column)
    runs = matrix.dropna(subset=list(chain.time_columns)).withColumn(
        "total_ms", total_ms
    )
    threshold = (
        compute_distribution(runs, [], "total_ms", [percentile], few_groups=True)
        .select(f"nearest{percentile}")
        .scalar()
    )
    means = (
        compute_long_durations(
            runs.withColumn("slow", F.col("total_ms") > threshold), chain
        )
        .groupBy("step_code")
        .agg(
            F.expr("count_if(slow) AS slow_runs"),
            F.expr("avg(duration_ms) FILTER (WHERE slow) AS slow_mean_ms"),
            F.expr("avg(duration_ms) FILTER (WHERE NOT slow) AS other_mean_ms"),
        )
    )
    excess = F.col("slow_mean_ms") - F.col("other_mean_ms")
    return means.filter("slow_runs > 0").withColumn(
        "excess_share", excess / F.sum(excess).over(Window.partitionBy())
    )


def correlations(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Compute the correlation of log durations for each pair of steps, over runs where both durations are positive."""
    pairs = list(combinations(range(len(chain)), 2))
    labels = create_literal_df(
        matrix.sparkSession,
        pair=range(len(pairs)),
        step_a=[chain.steps[a].code for a, _ in pairs],
        step_b=[chain.steps[b].code for _, b in pairs],
    )
    log_durations = matrix.selectExpr(
        *(f"ln{step.duration} AS log{index}" for index, step in enumerate(chain))
    )
    points_sql = ", ".join(
        f"struct({pair} AS pair, log{a} AS x, log{b} AS y)"
        for pair, (a, b) in enumerate(pairs)
    )
    # Compare min and max to detect a constant step, since rounding can leave its variance slightly off zero.
    correlation_sql = "if(min(x) < max(x) AND min(y) < max(y), try_divide(covar_samp(x, y), std(x) * std(y)), NULL)"
    stats = (
        log_durations.selectExpr(f"inline(array({points_sql}))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(F.expr("count(*) AS runs"), F.expr(correlation_sql).alias("correlation"))
    )
    return labels.join(F.broadcast(stats), "pair", "left").select(
        "step_a", "step_b", F.zeroifnull("runs").alias("runs"), "correlation"
    )
