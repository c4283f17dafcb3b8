"""Single-pass approximate aggregations with documented error bounds, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.analysis.trends import dated_durations
from steplens.chain import Chain
from steplens.functions.clock import date_sequence, utc_date, week_start
from steplens.operators.events import filter_complete_events, filter_by_states
from steplens.operators.matrix import compute_long_durations

TAIL_PERCENTS = (10, 50, 90, 99)

# Latency sketches count durations in buckets that grow by this factor, as in DDSketch (Masson et al., 2019). A bucket's
# midpoint is then within 1% of every value in it, and fewer than 2,200 buckets cover every positive bigint.
_RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + _RELATIVE_ERROR) / (1 - _RELATIVE_ERROR)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Each input task produces a frequent-items sketch. Merge them in two stages so that no single task merges them all.
_MERGE_GROUPS = 1_000


def approx_percentiles(
    matrix: DataFrame,
    chain: Chain,
    percentiles: Sequence[int] = TAIL_PERCENTS,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate percentiles per step, with a rank error of at most ``rank_error`` times the number of durations."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "duration_ms", quantiles, math.ceil(1 / rank_error)
    ).cast("array<double>")
    return (
        compute_long_durations(matrix, chain)
        .groupBy("step_code")
        .agg(
            F.expr("count(*) AS runs"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("step_code", "runs", "explode(estimates) AS (pct, value_ms)")
        .select("step_code", "pct", "runs", "value_ms")
    )


def daily_latency_sketches(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Build a bucket-to-count map of positive durations per step and date. Sketches merge by adding their counts."""
    bucket = F.ceil(F.ln("duration_ms") / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
    return (
        dated_durations(matrix, chain)
        .filter("duration_ms > 0")
        .groupBy("step_code", "start_date", bucket.alias("bucket"))
        .count()
        .groupBy("step_code", "start_date")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(bucket, count)))) AS buckets"
            )
        )
    )


def weekly_percentiles(
    daily_sketches: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTS
) -> DataFrame:
    """Estimate nearest-rank percentiles per step and week to within 1%, using only :func:`daily_latency_sketches`."""
    weekly_buckets = (
        daily_sketches.select(
            "step_code",
            week_start("start_date").alias("week_start"),
            F.explode("buckets"),
        )
        .groupBy("step_code", "week_start", F.col("key").alias("bucket"))
        .agg(F.expr("sum(value) AS count"))
    )
    week_window = Window.partitionBy("step_code", "week_start")
    midpoint = (
        2
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), F.min("bucket"))
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    return (
        weekly_buckets.withColumns(
            {
                "runs": F.sum("count").over(week_window),
                "so_far": F.sum("count").over(week_window.orderBy("bucket")),
            }
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("so_far * 100 >= runs * pct")
        .groupBy("step_code", "week_start", "pct", "runs")
        .agg(midpoint.alias("value_ms"))
    )


def estimate_active_runs(events: DataFrame, chain: Chain) -> DataFrame:
    """Return the exact event count and estimated daily and rolling 7-day distinct runs per chain state and date."""
    distinct_events = (
        filter_by_states(filter_complete_events(events), chain.states)
        # Hash the run id to keep shuffled rows small and to count the empty id, which the sketch would ignore.
        .select(
            "seq",
            "state",
            utc_date("ts_ms").alias("day"),
            F.xxhash64("run_id").alias("run"),
        ).distinct()
    )
    daily_sketches = distinct_events.groupBy("state", "day").agg(
        F.expr("count(*) AS events"),
        F.hll_sketch_agg("run", _REGISTER_BITS).alias("runs"),
    )
    return (
        daily_sketches.withColumn("event_date", F.explode(date_sequence("day", 7)))
        .groupBy("state", "event_date")
        .agg(
            F.expr("max(events) FILTER (WHERE day = event_date) AS events"),
            F.expr(
                "max(hll_sketch_estimate(runs)) FILTER (WHERE day = event_date) AS day_runs"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(runs)) AS week_runs"),
        )
        .filter("events IS NOT NULL")
    )


def find_heavy_hitter_runs(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find run ids that account for at least ``min_share`` of delivered rows, using a fixed-size frequent-items sketch.

    The estimation error is at most half of ``tolerance`` times the row count, so no id with a share below
    ``min_share - tolerance`` is reported.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be positive and below min_share")
    # With m counters, the sketch's error is at most 3.5 / m of the row count.
    max_candidates = math.ceil(1 / (min_share - tolerance))
    num_counters = max(max_candidates, math.ceil(7 / tolerance))
    return (
        events.filter("run_id IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(run_id, {num_counters}) AS sketch"),
        )
        # Without a grouping key, an empty partition would emit an untyped sketch, which Spark cannot serialize.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "total", f"approx_top_k_estimate(sketch, {max_candidates}) AS leaders"
        )
        .selectExpr("total", "inline(leaders) AS (run_id, row_estimate)")
        .filter(F.col("row_estimate") >= (min_share - tolerance / 2) * F.col("total"))
        .drop("total")
    )
