"""Running aggregates over groups that are too large for one window partition, using a parallel prefix scan.

Each group is split into consecutive segments that are scanned independently. A second scan runs over one summary row
per segment, and the results are combined. No window partition holds more than one segment or one row per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from steplens.operators.joins import join_null_safe


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of one column over all rows preceding the current row, ignoring nulls.

    ``scan`` is the window function, ``summarize`` aggregates an unordered segment, and ``combine`` merges the result
    for preceding segments with the result within the current segment.
    """

    column: str
    scan: Callable[[str], Column]
    summarize: Callable[[str, str], Column]
    combine: Callable[[Column, Column], Column]
    counts_repeats: bool = False


def preceding_sum(column: str) -> RunningAggregate:
    """Build a running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(
        column,
        scan=F.sum,
        summarize=lambda value_col, order_col: F.sum(value_col),
        combine=lambda prefix, current: F.zeroifnull(prefix) + F.zeroifnull(current),
        counts_repeats=True,
    )


def preceding_max(column: str) -> RunningAggregate:
    """Build a running maximum over preceding rows."""
    return RunningAggregate(
        column,
        scan=F.max,
        summarize=lambda value_col, order_col: F.max(value_col),
        combine=F.greatest,
    )


def preceding_first(column: str) -> RunningAggregate:
    """Build an aggregate for the first non-null preceding value; null for the first row."""
    return RunningAggregate(
        column,
        scan=lambda value_col: F.first(value_col, ignorenulls=True),
        summarize=lambda value_col, order_col: F.min_by(
            value_col, F.when(F.isnotnull(value_col), F.col(order_col))
        ),
        combine=F.coalesce,
    )


def preceding_last(column: str) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value: a lag, or an as-of match if the column has nulls."""
    return RunningAggregate(
        column,
        scan=lambda value_col: F.last(value_col, ignorenulls=True),
        summarize=lambda value_col, order_col: F.max_by(
            value_col, F.when(F.isnotnull(value_col), F.col(order_col))
        ),
        combine=lambda prefix, current: F.coalesce(current, prefix),
    )


def preceding_rows_window(by: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sqrt_bucket(column: str) -> Column:
    """Bucket integers by half their signed square root, truncated. The boundaries require no pass over the data.

    Values up to N fall into sqrt(N) / 2 buckets of at most 4 sqrt(N) distinct values each. A year of milliseconds gives
    90,000 buckets of under a million values, regardless of row count. The bucket id of any bigint fits in an int.
    """
    return F.expr(
        f"zeroifnull(CAST(signum(`{column}`) * sqrt(abs(CAST(`{column}` AS DOUBLE))) / 2 AS INT))"
    )


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates within each group defined by ``by``, for groups of any size.

    ``order_col`` must be an integer column that is unique within a group. ``totals`` maps output column names to
    columns to sum over the whole group.
    """
    df = df.withColumn("_band", sqrt_bucket(order_col))
    keys = [*by, "_band"]
    prefixes = compute_segment_prefixes(df, by, "_band", order_col, aggs, totals)
    return merge_segment_prefixes(
        df.withColumns(scans(keys, order_col, aggs)), prefixes, keys, aggs
    ).drop("_band")


def scans(
    by: Sequence[str], order_col: str, aggs: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    """Build plain window expressions for ``aggs``, for groups or segments that fit in a single task."""
    window = preceding_rows_window(by, order_col)
    return {
        name: agg.combine(F.lit(None), agg.scan(agg.column).over(window))
        for name, agg in aggs.items()
    }


def compute_segment_prefixes(
    df: DataFrame,
    by: Sequence[str],
    segment_col: str,
    order_col: str,
    aggs: Mapping[str, RunningAggregate],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group and segment, aggregating all preceding segments. Segments must follow ``order_col``."""
    totals = totals or {}
    summaries = df.groupBy(*by, segment_col).agg(
        *(
            agg.summarize(agg.column, order_col).alias(name)
            for name, agg in aggs.items()
        ),
        *(F.sum(column).alias(name) for name, column in totals.items()),
    )
    preceding_window = preceding_rows_window(by, segment_col)
    group_window = Window.partitionBy(*by)
    return summaries.select(
        *by,
        segment_col,
        *(
            agg.scan(name).over(preceding_window).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )


def merge_segment_prefixes(
    scanned_df: DataFrame,
    prefixes: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Combine per-segment :func:`scans` with :func:`compute_segment_prefixes` into group-wide running aggregates."""
    return (
        join_null_safe(scanned_df, prefixes, keys, "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, agg in aggs.items()
            }
        )
        .drop(*(f"_carried_{name}" for name in aggs))
    )
