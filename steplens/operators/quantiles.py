"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one buffer, which scales poorly when all the data
falls into a dozen steps. Instead, a first pass counts each group's values per bucket to find the buckets containing
the percentile positions. A second pass sorts only the distinct values in those buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.functions.clock import date_sequence
from steplens.operators.joins import join_null_safe
from steplens.operators.running import sqrt_bucket, preceding_rows_window

DEFAULT_PERCENTS = (10, 50, 90)
SUMMARY_COLUMNS = ("min", "max", "mean", "percentile10", "percentile50", "percentile90")


def compute_distribution(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percents: Sequence[int] = DEFAULT_PERCENTS,
    *,
    weight: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Compute summary statistics of the non-null integers in ``value_col`` per group, omitting all-null groups.

    Returns ``by``, ``count``, ``min``, ``max``, ``mean`` and, for each integer percent ``P``:

    * ``percentileP``, linearly interpolated at zero-based position ``P/100 * (count - 1)``;
    * ``ceilP``, its ceiling, free of floating-point error;
    * ``nearestP``, the nearest-rank percentile: the smallest value with at least ``P`` percent at or below it.

    ``weight`` names a column of positive counts for pre-aggregated rows. Set ``few_groups`` only when the number of
    groups is bounded by configuration: the target buckets (at most two per group and percentile) are then
    broadcast, and rows in other buckets are never shuffled.
    """
    if not percents or any(percent not in range(101) for percent in percents):
        raise ValueError(
            f"Percents must be whole numbers from 0 to 100, got {percents}"
        )
    values_df = df.filter(F.isnotnull(value_col)).selectExpr(
        *by, f"CAST({value_col} AS BIGINT) AS _value", f"{weight or '1L'} AS _weight"
    )
    values_df = (values_df if few_groups else _sum_weights(values_df)).withColumn(
        "_band", sqrt_bucket("_value")
    )

    buckets = _find_percentile_buckets(values_df, by, percents)
    # Spark's size estimates ignore exploded rows, so without a hint it may broadcast the values side instead.
    candidates = join_null_safe(
        values_df,
        buckets.hint("broadcast" if few_groups else "shuffle_hash"),
        [*by, "_band"],
    )
    candidates = _sum_weights(candidates) if few_groups else candidates
    return _interpolate_percentiles(
        candidates.repartition(*by) if by else candidates, by, percents
    )


def compute_rolling_distribution(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    days: int,
    value_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Like :func:`compute_distribution`, over a trailing window of ``days`` for each date on which a group has a value.

    Each date belongs to several windows, but only its bucket counts and its values in the target buckets are shuffled
    once per window.
    """
    values_df = df.dropna(subset=[date_col, value_col]).selectExpr(
        *by, f"{date_col} AS _day", f"{value_col} AS _value", "1L AS _weight"
    )
    daily_df = _sum_weights(values_df).withColumn("_band", sqrt_bucket("_value"))
    keys = [*by, date_col]
    buckets = _find_percentile_buckets(
        daily_df.withColumn(date_col, F.explode(date_sequence("_day", days))),
        keys,
        percents,
    )
    buckets = join_null_safe(
        buckets,
        daily_df.selectExpr(*by, f"_day AS {date_col}").distinct(),
        keys,
        "left_semi",
    )
    daily_buckets = buckets.withColumn(
        "_day", F.explode(date_sequence(F.date_sub(date_col, days - 1), days))
    )
    candidates = join_null_safe(
        daily_df, daily_buckets.hint("shuffle_hash"), [*by, "_day", "_band"]
    ).drop("_day")
    return _interpolate_percentiles(
        _sum_weights(candidates.repartition(*keys)), keys, percents
    )


def _sum_weights(df: DataFrame) -> DataFrame:
    group_cols = [name for name in df.columns if name != "_weight"]
    return df.groupBy(*group_cols).agg(F.expr("sum(_weight) AS _weight"))


def _position(percent: int) -> str:
    """Return SQL for the zero-based position of the lower value used to interpolate a percentile."""
    return f"((count - 1) * {percent} DIV 100)"


def _find_percentile_buckets(
    df: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the buckets containing a percentile position, with the count of lower values and group statistics."""
    buckets = df.groupBy(*by, "_band").agg(
        F.expr("sum(_weight) AS _size"),
        F.expr("min(_value) AS min"),
        F.expr("max(_value) AS max"),
        F.expr("sum(CAST(_value AS DOUBLE) * _weight) AS _sum"),
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bucket_stats = buckets.withColumns(
        {
            "_below": F.zeroifnull(
                F.sum("_size").over(preceding_rows_window(by, "_band"))
            ),
            "count": F.sum("_size").over(window),
            "min": F.min("min").over(window),
            "max": F.max("max").over(window),
            "_sum": F.sum("_sum").over(window),
        }
    )
    contains_position = (
        f"{_position(percent)} BETWEEN _below - 1 AND _below + _size - 1"
        for percent in percents
    )
    return bucket_stats.filter(" OR ".join(contains_position)).drop("_size")


def _interpolate_percentiles(
    candidates: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Select the two values bounding each percentile and interpolate using decimal arithmetic."""
    offset_in_bucket = F.zeroifnull(
        F.sum("_weight").over(preceding_rows_window([*by, "_band"], "_value"))
    )
    bound_exprs, result_exprs = [], []
    for percent in percents:
        low = f"_low{percent}"
        high = f"_high{percent}"
        position = _position(percent)
        bound_exprs += [
            f"max(_value) FILTER (WHERE _below <= {position}) AS {low}",
            f"max(_value) FILTER (WHERE _below <= {position} + 1) AS {high}",
        ]
        fraction = f"CAST((count - 1) * {percent} % 100 AS DECIMAL(2)) * 0.01"
        interpolated = f"{low} + (CAST({high} AS DECIMAL(20)) - {low}) * {fraction}"
        result_exprs += [
            f"CAST({interpolated} AS DOUBLE) AS percentile{percent}",
            f"CAST(ceil({interpolated}) AS BIGINT) AS ceil{percent}",
            f"if(({position} + 1) * 100 >= count * {percent}, {low}, {high}) AS nearest{percent}",
        ]
    # Return the keys through an aggregate to block predicate pushdown. A downstream filter pushed into only one of
    # the two passes would prevent them from reusing the same input shuffle.
    group_expr = f"any_value(struct({', '.join([*by, 'count', 'min', 'max'])}, _sum / count AS mean)) AS _group"
    return (
        candidates.withColumn("_below", F.col("_below") + offset_in_bucket)
        .groupBy(*by, "count")
        .agg(F.expr(group_expr), *map(F.expr, bound_exprs))
        .selectExpr("_group.*", *result_exprs)
    )
