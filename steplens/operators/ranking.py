"""Top-k selection and global ranking without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.operators.joins import join_null_safe
from steplens.sources.workspace import checkpoint

SLOWEST = "slowest"
FASTEST = "fastest"
DIRECTIONS = (SLOWEST, FASTEST)
TOP_K = 5

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


def validate_directions(directions: Sequence[str]) -> None:
    if not directions:
        raise ValueError(f"Choose {SLOWEST!r}, {FASTEST!r} or both")
    for direction in directions:
        if direction not in DIRECTIONS:
            raise ValueError(
                f"Unknown option {direction!r}: choose {SLOWEST!r} or {FASTEST!r}"
            )


def get_first_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, numbered from 1 in ``place``. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def get_nth_row(
    df: DataFrame, order: Sequence[Column | str], n: int, *, strict: bool = False
) -> DataFrame:
    """Return the ``n``-th row in ``order``. With fewer than ``n`` rows, return the last, or no rows if ``strict``."""
    top_df = get_first_rows(df, order, n)
    return (
        (
            top_df.filter(F.col("place") == n)
            if strict
            else top_df.orderBy(F.desc("place"))
        )
        .limit(1)
        .drop("place")
    )


def get_top_k_rows(
    df: DataFrame,
    value_col: str,
    tiebreakers: Sequence[str],
    directions: Sequence[str] = DIRECTIONS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows by non-null ``value_col`` per ``direction``, ordering ties by ``tiebreakers``."""
    validate_directions(directions)
    df = df.filter(F.isnotnull(value_col))
    rankings = []
    for direction in directions:
        order = [
            F.desc(value_col) if direction == SLOWEST else F.asc(value_col),
            *map(F.asc_nulls_last, tiebreakers),
        ]
        rankings.append(
            get_first_rows(df, order, k).select(
                F.lit(direction).alias("direction"), "*"
            )
        )
    return reduce(DataFrame.unionByName, rankings)


def get_top_k_per_group(
    df: DataFrame,
    by: str,
    value_col: str,
    directions: Sequence[str] = DIRECTIONS,
    k: int = TOP_K,
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return all rows with ``rank`` at most ``k`` per ``direction`` and group. Ties can yield more than ``k`` rows.

    The number of groups must be bounded by configuration. Each group's top ``k`` values are computed first and
    broadcast, so tied rows stay distributed across tasks. With ``keep_nulls``, null ranks as the smallest value.
    """
    validate_directions(directions)
    df = df if keep_nulls else df.filter(F.isnotnull(value_col))
    rankings = []
    for direction in directions:
        window = Window.partitionBy(by).orderBy(
            F.desc(value_col) if direction == SLOWEST else F.asc(value_col)
        )
        top_df = df.select(
            by, value_col, F.row_number().over(window).alias("_place")
        ).filter(F.col("_place") <= k)
        ranks = top_df.groupBy(by, value_col).agg(
            F.min("_place").cast("bigint").alias("rank")
        )
        rankings.append(ranks.withColumn("direction", F.lit(direction)))
    ranked_df = join_null_safe(
        df, F.broadcast(reduce(DataFrame.unionByName, rankings)), [by, value_col]
    )
    return ranked_df.select("direction", *df.columns, "rank")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 in a total ``order``, using a range sort and per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.withColumn(
        output_col,
        F.expr(
            f"array({offsets_sql})[{partition_id}] + ({output_col} & {2**_ROW_BITS - 1})"
        ),
    )
