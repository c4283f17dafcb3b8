"""Join helpers for nullable and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.operators.skew import (
    is_tiny,
    estimate_salt_buckets_per_key,
    sample_for_skew,
)
from steplens.sources.workspace import materialize

# Each hash is 8 bytes, so at most 16 MB of hashes are broadcast.
MAX_BROADCAST_HASHES = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    # Use plain equality for non-nullable keys: it is cheaper and lets Spark reuse an existing partitioning.
    operators = {name: "<=>" if left.schema[name].nullable else "=" for name in on}
    condition = F.expr(
        " AND ".join(
            f"`{name}` {operators[name]} `{alias}`"
            for name, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def build_range_filters(batch: DataFrame, *names: str) -> list[Column]:
    """Build a min/max range filter per column from the batch, enabling file skipping on historical data."""
    bounds = batch.select(
        *(F.array(F.min(name), F.max(name)) for name in names)
    ).first()
    return [
        F.col(name).between(F.lit(low), F.lit(high))
        for name, (low, high) in zip(names, bounds)
    ]


def prefilter_by_join_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before a join, keeping at least every row whose join key appears in ``keys_df``.

    If ``keys_df`` has few distinct keys, their hashes are broadcast, so the table is scanned but not shuffled.
    Otherwise the table is returned unchanged.
    """
    if is_tiny(table):
        return table
    key_hashes = materialize(keys_df.select(F.xxhash64(*on).alias("_hash")).distinct())
    if key_hashes.count() > MAX_BROADCAST_HASHES:
        return table
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*on) == F.col("_hash"), "left_semi"
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a many-to-one join against ``table``, salting hot keys to handle skew.

    The salt is derived from ``spread_by``, a column that varies within a key. Only the lookup rows for hot keys
    are replicated per salt bucket. Spark's own size check decides whether to broadcast ``table``.
    The join keys must have the same types on both sides.
    """
    salt_buckets = (
        None
        if is_tiny(df)
        else estimate_salt_buckets_per_key(sample_for_skew(df, spread_by), on)
    )
    if salt_buckets is None:
        return df.join(table, list(on), how)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), salt_buckets))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
