"""Detect hot keys with too many rows for one task, such as a health probe's run id or a very common salary.

Detection uses sampling, which only affects how the work is partitioned. Query results never depend on it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.steplens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_MAX_SAMPLED_ROWS = 100_000_000
_PIECES_PER_PARTITION = 4
_BYTES_PER_ROW = 32
# About a million stored events, which expand to ten times this size during a sort.
_INPUT_BYTES_PER_TASK = 16 * 2**20


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key threshold. Keys with at most this many rows are never split."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the total number of salt buckets, sized to balance hot keys across the shuffle partitions."""
    return _PIECES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_tiny(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is too small to justify a job to inspect its keys."""
    return estimate_size_bytes(df) <= hot_key_rows(df.sparkSession) * _BYTES_PER_ROW


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows(spark))


def _largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of ``df``. File sizes are reliable, unlike join size estimates."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return max(
        (
            int(scan.stats().sizeInBytes())
            for scan in scans
            if scan.nodeName() == "LogicalRelation"
        ),
        default=0,
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort the largest source table of ``df`` with low memory use per task."""
    return math.ceil(_largest_input_bytes(df) / _INPUT_BYTES_PER_TASK)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    An explicit count also stops AQE from coalescing partitions by compressed size. Small tables use Spark's default.
    """
    spark = df.sparkSession
    required_partitions = estimate_task_count(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)


def sample_for_skew(df: DataFrame, by: str | None = None) -> DataFrame:
    """Sample just enough rows to detect hot keys reliably.

    ``by`` names a column that varies within a key. Sampling on its hash is a plain filter that Catalyst can push
    below an aggregation on that column, which keeps detection cheap on derived DataFrames. The sample is capped at
    about 100 million rows; beyond that, a key must account for two millionths of the input to count as hot.
    """
    max_fraction = _MAX_SAMPLED_ROWS * _BYTES_PER_ROW / max(_largest_input_bytes(df), 1)
    fraction = min(_sample_fraction(df.sparkSession), max_fraction)
    if by is None:
        return df.sample(fraction, seed=0)
    return df.filter(
        f"shiftrightunsigned(xxhash64(`{by}`), 32) < {math.ceil(fraction * 2**32)}"
    )


def estimate_salt_buckets_per_key(
    sample: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Estimate each key's salt bucket count (usually 1) from :func:`sample_for_skew`; ``None`` if no key is hot."""
    spark = sample.sparkSession
    fraction = _sample_fraction(spark)
    total_buckets = get_salt_bucket_count(spark)

    # Hash the keys so that nulls, long strings and composite keys need no special handling.
    key_hash = F.xxhash64(*keys)
    counts = (
        sample.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > hot_key_rows(spark) * fraction)
    )
    top_keys = counts.orderBy(F.desc("count")).take(total_buckets)

    # Any hot key beyond the limit is no larger than the mean of the top keys, so it fits in one bucket.
    rows_per_bucket = sum(count for _, count in top_keys) / total_buckets
    keys_by_bucket_count = defaultdict(list)
    for key, count in top_keys:
        if count > rows_per_bucket:
            keys_by_bucket_count[
                2 ** math.ceil(math.log2(count / rows_per_bucket))
            ].append(key)
    if not keys_by_bucket_count:
        return None
    return F.coalesce(
        *(
            F.when(key_hash.isin(hot_keys), num_buckets)
            for num_buckets, hot_keys in keys_by_bucket_count.items()
        ),
        F.lit(1),
    )
