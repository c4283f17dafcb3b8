"""Check that results are unchanged and partitions stay balanced when one hot key holds half of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from steplens.operators import joins, skew
from steplens.operators.joins import lookup, prefilter_by_join_keys
from steplens.operators.running import (
    preceding_first,
    preceding_last,
    preceding_max,
    preceding_sum,
    add_running_aggregates,
)
from steplens.operators.sequences import HOT_RUNS_SETTING, scan_runs
from steplens.operators.skew import estimate_salt_buckets_per_key, sample_for_skew

NUM_ROWS = 300_000
WINDOW_AGGREGATES = {
    "total": preceding_sum("value"),
    "peak": preceding_max("value"),
    "first": preceding_first("value"),
    "last": preceding_last("value"),
}
SPARSE_VALUE_EXPR = "if(id % 7 < 2, CAST(hash(id) AS BIGINT), NULL) AS value"


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_max_partition_fraction(df) -> float:
    # Hashing every column keeps Catalyst from pruning the operator whose partitions are being measured.
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def add_reference_window_columns(df, partition_col, order_col):
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        "*",
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.first("value", ignorenulls=True).over(window),
        F.last("value", ignorenulls=True).over(window),
    )


def assert_fingerprints_equal(actual_df, expected_df, columns):
    def compute_fingerprint(df):
        return df.selectExpr("count(*)", "bit_xor(xxhash64(to_csv(struct(*))))").first()

    assert compute_fingerprint(
        actual_df.select(*columns, *WINDOW_AGGREGATES)
    ) == compute_fingerprint(expected_df)


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        estimate_salt_buckets_per_key(
            sample_for_skew(spark.range(NUM_ROWS).selectExpr("id % 100 AS key")),
            ["key"],
        )
        is None
    )


def test_hot_run_is_split_across_partitions_despite_seq_gaps(spark):
    events_df = spark.range(NUM_ROWS).selectExpr(
        f"if(id < 1000, id - {2**62}, id) AS seq",
        "if(id % 2 = 0, 'probe', string(id DIV 24)) AS run_id",
        SPARSE_VALUE_EXPR,
    )
    result_df = scan_runs(
        events_df.union(events_df.filter("seq % 50 = 0")), WINDOW_AGGREGATES
    )
    assert_fingerprints_equal(
        result_df,
        add_reference_window_columns(events_df, "run_id", "seq"),
        events_df.columns,
    )
    assert get_max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize(
    ("run_id", "named"),
    [
        ("if(id % 2 = 0, NULL, string(id DIV 24))", "null"),
        ("if(id % 2 = 0, -1, id DIV 24)", '["-1", "7", "absent", null]'),
    ],
)
def test_hot_runs_support_null_numeric_and_configured_ids(
    spark, configure, run_id, named
):
    configure(HOT_RUNS_SETTING, named)
    events_df = spark.range(NUM_ROWS).selectExpr(
        "id AS seq", f"{run_id} AS run_id", SPARSE_VALUE_EXPR
    )
    result_df = scan_runs(events_df, WINDOW_AGGREGATES)
    assert_fingerprints_equal(
        result_df,
        add_reference_window_columns(events_df, "run_id", "seq"),
        events_df.columns,
    )
    assert get_max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize(
    "run_id", ["string(id DIV 24)", "if(id % 2 = 0, 'probe', string(id DIV 24))"]
)
def test_large_table_scan_scales_beyond_configured_shuffle_partitions(
    spark, configure, monkeypatch, tmp_path, run_id
):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    spark.range(NUM_ROWS).selectExpr(
        "id AS seq", f"{run_id} AS run_id", SPARSE_VALUE_EXPR
    ).write.parquet(f"{tmp_path}/events")
    events_df = spark.read.parquet(f"{tmp_path}/events")
    monkeypatch.setattr(
        skew, "_INPUT_BYTES_PER_TASK", skew.estimate_size_bytes(events_df) // 40
    )
    result_df = scan_runs(events_df, WINDOW_AGGREGATES)
    assert_fingerprints_equal(
        result_df,
        add_reference_window_columns(events_df, "run_id", "seq"),
        events_df.columns,
    )
    assert get_max_partition_fraction(result_df) < 0.1


def test_hot_runs_setting_requires_json_array(spark, configure):
    configure(HOT_RUNS_SETTING, '"probe"')
    with pytest.raises(ValueError, match="JSON array"):
        scan_runs(spark.range(1).selectExpr("id AS seq", "'probe' AS run_id"), {})


def test_heavily_duplicated_events_are_deduplicated_before_sort(spark):
    events_df = spark.range(NUM_ROWS).selectExpr("if(id % 2 = 0, 0, id) AS id")
    events_df = events_df.selectExpr(
        "id AS seq", "string(id DIV 24) AS run_id", SPARSE_VALUE_EXPR
    )
    result_df = scan_runs(events_df, WINDOW_AGGREGATES)
    assert_fingerprints_equal(
        result_df,
        add_reference_window_columns(events_df.distinct(), "run_id", "seq"),
        events_df.columns,
    )
    assert "HashAggregate" in result_df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_over_single_large_group(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "'all' AS name", "(id - 1000) * 3 AS position", SPARSE_VALUE_EXPR
    )
    result_df = add_running_aggregates(df, ["name"], "position", WINDOW_AGGREGATES)
    assert_fingerprints_equal(
        result_df, add_reference_window_columns(df, "name", "position"), df.columns
    )
    assert get_max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(NUM_ROWS).selectExpr("id", f"if(id % 2 = 0, {hot_key}, id) AS key")
    joined_df = lookup(
        df,
        spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS match"),
        ["key"],
        spread_by="id",
    )
    assert joined_df.selectExpr("count(*)", "count_if(match <=> -key)").first() == (
        NUM_ROWS,
        NUM_ROWS,
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_prefilter_applies_only_when_join_keys_fit_broadcast_limit(spark, monkeypatch):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    assert {
        row.key for row in prefilter_by_join_keys(df, keys_df, ["key"]).collect()
    } == {None, 1, 2}
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2)
    assert prefilter_by_join_keys(df, keys_df, ["key"]) is df
