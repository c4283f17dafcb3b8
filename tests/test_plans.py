"""Test properties of the executed plans that affect query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from steplens.analysis.quality import feed_quality
from steplens.operators.matrix import span_durations
from steplens.operators.sequences import HOT_RUNS_SETTING, gaps, timestamp_lists
from steplens.plans.catalog import QUERIES
from steplens.sources.dataset import read_events
from tests.samples import feed, write_dataset


@pytest.fixture
def executed_plans(spark, awkward_dir, configure, monkeypatch):
    """Provide a function that runs a query and returns the final plan text for its result and all checkpoints."""
    configure("spark.sql.maxMetadataStringLength", 1_000)
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def get_executed_plans(name: str) -> str:
        captured_dfs.append(QUERIES[name](spark, awkward_dir))
        captured_dfs[-1].collect()
        plan_text = "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )
        # AQE also prints each initial plan, indented under a heading. Strip it to avoid counting operators twice.
        return re.sub(
            r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*",
            "",
            plan_text,
            flags=re.MULTILINE,
        )

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return get_executed_plans


@pytest.mark.parametrize(
    "name",
    [
        "step_runtime_report",
        "step_top_runs_report",
        "top_durations_overall",
        "top_runs_by_span",
        "step_stats",
        "state_pair_spans",
        "step_percent_ranks",
        "step_outlier_runs",
        "slow_tail_attribution",
        "rolling_step_percentiles",
        "slow_step_incidents",
        "hourly_queue_backlog",
        "transition_graph",
        "run_variants",
    ],
)
def test_multi_pass_queries_scan_input_once_and_stay_in_jvm(executed_plans, name):
    plan = executed_plans(name)
    assert plan.count("FileScan parquet") == 1
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|percentile\(", plan
    )


def test_each_file_is_parsed_once(executed_plans):
    assert executed_plans("top_runs_by_elapsed").count("from_json(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(executed_plans):
    plan = executed_plans("asof_span_pairs")
    assert re.search(r"PushedFilters: \[[^\n]*In\(state", plan)
    assert (
        "ReadSchema: struct<seq:bigint,run_id:string,state:string,ts_ms:bigint>" in plan
    )


@pytest.mark.parametrize(
    "name",
    ["event_gaps", "occurrence_durations", "run_attempts", "step_durations_wide"],
)
def test_per_run_queries_shuffle_once(executed_plans, name):
    assert executed_plans(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["weekly_step_regressions", "step_change_points"])
def test_percentiles_over_unbounded_groups_avoid_broadcast(executed_plans, name):
    assert "BroadcastExchange" not in executed_plans(name)


@pytest.mark.parametrize(
    ("operator", "named", "scans"),
    [
        (span_durations, None, 1),
        (gaps, None, 3),
        (timestamp_lists, None, 3),
        (feed_quality, None, 4),
        (gaps, [], 1),
    ],
)
def test_total_scan_count_is_bounded_with_hot_key(
    spark, as_if_large, configure, tmp_path, operator, named, scans
):
    """A hot run ID adds two scans: one to detect it by sampling, and one to process the run's chunks."""
    if named is not None:
        configure(HOT_RUNS_SETTING, named)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    data_dir = write_dataset(
        tmp_path, state_events=feed({"probe": [("x", ts_ms) for ts_ms in range(100)]})
    )
    operator(read_events(spark, data_dir).filter(count_row())).collect()
    assert 100 <= rows_read.value <= 100 * scans


def test_hot_run_id_filter_is_pushed_down_to_chunk_scan(
    spark, as_if_large, configure, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    data_dir = write_dataset(
        tmp_path, state_events=feed({"probe": [("x", ts_ms) for ts_ms in range(100)]})
    )
    plan = (
        timestamp_lists(read_events(spark, data_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"PushedFilters: \[[^\n]*EqualTo\(run_id,probe\)", plan)
