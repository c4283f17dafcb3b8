"""Check that sketch estimates match exact results within their stated error bounds."""

import math
from datetime import timedelta

import pytest

from steplens.analysis.sketches import (
    daily_latency_sketches,
    find_heavy_hitter_runs,
    approx_percentiles,
)
from steplens.chain import Chain
from steplens.plans import feed, steps, tables
from steplens.plans.common_sql import CHAIN, DURATIONS, EVENTS, FIRST_TIMES
from tests.support import create_duckdb_views

PERCENTILES = (10, 50, 90, 99)
ONE_STEP_CHAIN = Chain.of_states(["x", "y"])


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_lists_by_key(data_dir, sql):
    return {
        tuple(key): values
        for *key, values in create_duckdb_views(data_dir).sql(sql).fetchall()
    }


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"WITH {FIRST_TIMES}, {DURATIONS} SELECT step_code, list_sort(list(duration_ms)) FROM durations GROUP BY 1"
    exact = query_lists_by_key(data_dir, sql)
    rows = steps.approx_step_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (*key, pct) for key in exact for pct in PERCENTILES
    )
    for step_code, pct, run_count, estimate in rows:
        durations = exact[step_code,]
        min_rank = math.floor((pct / 100 - 0.001) * run_count)
        max_rank = math.ceil((pct / 100 + 0.001) * run_count) + 1
        assert run_count == len(durations)
        assert (
            durations[max(min_rank, 1) - 1]
            <= estimate
            <= durations[min(max_rank, run_count) - 1]
        )


def test_rank_error_bound_holds_after_merging_many_partial_sketches(spark):
    matrix_df = spark.range(0, 10**6, numPartitions=40).selectExpr(
        "id AS run_id", "0L AS start_ms", "id AS after_a_ms"
    )
    assert all(
        abs(row.value_ms - row.pct * 10**4) <= 10**3
        for row in approx_percentiles(matrix_df, ONE_STEP_CHAIN).collect()
    )


def test_weekly_percentiles_from_daily_sketches(spark, data_dir):
    sql = f"""
        WITH {FIRST_TIMES}, {DURATIONS}
        SELECT step_code, date_trunc('week', epoch_ms(from_ms))::DATE, list_sort(list(duration_ms))
        FROM durations WHERE duration_ms > 0 GROUP BY 1, 2"""
    exact = query_lists_by_key(data_dir, sql)
    rows = tables.mergeable_latency_summaries(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in exact for pct in PERCENTILES
    )
    for step_code, week, pct, run_count, estimate in rows:
        assert run_count == len(exact[step_code, week])
        assert estimate == pytest.approx(
            exact[step_code, week][math.ceil(run_count * pct / 100) - 1], rel=0.010001
        )


def test_sketch_size_is_bounded_regardless_of_run_count(spark):
    matrix_df = spark.range(10**6).selectExpr(
        "id AS run_id", "0L AS start_ms", "id * id * id AS after_a_ms"
    )
    (sketch,) = daily_latency_sketches(matrix_df, ONE_STEP_CHAIN).collect()
    assert len(sketch.buckets) < 2_200
    assert sum(sketch.buckets.values()) == 10**6 - 1


def test_approx_active_runs_are_within_error_bounds(spark, data_dir):
    sql = f"""
        WITH {EVENTS}, {CHAIN}
        SELECT state, epoch_ms(ts_ms)::DATE, list(run_id) FROM ev SEMI JOIN chain USING (state) GROUP BY 1, 2"""
    exact = query_lists_by_key(data_dir, sql)
    rows = feed.approx_active_runs(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for state, day, event_count, daily_run_count, weekly_run_count in rows:
        weekly_run_ids = {
            run_id
            for days_ago in range(7)
            for run_id in exact.get((state, day - timedelta(days_ago)), [])
        }
        assert event_count == len(exact[state, day])
        assert daily_run_count == pytest.approx(
            len(set(exact[state, day])), rel=0.05, abs=2
        )
        assert weekly_run_count == pytest.approx(len(weekly_run_ids), rel=0.05, abs=2)


def assert_heavy_hitters_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        run_id for run_id, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for run_id, estimate in estimates.items():
        assert exact_counts[run_id] >= 0.004 * total
        assert abs(estimate - exact_counts[run_id]) <= math.ceil(0.001 * total)


def test_approx_noisiest_runs_are_within_error_bounds(spark, data_dir):
    counts = create_duckdb_views(data_dir).sql(
        "SELECT run_id, count(*) FROM state_events WHERE run_id IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters_within_bounds(
        dict(feed.approx_noisiest_runs(spark, data_dir).collect()),
        dict(counts.fetchall()),
    )


def test_finds_heavy_hitters_at_threshold_in_long_tail_data(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    run_id_expr = "CASE WHEN id % 2 = 0 THEN id % 200 WHEN id % 260 < 20 THEN id % 260 ELSE id + 1000 END"
    events_df = spark.range(0, 400_000, numPartitions=4).selectExpr(
        f"string({run_id_expr}) AS run_id"
    )
    estimates = dict(find_heavy_hitter_runs(events_df).collect())
    assert_heavy_hitters_within_bounds(
        estimates,
        dict(zip(*events_df.groupBy("run_id").count().toArrow().to_pydict().values())),
    )
    assert len(estimates) == 100
