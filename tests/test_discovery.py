import pytest

from steplens.operators.discovery import pivot_all_states, build_state_column_map
from steplens.plans.archive import discovered_step_stats
from steplens.plans.archive_sql import DISCOVERED_STEP_STATS
from steplens.plans.common_sql import ALL_FIRST_TIMES
from steplens.plans.feed import pivot_discovered_states
from tests.support import assert_matches_sql, assert_rows, create_duckdb_views


@pytest.mark.parametrize("few_states", [50, 0])
def test_state_pivot_unpivots_to_first_timestamps(
    spark, awkward_dir, tmp_path, monkeypatch, few_states
):
    monkeypatch.setattr("steplens.operators.discovery._FEW_STATES", few_states)
    pivot_discovered_states(spark, awkward_dir).write.parquet(str(tmp_path / "pivot"))
    pivot_df = spark.read.parquet(str(tmp_path / "pivot"))
    states = [field.metadata["state"] for field in pivot_df.schema[1:]]
    rows = pivot_df.collect()
    expected = (
        create_duckdb_views(awkward_dir)
        .sql(f"WITH {ALL_FIRST_TIMES} SELECT * FROM firsts")
        .fetchall()
    )

    assert sorted(states) == sorted({state for _, state, _ in expected} - {None})
    assert_rows([row[:1] for row in rows], {(run_id,) for run_id, _, _ in expected})
    assert_rows(
        [
            (row[0], state, ts_ms)
            for row in rows
            for state, ts_ms in zip(states, row[1:])
            if ts_ms is not None
        ],
        [
            (run_id, state, ts_ms)
            for run_id, state, ts_ms in expected
            if state is not None and ts_ms is not None
        ],
    )


def test_column_names_are_sanitized_and_unique_ignoring_case():
    states = [
        "new",
        "NEW",
        "NEW ",
        "",
        "?",
        "run_id",
        "Done",
        "a.b",
        "a`b",
        "x" * 500,
        "x" * 501,
    ]
    column_map = build_state_column_map(states)
    assert list(column_map.values()) == states
    assert len({name.lower() for name in column_map} - {"run_id"}) == len(states)
    assert all(name.isidentifier() and len(name) < 64 for name in column_map)
    assert (column_map["NEW"], column_map["Done"]) == ("NEW", "Done")


def test_raises_when_states_exceed_pivot_max_values(spark, awkward_dir, configure):
    configure("spark.sql.pivotMaxValues", 5)
    with pytest.raises(ValueError, match="More than 5 states"):
        pivot_discovered_states(spark, awkward_dir)


def test_wide_pivot_uses_one_aggregate_and_keeps_all_states(spark):
    columns = (
        "id AS seq",
        "string(id % 3) AS run_id",
        "concat('s', id DIV 3) AS state",
        "id AS ts_ms",
    )
    events_df = spark.range(3_000).selectExpr(*columns)
    pivot_df = pivot_all_states(events_df)
    assert (
        pivot_df._jdf.queryExecution().optimizedPlan().toString().count("min_by") == 1
    )
    assert sorted(map(tuple, pivot_df.collect())) == [
        (str(run_id), *range(run_id, 3_000, 3)) for run_id in range(3)
    ]


def test_discovered_step_stats_match_sql_above_max_listed_states(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("steplens.operators.discovery.MAX_LISTED_STATES", 3)
    assert (
        assert_matches_sql(
            discovered_step_stats(spark, awkward_dir),
            DISCOVERED_STEP_STATS,
            awkward_dir,
        )
        > 3
    )
