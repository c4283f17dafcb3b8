"""Test each named query against its reference SQL on realistic, edge-case and empty data."""

from importlib import import_module

import pytest

from steplens.plans.catalog import QUERIES
from tests.support import assert_matches_sql

# Approximate and model-based queries have no reference SQL; see test_sketches, test_models and test_discovery.
# SQL also cannot parse malformed JSON or infer a schema; those queries are covered in test_files.
QUERIES_WITHOUT_SQL = {
    "approx_active_runs",
    "approx_noisiest_runs",
    "approx_step_percentiles",
    "broken_file_salvage",
    "cluster_run_profiles",
    "completion_outlook",
    "discover_process_model",
    "file_error_details",
    "forecast_hourly_arrivals",
    "inferred_schema_ingest",
    "mergeable_latency_summaries",
    "pivot_discovered_states",
    "predict_remaining_time",
    "predict_unfinished_runs",
    "score_unusual_runs",
    "step_change_points",
}
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if name not in QUERIES_WITHOUT_SQL
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_realistic_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_edge_case_data_with_hot_key_splitting_and_non_default_session(
    spark, awkward_dir, as_if_large, configure, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    configure("spark.sql.caseSensitive", "true")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], empty_dir)
    elif name == "forecast_hourly_arrivals":
        assert {(row.actual, row.forecast) for row in result_df.collect()} == {(0, 0.0)}
    else:
        assert result_df.collect() == []
