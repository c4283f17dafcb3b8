"""Test models against NumPy baselines on held-out runs and against synthetic logs with known structure."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from steplens.chain import DEFAULT_CHAIN, DEFAULT_STATES, Chain
from steplens.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, epoch_ms
from steplens.models import outcomes, profiles
from steplens.models.change_points import detect_change_points
from steplens.models.process_model import _build_directly_follows_graph, process_model
from steplens.operators.matrix import state_matrix
from steplens.operators.skew import HOT_KEY_SETTING
from steplens.plans import learned
from steplens.plans.common_sql import FIRST_TIMES
from steplens.plans.inputs import DEFAULT_CUTOFF, load_identified_runs
from steplens.sources.workspace import materialize
from tests.samples import MONDAY_MS, feed, make_df, make_run_events
from tests.support import assert_rows, create_duckdb_views

CUTOFF_MS = epoch_ms(DEFAULT_CUTOFF)
TWO_STEP_CHAIN = Chain.of_states(["x", "y", "z"])


class RunStateTimes:
    """NumPy arrays of the first timestamp per run and state, with NaN for states that were not reached."""

    def __init__(self, data_dir):
        first_times_pdf = (
            create_duckdb_views(data_dir)
            .sql(f"WITH {FIRST_TIMES} SELECT * FROM firsts")
            .df()
        )
        pivoted_pdf = first_times_pdf.pivot(
            index="run_id", columns="state", values="ts_ms"
        )[list(DEFAULT_STATES)]
        self.data_dir = data_dir
        self.ids = pivoted_pdf.index.to_numpy()
        self.times = pivoted_pdf.to_numpy(float)
        self.durations = np.diff(self.times)
        log_durations = np.log1p(np.nan_to_num(self.durations[:, :7]).clip(0))
        self.features = np.column_stack([np.ones(len(log_durations)), log_durations])
        self.training, self.scored = (
            self.times[:, 7] < CUTOFF_MS,
            self.times[:, 7] >= CUTOFF_MS,
        )
        self.complete = (self.durations > 0).all(axis=1)

    def aligned(self, result_df, mask):
        """Assert that the result has exactly the runs selected by `mask` and return it as pandas in that order."""
        result_pdf = result_df.toPandas().set_index("run_id")
        assert sorted(result_pdf.index) == sorted(self.ids[mask]) != []
        return result_pdf.loc[self.ids[mask]]


@pytest.fixture(scope="module")
def sample(sample_dir):
    return RunStateTimes(sample_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def runs(request):
    return RunStateTimes(request.getfixturevalue(request.param))


def make_state_matrix(spark, chain, rows):
    """Build a state matrix from rows containing a start time followed by step durations."""
    schema = ", ".join(
        ["run_id string", *(f"{name} bigint" for name in chain.time_columns)]
    )
    return make_df(
        spark,
        schema,
        [
            (str(n), *np.cumsum(np.array(row, int)).tolist())
            for n, row in enumerate(rows)
        ],
    )


def test_remaining_time_meets_least_squares_baseline(spark, runs):
    remaining_ms = runs.times[:, 11] - runs.times[:, 7]
    log_remaining = np.log(np.where(remaining_ms > 0, remaining_ms, np.nan))
    train_mask = runs.training & (remaining_ms > 0)
    weights = np.linalg.lstsq(runs.features[train_mask], log_remaining[train_mask])[0]
    baseline_mae = np.nanmean(
        np.abs(runs.features @ weights - log_remaining)[runs.scored]
    )

    result_pdf = runs.aligned(
        learned.predict_remaining_time(spark, runs.data_dir), runs.scored
    )
    np.testing.assert_allclose(np.log(result_pdf.actual_ms), log_remaining[runs.scored])
    assert np.isfinite(np.log(result_pdf.predicted_ms)).all()
    assert (
        np.abs(np.log(result_pdf.predicted_ms / result_pdf.actual_ms)).mean()
        <= 1.001 * baseline_mae
    )


def test_unfinished_risk_meets_logistic_regression_baseline(spark, runs):
    unfinished = np.isnan(runs.times[:, 11])
    x = runs.features[runs.training]
    y = unfinished[runs.training]
    weights = np.zeros(8)
    for _ in range(25):
        risk = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (risk * (1 - risk)) @ x, x.T @ (y - risk))

    def log_loss(risks):
        return -np.log(np.where(unfinished[runs.scored], risks, 1 - risks)).mean()

    result_pdf = runs.aligned(
        learned.predict_unfinished_runs(spark, runs.data_dir), runs.scored
    )
    assert (result_pdf.unfinished == unfinished[runs.scored]).all()
    assert (
        log_loss(result_pdf.risk)
        <= log_loss(1 / (1 + np.exp(-runs.features[runs.scored] @ weights))) + 0.001
    )


@pytest.mark.parametrize("predict", [outcomes.remaining_time, outcomes.unfinished_risk])
def test_predictions_have_no_target_leakage(spark, awkward_dir, predict):
    matrix_df, chain = load_identified_runs(spark, awkward_dir)
    masked_df = matrix_df.selectExpr(
        "* EXCEPT (after_k_ms)",
        f"if(after_g_ms < {CUTOFF_MS}, after_k_ms, NULL) AS after_k_ms",
    )
    with_labels, without_labels = (
        {row[0]: row[2] for row in predict(df, chain, DEFAULT_CUTOFF).collect()}
        for df in (matrix_df, masked_df)
    )
    assert with_labels == pytest.approx(without_labels, rel=1e-4)


def test_single_training_run_predicts_remaining_time_but_not_risk(spark):
    matrix_df = make_state_matrix(
        spark, DEFAULT_CHAIN, [[0] + [10] * 11, [CUTOFF_MS] + [99] * 11]
    )
    assert_rows(
        outcomes.remaining_time(matrix_df, DEFAULT_CHAIN, DEFAULT_CUTOFF),
        [("1", 396, 40.0)],
    )
    assert outcomes.unfinished_risk(matrix_df, DEFAULT_CHAIN, DEFAULT_CUTOFF).isEmpty()


def test_forecast_is_mean_of_same_hour_in_previous_weeks(spark, runs):
    expected = []
    for step, timestamps in zip(DEFAULT_CHAIN, runs.times.T):
        arrivals = Counter(
            int(ts_ms // HOUR_MS) * HOUR_MS
            for ts_ms in timestamps
            if not math.isnan(ts_ms)
        )
        for hour in range(CUTOFF_MS, CUTOFF_MS + WEEK_MS, HOUR_MS):
            expected.append(
                (
                    step.code,
                    hour,
                    arrivals[hour],
                    sum(arrivals[hour - n * WEEK_MS] for n in (1, 2, 3)) / 3,
                )
            )
    assert_rows(learned.forecast_hourly_arrivals(spark, runs.data_dir), expected)


def test_clustering_converges_and_meets_duration_quartile_baseline(spark, runs):
    result_pdf = runs.aligned(
        learned.cluster_run_profiles(spark, runs.data_dir), runs.complete
    )
    points = np.log(runs.durations[runs.complete])
    totals = runs.durations[runs.complete].sum(axis=1)
    assert (
        set(result_pdf.cluster_no) == {0, 1, 2, 3}
        and (result_pdf.total_ms == totals).all()
    )

    centroids = np.array(
        [
            points[result_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result_pdf.distance,
        distances[range(len(points)), result_pdf.cluster_no],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_no).mean() >= 0.98
    quartiles = np.array_split(points[np.argsort(totals, kind="stable")], 4)
    assert (
        result_pdf.distance.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-9
    )


@pytest.mark.parametrize("rare_kinds", [0, 1, 3])
def test_rare_profiles_get_separate_clusters_when_most_runs_are_identical(
    spark, rare_kinds
):
    rows = [[0, 7, 7]] * 60 + [[0, 1_000, 1], [0, 1, 1_000], [0, 900, 900]][:rare_kinds]
    result_pdf = profiles.cluster_profiles(
        make_state_matrix(spark, TWO_STEP_CHAIN, rows), TWO_STEP_CHAIN
    ).toPandas()
    assert len(result_pdf) == len(rows) and result_pdf.distance.max() < 1e-12
    assert result_pdf.cluster_no.nunique() >= 1 + rare_kinds


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, sample):
    result_pdf = sample.aligned(
        learned.score_unusual_runs(spark, sample.data_dir), sample.complete
    )
    points = np.log(sample.durations[sample.complete])
    centered = points - points.mean(axis=0)
    expected = (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(axis=1)
    np.testing.assert_allclose(result_pdf.score, expected, rtol=1e-9)
    assert (result_pdf.unusual == (expected > 31.26)).all()


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([[0, 3, 5], [0, 4, 9]], id="too few runs"),
        pytest.param([[0, n, 7] for n in range(1, 30)], id="constant step"),
        pytest.param([[0, n, 3 * n] for n in range(1, 30)], id="proportional steps"),
    ],
)
def test_singular_covariance_returns_no_scores(spark, rows):
    assert profiles.compute_anomaly_scores(
        make_state_matrix(spark, TWO_STEP_CHAIN, rows), TWO_STEP_CHAIN
    ).isEmpty()


def test_change_point_detection_finds_level_shifts_and_ignores_seasonality_and_incidents(
    spark,
):
    rng = random.Random(0)
    chain = Chain.of_states("vwxyz")
    rows = []
    for hour in range(42 * 24):
        day = hour / 24
        load_factor = (3 if 8 <= hour % 24 < 18 else 1) * (1 if day % 7 < 5 else 0.3)
        release_factor = 1.5 if day >= 17.5 else 1
        incident_factor = 6 if 9 <= day < 11 or day >= 40.5 else 1
        tuning_factor = 0.5 if 12.25 <= day < 30 else 1
        for _ in range(12):
            levels = (
                load_factor * release_factor,
                load_factor * incident_factor,
                tuning_factor,
                1,
            )
            rows.append(
                [
                    MONDAY_MS + hour * HOUR_MS,
                    *(1_000 * level * rng.lognormvariate(0, 0.4) for level in levels),
                ]
            )

    change_points = sorted(
        detect_change_points(make_state_matrix(spark, chain, rows), chain).collect()
    )
    assert [row.step_code for row in change_points] == ["A", "C", "C"]
    assert [
        (row.change_ms - MONDAY_MS) / DAY_MS for row in change_points
    ] == pytest.approx([17.5, 12.25, 30], abs=0.2)
    assert [row.ratio for row in change_points] == pytest.approx([1.5, 0.5, 2], rel=0.1)


def make_random_route(rng):
    route = ["in", *(["scan", "read"] if rng.random() < 0.8 else []), "work"]
    while rng.random() < 0.15:
        route += ["failed", "work"]
    return (
        route
        + rng.choices(
            [["out"], ["review", "out"], ["cancelled"], [f"noise {rng.random()}"]],
            [85, 9, 5, 1],
        )[0]
    )


def test_process_model_recovers_known_structure_and_fits_held_out_runs(spark):
    rng = random.Random(0)
    routes = {str(i): make_random_route(rng) for i in range(1_000)} | {
        "probe": ["out", "in"] * 2_000
    }
    events = feed(
        {run: [(state, 0) for state in route] for run, route in routes.items()}
    )
    transitions = process_model(make_df(spark, "state_events", events)).collect()
    assert {row[:2] for row in transitions} == {
        edge for route in routes.values() for edge in pairwise([None, *route, None])
    }
    model = [row for row in transitions if row.kind != "noise"]
    assert {
        (row.from_state, row.to_state): row.skipped or row.kind for row in model
    } == {
        (None, "in"): "start",
        ("in", "scan"): "main",
        ("scan", "read"): "main",
        ("read", "work"): "main",
        ("work", "out"): "main",
        ("in", "work"): "scan -> read",
        ("work", "failed"): "branch",
        ("failed", "work"): "retry",
        ("work", "review"): "branch",
        ("review", "out"): "rejoin",
        ("work", "cancelled"): "branch",
        ("out", None): "end",
        ("cancelled", None): "end",
    }
    allowed_edges = {row[:2] for row in model}
    assert (
        sum(
            set(pairwise([None, *make_random_route(rng), None])) <= allowed_edges
            for _ in range(1_000)
        )
        >= 970
    )


def test_state_reached_only_by_rare_transitions_stays_connected_to_start_and_end(spark):
    main_path = [f"s{i}" for i in range(10)]
    routes = [main_path] * 200 + [
        [*main_path[:length], "cancelled"] for length in (*range(1, 10), 4)
    ]
    routes += [["s0", f"why {i}", "held", f"then {i}"] for i in range(10)]
    events = feed(
        {str(i): [(state, 0) for state in route] for i, route in enumerate(routes)}
    )
    transitions = process_model(
        make_df(spark, "state_events", events), min_run_share=0.04
    ).collect()
    assert {row[:2] for row in transitions if row.kind != "noise"} == {
        *pairwise([None, *main_path, None]),
        *pairwise(["s3", "cancelled", None]),
        *pairwise(["s0", "why 0", "held", "then 0", None]),
    }


@pytest.mark.parametrize("hot_key_rows", [20, 50_000])
def test_transition_counts_are_exact_without_materializing_all_runs(
    spark, configure, monkeypatch, hot_key_rows
):
    configure(HOT_KEY_SETTING, hot_key_rows)
    rng, materialized_dfs = random.Random(0), []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("steplens.models.process_model.materialize", materialize_spy)
    routes = [
        rng.choices("abcd", k=length)
        for length in (900, 600, *rng.choices(range(1, 9), k=300))
    ]
    events = feed(
        {str(i): [(state, 0) for state in route] for i, route in enumerate(routes)}
    )
    edges_per_run = [list(pairwise([None, *route, None])) for route in routes]
    edge_counts = Counter(edge for edges in edges_per_run for edge in edges)
    run_counts = Counter(edge for edges in edges_per_run for edge in set(edges))
    first_entry_counts = Counter(
        edges[route.index(state)]
        for edges, route in zip(edges_per_run, routes)
        for state in set(route)
    )

    graph_df = _build_directly_follows_graph(
        make_df(spark, "state_events", events + events[::7])
    )
    assert_rows(
        graph_df,
        [
            (*edge, edge_counts[edge], run_counts[edge], first_entry_counts[edge])
            for edge in edge_counts
        ],
    )
    assert sum(df.count() for df in materialized_dfs) <= 3 * len(edge_counts)


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_MAX_PASSES", 1)
    chain = Chain.of_states(["x", "y"])
    runs = {
        str(i): make_run_events(0, [duration], chain.states)
        for i, duration in enumerate([1, 1, 1, 1, 1, 900])
    }
    with pytest.raises(RuntimeError, match="not settled"):
        profiles.cluster_profiles(
            state_matrix(
                make_df(spark, "state_events", feed(runs)), chain.time_columns
            ),
            chain,
            kinds=2,
        )
