"""Tests for the three span duration methods on runs with retries, repeated states and out-of-order timestamps."""

import pytest

from steplens.analysis.documents import run_duration_totals
from steplens.analysis.workload import survival_curve
from steplens.chain import Chain
from steplens.operators.matrix import elapsed_times, span_durations
from steplens.operators.sequences import (
    gaps,
    span_totals,
    build_timestamp_list_parts,
    compute_visit_durations,
)
from tests.samples import END, START, feed, make_df
from tests.support import assert_rows

RUNS = {
    "retry": [(START, 100), (END, 150), (START, 200), (END, 290)],
    "two_ends": [(START, 100), (END, 150), (END, 180)],
    "two_starts": [(START, 100), (START, 120), (END, 150)],
    "no_end": [(START, 100)],
    "no_start": [("NEW", 90), (END, 150)],
    "unordered": [(START, 200), (START, 100), (END, 150)],
}
EXPECTED_PAIRED_DURATIONS = {
    "retry": 140,
    "two_ends": 130,
    "two_starts": 30,
    "no_end": 0,
    "no_start": 0,
    "unordered": 50,
}
ELAPSED = {
    "retry": 190,
    "two_ends": 80,
    "two_starts": 50,
    "no_start": 60,
    "unordered": -50,
}


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, "state_events", feed(RUNS)[::-1] * 2)


def test_span_durations_use_log_order_unless_ordered_by_timestamp(events):
    expected = {
        "retry": 50,
        "two_ends": 50,
        "two_starts": 50,
        "no_end": None,
        "no_start": None,
        "unordered": -50,
    }
    assert_rows(
        span_durations(events).select("run_id", "processing_ms"), expected.items()
    )
    by_timestamp_df = span_durations(events, order=["ts_ms"]).select(
        "run_id", "processing_ms"
    )
    assert_rows(by_timestamp_df, (expected | {"unordered": 50}).items())


def test_visits_are_paired_by_visit_number(events):
    assert_rows(
        compute_visit_durations(events, Chain.of_states([START, END])).drop(
            "step_code"
        ),
        [
            ("retry", 1, 50),
            ("retry", 2, 90),
            ("two_ends", 1, 50),
            ("two_starts", 1, 50),
            ("unordered", 1, -50),
        ],
    )


def test_end_events_pair_with_nearest_preceding_start(events):
    assert_rows(span_totals(events).drop("pairs"), EXPECTED_PAIRED_DURATIONS.items())


def test_gaps_sum_to_elapsed_time(events):
    assert_rows(gaps(events).groupBy("run_id").sum("gap_ms"), ELAPSED.items())
    assert_rows(elapsed_times(events), ELAPSED.items())


def test_document_totals_match_event_feed_totals(spark):
    rows = [
        (run_id, run_id, [(run_id, *visit) for visit in visits])
        for run_id, visits in (RUNS | {"empty": []}).items()
    ]
    expected = [
        (run_id, 1, EXPECTED_PAIRED_DURATIONS.get(run_id, 0), ELAPSED.get(run_id))
        for run_id, _, _ in rows
    ]
    assert_rows(run_duration_totals(make_df(spark, "run_docs", rows)), expected)


def test_survival_curve_counts_censored_runs_and_can_reach_zero(spark):
    runs = {
        "a": [(START, 0), (END, 1_999)],
        "b": [(START, 7_000)],
        "c": [(START, 0), (END, 9_000)],
    }
    curve_df = survival_curve(
        make_df(
            spark, "state_events", feed(runs | {"clock fault": [(START, 5), (END, 4)]})
        )
    )
    assert_rows(curve_df, [(1, 3, 1, 0, 2 / 3), (2, 2, 0, 1, 2 / 3), (9, 1, 1, 0, 0.0)])


def test_hot_run_timestamp_parts_concatenate_to_full_list(spark, as_if_large):
    events_df = make_df(
        spark,
        "state_events",
        feed({"probe": [("x", -ts_ms) for ts_ms in range(300)], "a": [("x", 1)]}) * 2,
    )
    parts = sorted(
        build_timestamp_list_parts(events_df)
        .select("run_id", "part", "timestamps")
        .collect()
    )
    assert parts[0] == ("a", 1, "1") and [row.part for row in parts[1:]] == list(
        range(1, len(parts))
    ) != [1]
    assert ",".join(row.timestamps for row in parts[1:]) == ",".join(
        str(-ts_ms) for ts_ms in range(300)
    )
