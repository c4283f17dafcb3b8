"""Test named queries on small synthetic datasets against hand-calculated results, focusing on edge cases."""

from datetime import date, timedelta
from itertools import pairwise

import pytest

from steplens.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from steplens.plans.catalog import QUERIES
from tests.samples import (
    END,
    MONDAY_MS,
    START,
    feed,
    epoch_ms_to_datetime,
    make_run_events,
    write_dataset,
)
from tests.support import assert_rows


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables, with one chain state per character of ``states``."""

    def run_query(query_name, events=(), states="xy", **tables):
        steps = [
            (chr(ord("A") + index), *state_pair)
            for index, state_pair in enumerate(pairwise(states))
        ]
        data_dir = write_dataset(
            tmp_path_factory.mktemp("data"),
            state_events=events,
            declared_steps=steps,
            **tables,
        )
        return QUERIES[query_name](spark, data_dir)

    return run_query


def day(offset):
    return date(2025, 3, 3) + timedelta(offset)


def timed(durations_by_offset, states="xy"):
    """Build events for runs "0", "1", ... from step durations keyed by start offset (ms) from Monday midnight."""
    runs = [
        make_run_events(
            MONDAY_MS + offset_ms,
            step_ms if isinstance(step_ms, tuple) else [step_ms],
            states,
        )
        for offset_ms, durations in durations_by_offset.items()
        for step_ms in durations
    ]
    return feed({str(index): events for index, events in enumerate(runs)})


def make_events_from_routes(**routes):
    return feed(
        {
            run_id: [(state, 10 * i) for i, state in enumerate(route)]
            for run_id, route in routes.items()
        }
    )


def make_run_document_row(doc_name, run_id, route, step_ms=10):
    return (
        doc_name,
        run_id,
        [(run_id, state, step_ms * i) for i, state in enumerate(route)],
    )


def test_regression_requires_exceeding_factor_and_previous_week_data(ask):
    events = timed(
        {
            WEEK_MS - 1: [90, 110],
            WEEK_MS: [125],
            2 * WEEK_MS: [157],
            4 * WEEK_MS: [0],
            5 * WEEK_MS: [9],
        }
    )
    assert_rows(
        ask("weekly_step_regressions", events),
        [
            ("A", day(0), 2, 100.0, None, False),
            ("A", day(7), 1, 125.0, 100.0, False),
            ("A", day(14), 1, 157.0, 125.0, True),
            ("A", day(28), 1, 0.0, None, False),
            ("A", day(35), 1, 9.0, 0.0, False),
        ],
    )


def test_rolling_window_covers_seven_calendar_days(ask):
    events = timed({0: [10, 10, 20], 6 * DAY_MS: [120, 10], 7 * DAY_MS: [220]})
    assert_rows(
        ask("rolling_step_percentiles", events),
        [
            ("A", day(0), 3, 10.0, 18.0),
            ("A", day(6), 5, 10.0, 80.0),
            ("A", day(7), 3, 120.0, 200.0),
        ],
    )


def test_incident_ends_at_empty_hour_and_requires_over_three_times_median(ask):
    by_hour = {
        0: [10] * 30,
        1: [31] * 3,
        2: [50] * 3,
        4: [40] * 3,
        5: [30] * 3,
        6: [99] * 2,
    }
    assert_rows(
        ask(
            "slow_step_incidents",
            timed({hour * HOUR_MS: durations for hour, durations in by_hour.items()}),
        ),
        [
            ("A", MONDAY_MS + HOUR_MS, 2, 6, 50.0),
            ("A", MONDAY_MS + 4 * HOUR_MS, 1, 3, 40.0),
        ],
    )


def test_concurrency_carries_over_midnight_and_excludes_interval_end(ask):
    events = timed({DAY_MS - 5: [15, 25, 0], DAY_MS + 9: [1], DAY_MS + 10: [5, 5]})
    assert_rows(
        ask("peak_step_concurrency", events),
        [
            ("A", day(0), 2, 2, MONDAY_MS + DAY_MS - 5),
            ("A", day(1), 3, 3, MONDAY_MS + DAY_MS + 9),
        ],
    )


def test_dequeue_time_is_never_before_enqueue_time(ask):
    queued = "QUEUED_FOR_PROCESSING"
    runs = {
        "a": [(queued, 0), (START, 3 * HOUR_MS)],
        "b": [(queued, HOUR_MS), (START, 5)],
        "c": [(queued, 9)],
    }
    assert_rows(
        ask("hourly_queue_backlog", feed(runs | {"d": [(START, 0)]})),
        [(0, 2, 0, 2), (HOUR_MS, 1, 1, 2), (3 * HOUR_MS, 0, 1, 1)],
    )


def test_run_is_stalled_after_more_than_one_hour_in_latest_state(ask):
    runs = {
        "old": [("y", 9), ("x", 0)],
        "just": [("x", 10)],
        "over": [("FAILED", 0)],
        "new": [("x", HOUR_MS + 10)],
    }
    assert_rows(ask("stalled_runs", feed(runs)), [("old", "y", 9, HOUR_MS + 1)])


def test_outage_requires_event_gap_over_thirty_minutes(ask):
    events = feed(
        {
            "a": [
                ("x", 0),
                ("x", 30 * MINUTE_MS),
                ("other", 40 * MINUTE_MS),
                ("x", HOUR_MS + 1),
            ]
        }
    )
    assert_rows(
        ask("state_outages", events),
        [("x", 30 * MINUTE_MS, HOUR_MS + 1, 30 * MINUTE_MS + 1)],
    )


def test_load_based_outages_ignore_low_traffic_hours(ask):
    # One event per minute in the same hour each Monday sets a baseline of 60. The third has gaps of 20 and 19 minutes.
    schedule = {0: range(60), 1: range(60), 2: [0, 20, 39]}
    events = [
        ("x", MONDAY_MS + week * WEEK_MS + m * MINUTE_MS)
        for week, minutes in schedule.items()
        for m in minutes
    ]
    base = MONDAY_MS + 2 * WEEK_MS
    assert_rows(
        ask("state_outages_by_load", feed({"a": [*events, ("y", base + 5 * HOUR_MS)]})),
        [
            ("x", base, base + 20 * MINUTE_MS, 20.0, False),
            ("x", base + 39 * MINUTE_MS, base + 5 * HOUR_MS, 21.0, True),
        ],
    )


def test_funnel_ignores_event_order(ask):
    events = make_events_from_routes(a="zyx", b="xz", c="y", d="q")
    funnel_df = ask("state_funnel", events, "xyzw")
    assert_rows(
        funnel_df,
        [(0, "x", 2, 2, 0), (1, "y", 2, 1, 1), (2, "z", 2, 1, 2), (3, "w", 0, 0, 0)],
    )


def test_transitions_use_arrival_order_not_event_time(ask):
    events = feed(
        {
            "a": [("x", 10), ("y", 7), ("x", 7), ("y", 17)],
            "b": [("x", 0), (None, 1), ("x", 2)],
        }
    )
    assert_rows(
        ask("transition_graph", events + events[:2]),
        [
            ("x", "y", 2, 1, 1, 3.5, 2 / 3, True),
            ("x", "x", 1, 1, 0, 2.0, 1 / 3, False),
            ("y", "x", 1, 1, 0, 0.0, 1.0, False),
        ],
    )


def test_conformance_order_check_skips_undeclared_states(ask):
    assert_rows(
        ask(
            "chain_conformance",
            make_events_from_routes(a="xyz", b="zqxx", c="q"),
            "xyz",
        ),
        [("a", 0, 0, 0, 0, True), ("b", 1, 1, 1, 1, False), ("c", 3, 0, 1, 0, False)],
    )


def test_attempts_start_at_first_event_and_each_restart(ask):
    events = feed(
        {"a": [("x", 0), ("FAILED", 5), ("RETRY_SCHEDULED", 9), ("NEW", 8), ("y", 20)]}
    )
    assert_rows(
        ask("run_attempts", events),
        [
            ("a", 1, 2, 0, 5, "FAILED", None),
            ("a", 2, 1, 9, 0, "RETRY_SCHEDULED", 4),
            ("a", 3, 2, 8, 12, "y", -1),
        ],
    )


def test_event_log_quality_counts_distinct_events(ask):
    on_time = (1, "a", "x", 10, epoch_ms_to_datetime(HOUR_MS + 10))
    late = (2, "a", None, 10, epoch_ms_to_datetime(HOUR_MS + 11))
    events = [
        on_time,
        late,
        late,
        (3, "a", "", 9, epoch_ms_to_datetime(DAY_MS)),
        (4, None, "x", None, epoch_ms_to_datetime(DAY_MS)),
    ]
    assert_rows(
        ask("event_log_quality", events),
        [
            (date(1970, 1, 1), 2, 1, 0, 1, 0, 1, 0),
            (date(1970, 1, 2), 2, 0, 1, 0, 1, 1, 1),
        ],
    )


def test_clock_skew_is_flagged_when_over_one_minute_ahead(ask):
    events = [
        (1, "a", "x", 60_000),
        (2, "a", "y", 60_001),
        (3, "a", "z", 70_000),
        (4, "b", "x", -(10**9)),
    ]
    assert_rows(
        ask(
            "fast_clock_runs",
            [(*event, epoch_ms_to_datetime(0)) for event in events * 2],
        ),
        [("a", 2, "y", 70_000)],
    )


def test_spelling_variants_differ_only_in_case_surrounding_spaces_or_unicode_form(ask):
    distinct_ids = ["カナ", "かな", "job١", "job1", "a\x01b", "ab", "e", "Ｓ", "S"]
    runs = {run_id: [("x", 0)] for run_id in [*distinct_ids, "e\u0301", " É", "AB "]}
    runs |= {canonical_id: [("x", 0)] * 2 for canonical_id in ("é", "ab")}
    assert_rows(
        ask("spelling_variants", feed(runs)),
        [
            ("run_id", "e\u0301", 1, "é"),
            ("run_id", " É", 1, "é"),
            ("run_id", "AB ", 1, "ab"),
        ],
    )


def test_histogram_buckets_start_at_powers_of_two(ask):
    buckets = [
        (-1, 1, 0.125),
        (0, 1, 0.25),
        (512, 1, 0.375),
        (1024, 2, 0.625),
        (2048, 2, 0.875),
        (2**40, 1, 1.0),
    ]
    events = timed({0: [-7, 0, 1023, 1024, 2047, 2048, 2048, 2**41 - 1]})
    assert_rows(
        ask("step_duration_histogram", events), [("A", *bucket) for bucket in buckets]
    )


def test_tied_runs_share_ascending_and_descending_ranks(ask):
    assert_rows(
        ask("step_percent_ranks", timed({0: [5, 5, -1, (9, 4)]}, "xyz"), "xyz"),
        [
            ("0", "A", 5, 2, 2, 1 / 3),
            ("1", "A", 5, 2, 2, 1 / 3),
            ("2", "A", -1, 1, 4, 0.0),
            ("3", "A", 9, 4, 1, 1.0),
            ("3", "B", 4, 1, 1, 0.0),
        ],
    )


def test_outlier_must_strictly_exceed_threshold(ask):
    events = timed({0: [-500, 10, 10, 15, 15, 15, 20, 50, 51]})
    assert_rows(ask("step_outlier_runs", events), [("8", "A", 51, 50.0)])


def test_bottleneck_is_first_step_with_max_positive_duration(ask):
    events = timed({0: [(4, 4, 2), (-9, 1, 3), (0, -1, 0)]}, "xyzw")
    assert_rows(
        ask("run_bottlenecks", events, "xyzw"),
        [("0", "A", 4, 10, 0.4), ("1", "C", 3, 4, 0.75)],
    )


def test_slow_tail_excludes_ties_spanning_p90(ask):
    events = timed({0: [(10, 10)] * 9 + [(40, 0), 999]}, "xyz")
    assert_rows(
        ask("slow_tail_attribution", events, "xyz"),
        [("A", 1, 40.0, 10.0, 1.5), ("B", 1, 0.0, 10.0, -0.5)],
    )
    assert_rows(
        ask(
            "slow_tail_attribution",
            timed({0: [(10, 10)] * 8 + [(40, 0)] * 2}, "xyz"),
            "xyz",
        ),
        [],
    )


def test_correlations_use_log_durations_and_require_nonzero_variance(ask):
    events = timed({0: [(1, 100, 7), (10, 10, 7), (100, 1, 7), (5, 0, 7)]}, "xyzw")
    correlations_df = ask("step_correlations", events, "xyzw")
    assert_rows(
        correlations_df, [("A", "B", 3, -1.0), ("A", "C", 4, None), ("B", "C", 3, None)]
    )


def test_state_pair_span_does_not_require_intermediate_states(ask):
    events = feed({"a": [("x", 0), ("z", 10), ("z", 99)], "b": [("x", 10), ("z", 0)]})
    assert_rows(
        ask("state_pair_spans", events, "xyz"),
        [
            ("x", "y", 0, *[None] * 6),
            ("y", "z", 0, *[None] * 6),
            ("x", "z", 2, -10, 10, 0.0, -8.0, 0.0, 8.0),
        ],
    )


def test_preview_floors_timestamps_and_sorts_null_run_id_last(ask):
    events = [(START, -1), (END, 60_711)]
    times = ("1969-12-31 23:59:59", "1970-01-01 00:01:00", 60_712, 60_712 / 60_000)
    assert_rows(
        ask(
            "span_report_preview", feed({None: events, "z": events, "open": events[:1]})
        ),
        [
            (1, "z", *times, "ID:z, PROCESSING_TIME:60712"),
            (2, None, *times, "ID:null, PROCESSING_TIME:60712"),
        ],
    )


def test_live_and_archived_durations_are_compared_pairwise(ask):
    # Of the eight pairs, the live duration is longer in five and equal in one.
    archived_docs = [
        make_run_document_row(f"{i}.json", str(i), "xy", step_ms)
        for i, step_ms in enumerate([1, 2, 3, 8])
    ]
    comparison_df = ask(
        "step_baseline_comparison",
        timed({0: [3, (5, 1)]}, "xyz"),
        "xyz",
        run_docs=archived_docs,
    )
    assert_rows(comparison_df, [("A", 4, 2, 2.5, 4.0, 0.5, 5.5 / 8)])


def test_retention_expires_only_entire_runs_strictly_before_cutoff(ask):
    arrivals = [
        ("kept", 0),
        ("kept", DAY_MS),
        ("", DAY_MS - 1),
        (None, DAY_MS - 1),
        (None, 15 * DAY_MS),
    ]
    events = [
        (seq, run_id, None, None, epoch_ms_to_datetime(ms))
        for seq, (run_id, ms) in enumerate(arrivals)
    ]
    assert_rows(
        ask("event_table_retention", events * 2).select("seq", "received_date"),
        [(0, date(1970, 1, 1)), (1, date(1970, 1, 2)), (4, date(1970, 1, 16))],
    )


def test_variants_preserve_repeated_states_and_share_ranks_on_ties(ask):
    docs = [
        make_run_document_row(str(i), "r", route, i - 1)
        for i, route in enumerate(["xy", "xy", "xxy", "y", "", ["x", None]])
    ]
    assert_rows(
        ask("run_variants", run_docs=docs),
        [
            ("x -> y", 2, 0.5, -0.5, 1),
            ("x -> x -> y", 1, 0.25, 2.0, 2),
            ("y", 1, 0.25, 0.0, 2),
        ],
    )


def test_all_non_null_element_ids_mismatch_when_document_id_is_null(ask):
    elements = [None, *((run_id, "x", 0) for run_id in ["a", None, "z", "A", "z"])]
    docs = [
        ("1", "a", elements),
        ("2", None, [("b", "x", 0)]),
        make_run_document_row("3", "c", "xy"),
        ("4", None, None),
    ]
    assert_rows(
        ask("document_id_audit", run_docs=docs),
        [("1", "a", 5, 1, 3, 2, "z"), ("2", None, 1, 0, 1, 1, "b")],
    )


def test_superseded_documents_treats_empty_array_as_prefix(ask):
    relations = {
        "": "snapshot",
        "x": "snapshot",
        "xy": "copy",
        "xyz": "longer",
        "y": "different",
    }
    docs = [make_run_document_row(f"1{route}", "a", route) for route in relations] + [
        make_run_document_row("9", "a", "xy")
    ]
    docs += [
        make_run_document_row("6", "b", "x"),
        make_run_document_row("7", "b", ""),
        make_run_document_row("8", "b", ""),
    ]
    expected = [
        (f"1{route}", "a", "9", relation) for route, relation in relations.items()
    ]
    expected += [("6", "b", "8", "longer"), ("7", "b", "8", "copy")]
    assert_rows(ask("superseded_documents", run_docs=docs), expected)


EMPLOYEE_TABLES = {
    "divisions": [
        ("d", "Sales", "North"),
        ("e", "Sales", "North"),
        ("f", "Empty", "South"),
    ],
    "employees": [
        ("9", "Nine", "d", "9", 50),
        ("10", "Ten", "d", "09", 50),
        ("2", "Two", "d", "7", -1),
        ("3", "Three", "d", "9", None),
        ("4", "Four", "e", None, None),
        ("7", "Seven", "unlisted", None, 99),
    ],
}


def test_null_salaries_tie_for_last_rank(ask):
    assert_rows(
        ask("salary_ranking", **EMPLOYEE_TABLES),
        [
            ("10", 50, 1, 1, 1),
            ("9", 50, 2, 1, 1),
            ("2", -1, 3, 3, 2),
            ("3", None, 4, 4, 3),
            ("4", None, 5, 4, 3),
        ],
    )


def test_headcounts_include_employees_with_null_salary(ask):
    assert_rows(
        ask("salary_stats_rollup", **EMPLOYEE_TABLES),
        [
            ("division", "North", "d", 4, 99, 50, 50.0),
            ("division", "North", "e", 1, None, None, None),
            ("region", "North", None, 5, 99, 50, 50.0),
            ("company", None, None, 5, 99, 50, 50.0),
        ],
    )


def test_nth_salary_uses_row_number_and_joins_manager_from_any_division(ask):
    assert_rows(
        ask("nth_salary_per_division", **EMPLOYEE_TABLES),
        [("d", "Sales", "North", "2", "Two", -1, "Seven")],
    )


def test_manager_join_uses_exact_string_match(ask):
    assert_rows(
        ask("employee_directory", **EMPLOYEE_TABLES).select(
            "employee_id", "manager_name", "above_manager"
        ),
        [
            ("9", "Nine", 0),
            ("10", None, None),
            ("2", "Seven", -100),
            ("3", "Nine", None),
            ("4", None, None),
        ],
    )


def test_rejected_inserts_preserve_input_values_and_list_all_violations(ask):
    valid_row = (1, 999_999_999, "\U0001f4c4" * 9 + "  ", "", None, None)
    invalid_row = (2, None, " 123456789 ", None, -(10**8), 5)
    reasons = "employee_id:not_null,employee_name:too_long,division_id:not_null,manager_id:too_long"
    assert_rows(
        ask("rejected_employee_inserts", employee_inserts=[valid_row, invalid_row]),
        [(*invalid_row, reasons)],
    )
