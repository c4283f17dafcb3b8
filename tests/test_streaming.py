"""Tests for streaming jobs with out-of-order and duplicate events, failures and restarts."""

import os
import random
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from steplens.chain import Chain
from steplens.jobs.ingest import QUARANTINE, daily_overview
from steplens.plans import live, live_sql
from steplens.sources.dataset import SCHEMAS
from steplens.sources.store import Store
from steplens.streaming import timings
from steplens.streaming.alerts import DeadlineAlerts
from steplens.streaming.counts import RunStatus, StateCounts
from steplens.streaming.files import FileIngest, run_folder_ingest
from steplens.streaming.job import watch_table
from steplens.streaming.timings import SpanTotals, StepStats, TopRuns
from tests.samples import (
    END,
    START,
    make_edge_case_events,
    document,
    make_df,
    epoch_ms_to_datetime,
    write_dataset,
    write_files,
    write_table,
)
from tests.support import assert_matches_sql, assert_rows

REFERENCE_SQL_BY_JOB = {
    StateCounts: live_sql.STREAM_STATE_COUNTS,
    RunStatus: live_sql.STREAM_RUN_STATUS,
    StepStats: live_sql.STREAM_STEP_STATS,
    SpanTotals: live_sql.STREAM_SPAN_TOTALS,
    DeadlineAlerts: live_sql.STREAM_DEADLINE_ALERTS,
    TopRuns: live_sql.STREAM_TOP_RUNS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a new event file, runs the job on all available input and returns its result."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job, events):
        rows = [(*event, epoch_ms_to_datetime(0))[:5] for event in events]
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            "state_events",
            rows,
        )
        return job.run(
            watch_table(spark, str(landing_dir), SCHEMAS["state_events"], 1),
            str(tmp_path / "store"),
        )

    return write_and_run


@pytest.fixture
def rows_read(spark, as_if_large, tmp_path):
    """Provide a function that applies one batch and counts rows read from the batch, history table and appended data."""

    def apply_batch(job, history_table, events):
        accumulators = {
            source: spark.sparkContext.accumulator(0)
            for source in ("batch", "history", "added")
        }

        def track_reads(df, source):
            def count_rows(record_batches):
                for record_batch in record_batches:
                    accumulators[source].add(record_batch.num_rows)
                    yield record_batch

            return df.mapInArrow(count_rows, df.schema)

        batch_df = job.prepare(
            make_df(
                spark,
                "state_events",
                [(*event, epoch_ms_to_datetime(0)) for event in events],
            )
        )
        with Store(spark, tmp_path / "store") as store:
            read, append = store.read, store.append
            store.read = lambda table: (
                track_reads(read(table), "history")
                if table is history_table
                else read(table)
            )
            store.append = lambda table, rows: track_reads(append(table, rows), "added")
            job.apply(store, track_reads(batch_df, "batch"))
        return {
            source: accumulator.value for source, accumulator in accumulators.items()
        }

    return apply_batch


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    deliver, tmp_path, monkeypatch, job
):
    events = make_edge_case_events(random.Random(4), runs=60)
    original_commit = Store.commit

    def fail_before_commit(store):
        raise OSError("stopped")

    def fail_after_commit(store):
        original_commit(store)
        raise OSError("stopped")

    for failing_commit, batch in [
        (fail_before_commit, events[0::3]),
        (fail_after_commit, events[1::3]),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Store, "commit", failing_commit)
            deliver(job(), batch)
    result_df = deliver(job(), events[2::3] + events[:50])
    assert (
        assert_matches_sql(
            result_df,
            REFERENCE_SQL_BY_JOB[job],
            write_dataset(tmp_path / "data", state_events=events),
        )
        > 0
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_batch_without_valid_events_produces_empty_result(deliver, job):
    assert deliver(job(), [(1, None, START, 5)]).isEmpty()


def test_resume_with_different_config_raises(deliver):
    deliver(StateCounts(period_ms=100), [(1, "a", START, 5)])
    with pytest.raises(StreamingQueryException, match="was built with StateCounts"):
        deliver(StateCounts(period_ms=200), [(2, "a", START, 5)])


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_end(deliver):
    job = DeadlineAlerts(limit_ms=100)
    assert deliver(
        job,
        [
            (1, "a", START, 50),
            (2, "b", START, 50),
            (3, "b", END, 49),
            (4, "c", "NEW", 150),
        ],
    ).isEmpty()
    assert_rows(
        deliver(job, [(5, "b", END, 151)]), [(1, "a", 50, 150), (2, "b", 50, 150)]
    )
    assert_rows(deliver(job, [(0, "a", END, 150)]), [(2, "b", 50, 150)])
    assert_rows(deliver(job, [(1, "a", START, 50)]), [(2, "b", 50, 150)])


def test_corrected_duration_replaces_previous_value_in_step_stats(deliver):
    job = StepStats(Chain.of_states(["x", "y"]))
    ends = [(20, "a", "y", 10), (21, "b", "y", 20), (22, "c", "y", 900)]
    starts = [(10, "a", "x", 0), (11, "b", "x", 0), (12, "c", "x", 0)]
    assert_rows(deliver(job, starts + ends), [("A", 3, 10, 900, 310.0)])
    assert_rows(deliver(job, [(1, "b", "x", -30)]), [("A", 3, 10, 900, 320.0)])
    assert_rows(deliver(job, [(2, "c", "x", 870)]), [("A", 3, 10, 50, 30.0)])


def test_run_dropping_out_of_top_k_is_replaced(deliver):
    job = TopRuns(k=1)
    starts = [(seq, run_id, "NEW", 0) for seq, run_id in enumerate("abc")]
    deliver(job, [*starts, (10, "a", END, 10), (11, "b", END, 20), (12, "c", END, 30)])
    assert_rows(
        deliver(job, [(13, "c", END, 40)]),
        [("slowest", 1, "c", 40), ("fastest", 1, "a", 10)],
    )
    assert_rows(
        deliver(job, [(14, "c", END, 15)]),
        [("slowest", 1, "b", 20), ("fastest", 1, "a", 10)],
    )


def test_folder_ingest_resumes_after_restart(spark, tmp_path):
    # The files are synthetic, and two are intentionally invalid.
    folder = tmp_path / "runs"
    store_path = str(tmp_path / "store")
    content = document("a", [(START, 7), (END, 3)])
    run_folder_ingest(
        spark,
        write_files(folder, {"m.json": content, "n.json": content[:-1]}),
        store_path,
        batch_bytes=1,
    )
    write_files(folder, {"a.json": content, "zero.json": "", "other.txt": content})
    write_files(folder / "day=1", {"below.json": content, "nothing.json": ""})
    os.utime(folder / "a.json", (1e9, 1e9))
    run_folder_ingest(spark, str(folder), store_path)

    store = Store(spark, store_path)
    assert_rows(
        FileIngest().result(store),
        [
            ("a.json", "accepted", "a", 2, 7),
            ("m.json", "accepted", "a", 2, 7),
            ("n.json", "rejected", None, 0, None),
            ("zero.json", "rejected", None, 0, None),
        ],
    )
    quarantined_df = store.read(QUARANTINE).select("source_file", "content", "reason")
    assert_rows(
        quarantined_df,
        [("n.json", content[:-1], "malformed"), ("zero.json", "", "empty file")],
    )
    assert daily_overview(store).filter("landed_date IS NULL").isEmpty()


def test_span_pairs_are_recomputed_only_for_out_of_order_events(deliver, monkeypatch):
    job = SpanTotals()
    with monkeypatch.context() as patch:
        patch.delattr(timings, "lookup")
        deliver(
            job,
            [(10, "probe", START, 0), (20, "probe", END, 5), (30, "probe", START, 100)],
        )
        in_order_events = [
            (20, "probe", END, 5),
            (40, "probe", END, 107),
            (5, "probe", "NEW", 0),
            (41, "idle", "NEW", 0),
        ]
        assert_rows(deliver(job, in_order_events), [("probe", 2, 12), ("idle", 0, 0)])
    assert_rows(
        deliver(job, [(15, "probe", START, 4)]), [("probe", 2, 8), ("idle", 0, 0)]
    )
    assert_rows(
        deliver(job, [(50, "probe", END, 200)]), [("probe", 3, 108), ("idle", 0, 0)]
    )


def test_span_totals_limit_batch_and_history_scans_for_out_of_order_hot_run(
    spark, rows_read, tmp_path
):
    job = SpanTotals()
    first_batch = [
        (10 * i, "probe", END if i % 2 else START, 10 * i) for i in range(100)
    ]
    assert rows_read(job, job.MARKS, first_batch)["batch"] == 2 * len(first_batch)
    second_batch = [(5, "probe", START, 7), (1000, "other", "NEW", 0)]
    read_counts = rows_read(job, job.MARKS, second_batch)
    assert read_counts["batch"] == 2 * len(second_batch)
    # History is scanned twice, plus once for deduplication, which on real files skips data outside the batch's range.
    assert read_counts["history"] <= 3 * len(first_batch)
    assert_rows(
        job.result(Store(spark, tmp_path / "store")),
        [("probe", 50, 493), ("other", 0, 0)],
    )


def test_span_totals_with_nulls_duplicates_and_missing_start_events(
    deliver, as_if_large
):
    job = SpanTotals()
    incomplete_events = [
        (1, None, START, 0),
        (2, "a", None, 0),
        (3, "lost", START, None),
    ]
    assert deliver(job, incomplete_events).isEmpty()
    first_batch = [
        (10, "a", START, 100),
        (30, "a", START, 300),
        (31, "", END, 50),
        (32, "idle", "NEW", 0),
    ]
    assert_rows(
        deliver(job, first_batch * 2 + incomplete_events),
        [("a", 0, 0), ("", 0, 0), ("idle", 0, 0)],
    )
    # Deduplication keeps the first event received for each seq, even if a later payload differs.
    second_batch = [
        (20, "a", END, 90),
        (21, "", START, 45),
        (30, "a", START, 999),
        (33, "idle", END, 1),
    ]
    assert_rows(deliver(job, second_batch), [("a", 1, -10), ("", 1, 5), ("idle", 0, 0)])
    assert_rows(
        deliver(job, [(40, "a", END, 307), (22, "", START, 48)]),
        [("a", 2, -3), ("", 1, 2), ("idle", 0, 0)],
    )


def test_state_counts_scan_new_events_once(rows_read):
    job = StateCounts()
    events = [(seq, f"run{seq % 7}", START, seq) for seq in range(100)]
    assert rows_read(job, job.SEEN, events[:60]) == {
        "batch": 60,
        "history": 0,
        "added": 60,
    }
    read_counts = rows_read(job, job.SEEN, events[50:])
    assert (read_counts["batch"], read_counts["added"]) == (2 * 50, 40)


def test_state_counts_with_nulls_duplicates_and_runs_spanning_batches(
    deliver, as_if_large
):
    job = StateCounts(period_ms=100, late_ms=10)
    incomplete_events = [(1, None, "x", 0), (2, "a", None, 0), (3, "a", "x", None)]
    assert deliver(job, incomplete_events).isEmpty()
    first_batch = [
        (10, "a", "x", -50),
        (11, "a", "x", -5),
        (12, "", "x", -5),
        (13, "a", "y", 5),
        (14, "a", "z", 5, None),
    ]
    unchanged_rows = [(0, "y", 1, 1, 0), (0, "z", 1, 1, None)]
    assert_rows(
        deliver(job, first_batch * 2 + incomplete_events),
        [(-100, "x", 3, 2, 1), *unchanged_rows],
    )
    # Deduplication keeps the first event received for each seq, even if a later payload differs.
    second_batch = [
        (9, "a", "x", -99),
        (11, "c", "w", 0),
        (20, "b", "x", -1),
        (21, "a", "x", 100),
    ]
    assert_rows(
        deliver(job, second_batch + first_batch),
        [(-100, "x", 5, 3, 2), (100, "x", 1, 1, 0), *unchanged_rows],
    )


def test_run_status_computes_batch_range_only_when_history_exists(rows_read):
    job = RunStatus()
    events = [(seq, f"run{seq % 7}", START, seq) for seq in range(100)]
    assert rows_read(job, job.SEEN, events[:60]) == {
        "batch": 60,
        "history": 0,
        "added": 60,
    }
    assert rows_read(job, job.SEEN, events[50:]) == {
        "batch": 2 * 50,
        "history": 60,
        "added": 40,
    }


def test_run_status_finds_latest_event_with_single_aggregate(deliver):
    deliver(RunStatus(), [(1, "a", START, 5)])
    plan = (
        deliver(RunStatus(), [(2, "a", END, 6)])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"partial_\w+\([^)]*last_ms", plan)) == 1


def test_run_status_with_nulls_duplicates_and_tied_timestamps(deliver, as_if_large):
    job = RunStatus(goal="done")
    incomplete_events = [(1, None, "x", 0), (2, "a", None, 99), (3, "a", "done", None)]
    first_batch = [
        (10, "a", "z", 7),
        (12, "a", "m", 7),
        (13, "a", "y", -4),
        (14, "", "x", 0),
        (None, "", "y", 0),
    ]
    assert_rows(
        deliver(job, first_batch * 2 + incomplete_events),
        [("a", "m", -4, 7, 3, False), ("", "x", 0, 0, 2, False)],
    )
    assert_rows(
        deliver(job, incomplete_events),
        [("a", "m", -4, 7, 3, False), ("", "x", 0, 0, 2, False)],
    )
    # Deduplication keeps the first event received for each seq, even if a later payload differs.
    second_batch = [
        (11, "a", "y", 7),
        (12, "b", "x", 50),
        (20, "a", "done", 6),
        (21, "", "a", 0),
    ]
    assert_rows(
        deliver(job, second_batch),
        [("a", "m", -4, 7, 5, True), ("", "a", 0, 0, 3, False)],
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(live) if name.startswith("stream_")]
)
def test_named_query_limits_batch_size_and_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    file_name = (
        "run_files.parquet" if name == "stream_file_ingest" else "state_events.parquet"
    )
    arrow_table = pq.read_table(f"{awkward_dir}/{file_name}")
    landing_dir = tmp_path / "data" / file_name
    landing_dir.mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/declared_steps.parquet", landing_dir.parent)
    original_commit = Store.commit

    def write_and_run(*parts):
        for part in parts:
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))),
                landing_dir / f"{part}.parquet",
            )
        return getattr(live, name)(
            spark, str(landing_dir.parent), str(tmp_path / "store"), batch_bytes=1
        )

    def fail_on_second_batch(store):
        if store.commits:
            raise OSError("stopped")
        original_commit(store)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", fail_on_second_batch)
        write_and_run(0, 1)
    assert_matches_sql(write_and_run(2), getattr(live_sql, name.upper()), awkward_dir)
    assert Store(spark, tmp_path / "store").commits == 3
