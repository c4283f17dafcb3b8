"""Test batch jobs with reruns, interruptions and late data. All files, including corrupt ones, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pytest

from steplens.chain import DEFAULT_CHAIN, Chain
from steplens.functions.clock import DAY_MS
from steplens.jobs import ingest, retention, staff, step_tables, upserts
from steplens.plans.tables_sql import STATE_MATRIX_MERGE
from steplens.sources.folder import read_folder
from steplens.sources.store import Store
from tests.samples import (
    MONDAY_MS,
    make_edge_case_events,
    document,
    feed,
    make_file_rows,
    make_df,
    epoch_ms_to_datetime,
    write_dataset,
    write_files,
)
from tests.support import assert_matches_sql, assert_rows

FILES = {
    "m.json": document("a", [("NEW", MONDAY_MS), ("FAILED", MONDAY_MS + DAY_MS)]),
    "n.json": '{"id": "cut',
}


def ingest_once(spark, path, files, landed_ms=MONDAY_MS) -> int:
    with Store(spark, path) as store:
        return ingest.ingest_files(
            store, make_df(spark, "run_files", make_file_rows(files, landed_ms))
        )


def test_ingest_partitions_events_by_date_and_quarantines_malformed_files(
    spark, tmp_path
):
    assert ingest_once(spark, tmp_path, FILES) == 2
    store = Store(spark, tmp_path)
    quarantined_df = store.read(ingest.QUARANTINE).select(
        "source_file", "content", "reason", "fault"
    )
    assert_rows(quarantined_df, [("n.json", FILES["n.json"], "malformed", "syntax")])
    partition_dirs = {
        Path(file).parent.name for file in store.read(ingest.EVENTS).inputFiles()
    }
    assert partition_dirs == {"event_date=2025-03-03", "event_date=2025-03-04"}

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert ingest_once(spark, tmp_path, FILES) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_ingest_resumes_after_interruption_and_loads_late_files(spark, tmp_path):
    ingest_once(spark, tmp_path, FILES)
    extended_files = FILES | {"x.json": FILES["m.json"]}
    ingest.ingest_files(
        Store(spark, tmp_path),
        make_df(spark, "run_files", make_file_rows(extended_files)),
    )

    assert (
        ingest_once(
            spark,
            tmp_path,
            extended_files | {"a.json": FILES["m.json"]},
            MONDAY_MS - DAY_MS,
        )
        == 2
    )
    stored_df = Store(spark, tmp_path).read(ingest.EVENTS).select("source_file", "pos")
    assert_rows(
        stored_df,
        [(name, pos) for name in ("a.json", "m.json", "x.json") for pos in (0, 1)],
    )


def test_ingest_tolerates_out_of_range_timestamps(spark, tmp_path):
    ingest_once(
        spark,
        tmp_path,
        {"a.json": document("a", [("NEW", 2**63 - 1), ("NEW", -(2**63)), ("NEW", -1)])},
    )
    stored_df = Store(spark, tmp_path).read(ingest.EVENTS).select("pos", "event_date")
    assert_rows(stored_df, [(0, None), (1, None), (2, date(1969, 12, 31))])


def test_archive_preserves_valid_documents(spark, tmp_path):
    files = {
        f"{run}.json": document(run, [("é", ts_ms) for ts_ms in range(run)])
        for run in range(60)
    }
    files_df = read_folder(
        spark, write_files(tmp_path / "runs", files | {"n.json": FILES["n.json"]})
    )
    archive_df = ingest.archive_files(Store(spark, tmp_path / "store"), files_df)
    assert archive_df.dtypes == make_df(spark, "run_docs", []).dtypes
    assert sorted(archive_df.collect()) == sorted(
        (f"{run}.json", str(run), [(str(run), "é", ts_ms) for ts_ms in range(run)])
        for run in range(60)
    )
    assert len(archive_df.inputFiles()) == 1


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_document_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    existing_rows = [
        ("b.json", "same name", []),
        ("c.json", "older", []),
        ("z.json", "older", None),
        ("d.json", "safe", []),
    ]
    events = [("NEW", 1)]
    batches = [
        {
            "b.json": document("same name", events),
            "e.json": document("older", events),
            "f.json": document("new", []),
        },
        {
            "g.json": document("new", events),
            "h.json": document("safe", [("NEW", None)]),
            "a.json": document("safe", []),
        },
    ]
    store = Store(spark, tmp_path)
    upserts.init_documents_table(store, make_df(spark, "run_docs", existing_rows))
    for index in order:
        upserts.merge_documents(
            store, make_df(spark, "run_files", make_file_rows(batches[index]))
        )
    assert_rows(
        store.read(upserts.DOCUMENTS).selectExpr(
            "id", "source_file", "size(stats)", "action"
        ),
        [
            ("same name", "b.json", 0, "kept"),
            ("older", "e.json", 1, "updated"),
            ("new", "g.json", 1, "inserted"),
            ("safe", "d.json", 0, "kept"),
        ],
    )


def test_matrix_merge_is_independent_of_batch_boundaries(spark, tmp_path):
    events = make_edge_case_events(random.Random(2), runs=40)
    batches = [make_df(spark, "state_events", events[start::3]) for start in range(3)]
    step_tables.merge_matrix(
        Store(spark, tmp_path / "store"), batches[1], DEFAULT_CHAIN
    )
    for batch_df in (*batches, batches[0]):
        with Store(spark, tmp_path / "store") as store:
            change = step_tables.merge_matrix(store, batch_df, DEFAULT_CHAIN)
    assert change.after.isEmpty()
    data_dir = write_dataset(tmp_path / "data", state_events=events)
    assert_matches_sql(
        step_tables.read_matrix(store, DEFAULT_CHAIN), STATE_MATRIX_MERGE, data_dir
    )


def test_late_event_moves_duration_to_another_date(spark, tmp_path):
    store = Store(spark, tmp_path)
    chain = Chain.of_states(["x", "y"])

    def refresh(*events):
        rows = [
            (seq, run, state, MONDAY_MS + day * DAY_MS, epoch_ms_to_datetime(0))
            for seq, run, state, day in events
        ]
        return step_tables.refresh_daily_stats(
            store, make_df(spark, "state_events", rows), chain
        )

    history = [
        (10, "a", "x", 1),
        (11, "a", "y", 2),
        (12, "b", "x", 5),
        (13, "b", "y", 5),
    ]
    assert refresh(*history) == ["2025-03-04", "2025-03-08"]
    assert refresh((5, "a", "x", 0)) == ["2025-03-03", "2025-03-04"]
    assert refresh((5, "a", "x", 0)) == []
    stats_df = store.read(step_tables.DAILY_STATS).select("start_date", "runs", "max")
    assert_rows(stats_df, [(date(2025, 3, 3), 1, 2 * DAY_MS), (date(2025, 3, 8), 1, 0)])


def test_daily_refresh_is_unaffected_by_matrix_merge_on_same_store(spark, tmp_path):
    store = Store(spark, tmp_path)
    chain = Chain.of_states(["x", "y"])
    events_df = make_df(spark, "state_events", feed({"a": [("x", 1), ("y", 8)]}))
    step_tables.merge_matrix(store, events_df, chain)
    step_tables.refresh_daily_stats(store, events_df, chain)
    assert_rows(store.read(step_tables.DAILY_STATS).select("runs", "max"), [(1, 7)])


def test_daily_refresh_tolerates_timestamps_in_wrong_unit(spark, tmp_path):
    store = Store(spark, tmp_path)
    chain = Chain.of_states(["x", "y"])
    micros = MONDAY_MS * 1_000
    for seq, run in [(0, "a"), (2, "b")]:
        rows = [
            (seq, run, "x", micros, epoch_ms_to_datetime(0)),
            (seq + 1, run, "y", micros + 7, epoch_ms_to_datetime(0)),
        ]
        step_tables.refresh_daily_stats(
            store, make_df(spark, "state_events", rows), chain
        )
    stats_df = store.read(step_tables.DAILY_STATS).selectExpr(
        "unix_date(start_date)", "runs"
    )
    assert_rows(stats_df, [(micros // DAY_MS, 2)])


def test_create_table_raises_if_name_exists_at_another_location(spark, tmp_path):
    staff.TypedTable("taken", str(tmp_path / "theirs"), staff.DIVISION_FIELDS).create(
        spark
    )
    staff.TypedTable("taken", str(tmp_path / "theirs"), staff.DIVISION_FIELDS).create(
        spark
    )
    with pytest.raises(ValueError, match="already exists"):
        staff.TypedTable("taken", str(tmp_path / "ours"), staff.DIVISION_FIELDS).create(
            spark
        )


def test_typed_tables_load_valid_rows_and_quarantine_invalid_rows(spark, tmp_path):
    inserts = [
        (1, 54_612, "Nine_char   ", "d1", None, 5),
        (2, 10**9, "Ten_chars_", "d1", 1, 5),
        (3, None, "", "d1", 1, 5),
    ]
    inserts_df = make_df(spark, "employee_inserts", inserts)
    divisions_df = make_df(
        spark, "divisions", [("d1", "Sales", "North"), ("d2", "Sales", "Southeast")]
    )
    reordered_df = inserts_df.select(*inserts_df.columns[::-1])
    employee_table, division_table = staff.load_tables(
        reordered_df, divisions_df, str(tmp_path / "it's a"), "typed_"
    )

    assert (
        "employee_name VARCHAR(9)"
        in spark.sql(f"SHOW CREATE TABLE {employee_table.name}").first()[0]
    )
    assert_rows(
        spark.table(employee_table.name), [("54612", "Nine_char", "d1", None, 5)]
    )
    assert_rows(spark.read.parquet(division_table.location), [("d1", "Sales", "North")])
    assert_rows(
        spark.read.parquet(employee_table.rejected_location).select(
            "insert_no", "reason"
        ),
        [
            (2, "employee_id: too_long, employee_name: too_long"),
            (3, "employee_id: not_null"),
        ],
    )


def test_staff_upsert_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    staff.init_staff_table(
        store,
        make_df(
            spark,
            "employees",
            [("7", "Old", "d1", "1", 5), ("08", "Zero", "d1", None, 5)],
        ),
    )
    inserts = [
        (1, 7, "First", "d1", 2, 6),
        (2, 7, None, "d2", None, None),
        (3, 7, "No", None, 2, 6),
        (4, 8, "", "d1", 7, 6),
    ]
    for _ in range(2):
        staff.upsert_staff(store, make_df(spark, "employee_inserts", inserts))
        assert_rows(
            store.read(staff.STAFF).drop("insert_no"),
            [
                ("7", None, "d2", None, None, "updated"),
                ("08", "Zero", "d1", None, 5, "kept"),
                ("8", "", "d1", "7", 6, "inserted"),
            ],
        )
        assert_rows(
            store.read(staff.REJECTED_INSERTS).select("insert_no", "reason"),
            [(3, "division_id: not_null")],
        )


def test_late_event_refresh_reads_only_affected_partitions(spark, tmp_path):
    chain = Chain.of_states(["x", "y"])
    store = Store(spark, tmp_path)
    runs = {
        str(day): [("x", day * DAY_MS + 10), ("y", day * DAY_MS + 30)]
        for day in range(3)
    }
    step_tables.refresh_daily_stats(
        store, make_df(spark, "state_events", feed(runs)), chain
    )
    # Corrupt an unaffected partition so that the refresh fails if it reads it.
    (unaffected_file,) = tmp_path.glob(
        "daily_durations/*/start_date=1970-01-01/*.parquet"
    )
    unaffected_file.write_text("ruined")

    late_events_df = make_df(
        spark,
        "state_events",
        [(-1, "2", "x", 2 * DAY_MS - 70, epoch_ms_to_datetime(0))],
    )
    assert step_tables.refresh_daily_stats(store, late_events_df, chain) == [
        "1970-01-02",
        "1970-01-03",
    ]
    stats_df = store.read(step_tables.DAILY_STATS).selectExpr(
        "day(start_date)", "runs", "max"
    )
    assert_rows(stats_df, [(1, 1, 20), (2, 2, 100)])


def test_compaction_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    events = feed({"a": [("x", ts_ms) for ts_ms in range(12)]})
    with Store(spark, tmp_path) as store:
        for start in range(0, 12, 3):
            retention.append_events(
                store, make_df(spark, "state_events", events[start:])
            )
    retention.maintain_events(Store(spark, tmp_path))
    assert Store(spark, tmp_path).read(retention.EVENT_LOG).count() == 30
    for _ in range(2):
        with Store(spark, tmp_path) as store:
            retention.maintain_events(store)
        event_log_df = store.read(retention.EVENT_LOG)
        assert (
            store.commits,
            event_log_df.count(),
            len(event_log_df.inputFiles()),
        ) == (2, 12, 1)
