"""End-to-end tests for every CLI command. All documents, including the corrupt ones, are synthetic."""

import pytest

from steplens.chain import DEFAULT_CHAIN
from steplens.cli import main
from steplens.jobs import ingest, retention, staff, step_tables, upserts
from steplens.plans.catalog import QUERIES
from steplens.sources.store import Store
from tests.samples import END, START, document, feed, write_files, write_table
from tests.support import assert_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "runs",
        {"a.json": document("a", [(START, 100), (END, 150)]), "zero.json": ""},
    )


@pytest.fixture
def events(tmp_path):
    rows = feed({"a": [("NEW", 5), (DEFAULT_CHAIN.states[1], 9)]})
    write_table(tmp_path / "feed" / "1.parquet", "state_events", rows)
    return tmp_path / "feed"


def test_report_is_printed_or_saved(spark, run, folder, tmp_path):
    output = run(
        "top-runs-by-span",
        "-d",
        folder,
        "-o",
        "slowest",
        "--record",
        tmp_path / "record",
    )
    assert "ID:a, PROCESSING_TIME:50\n" in output and "empty file" in output
    audit_df = Store(spark, tmp_path / "record").read(ingest.AUDIT)
    assert_rows(
        audit_df,
        [("a.json", "accepted", None), ("zero.json", "rejected", "empty file")],
    )
    run(
        "processing-span-report",
        "-d",
        folder,
        "--span",
        END,
        START,
        "--save",
        tmp_path / "out",
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "processing_spans"))
        .first()
        .processing_ms
        == -50
    )


def test_profile_and_query_commands(run, folder, awkward_dir):
    assert "stats[].utcTimeStamp" in run("profile", "-d", folder)
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    assert "runs_with_span" in run("query", "run_counts", "--data", awkward_dir)


def test_file_jobs_share_a_store(spark, run, folder, tmp_path):
    options = ["-d", folder, "--store", tmp_path / "store"]
    assert [run("ingest", *options) for _ in range(2)] == [
        "New files: 2\n",
        "New files: 0\n",
    ]
    archive_path = write_table(
        tmp_path / "docs.parquet", "run_docs", [("0.json", "a", [])]
    )
    for command in (
        ["audit"],
        ["archive"],
        ["watch"],
        ["merge-documents", "--start-from", archive_path],
    ):
        run(*command, *options)
    store = Store(spark, tmp_path / "store")
    tables = [ingest.AUDIT, ingest.ARCHIVE, ingest.EVENTS, ingest.QUARANTINE]
    assert [store.read(table).count() for table in tables] == [2, 1, 2, 1]
    assert_rows(
        store.read(upserts.DOCUMENTS).select("source_file", "action"),
        [("a.json", "updated")],
    )


def test_diagnose_salvage_infer_and_worker_error_commands(run, tmp_path):
    # Synthetic files, one of them deliberately truncated.
    text = document("a", [("FAILED", 1)]).replace('"state"', '"worker": "w-7", "state"')
    folder = write_files(
        tmp_path / "runs", {"a.json": text, "cut.json": text[:-1], "zero.json": ""}
    )
    options = ["-d", folder, "--store", tmp_path / "store"]
    output = run("diagnose", *options)
    assert "Expecting ','" in output and "zero.json" in output
    assert run("salvage", *options) == "Events recovered: 1\n"
    assert "worker: string" in run("infer", *options)
    assert "w-7" in run("worker-error-report", "-d", folder)


def test_event_log_append_and_maintenance(spark, run, events, tmp_path):
    for _ in range(2):
        run("append-events", "--events", events, "--store", tmp_path / "store")
    assert len(run("maintain-events", "--store", tmp_path / "store").split()) == 2
    assert Store(spark, tmp_path / "store").read(retention.EVENT_LOG).count() == 2


def test_compaction_preserves_rows_and_lists_old_folders(run, folder, tmp_path):
    store_options = ["--store", tmp_path / "store"]
    run("ingest", "-d", folder, *store_options)
    old_folders = sorted(map(str, tmp_path.glob("store/*/write=*")))
    output_before = run("show", *store_options, "quarantine")
    assert sorted(run("compact", *store_options).split()) == old_folders
    assert (
        run("show", *store_options, "quarantine") == output_before
        and "zero.json" in output_before
    )


def test_feed_jobs(spark, run, events, tmp_path):
    run("merge-matrix", "--events", events, "--store", tmp_path / "matrix")
    assert step_tables.read_matrix(
        Store(spark, tmp_path / "matrix"), DEFAULT_CHAIN
    ).first()[:3] == ("a", 5, 9)
    output = run(
        "refresh-daily-stats", "--events", events, "--store", tmp_path / "days"
    )
    assert output == "Dates refreshed: 1970-01-01\n"
    assert DEFAULT_CHAIN.states[1] in run(
        "live", "run-status", "--events", events, "--store", tmp_path / "live"
    )


def test_staff_jobs(spark, run, awkward_dir, tmp_path):
    insert_options = ["--inserts", f"{awkward_dir}/employee_inserts.parquet"]
    run(
        "merge-staff",
        *insert_options,
        "--start-from",
        f"{awkward_dir}/employees.parquet",
        "--store",
        tmp_path / "merged",
    )
    merged_df = Store(spark, tmp_path / "merged").read(staff.STAFF)
    assert {row.action for row in merged_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    run(
        "load-staff",
        *insert_options,
        "--divisions",
        f"{awkward_dir}/divisions.parquet",
        "--store",
        tmp_path / "loaded",
    )
    assert_rows(
        spark.table("division").select("division_id"), [("d1",), ("d2",), ("d4",)]
    )


@pytest.mark.parametrize(
    ("arguments", "code", "message"),
    [
        (["processing-span-report", "-d", "/no/such/folder"], 1, "No such folder"),
        (["step-top-runs-report", "-d", ".", "-o", "quickest"], 2, "invalid choice"),
        (
            ["step-top-runs-report", "-d", ".", "-o", "slowest", "--states", "ONLY"],
            2,
            "A chain needs",
        ),
        (["show", "--store", "/no/such/folder"], 1, "No job has committed"),
        (["query", "run_counts", "--data", "/no/such/folder"], 1, "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, capsys, arguments, code, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == code
    assert message in capsys.readouterr().err
