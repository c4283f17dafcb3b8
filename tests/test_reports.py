"""Tests for report jobs on real directories. All documents, including malformed ones, are synthetic."""

import pytest

from steplens.chain import DEFAULT_CHAIN, Chain, Span
from steplens.jobs import reports
from steplens.sources.folder import read_folder
from tests.samples import END, START, document, make_run_events, write_files
from tests.support import assert_rows

DIRECTED_REPORTS = [
    reports.step_runtime_report,
    reports.step_top_runs_report,
    reports.top_durations_overall,
    reports.discovered_step_report,
    reports.top_runs_by_span,
    reports.top_runs_by_elapsed,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write seven complete runs (step s of run r takes 100 * s * r ms) plus invalid and hidden files to be excluded."""
    runs = {
        f"r{r}": make_run_events(
            1_700_000_000_000 + r * 10**6, (100 * s * r for s in range(1, 12))
        )
        for r in range(1, 8)
    }
    files = {
        f"{run_id}.json": document(run_id, events, indent=2)
        for run_id, events in runs.items()
    }
    slow_doc = document("slow", make_run_events(0, [10**6] * 11))
    files |= {
        "cut.json": slow_doc[:-9],
        "zero 100%+.json": "",
        "_hidden.json": slow_doc,
        "two.json": f"{slow_doc}\n{slow_doc}",
    }
    return write_files(tmp_path_factory.mktemp("runs") / "batch [1]", files)


def get_expected_step_statistics(step: int) -> tuple:
    return (
        100 * step,
        700 * step,
        400.0 * step,
        160.0 * step,
        400.0 * step,
        640.0 * step,
    )


def lines(section) -> list[str]:
    return [row.line for row in section.rows.collect()]


def test_read_folder_preserves_file_names_and_contents(spark, tmp_path):
    files = {
        "a b+c%20#.json": "line 1\r\nline é\n",
        "zero é+%.json": "",
        "10:15 [x].txt": " ",
    }
    path = write_files(tmp_path, files | {"_marker": "", ".hidden": "x"})
    assert_rows(
        read_folder(spark, path, with_empty=True).select("file_name", "content"),
        files.items(),
    )


def test_runtime_report(spark, folder):
    sections = reports.step_runtime_report(spark, folder, "slowest")
    statistics, top_runs, spans = (section.rows.collect() for section in sections)
    steps = list(enumerate(DEFAULT_CHAIN, start=1))
    assert statistics == [
        (step.coded_label, *get_expected_step_statistics(s)) for s, step in steps
    ]
    assert top_runs == [
        ("slowest", step.coded_label, f"r{r}", 100 * s * r, 8 - r)
        for s, step in steps
        for r in (7, 6, 5, 4, 3)
    ]
    assert [(row.run_id, row.processing_ms) for row in spans] == [
        (f"r{r}", 4200 * r) for r in range(1, 8)
    ]


def test_step_top_runs_with_custom_chain(spark, folder):
    (top_runs,) = reports.step_top_runs_report(
        spark, folder, "fastest", Chain.of_states(["NEW", START, "NEVER_SEEN"])
    )
    assert top_runs.rows.collect() == [
        ("fastest", f"A.NEW -> {START}", f"r{r}", 300 * r, r) for r in range(1, 6)
    ]


def test_span_report_includes_duration_in_minutes(spark, tmp_path):
    files = {
        "a.txt": document(7, [("x", 0), ("y", 60_712)]),
        "b.json": document("b", [("y", 1)]),
    }
    path = write_files(tmp_path, files)
    (spans,) = reports.processing_span_report(spark, path, Span("x", "y"))
    assert spans.rows.collect() == [
        ("7", 0, 60_712, 60_712, 1.0118666666666667),
        ("b", None, 1, None, None),
    ]


def test_top_durations_are_ordered_by_step(spark, folder):
    (top_durations,) = reports.top_durations_overall(spark, folder, "slowest")
    actual = [
        (row.line_no, row.place, row.duration_ms)
        for row in top_durations.rows.collect()
    ]
    assert actual == [
        (1, 2, 7000),
        (2, 5, 6000),
        (3, 4, 6300),
        (4, 1, 7700),
        (5, 3, 6600),
    ]


def test_discovery_report(spark, folder):
    steps, top_runs, files = reports.discovered_step_report(spark, folder, "fastest")
    expected = [
        (s, step.label, 7, *get_expected_step_statistics(s))
        for s, step in enumerate(DEFAULT_CHAIN, start=1)
    ]
    assert steps.rows.drop("line").collect() == expected
    assert lines(steps)[0].startswith(
        "NEW -> QUEUED_FOR_PROCESSING : min 100, max 700, mean 400.0, p10 160.0"
    )
    assert lines(top_runs) == [
        f"ID:r{r}, PROCESSING_TIME:{4200 * r}" for r in range(1, 6)
    ]
    assert files.rows.collect() == [
        ("cut.json", "rejected", "malformed"),
        ("two.json", "rejected", "malformed"),
        ("zero 100%+.json", "rejected", "empty file"),
        *((f"r{r}.json", "accepted", None) for r in range(1, 8)),
    ]


def test_processing_time_uses_latest_file_and_elapsed_time_uses_all_files(
    spark, tmp_path
):
    files = {
        "a.json": document("twice", [(START, 100), (END, 150)]),
        "b.json": document("twice", [(START, 200), (END, 290)]),
        "c.json": document("once", [(START, 0), (END, 100)]),
        "d.json": document("no gap", [(START, 0)]),
    }
    path = write_files(tmp_path, files)
    assert lines(reports.top_runs_by_span(spark, path, "slowest")[0]) == [
        "ID:once, PROCESSING_TIME:100",
        "ID:twice, PROCESSING_TIME:90",
        "ID:no gap, PROCESSING_TIME:0",
    ]
    assert lines(reports.top_runs_by_elapsed(spark, path, "slowest")[0]) == [
        "ID: twice",
        "ID: once",
    ]


def test_empty_folder_produces_empty_reports(spark, tmp_path):
    assert all(
        section.rows.isEmpty()
        for section in reports.top_runs_by_elapsed(spark, str(tmp_path), "slowest")
    )


@pytest.mark.parametrize("report", DIRECTED_REPORTS)
def test_invalid_arguments_raise_descriptive_errors(spark, folder, tmp_path, report):
    with pytest.raises(FileNotFoundError, match="No such folder"):
        report(spark, str(tmp_path / "missing"), "slowest")
    with pytest.raises(ValueError, match="Unknown option 'quickest'"):
        report(spark, folder, "quickest")


def test_show_prints_100_untruncated_rows(spark, capsys):
    reports.show(
        [
            reports.Section(
                "wide", "Title", spark.range(150).selectExpr("repeat('x', 500) AS text")
            )
        ]
    )
    assert capsys.readouterr().out.count("x" * 500) == 100
