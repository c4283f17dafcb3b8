"""Report jobs over a folder of JSON run documents.

Each job validates its arguments, reads the folder and returns its sections, sorted and ready to be shown or saved.
Jobs that validate files also write the validation results to the store at ``record``, if one is given.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.analysis import documents, latency
from steplens.analysis.files import worker_errors
from steplens.chain import DEFAULT_CHAIN, PROCESSING_SPAN, Chain, Span
from steplens.functions.clock import ms_to_minutes
from steplens.functions.text import STEP_LINE_TEMPLATE, format_report_line
from steplens.jobs.ingest import AUDIT
from steplens.operators.discovery import summarize_discovered_steps
from steplens.operators.matrix import build_document_matrix
from steplens.operators.quantiles import SUMMARY_COLUMNS
from steplens.operators.ranking import TOP_K, validate_directions
from steplens.sources.folder import JSON_FILES_GLOB, read_folder
from steplens.sources.json_documents import (
    get_accepted_documents,
    validate_files,
    filter_json_files,
    parse_readable_documents,
    filter_visible_files,
)
from steplens.sources.store import Store
from steplens.sources.workspace import checkpoint, materialize

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class Section:
    """One output of a report job. If ``as_text`` is set, its ``line`` column is printed as plain text."""

    name: str
    title: str
    rows: DataFrame
    as_text: bool = False


def show(sections: Iterable[Section], limit: int = PREVIEW_ROWS) -> None:
    """Print each section: all lines of a text section, and up to ``limit`` untruncated rows of a table."""
    for section in sections:
        print(section.title)
        if section.as_text:
            for row in section.rows.select("line").toLocalIterator():
                print(row.line)
            print()
        else:
            section.rows.show(limit, truncate=False)


def save(sections: Iterable[Section], folder: str) -> None:
    """Write each section in full as Parquet under its name. Fails if the output path already exists."""
    for section in sections:
        section.rows.write.parquet(f"{folder}/{section.name}")


def build_file_matrix(files: DataFrame, time_columns: Mapping[str, str]) -> DataFrame:
    """Build the state matrix from readable files of any extension, keyed by each event's id, not the document's.

    The matrix is checkpointed eagerly because it is far smaller than the files and each report scans it repeatedly.
    """
    return checkpoint(
        build_document_matrix(
            parse_readable_documents(filter_visible_files(files)), time_columns
        )
    )


def build_identified_run_matrix(files: DataFrame, chain: Chain) -> DataFrame:
    """Build the state matrix from ``*.json`` files only, excluding events with a null run id."""
    return build_file_matrix(filter_json_files(files), chain.time_columns).filter(
        "run_id IS NOT NULL"
    )


def runtime_statistics(matrix_df: DataFrame, chain: Chain) -> DataFrame:
    """Compute the min, max, mean and exact percentiles of each step's runtime."""
    return latency.step_summary(matrix_df, chain).select("step", *SUMMARY_COLUMNS)


def processing_spans(files: DataFrame, span: Span = PROCESSING_SPAN) -> DataFrame:
    """Return the span start, end and duration (in ms and minutes) for every run in the readable files."""
    return _with_processing_time(
        build_document_matrix(
            parse_readable_documents(filter_visible_files(files)), span.time_columns
        )
    )


def step_runtime_report(
    spark: SparkSession,
    folder: str,
    direction: str,
    chain: Chain = DEFAULT_CHAIN,
    span: Span = PROCESSING_SPAN,
) -> list[Section]:
    """Report runtime statistics per step, the top runs of each step and every run's processing time."""
    validate_directions([direction])
    time_columns = {
        **chain.time_columns,
        "span_start_ms": span.start,
        "span_end_ms": span.end,
    }
    matrix_df = build_file_matrix(read_folder(spark, folder), time_columns)
    spans_df = _with_processing_time(
        matrix_df.selectExpr(
            "run_id", "span_start_ms AS start_ms", "span_end_ms AS end_ms"
        )
    )
    stats_section = Section(
        "step_statistics",
        "Runtime per step (ms)",
        runtime_statistics(matrix_df, chain).orderBy("step"),
    )
    return [
        stats_section,
        _top_runs_per_step_section(matrix_df, chain, direction),
        _spans_section(spans_df, span),
    ]


def step_top_runs_report(
    spark: SparkSession, folder: str, direction: str, chain: Chain = DEFAULT_CHAIN
) -> list[Section]:
    """Report the five slowest or fastest runs of each step, including ties."""
    validate_directions([direction])
    matrix_df = build_file_matrix(read_folder(spark, folder), chain.time_columns)
    return [_top_runs_per_step_section(matrix_df, chain, direction)]


def processing_span_report(
    spark: SparkSession, folder: str, span: Span = PROCESSING_SPAN
) -> list[Section]:
    """Report every run's processing time."""
    return [_spans_section(processing_spans(read_folder(spark, folder), span), span)]


def top_durations_overall(
    spark: SparkSession, folder: str, direction: str, chain: Chain = DEFAULT_CHAIN
) -> list[Section]:
    """Report the five longest or shortest durations across all steps, listed by step."""
    validate_directions([direction])
    matrix_df = build_identified_run_matrix(
        read_folder(spark, folder, JSON_FILES_GLOB), chain
    )
    top_durations_df = latency.top_durations(matrix_df, chain, [direction])
    return [
        Section(
            "top_durations",
            f"The {TOP_K} {direction} step durations",
            top_durations_df.orderBy("line_no"),
        )
    ]


def discovered_step_report(
    spark: SparkSession,
    folder: str,
    direction: str,
    span: Span = PROCESSING_SPAN,
    record: str | None = None,
) -> list[Section]:
    """Report statistics for the steps found in the data, the top runs by processing time and each file's status."""
    validated_df = _validate_folder(spark, folder, direction, record)
    steps_df = summarize_discovered_steps(get_accepted_documents(validated_df))
    lines_df = steps_df.select(
        "*", format_report_line(STEP_LINE_TEMPLATE, "step", *SUMMARY_COLUMNS)
    ).orderBy("step_no")
    stats_section = Section(
        "step_statistics", "Runtime per discovered step", lines_df, as_text=True
    )
    return [
        stats_section,
        _top_processing_runs_section(validated_df, direction, span),
        _file_status_section(validated_df),
    ]


def top_runs_by_span(
    spark: SparkSession,
    folder: str,
    direction: str,
    span: Span = PROCESSING_SPAN,
    record: str | None = None,
) -> list[Section]:
    """Report the five slowest or fastest runs by processing time summed over retries, and each file's status."""
    validated_df = _validate_folder(spark, folder, direction, record)
    return [
        _top_processing_runs_section(validated_df, direction, span),
        _file_status_section(validated_df),
    ]


def top_runs_by_elapsed(
    spark: SparkSession, folder: str, direction: str, record: str | None = None
) -> list[Section]:
    """Report the five slowest or fastest runs by total elapsed time, and each file's status."""
    validated_df = _validate_folder(spark, folder, direction, record)
    top_runs_df = documents.top_runs_by_elapsed_time(
        get_accepted_documents(validated_df), [direction]
    ).orderBy("place")
    title = f"The {TOP_K} {direction} runs by elapsed time"
    return [
        Section("top_runs", title, top_runs_df, as_text=True),
        _file_status_section(validated_df),
    ]


def worker_error_report(spark: SparkSession, folder: str) -> list[Section]:
    """Report failure counts per worker and error code, most frequent first."""
    errors_df = worker_errors(read_folder(spark, folder, JSON_FILES_GLOB)).orderBy(
        F.desc("failures"), "worker", "error_code"
    )
    return [Section("worker_errors", "Failures per worker and error code", errors_df)]


def _validate_folder(
    spark: SparkSession, folder: str, direction: str, record: str | None
) -> DataFrame:
    validate_directions([direction])
    validated_df = materialize(
        validate_files(
            read_folder(spark, folder, JSON_FILES_GLOB, with_empty=True)
        ).drop("content")
    )
    if record:
        with Store(spark, record) as store:
            store.replace(AUDIT, validated_df)
    return validated_df


def _top_runs_per_step_section(
    matrix_df: DataFrame, chain: Chain, direction: str
) -> Section:
    top_runs_df = latency.top_runs_per_step(matrix_df, chain, [direction]).orderBy(
        "step", "rank", "run_id"
    )
    return Section(
        "top_runs_per_step", f"The {TOP_K} {direction} runs per step", top_runs_df
    )


def _with_processing_time(spans_df: DataFrame) -> DataFrame:
    duration = F.col("end_ms") - F.col("start_ms")
    return spans_df.withColumns(
        {"processing_ms": duration, "processing_minutes": ms_to_minutes(duration)}
    )


def _spans_section(spans_df: DataFrame, span: Span) -> Section:
    title = f"Processing time from {span.start} to {span.end}"
    return Section("processing_spans", title, spans_df.orderBy("run_id"))


def _top_processing_runs_section(
    validated_df: DataFrame, direction: str, span: Span
) -> Section:
    top_runs_df = documents.top_runs_by_processing_time(
        get_accepted_documents(validated_df), [direction], span=span
    ).orderBy("place")
    return Section(
        "top_runs",
        f"The {TOP_K} {direction} runs by processing time (ms)",
        top_runs_df,
        as_text=True,
    )


def _file_status_section(validated_df: DataFrame) -> Section:
    status_df = validated_df.select("source_file", "status", "reason").orderBy(
        F.desc("status"), "source_file"
    )
    return Section("files", "Files read, rejected ones first", status_df)
