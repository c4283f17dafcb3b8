"""Queries that return each folder report's main result from ``run_files``, in both directions (slowest and fastest).

The matching job in :mod:`steplens.jobs.reports` takes a folder path and a direction, and returns all report sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.analysis import documents, files, latency
from steplens.jobs import reports
from steplens.operators.discovery import summarize_discovered_steps
from steplens.sources.dataset import read_chain, read_run_files
from steplens.sources.json_documents import get_accepted_documents, validate_files


def _read_accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_accepted_documents(validate_files(read_run_files(spark, data_dir)))


def step_runtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact percentiles of each declared step's duration from the run files."""
    chain = read_chain(spark, data_dir)
    matrix = reports.build_file_matrix(
        read_run_files(spark, data_dir), chain.time_columns
    )
    return reports.runtime_statistics(matrix, chain).orderBy("step")


def step_top_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest and five fastest runs for each declared step, including ties."""
    chain = read_chain(spark, data_dir)
    matrix = reports.build_file_matrix(
        read_run_files(spark, data_dir), chain.time_columns
    )
    return latency.top_runs_per_step(matrix, chain).orderBy(
        "direction", "step", "rank", "run_id"
    )


def processing_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's duration from the start of pre-processing to the end of main processing."""
    return reports.processing_spans(read_run_files(spark, data_dir))


def top_durations_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest and five shortest durations across all steps, ordered by direction and step."""
    chain = read_chain(spark, data_dir)
    matrix = reports.build_identified_run_matrix(read_run_files(spark, data_dir), chain)
    return latency.top_durations(matrix, chain).orderBy("direction", "line_no")


def discovered_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runtime statistics for steps discovered in the accepted files, including repeated visits."""
    return summarize_discovered_steps(
        _read_accepted_documents(spark, data_dir)
    ).orderBy("step_no")


def top_runs_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest and five fastest runs by processing time across retries, using each ID's latest file."""
    return documents.top_runs_by_processing_time(
        _read_accepted_documents(spark, data_dir)
    )


def top_runs_by_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest and five fastest runs by elapsed time, summed across all files for each ID."""
    return documents.top_runs_by_elapsed_time(_read_accepted_documents(spark, data_dir))


def worker_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by worker and error code, using the optional fields in the accepted files."""
    return files.worker_errors(read_run_files(spark, data_dir))
