"""Queries over the archived documents and the schema of the run files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.analysis import documents, files
from steplens.functions.documents import is_complete
from steplens.operators.discovery import summarize_discovered_steps
from steplens.operators.events import flatten_documents, union_batches
from steplens.sources.dataset import read_events, read_run_files, read_table


def _read_complete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_docs").filter(is_complete())


def flatten_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived event with its document id and position, without validation."""
    return flatten_documents(read_table(spark, data_dir, "run_docs"))


def union_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived events with the event feed."""
    events = union_batches(
        flatten_run_events(spark, data_dir), read_events(spark, data_dir)
    )
    return events.select("run_id", "state", "ts_ms", "seq", "source_file", "pos")


def run_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived run's total processing time across retries and its elapsed time."""
    return documents.run_duration_totals(_read_complete_documents(spark, data_dir))


def discovered_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runtime statistics for the steps discovered in the archive, including repeated visits."""
    return summarize_discovered_steps(_read_complete_documents(spark, data_dir))


def run_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state sequences (process variants) with their frequency and mean elapsed time."""
    return documents.process_variants(_read_complete_documents(spark, data_dir))


def document_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose events have a missing or mismatched run id."""
    return documents.find_id_mismatches(read_table(spark, data_dir, "run_docs"))


def superseded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents superseded by a later file: duplicates, snapshots and conflicting histories."""
    return documents.find_superseded_documents(
        _read_complete_documents(spark, data_dir)
    )


def linked_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of run ids linked by documents, directly or transitively."""
    return documents.connected_run_components(read_table(spark, data_dir, "run_docs"))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field path in the run files, reporting its JSON types and their frequencies."""
    return files.profile_fields(read_run_files(spark, data_dir))
