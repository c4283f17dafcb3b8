"""Queries that build or maintain a table and return the written data. ``path`` sets the storage location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.analysis.sketches import weekly_percentiles
from steplens.functions.clock import epoch_ms
from steplens.functions.documents import event_count, last_event
from steplens.jobs import ingest, retention, step_tables, upserts
from steplens.operators.events import split_by_time
from steplens.plans.inputs import (
    DEFAULT_CUTOFF,
    load_identified_runs,
    open_store,
    resolve_store_path,
)
from steplens.sources.dataset import read_chain, read_events, read_run_files, read_table


def ingest_audit(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return each JSON file's validation status and rejection reason, if any."""
    with open_store(spark, path) as store:
        return ingest.audit_files(store, read_run_files(spark, data_dir))


def file_error_details(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the error in each rejected file and the field or line where it occurs."""
    with open_store(spark, path) as store:
        return ingest.diagnose_files(store, read_run_files(spark, data_dir)).drop(
            "content", "reason"
        )


def broken_file_salvage(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Recover intact events from files that are truncated or contain multiple documents."""
    with open_store(spark, path) as store:
        return ingest.salvage_files(store, read_run_files(spark, data_dir))


def inferred_schema_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the files with a schema inferred across all of them and return every event with its extra fields."""
    _, events = ingest.load_with_inferred_schema(
        read_run_files(spark, data_dir), resolve_store_path(spark, path)
    )
    return events


def ingest_event_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest accepted files into a flat event table with the document id, run id and original event position."""
    with open_store(spark, path) as store:
        ingest.ingest_files(store, read_run_files(spark, data_dir))
    return store.read(ingest.EVENTS)


def resumable_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest the older files, then all unprocessed files, and return file and event counts per landing date."""
    path = resolve_store_path(spark, path)
    files = read_run_files(spark, data_dir)
    older_files, _ = split_by_time(files, "modified_at", 2)
    for available_files in (older_files, files):
        with open_store(spark, path) as store:
            ingest.ingest_files(store, available_files)
    return ingest.daily_overview(store)


def latest_document_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the run files into the archived documents and summarize the latest document for each id."""
    with open_store(spark, path) as store:
        if not store.has(upserts.DOCUMENTS):
            upserts.init_documents_table(store, read_table(spark, data_dir, "run_docs"))
        upserts.merge_documents(store, read_run_files(spark, data_dir))
    return store.read(upserts.DOCUMENTS).select(
        "id",
        "source_file",
        event_count().alias("events"),
        last_event()["utctimestamp"].alias("last_ms"),
        "action",
    )


def state_matrix_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the feed into the stored state matrix in two batches and return the result."""
    store = open_store(spark, path)
    chain = read_chain(spark, data_dir)
    for batch in split_by_time(read_events(spark, data_dir), "received_at", 2):
        step_tables.merge_matrix(store, batch, chain)
        store.commit()
    return step_tables.read_matrix(store, chain)


def event_table_retention(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Append events in three batches, remove expired runs and duplicates, and return the remaining event log."""
    store = open_store(spark, path)
    for batch in split_by_time(read_events(spark, data_dir), "received_at", 3):
        retention.append_events(store, batch)
        store.commit()
    with store:
        retention.maintain_events(store)
    return store.read(retention.EVENT_LOG).drop("received_at")


def daily_step_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build daily step statistics from events received before ``cutoff``, then refresh them with the rest."""
    store = open_store(spark, path)
    chain = read_chain(spark, data_dir)
    events = read_events(spark, data_dir)
    is_before_cutoff = F.col("received_at") < F.timestamp_millis(
        F.lit(epoch_ms(cutoff))
    )
    for batch in (events.filter(is_before_cutoff), events.filter(~is_before_cutoff)):
        step_tables.refresh_daily_stats(store, batch, chain)
        store.commit()
    return store.read(step_tables.DAILY_STATS)


def mergeable_latency_summaries(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write compact daily latency summaries and merge them into weekly percentiles per step."""
    with open_store(spark, path) as store:
        summaries = step_tables.write_latency_summaries(
            store, *load_identified_runs(spark, data_dir)
        )
    return weekly_percentiles(summaries)
