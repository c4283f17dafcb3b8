"""Ingest raw run files into tables: a file manifest, a quarantine, flattened events and a nested archive.

The functions stage their changes in a :class:`Store`, and the caller's ``commit()`` publishes them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steplens.analysis.files import (
    FAULT_COLUMNS,
    SALVAGED_COLUMNS,
    salvaged_events,
    with_error_details,
)
from steplens.functions.clock import utc_date
from steplens.functions.documents import event_count, first_event, last_event
from steplens.operators.events import flatten_documents, union_batches
from steplens.operators.joins import build_range_filters
from steplens.session import session_setting
from steplens.sources.dataset import SCHEMAS
from steplens.sources.filesystem import escape_glob_path
from steplens.sources.inferred import extract_events_with_metadata, infer_documents
from steplens.sources.json_documents import (
    get_accepted_documents,
    validate_files,
    filter_json_files,
)
from steplens.sources.store import Store, Table

FILES = Table(
    "files",
    "source_file string, modified_at timestamp, status string, reason string, doc_id string, detail string",
)
QUARANTINE = Table(
    "quarantine", f"source_file string, content string, reason string, {FAULT_COLUMNS}"
)
EVENTS = Table(
    "events",
    "source_file string, pos bigint, doc_id string, run_id string, state string, ts_ms bigint, event_date date",
    date_column="event_date",
)
AUDIT = Table("audit", "source_file string, status string, reason string")
ARCHIVE = Table("archive", SCHEMAS["run_docs"])
DIAGNOSED = Table("diagnosed_files", FILES.schema)
FAULTY = Table("faulty_files", QUARANTINE.schema)
SALVAGED = Table("salvaged_events", f"source_file string, {SALVAGED_COLUMNS}")


def audit_files(store: Store, files: DataFrame) -> DataFrame:
    """Record each file's validation status and rejection reason without ingesting it."""
    return store.replace(AUDIT, validate_files(files))


def archive_files(store: Store, files: DataFrame) -> DataFrame:
    """Compact the accepted documents into a few large Parquet files, for analyses that read them repeatedly."""
    return store.replace(
        ARCHIVE, get_accepted_documents(validate_files(files)).hint("rebalance")
    )


def diagnose_files(store: Store, files: DataFrame) -> DataFrame:
    """Record each file's status and quarantine invalid files with their error details, without ingesting anything.

    Returns the invalid files. Uses separate tables from :func:`ingest_files`, which can still ingest the valid ones.
    """
    with _validated_files(files) as validated_df:
        invalid_df = store.replace(FAULTY, _diagnose_rejected(validated_df))
        store.replace(DIAGNOSED, _build_file_records(validated_df, invalid_df))
    return invalid_df


def salvage_files(store: Store, files: DataFrame) -> DataFrame:
    """Write and return the intact events recovered from truncated or multi-document files."""
    return store.replace(SALVAGED, salvaged_events(files).hint("rebalance"))


def load_with_inferred_schema(
    files: DataFrame, folder: str
) -> tuple[StructType, DataFrame]:
    """Infer a schema across all files and write ``documents`` and ``events`` as Parquet in a new ``folder``.

    Returns the inferred document schema and the written events. Field names that differ only in case stay distinct,
    so reading such documents requires ``spark.sql.caseSensitive``.
    """
    spark = files.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(
            escape_glob_path(f"{folder}/{name}")
        )

    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        documents_df = write_and_reload(infer_documents(files), "documents")
        return documents_df.schema["document"].dataType, write_and_reload(
            extract_events_with_metadata(documents_df), "events"
        )


def ingest_files(store: Store, files: DataFrame) -> int:
    """Incrementally ingest the files that have not been processed yet, and return their count.

    Events from accepted files are appended, and rejected files are quarantined with their content and error details.
    Both are recorded in the file manifest. Files are tracked by name, so a late-arriving file is ingested regardless
    of its sort order.
    """
    new_files_df = filter_json_files(files)
    if store.has(FILES):
        # Most file names start with their write timestamp, so a range filter prunes most of a large manifest.
        processed_df = (
            store.read(FILES)
            .selectExpr("source_file AS file_name")
            .filter(*build_range_filters(new_files_df, "file_name"))
        )
        new_files_df = new_files_df.join(processed_df, "file_name", "left_anti")
    file_count, min_modified_us = new_files_df.selectExpr(
        "count(*)", "unix_micros(min(modified_at))"
    ).first()
    if not file_count:
        return 0
    if min_modified_us is not None:
        # The count needed only file names. This filter is pushed down to the scan, so older files are never opened.
        new_files_df = new_files_df.filter(
            f"modified_at >= timestamp_micros({min_modified_us})"
        )

    with _validated_files(new_files_df) as validated_df:
        store.append(
            FILES,
            _build_file_records(
                validated_df, store.append(QUARANTINE, _diagnose_rejected(validated_df))
            ),
        )
        store.append(
            EVENTS,
            flatten_documents(get_accepted_documents(validated_df)).withColumn(
                "event_date", utc_date("ts_ms")
            ),
        )
    return file_count


@contextmanager
def _validated_files(files: DataFrame) -> Iterator[DataFrame]:
    """Yield validation results, cached so that files are parsed once. Only rejected files keep their content."""
    validated_df = (
        validate_files(files)
        .withColumn("content", F.when(F.isnotnull("reason"), F.col("content")))
        .persist()
    )
    try:
        yield validated_df
    finally:
        validated_df.unpersist()


def _diagnose_rejected(validated_df: DataFrame) -> DataFrame:
    return with_error_details(
        validated_df.filter("reason IS NOT NULL").hint("rebalance")
    )


def _build_file_records(validated_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    status_df = validated_df.selectExpr(
        "source_file", "modified_at", "status", "reason", "id AS doc_id"
    )
    rejected_df = status_df.filter("reason IS NOT NULL").join(
        errors_df.select("source_file", "detail"), "source_file"
    )
    return union_batches(status_df.filter("reason IS NULL"), rejected_df).hint(
        "rebalance"
    )


def file_overview(store: Store) -> DataFrame:
    """Return the file manifest with each file's event count (``events``) and latest event time (``latest_ms``)."""
    events_by_file = store.read(EVENTS).groupBy("source_file")
    event_stats_df = events_by_file.agg(
        F.expr("count(*) AS events"), F.expr("max(ts_ms) AS latest_ms")
    )
    return (
        store.read(FILES)
        .join(event_stats_df, "source_file", "left")
        .withColumn("events", F.zeroifnull("events"))
    )


def daily_overview(store: Store) -> DataFrame:
    """Count processed files and stored events by the files' UTC landing date."""
    return (
        file_overview(store)
        .groupBy(utc_date(F.unix_millis("modified_at")).alias("landed_date"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count(reason) AS rejected"),
            F.expr("sum(events) AS events"),
        )
    )


def archive_overview(archive_df: DataFrame) -> DataFrame:
    """Return each archived document's event count and its first and last event."""
    return archive_df.select(
        "source_file",
        "id",
        event_count().alias("events"),
        first_event()["state"].alias("first_state"),
        first_event()["utctimestamp"].alias("first_ms"),
        last_event()["state"].alias("last_state"),
        last_event()["utctimestamp"].alias("last_ms"),
    )
