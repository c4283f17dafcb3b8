"""Streaming ingestion of run files."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from steplens.jobs.ingest import file_overview, ingest_files
from steplens.sources.folder import JSON_FILES_GLOB, read_empty_files, watch_folder
from steplens.sources.json_documents import filter_json_files
from steplens.sources.store import Store
from steplens.streaming.job import StreamJob

# Run files are a few kilobytes each, so this is on the order of 100,000 files.
FOLDER_BATCH_BYTES = 256 * 2**20

_LAST_EMPTY_FILE_SCAN_KEY = "empty_files_swept_at"


@dataclass(frozen=True)
class FileIngest(StreamJob):
    """Ingest a stream of ``(file_name, modified_at, content)`` into the same tables as the batch ingest job.

    The file stream source emits no rows for zero-byte files. Set ``folder`` to quarantine those as well. Finding them
    requires a second directory listing, so the scan runs at most once every ``sweep_seconds``.
    """

    folder: str | None = field(default=None, repr=False)
    sweep_seconds: int = field(default=600, repr=False)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_json_files(stream_df)

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        if (
            self.folder
            and time.time()
            >= store.notes.get(_LAST_EMPTY_FILE_SCAN_KEY, 0) + self.sweep_seconds
        ):
            store.notes[_LAST_EMPTY_FILE_SCAN_KEY] = int(time.time())
            batch_df = batch_df.unionByName(
                read_empty_files(store.spark, self.folder, JSON_FILES_GLOB)
            )
        ingest_files(store, batch_df)

    def result(self, store: Store) -> DataFrame:
        return file_overview(store).select(
            "source_file", "status", "doc_id", "events", "latest_ms"
        )


def run_folder_ingest(
    spark: SparkSession,
    folder: str,
    path: str,
    interval: str | None = None,
    batch_bytes: int = FOLDER_BATCH_BYTES,
) -> None:
    """Ingest files from ``folder`` into the store at ``path``. Without a trigger ``interval``, stop once caught up."""
    job = FileIngest(folder if interval else None)
    job.start(
        watch_folder(spark, folder, batch_bytes, JSON_FILES_GLOB), path, interval
    ).awaitTermination()
    with Store(spark, path) as store:
        ingest_files(store, read_empty_files(spark, folder, JSON_FILES_GLOB))
