"""Queries that update live tables by running streaming jobs over a dataset's tables.

Source tables are read in place, in micro-batches of whole files totaling about ``batch_bytes``. If ``path`` is given,
the live table is persisted there and later calls process only newly added files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.plans.inputs import resolve_store_path
from steplens.sources.dataset import SCHEMAS, read_chain, table_path
from steplens.streaming.alerts import DeadlineAlerts
from steplens.streaming.counts import RunStatus, StateCounts
from steplens.streaming.files import FileIngest
from steplens.streaming.job import BATCH_BYTES, watch_table
from steplens.streaming.timings import SpanTotals, StepStats, TopRuns


def _read_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int, table: str = "state_events"
) -> DataFrame:
    return watch_table(spark, table_path(data_dir, table), SCHEMAS[table], batch_bytes)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest run files as a stream and return each file's status and stored event count."""
    return FileIngest().run(
        _read_stream(spark, data_dir, batch_bytes, "run_files"),
        resolve_store_path(spark, path),
    )


def stream_state_counts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count events and distinct runs per state in five-minute windows, including late events."""
    return StateCounts().run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each run's latest state by event time, so late events cannot overwrite a newer state."""
    return RunStatus().run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )


def stream_step_stats(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute count, min, max and mean duration per step, even when start and end events arrive far apart."""
    job = StepStats(read_chain(spark, data_dir))
    return job.run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )


def stream_span_totals(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sum each run's processing time across retries."""
    return SpanTotals().run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )


def stream_deadline_alerts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return active alerts for processing starts with no matching end within five minutes."""
    return DeadlineAlerts().run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )


def stream_top_runs(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track the five slowest and five fastest runs by elapsed time."""
    return TopRuns().run(
        _read_stream(spark, data_dir, batch_bytes), resolve_store_path(spark, path)
    )
