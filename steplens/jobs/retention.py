"""Retention, deduplication and compaction for the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.functions.clock import DAY_MS, utc_date
from steplens.operators.joins import lookup
from steplens.sources.dataset import SCHEMAS
from steplens.sources.store import Store, Table
from steplens.sources.workspace import materialize

EVENT_LOG = Table(
    "event_log",
    f"{SCHEMAS['state_events']}, received_date date",
    date_column="received_date",
)
KEEP_DAYS = 14

_MAINTAINED_DAYS_KEY = "event_log_maintained_for_days"


def append_events(store: Store, events_df: DataFrame) -> None:
    """Append a batch to the event log without deduplicating it."""
    store.append(
        EVENT_LOG,
        events_df.withColumn("received_date", utc_date(F.unix_millis("received_at"))),
    )
    store.notes.pop(_MAINTAINED_DAYS_KEY, None)


def maintain_events(store: Store, retention_days: int = KEEP_DAYS) -> None:
    """Delete expired runs, deduplicate the remaining events and compact each date partition.

    A run expires when all its events arrived more than ``retention_days`` before the log's latest event, regardless of
    wall-clock time. Other runs keep all their events, so their durations do not change. Events with a null run id
    expire individually. This is a no-op if nothing was appended since the last maintenance with the same retention.
    """
    if store.notes.get(_MAINTAINED_DAYS_KEY) == retention_days:
        return
    events_df = store.read(EVENT_LOG)
    (max_received_us,) = events_df.selectExpr("unix_micros(max(received_at))").first()
    if max_received_us is None:
        return
    recent_df = events_df.filter(
        F.col("received_at")
        >= F.timestamp_micros(F.lit(max_received_us - retention_days * DAY_MS * 1_000))
    )
    active_runs_df = materialize(recent_df.select("run_id").distinct())
    retained_df = lookup(
        events_df.filter("run_id IS NOT NULL"),
        active_runs_df,
        ["run_id"],
        spread_by="seq",
        how="left_semi",
    )
    store.replace(
        EVENT_LOG,
        retained_df.unionByName(recent_df.filter("run_id IS NULL")).distinct(),
    )
    store.notes[_MAINTAINED_DAYS_KEY] = retention_days
