"""Input loaders and storage helpers shared across queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from steplens.chain import Chain
from steplens.operators.events import filter_complete_events
from steplens.operators.matrix import state_matrix
from steplens.sources.dataset import read_chain, read_events
from steplens.sources.store import Store
from steplens.sources.workspace import new_scratch_path

# Default boundary between historical data and the period to refresh or predict.
DEFAULT_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def load_all_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Chain]:
    """Return the state matrix and chain for the full feed, grouping events with a null run ID as one run."""
    chain = read_chain(spark, data_dir)
    return state_matrix(read_events(spark, data_dir), chain.time_columns), chain


def load_identified_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Chain]:
    """Return the state matrix and chain, using only events with a non-null run ID, state and timestamp."""
    chain = read_chain(spark, data_dir)
    return (
        state_matrix(
            filter_complete_events(read_events(spark, data_dir)), chain.time_columns
        ),
        chain,
    )


def resolve_store_path(spark: SparkSession, path: str | None) -> str:
    """Return the storage path for a query's tables: ``path`` if given, otherwise a session-scoped scratch path."""
    return path or new_scratch_path(spark, "store")


def open_store(spark: SparkSession, path: str | None) -> Store:
    return Store(spark, resolve_store_path(spark, path))
