"""Live tables that count events, and so must detect duplicates no matter how late they arrive.

Previously seen events are stored as Parquet instead of in the state store, which would need to retain one entry per
event indefinitely. ``seq`` follows arrival order, so Parquet statistics let deduplication skip nearly all of that
history. Each batch then writes only its own partial aggregates, without reading the live table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import PROCESSED
from steplens.functions.clock import HOUR_MS, MINUTE_MS, arrived_late, period_start
from steplens.operators.events import filter_complete_events, union_batches
from steplens.operators.joins import prefilter_by_join_keys, build_range_filters
from steplens.sources.store import Store, Table
from steplens.streaming.job import (
    StreamJob,
    get_run_ids_and_range_filters,
    deduplicate_new_events,
)


@dataclass(frozen=True)
class StateCounts(StreamJob):
    """Count events, distinct runs and late events per state and event-time period."""

    SEEN = Table(
        "counted_events",
        "seq bigint, period_ms bigint, state string, run_id string, late boolean",
    )
    COUNTS = Table(
        "state_counts",
        "period_ms bigint, state string, events bigint, runs bigint, late_events bigint",
        key=("period_ms", "state"),
        merge=(
            "sum(events) AS events",
            "zeroifnull(sum(runs)) AS runs",
            "sum(late_events) AS late_events",
        ),
    )

    period_ms: int = 5 * MINUTE_MS
    late_ms: int = HOUR_MS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        period = period_start("ts_ms", self.period_ms)
        is_late = arrived_late(self.late_ms)
        return filter_complete_events(stream_df).select(
            "seq", period.alias("period_ms"), "state", "run_id", is_late.alias("late")
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        keys = list(self.COUNTS.key)
        run_keys = [*self.COUNTS.key, "run_id"]
        seen_df = counted_runs_df = store.read(self.SEEN)
        if store.has(self.SEEN):
            runs_df, (seq_filter, period_filter) = get_run_ids_and_range_filters(
                batch_df, "seq", "period_ms"
            )
            counted_runs_df = prefilter_by_join_keys(
                seen_df.filter(period_filter).select(*run_keys), runs_df, ["run_id"]
            )
            seen_df = seen_df.filter(seq_filter)
        new_events_df = store.append(
            self.SEEN, deduplicate_new_events(batch_df, seen_df)
        )

        # Count each run once per period and state, unless an earlier batch has already counted it.
        increments_df = union_batches(
            new_events_df.selectExpr(
                *run_keys,
                "1L AS events",
                "1L AS runs",
                "CAST(late AS BIGINT) AS late_events",
            ),
            counted_runs_df.selectExpr(*run_keys, "0L AS events", "0L AS runs"),
        )
        per_run_df = increments_df.groupBy(*run_keys).agg(
            F.expr("sum(events) AS events"),
            F.expr("min(runs) AS runs"),
            F.expr("sum(late_events) AS late_events"),
        )
        store.upsert(
            self.COUNTS,
            per_run_df.filter("events > 0")
            .groupBy(*keys)
            .agg(*map(F.expr, self.COUNTS.merge)),
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.COUNTS)


@dataclass(frozen=True)
class RunStatus(StreamJob):
    """Track each run's latest state by event time, so that a late event cannot overwrite a newer state."""

    SEEN = Table(
        "status_events", "seq bigint, run_id string, state string, ts_ms bigint"
    )
    STATUS = Table(
        "run_status",
        "run_id string, state string, first_ms bigint, last_ms bigint, events bigint, processed boolean, seq bigint",
        key=("run_id",),
        # Spark computes and shuffles identical aggregates once, so the three latest-event columns share one max().
        merge=(
            "max(struct(last_ms, seq, state)).state AS state",
            "min(first_ms) AS first_ms",
            "max(struct(last_ms, seq, state)).last_ms AS last_ms",
            "sum(events) AS events",
            "max(processed) AS processed",
            "max(struct(last_ms, seq, state)).seq AS seq",
        ),
    )

    goal: str = PROCESSED

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_events(stream_df).select(
            "seq", "run_id", "state", "ts_ms"
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        seen_df = store.read(self.SEEN)
        if store.has(self.SEEN):
            seen_df = seen_df.filter(*build_range_filters(batch_df, "seq"))
        new_events_df = store.append(
            self.SEEN, deduplicate_new_events(batch_df, seen_df)
        )

        updates_df = new_events_df.withColumn(
            "processed", F.col("state") == self.goal
        ).selectExpr(
            "run_id",
            "state",
            "ts_ms AS first_ms",
            "ts_ms AS last_ms",
            "1L AS events",
            "processed",
            "seq",
        )
        store.upsert(
            self.STATUS,
            updates_df.groupBy("run_id").agg(*map(F.expr, self.STATUS.merge)),
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.STATUS).drop("seq")
