"""Alerts for processing that misses its deadline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import PROCESSING_SPAN, Span
from steplens.functions.clock import MINUTE_MS, period_start
from steplens.operators.events import (
    filter_complete_events,
    filter_by_states,
    union_batches,
)
from steplens.operators.joins import lookup
from steplens.sources.store import Store, Table
from steplens.streaming.job import StreamJob

_LATEST_EVENT_TIME_KEY = "latest_event_ms"


@dataclass(frozen=True)
class DeadlineAlerts(StreamJob):
    """Alert on each span start event that is not followed by an end event in the same run within ``limit_ms``.

    A start without an end is ``pending`` until the maximum event time seen passes its deadline, and then becomes an
    ``alert``. A late-arriving end event timestamped within the deadline changes it to ``met``, retracting the alert.
    """

    ENDS = Table("span_ends", "run_id string, ts_ms bigint")
    # seq alone is unique, but including start_ms in the key lets filters on it skip files.
    STARTS = Table(
        "watched_starts",
        "seq bigint, run_id string, start_ms bigint, deadline_ms bigint, status string",
        key=("seq", "start_ms"),
    )

    span: Span = PROCESSING_SPAN
    limit_ms: int = 5 * MINUTE_MS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_events(stream_df).select(
            "seq", "run_id", "state", "ts_ms"
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        batch_min_ms, batch_max_ms = batch_df.selectExpr(
            "min(ts_ms)", "max(ts_ms)"
        ).first()
        if batch_max_ms is None:
            return
        prev_max_event_ms = store.notes.get(_LATEST_EVENT_TIME_KEY, batch_max_ms)
        max_event_ms = store.notes[_LATEST_EVENT_TIME_KEY] = max(
            batch_max_ms, prev_max_event_ms
        )
        store.append(self.ENDS, filter_by_states(batch_df, [self.span.end]))

        new_df = filter_by_states(batch_df, [self.span.start]).selectExpr(
            "seq",
            "run_id",
            "ts_ms AS start_ms",
            f"ts_ms + {self.limit_ms} AS deadline_ms",
        )
        # Older starts are no longer pending and cannot match an end event in this batch, so their status is unchanged.
        may_change = (
            F.col("start_ms") >= min(batch_min_ms, prev_max_event_ms) - self.limit_ms
        )
        unmet_df = store.read(self.STARTS).filter(may_change).filter("status != 'met'")
        starts_df = (
            union_batches(new_df, unmet_df)
            .groupBy(*new_df.columns)
            .agg(F.expr("max(status) AS previous"))
        )
        # A new match needs a new start or end event, so read only the ends in the batch's time range plus the limit.
        ends_df = store.read(self.ENDS).filter(
            F.col("ts_ms").between(batch_min_ms, batch_max_ms + self.limit_ms)
        )
        status = F.expr(
            f"CASE WHEN met THEN 'met' WHEN deadline_ms < {max_event_ms} THEN 'alert' ELSE 'pending' END"
        )
        status_df = self._with_met(starts_df, ends_df).withColumn("status", status)
        store.upsert(
            self.STARTS, status_df.filter("status != coalesce(previous, 'met')")
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.STARTS).filter("status = 'alert'").drop("status")

    def _with_met(self, starts_df: DataFrame, ends_df: DataFrame) -> DataFrame:
        """Add a ``met`` column flagging the starts that have an end event within their deadline.

        Time is bucketed into periods of ``limit_ms``, so only the last end in a start's own period and the first end
        in the next need checking. This replaces a range join with one equi-join lookup per start, regardless of how
        many end events its run has.
        """
        ends_by_period_df = (
            ends_df.withColumn("own", period_start("ts_ms", self.limit_ms))
            .selectExpr("*", f"explode(array(own, own - {self.limit_ms})) AS period_ms")
            .groupBy("run_id", "period_ms")
            .agg(
                F.expr("max(ts_ms) FILTER (WHERE own = period_ms) AS last_end_ms"),
                F.expr("min(ts_ms) FILTER (WHERE own > period_ms) AS next_end_ms"),
            )
        )
        bucketed_starts_df = starts_df.withColumn(
            "period_ms", period_start("start_ms", self.limit_ms)
        )
        return lookup(
            bucketed_starts_df,
            ends_by_period_df,
            ["run_id", "period_ms"],
            spread_by="seq",
        ).withColumn(
            "met", F.expr("last_end_ms >= start_ms OR next_end_ms <= deadline_ms")
        )
