"""Per-document run metrics, computed directly on the ``stats`` array to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steplens.chain import STEP_SEPARATOR, PROCESSING_SPAN, Span


def is_complete() -> Column:
    """Check that ``id``, ``stats`` and every event's state and timestamp are non-null."""
    return F.expr(
        "id IS NOT NULL AND stats IS NOT NULL"
        " AND forall(stats, event -> event.state IS NOT NULL AND event.utctimestamp IS NOT NULL)"
    )


def first_event() -> Column:
    """Return the first event in log order, or null for an empty array."""
    return F.expr("try_element_at(stats, 1)")


def last_event() -> Column:
    """Return the last event in log order, or null for an empty array."""
    return F.expr("try_element_at(stats, -1)")


def event_count() -> Column:
    return F.array_size("stats").cast("bigint")


def elapsed_ms() -> Column:
    """Return the time from the first logged event to the last, or null if there are fewer than two events."""
    return F.when(
        F.array_size("stats") > 1,
        last_event()["utctimestamp"] - first_event()["utctimestamp"],
    )


def paired_span_ms(span: Span = PROCESSING_SPAN) -> Column:
    """Sum the time between each end event and the nearest start logged before it; return 0 if there are no pairs."""

    def accumulate(acc: Column, event: Column) -> Column:
        state = event["state"]
        timestamp = event["utctimestamp"]
        start = F.when(state == span.start, timestamp).otherwise(acc["start"])
        duration = F.coalesce(
            F.when(state == span.end, timestamp - acc["start"]), F.lit(0)
        )
        return F.struct(start.alias("start"), (acc["total"] + duration).alias("total"))

    initial_value = F.expr("named_struct('start', CAST(NULL AS BIGINT), 'total', 0L)")
    return F.aggregate("stats", initial_value, accumulate)["total"]


def route() -> Column:
    """Concatenate the document's states in log order into a single string."""
    return F.array_join("stats.state", STEP_SEPARATOR)
