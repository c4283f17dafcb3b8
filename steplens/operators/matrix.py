"""Pivot events into a state matrix (one row per run, one timestamp column per state) and derive step durations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import PROCESSING_SPAN, Chain, Span
from steplens.operators.events import FEED_ORDER, filter_complete_events, state_number


def position_column(time_column: str) -> str:
    return f"{time_column}_position"


def state_matrix(
    events: DataFrame,
    columns: Mapping[str, str],
    order: Sequence[str] = FEED_ORDER,
    *,
    with_positions: bool = False,
) -> DataFrame:
    """Return each run's first non-null timestamp per state. ``columns`` maps output column names to states.

    The first event is the lowest in ``order``; order by ``ts_ms`` to get the earliest timestamp instead.
    ``with_positions`` adds that event's sort key after each timestamp. Events with a null run id form one run.
    This is a single aggregation with a map-side combine, so duplicates and hot runs add no shuffle cost.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    states = list(dict.fromkeys(columns.values()))
    agg_exprs = []
    for name, state in columns.items():
        state_index = states.index(state) + 1
        agg_exprs.append(
            f"min_by(ts_ms, {sort_key}) FILTER (WHERE slot = {state_index}) AS `{name}`"
        )
        if with_positions:
            agg_exprs.append(
                f"min({sort_key}) FILTER (WHERE slot = {state_index}) AS `{position_column(name)}`"
            )
    indexed_df = events.withColumn(
        "slot", F.when(F.isnotnull("ts_ms"), state_number(states))
    )
    return indexed_df.groupBy("run_id").agg(*map(F.expr, agg_exprs))


def build_document_matrix(
    documents: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Build the :func:`state_matrix` from events nested in documents, ordered by file name and array position.

    Events are assigned to runs by their own id. In nearly all documents the events share one id and are reduced to a
    single row with array functions, so the aggregation sorts about one row per file instead of one per event.
    """
    chunks_expr = "if(size(array_distinct(stats.id)) = 1, array(stats), transform(stats, event -> array(event)))"
    chunks_df = (
        documents.selectExpr(
            "source_file", f"posexplode({chunks_expr}) AS (pos, piece)"
        )
        .selectExpr(
            "*",
            "piece[0].id AS run_id",
            "filter(piece, event -> event.utctimestamp IS NOT NULL) AS timed",
        )
        .selectExpr(
            "run_id",
            "source_file",
            "pos",
            "timed.state AS states",
            "timed.utctimestamp AS times",
        )
    )
    positions = {
        name: F.array_position("states", state).cast("int")
        for name, state in columns.items()
    }
    first_times = {
        name: F.get("times", position - 1) for name, position in positions.items()
    }
    agg_sql = "min_by(`{0}`, struct(source_file, pos)) FILTER (WHERE `{0}` IS NOT NULL) AS `{0}`"
    return (
        chunks_df.withColumns(first_times)
        .groupBy("run_id")
        .agg(*(F.expr(agg_sql.format(name)) for name in columns))
    )


def first_visits(events: DataFrame) -> DataFrame:
    """Return the visit count, first logged timestamp and earliest timestamp for each run and state in the feed."""
    return (
        events.filter("state IS NOT NULL")
        .groupBy("run_id", "state")
        .agg(
            F.expr("count(DISTINCT seq) AS visits"),
            F.expr("min_by(ts_ms, if(ts_ms IS NULL, NULL, seq)) AS first_ms"),
            F.expr("min(ts_ms) AS earliest_ms"),
        )
    )


def span_durations(
    events: DataFrame, span: Span = PROCESSING_SPAN, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return ``run_id, start_ms, end_ms, processing_ms`` per run, with nulls where a span endpoint is missing."""
    return state_matrix(events, span.time_columns, order).selectExpr(
        "*", "end_ms - start_ms AS processing_ms"
    )


def elapsed_times(events: DataFrame) -> DataFrame:
    """Return ``run_id, elapsed_ms`` for runs with at least two complete events. Supports batch and streaming input.

    The gaps between consecutive events sum to the last logged timestamp minus the first, so no sort is needed.
    """
    return (
        filter_complete_events(events)
        .groupBy("run_id")
        .agg(
            F.expr(
                "if(min(seq) < max(seq), max_by(ts_ms, seq) - min_by(ts_ms, seq), NULL) AS elapsed_ms"
            )
        )
        .filter("elapsed_ms IS NOT NULL")
    )


def compute_wide_durations(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Return ``run_id`` and one duration column per step (``a_ms``, ``b_ms``, ...), null if a timestamp is missing."""
    return matrix.selectExpr(
        "run_id", *(f"{step.duration} AS `{step.duration_column}`" for step in chain)
    )


def compute_long_durations(
    matrix: DataFrame, chain: Chain, *, keep_missing: bool = False
) -> DataFrame:
    """Unpivot the timestamp columns to one row per run and step: ``step_index, step_code, from_ms, duration_ms``."""
    step_structs = ", ".join(
        f"struct({index} AS step_index, '{step.code}' AS step_code,"
        f" {step.from_column} AS from_ms, {step.duration} AS duration_ms)"
        for index, step in enumerate(chain)
    )
    keys = [name for name in matrix.columns if name not in chain.time_columns]
    durations = matrix.selectExpr(*keys, f"inline(array({step_structs}))")
    return durations if keep_missing else durations.filter("duration_ms IS NOT NULL")
