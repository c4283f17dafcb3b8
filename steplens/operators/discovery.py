"""Infer states and steps from the data, for logs without a declared chain."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.functions.text import step_label
from steplens.operators.events import FEED_ORDER, flatten_documents
from steplens.operators.joins import lookup
from steplens.operators.matrix import state_matrix
from steplens.operators.quantiles import SUMMARY_COLUMNS, compute_distribution
from steplens.operators.ranking import number_rows
from steplens.sources.dataset import create_literal_df

MAX_LISTED_STATES = 500

_FEW_STATES = 50
_MAX_NAME_LENGTH = 48


def get_state_order(
    events: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return ``state_no, state``: the distinct states, numbered from 1 in first-seen order across all runs.

    States are free text, so their cardinality is unbounded.
    """
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    first_seen = (
        events.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(F.min(sort_key).alias("first_seen"))
    )
    return number_rows(first_seen, ["first_seen", "state"], "state_no").select(
        "state_no", "state"
    )


def derive_steps(states: DataFrame) -> DataFrame:
    """Return ``step_no, step, from_state, to_state`` for each consecutive pair from :func:`get_state_order`."""
    starts = states.selectExpr("state_no AS step_no", "state AS from_state")
    ends = states.selectExpr("state_no - 1 AS step_no", "state AS to_state")
    label = step_label("from_state", "to_state").alias("step")
    return starts.join(ends, "step_no").select(
        "step_no", label, "from_state", "to_state"
    )


def summarize_discovered_steps(documents: DataFrame) -> DataFrame:
    """Compute duration statistics for each step between consecutive states in first-seen order.

    Within a document, the nth visit of a step's first state is matched with the nth visit of its second. The documents
    are read twice. Their events are shuffled only if there are too many states to inline in the query plan.
    """
    routes = documents.groupBy(F.array_distinct("stats.state").alias("route")).agg(
        F.min("source_file").alias("file")
    )
    states = get_state_order(
        routes.selectExpr("file", "posexplode(route) AS (pos, state)"), ["file", "pos"]
    )
    state_names = [
        row.state for row in states.orderBy("state_no").take(MAX_LISTED_STATES + 1)
    ]
    if 0 < len(state_names) <= MAX_LISTED_STATES:
        durations = _compute_durations_from_documents(documents, state_names)
    else:
        durations = _compute_durations_from_events(
            lookup(
                flatten_documents(documents), states, ["state"], spread_by="source_file"
            )
        )
    return (
        derive_steps(states)
        .join(
            compute_distribution(durations, ["step_no"], "duration_ms"),
            "step_no",
            "left",
        )
        .select(
            "step_no",
            "step",
            F.zeroifnull("count").alias("durations"),
            *SUMMARY_COLUMNS,
        )
    )


def _compute_durations_from_documents(
    documents: DataFrame, states: Sequence[str]
) -> DataFrame:
    """Return ``step_no, duration_ms``. Sorting each array by state makes a step's start and end visits adjacent."""
    visits_sql = """sort_array(transform(
        stats, (event, pos) -> struct(array_position(states, event.state) AS state_no, pos, event.utctimestamp AS ms)
    ))"""
    bounds_sql = "filter(sequence(0, size(visits)), at -> NOT get(visits, at).state_no <=> get(visits, at - 1).state_no)"
    durations_sql = """flatten(transform(edges, (edge, k) -> if(
        get(visits, edge).state_no = get(visits, edge - 1).state_no + 1,
        transform(
            sequence(0, least(edge - edges[k - 1], edges[k + 1] - edge) - 1),
            n -> struct(visits[edge - 1].state_no, visits[edge + n].ms - visits[edges[k - 1] + n].ms)
        ),
        array()
    )))"""
    return (
        documents.withColumn("states", F.lit(list(states)))
        .selectExpr(f"{visits_sql} AS visits")
        .selectExpr("visits", f"{bounds_sql} AS edges")
        .selectExpr(f"inline({durations_sql}) AS (step_no, duration_ms)")
    )


def _compute_durations_from_events(events: DataFrame) -> DataFrame:
    """Return ``step_no, duration_ms``. Window partitions are bounded by one file's events, which fit in one row."""
    state_window = Window.partitionBy("source_file", "state_no").orderBy("pos")
    visit_window = Window.partitionBy("source_file", "visit").orderBy("state_no")
    return (
        events.repartition("source_file")
        .withColumn("visit", F.row_number().over(state_window))
        .withColumns(
            {
                "step_no": F.lag("state_no").over(visit_window),
                "from_ms": F.lag("ts_ms").over(visit_window),
            }
        )
        .filter("step_no = state_no - 1")
        .selectExpr("step_no", "ts_ms - from_ms AS duration_ms")
    )


def pivot_all_states(events: DataFrame) -> DataFrame:
    """Build the state matrix with a column for every state in the feed, in first-seen order.

    Columns are named by :func:`build_state_column_map`, and their ``state`` metadata holds the original state text.
    As with Spark's own pivot, having more states than ``spark.sql.pivotMaxValues`` raises an error.
    """
    max_states = int(events.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    first_seen = (
        events.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(F.min("seq").alias("seq"))
    )
    states = [
        row.state for row in first_seen.orderBy("seq", "state").take(max_states + 1)
    ]
    if len(states) > max_states:
        raise ValueError(
            f"More than {max_states} states: raise spark.sql.pivotMaxValues or use first_visits"
        )
    if not states:
        return events.select("run_id").distinct()
    columns = build_state_column_map(states)
    matrix = (
        state_matrix(events, columns)
        if len(columns) <= _FEW_STATES
        else _pivot_via_maps(events, columns)
    )
    annotated_columns = [
        F.col(name).alias(name, metadata={"state": state})
        for name, state in columns.items()
    ]
    return matrix.select("run_id", *annotated_columns)


def _pivot_via_maps(events: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Build the state matrix with per-event work independent of the state count, at the cost of a second shuffle."""
    state_indices = create_literal_df(
        events.sparkSession, state=list(columns.values()), slot=range(len(columns))
    )
    return (
        events.join(F.broadcast(state_indices), "state", "left")
        .groupBy("run_id", "slot")
        .agg(F.expr("min_by(ts_ms, if(ts_ms IS NULL, NULL, seq)) AS ts_ms"))
        .groupBy("run_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(slot, ts_ms)) FILTER (WHERE slot IS NOT NULL)) AS times"
            )
        )
        .selectExpr(
            "run_id",
            *(f"times[{index}] AS `{name}`" for index, name in enumerate(columns)),
        )
    )


def build_state_column_map(states: Sequence[str]) -> dict[str, str]:
    """Map column names to states, using names that are safe in Spark, Parquet and SQL.

    A state that is already a safe name is used as is. Other states, and those that collide case-insensitively, are
    sanitized, truncated and given a hash suffix. In a case collision, the upper-case state keeps its name.
    """
    case_variant_counts = Counter(state.upper() for state in states)

    def to_column_name(state: str) -> str:
        sanitized = re.sub(r"[^A-Za-z0-9]+", "_", state).strip("_")[:_MAX_NAME_LENGTH]
        is_unambiguous = state.upper() != "RUN_ID" and (
            case_variant_counts[state.upper()] == 1 or state.isupper()
        )
        if sanitized and sanitized == state and is_unambiguous:
            return state
        return (
            f"{sanitized or 'state'}__{hashlib.sha256(state.encode()).hexdigest()[:12]}"
        )

    return {to_column_name(state): state for state in states}
