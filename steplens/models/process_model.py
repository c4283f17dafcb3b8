"""Discover a process model from the feed: its main path, optional steps, branches and retry loops.

The input is the directly-follows graph, weighted by distinct runs so that a probe or a retry storm counts once. The
model contains the frequent transitions and states, each on a path from start to end. All other transitions are noise.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.chain import STEP_SEPARATOR
from steplens.operators.events import filter_complete_events, union_batches
from steplens.operators.joins import join_null_safe
from steplens.operators.running import preceding_last
from steplens.operators.sequences import scan_run_segments
from steplens.sources.dataset import create_literal_df
from steplens.sources.workspace import checkpoint, materialize

MAX_MODEL_TRANSITIONS = 10_000

# (from_state, to_state), where None marks the start or the end of a run.
Transition = tuple[str | None, str | None]


def process_model(events: DataFrame, min_run_share: float = 0.005) -> DataFrame:
    """Return every transition in the feed, classified by ``kind``.

    A transition or state is frequent if it occurs in at least ``min_run_share`` of the runs. A frequent state entered
    or exited only by rare transitions, such as a cancellation possible at any step, gets its best-supported path.

    * ``noise``: not part of the model;
    * ``start`` and ``end``: ``from_state`` or ``to_state`` is null;
    * ``main``: along the most frequent path;
    * ``skip``: forward on the main path, bypassing the optional states listed in ``skipped``;
    * ``swap``: backward on the main path to a state that the run had not yet visited;
    * ``repeat``: a self-loop, and ``retry``: back to a state that the run had already visited;
    * ``branch``: off the main path, and ``rejoin``: back onto it.
    """
    transitions = checkpoint(_build_directly_follows_graph(events))
    run_count = (
        transitions.filter("from_state IS NULL").select(F.sum("runs")).first()[0] or 1
    )
    model = _select_model_transitions(transitions, run_count, min_run_share)
    sources, targets = (
        pa.array([transition[endpoint] for transition in model], pa.string())
        for endpoint in (0, 1)
    )
    model_df = create_literal_df(
        events.sparkSession, from_state=sources, to_state=targets
    ).withColumn("chosen", F.lit(True))
    return (
        join_null_safe(
            transitions, F.broadcast(model_df), ["from_state", "to_state"], "left"
        )
        .withColumns(
            {
                "run_share": F.col("runs") / run_count,
                "path": F.lit(_find_main_path(model)).cast("array<string>"),
            }
        )
        .selectExpr(
            "*",
            "array_position(path, from_state) AS origin",
            "array_position(path, to_state) AS target",
        )
        .selectExpr(
            "*",
            """CASE WHEN chosen IS NULL THEN 'noise'
                    WHEN from_state IS NULL THEN 'start'
                    WHEN to_state IS NULL THEN 'end'
                    WHEN from_state = to_state THEN 'repeat'
                    WHEN origin > 0 AND target = origin + 1 THEN 'main'
                    WHEN 2 * first_entries < runs THEN 'retry'
                    WHEN target = 0 THEN 'branch'
                    WHEN origin = 0 THEN 'rejoin'
                    WHEN target > origin THEN 'skip'
                    ELSE 'swap' END AS kind""",
        )
        .selectExpr(
            "from_state",
            "to_state",
            "kind",
            "moves",
            "runs",
            "run_share",
            f"if(kind = 'skip', array_join(slice(path, origin + 1, target - origin - 1), '{STEP_SEPARATOR}'), NULL) AS skipped",
        )
    )


def _build_directly_follows_graph(events: DataFrame) -> DataFrame:
    """Count each transition's occurrences, distinct runs, and runs in which it is the first visit to its target."""
    counts = materialize(_count_transitions_by_segment(events))
    regular_counts = counts.filter("hot_run IS NULL")
    hot_counts = counts.filter("hot_run IS NOT NULL")
    first_entries = hot_counts.groupBy("hot_run", "to_state").agg(
        F.expr("min_by(from_state, first_seq) AS from_state")
    )
    final_states = hot_counts.groupBy("hot_run").agg(
        F.expr("max_by(to_state, last_seq) AS from_state")
    )
    partial_counts = union_batches(
        regular_counts.select(
            "from_state", "to_state", "moves", "runs", "first_entries"
        ),
        regular_counts.filter("ends > 0").selectExpr(
            "to_state AS from_state", "ends AS moves", "ends AS runs"
        ),
        hot_counts.selectExpr("from_state", "to_state", "moves", "1 AS runs"),
        first_entries.selectExpr("from_state", "to_state", "1 AS first_entries"),
        final_states.selectExpr("from_state", "1L AS moves", "1 AS runs"),
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("moves", "runs", "first_entries")
    ]
    return partial_counts.groupBy("from_state", "to_state").agg(*totals)


def _count_transitions_by_segment(events: DataFrame) -> DataFrame:
    """Return one row per transition for all regular runs combined, and one per transition for each ``hot_run``.

    First and last occurrences are flagged in the sorted events, so no task holds a table of runs. A hot run is flagged
    separately in each of its segments, so only ``moves``, ``first_seq`` and ``last_seq`` are valid for it.
    """
    events = filter_complete_events(events).select("seq", "run_id", "state")
    segment_window = Window.partitionBy("run_id", "stretch")
    transition_window = Window.partitionBy("run_id", "stretch", "state").orderBy(
        "from_state"
    )
    state_window = transition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_events = scan_run_segments(
        events, {"from_state": preceding_last("state")}
    ).select(
        F.when(F.isnotnull("stretch"), F.col("run_id")).alias("hot_run"),
        "from_state",
        F.col("state").alias("to_state"),
        "seq",
        (F.col("seq") == F.max("seq").over(segment_window)).alias("is_last"),
        (
            F.row_number().over(transition_window) == F.rank().over(transition_window)
        ).alias("is_new_move"),
        (F.col("seq") == F.min("seq").over(state_window)).alias("is_new_state"),
    )
    return flagged_events.groupBy("hot_run", "from_state", "to_state").agg(
        F.expr("count(*) AS moves"),
        F.expr("count_if(is_new_move) AS runs"),
        F.expr("count_if(is_new_state) AS first_entries"),
        F.expr("count_if(is_last) AS ends"),
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
    )


def _select_model_transitions(
    transitions: DataFrame, run_count: int, min_share: float
) -> list[Transition]:
    """Return frequent transitions and those connecting each frequent state to start and end, by descending support."""
    visits = (
        transitions.filter("to_state IS NOT NULL")
        .groupBy("to_state")
        .agg(F.expr("sum(first_entries) AS runs"))
    )
    states = [
        row.to_state
        for row in visits.filter(F.col("runs") / run_count >= min_share).take(
            MAX_MODEL_TRANSITIONS + 1
        )
    ]
    source_known, target_known = (
        F.col(name).isin(states) | F.isnull(name) for name in ("from_state", "to_state")
    )
    ranked = transitions.orderBy(
        ~(source_known & target_known), F.desc("runs"), "from_state", "to_state"
    )
    support = {
        (row.from_state, row.to_state): row.runs
        for row in ranked.take(MAX_MODEL_TRANSITIONS + 1)
    }
    candidates = sorted(support, key=support.get, reverse=True)

    model = {
        transition
        for transition in candidates
        if support[transition] / run_count >= min_share
    }
    for endpoint in (0, 1):
        tree = _build_max_spanning_tree(candidates, endpoint)
        if len(model) > MAX_MODEL_TRANSITIONS or not tree.keys() >= set(states):
            raise ValueError(
                f"The model would need more than {MAX_MODEL_TRANSITIONS} moves: raise min_run_share"
            )
        for state in states:
            while state is not None:
                model.add(tree[state])
                state = tree[state][endpoint]
    return [transition for transition in candidates if transition in model]


def _build_max_spanning_tree(
    transitions: list[Transition], endpoint: int
) -> dict[str, Transition]:
    """Map each state to its parent edge in a maximum spanning tree rooted at the start (``endpoint`` 0) or end (1)."""
    ranks_by_state = defaultdict(list)
    for rank, transition in enumerate(transitions):
        ranks_by_state[transition[endpoint]].append(rank)
    tree, frontier = {}, ranks_by_state[None]
    while frontier:
        transition = transitions[heapq.heappop(frontier)]
        if (state := transition[1 - endpoint]) is not None and state not in tree:
            tree[state] = transition
            for rank in ranks_by_state[state]:
                heapq.heappush(frontier, rank)
    return tree


def _find_main_path(transitions: list[Transition]) -> list[str]:
    """Greedily follow the best-supported transition to an unvisited state, from the start until the end is reached."""
    path, state = [], None
    while True:
        state = next(
            (
                target
                for source, target in transitions
                if source == state and target not in path
            ),
            None,
        )
        if state is None:
            return path
        path.append(state)
