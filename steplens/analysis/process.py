"""Process mining of runs against the declared chain: funnels, transitions, conformance, retries and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import ATTEMPT_STATES, PROCESSED, Chain
from steplens.operators.events import (
    filter_complete_events,
    filter_by_states,
    state_number,
)
from steplens.operators.joins import lookup
from steplens.operators.markov import solve_expected_rewards
from steplens.operators.quantiles import compute_distribution
from steplens.operators.running import preceding_first, preceding_last, preceding_sum
from steplens.operators.sequences import scan_runs, gaps
from steplens.sources.dataset import create_literal_df
from steplens.sources.workspace import checkpoint

_VISITED_STATES_MASK = "bit_or(shiftleft(1L, state_no - 1))"


def funnel(events: DataFrame, chain: Chain) -> DataFrame:
    """For each chain state, count runs that reached it, that reached it and all earlier states, and that got no further."""
    runs = (
        filter_by_states(filter_complete_events(events), chain.states)
        .withColumn("state_no", state_number(chain.states))
        .groupBy("run_id")
        .agg(F.expr(f"{_VISITED_STATES_MASK} AS visited"))
    )
    stages_sql = ", ".join(f"""struct(
            count_if(getbit(visited, {bit}) = 1) AS reached,
            count_if(~visited & {2 ** (bit + 1) - 1} = 0) AS reached_all,
            count_if(shiftright(visited, {bit}) = 1) AS furthest
        )""" for bit in range(len(chain.states)))
    return (
        runs.selectExpr(f"array({stages_sql}) AS stages")
        .selectExpr("posexplode(stages) AS (state_no, stage)")
        .select(
            F.col("state_no").cast("bigint"),
            F.get(F.lit(list(chain.states)), "state_no").alias("state"),
            "stage.*",
        )
    )


def transitions(events: DataFrame, chain: Chain) -> DataFrame:
    """Summarize each observed transition: frequency, median gap, negative gaps and whether the chain declares it."""
    edge_keys = ["from_state", "to_state"]
    transition_gaps = gaps(events).selectExpr(
        "run_id", "prev_state AS from_state", "state AS to_state", "gap_ms"
    )
    # A single pass computes each edge's gap frequencies and, in the row with a null gap, its distinct run count.
    gap_counts = checkpoint(
        transition_gaps.selectExpr(
            *edge_keys, "stack(2, run_id, NULL, NULL, gap_ms) AS (run_id, gap_ms)"
        )
        .groupBy(*edge_keys, "run_id", "gap_ms")
        .count()
        .groupBy(*edge_keys, "gap_ms")
        .agg(
            F.expr("sum(count) FILTER (WHERE gap_ms IS NOT NULL) AS moves"),
            F.expr("count(run_id) AS runs"),
        )
    )
    medians = compute_distribution(
        gap_counts, edge_keys, "gap_ms", [50], weight="moves"
    )
    edge_counts = gap_counts.groupBy(*edge_keys).agg(
        F.expr("sum(moves) AS moves"),
        F.expr("sum(runs) AS runs"),
        F.expr("sum(if(gap_ms < 0, moves, 0)) AS negative_gaps"),
    )
    outgoing_counts = edge_counts.groupBy("from_state").agg(
        F.expr("sum(moves) AS leaving")
    )
    declared_edges = create_literal_df(
        events.sparkSession,
        from_state=chain.states[:-1],
        to_state=chain.states[1:],
        declared=[True] * len(chain),
    )
    return (
        lookup(edge_counts, outgoing_counts, ["from_state"], spread_by="to_state")
        .join(
            medians.selectExpr(*edge_keys, "percentile50 AS median_gap_ms"), edge_keys
        )
        .join(F.broadcast(declared_edges), edge_keys, "left")
        .withColumns(
            {
                "out_share": F.expr("moves / leaving"),
                "declared": F.isnotnull("declared"),
            }
        )
        .select(*edge_counts.columns, "median_gap_ms", "out_share", "declared")
    )


def check_conformance(events: DataFrame, chain: Chain) -> DataFrame:
    """Count each run's missing, repeated, undeclared and out-of-order states. A run conforms if it has none."""
    numbered_events = filter_complete_events(events).select(
        "seq", "run_id", F.nullifzero(state_number(chain.states)).alias("state_no")
    )
    return (
        scan_runs(numbered_events, {"prev_state_no": preceding_last("state_no")})
        .groupBy("run_id")
        .agg(
            F.expr(f"zeroifnull(bit_count({_VISITED_STATES_MASK})) AS chain_states"),
            F.expr("count(state_no) AS chain_events"),
            F.expr("count_if(state_no IS NULL) AS foreign_events"),
            F.expr("count_if(state_no < prev_state_no) AS backward_moves"),
        )
        .selectExpr(
            "run_id",
            f"{len(chain.states)}L - chain_states AS missing_states",
            "chain_events - chain_states AS repeat_visits",
            "foreign_events",
            "backward_moves",
        )
        .withColumn(
            "conforms",
            F.expr(
                "missing_states + repeat_visits + foreign_events + backward_moves = 0"
            ),
        )
    )


def split_attempts(
    events: DataFrame, start_states: Sequence[str] = ATTEMPT_STATES
) -> DataFrame:
    """Split runs into attempts, each with its event count, duration, last state and preceding wait time.

    An attempt starts at a run's first event and at every later event in one of ``start_states``.
    """
    start_flag = F.col("state").isin(list(start_states)).cast("int")
    flagged_events = filter_complete_events(events).select(
        "seq", "run_id", "state", "ts_ms", start_flag.alias("opens")
    )
    running_aggregates = {
        "opened": preceding_sum("opens"),
        "first_opens": preceding_first("opens"),
        "prev_ms": preceding_last("ts_ms"),
    }
    return (
        scan_runs(flagged_events, running_aggregates)
        .withColumn(
            "attempt", F.expr("1 + opened + opens - coalesce(first_opens, opens)")
        )
        .groupBy("run_id", "attempt")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("min_by(ts_ms, seq) AS start_ms"),
            F.expr("max_by(ts_ms, seq) - min_by(ts_ms, seq) AS elapsed_ms"),
            F.expr("max_by(state, seq) AS last_state"),
            F.expr("min_by(ts_ms - prev_ms, seq) AS wait_ms"),
        )
    )


def estimate_goal_probabilities(events: DataFrame, goal: str = PROCESSED) -> DataFrame:
    """Estimate each state's probability of reaching ``goal`` and the expected transitions until then or the log ends.

    Observed transitions, including retry loops, are modelled as a Markov chain that a run exits after its last event.
    """
    with_prev_state = scan_runs(
        filter_complete_events(events).select("seq", "run_id", "state"),
        {"prev": preceding_last("state")},
    )
    edge_counts = checkpoint(
        with_prev_state.selectExpr("prev AS state", "state AS to_state")
        .groupBy("state", "to_state")
        .count()
    )
    state_counts = edge_counts.groupBy(F.col("to_state").alias("state")).agg(
        F.expr("sum(count) AS events")
    )

    is_goal = F.col("state") == goal
    edges = lookup(
        edge_counts.filter(~is_goal), state_counts, ["state"], spread_by="to_state"
    )
    rewards = state_counts.select(
        "state",
        is_goal.cast("double").alias("chance"),
        (~is_goal).cast("double").alias("moves"),
    )
    expected_rewards = solve_expected_rewards(
        rewards, edges.selectExpr("state", "to_state", "count / events AS share")
    )
    return state_counts.join(expected_rewards, "state").selectExpr(
        "state",
        "events",
        "least(greatest(0D, chance), 1D) AS finish_chance",
        "greatest(0D, moves) AS expected_moves",
    )
