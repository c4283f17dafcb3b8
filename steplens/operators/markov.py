"""Exact expected rewards for an absorbing Markov chain with any number of states.

The equations are ``x(s) = reward(s) + sum over t of share(s, t) * x(t)``. States are free text, so a log can contain
millions of rare ones, such as error messages. These are eliminated in batches using joins until the remaining system
is small enough for a dense solver. Their values are then recovered by back substitution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.operators.joins import lookup
from steplens.sources.dataset import create_literal_df
from steplens.sources.workspace import materialize

MAX_DENSE_STATES = 500


def solve_expected_rewards(
    rewards: DataFrame, transitions: DataFrame, max_dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Solve the system for each reward column and return ``rewards`` with its values replaced by the solutions.

    ``rewards`` has a unique ``state`` and double columns. ``transitions`` has ``state, to_state, share``. A state's
    absorption probability is 1 minus the sum of its shares, and absorption must be reachable from every state.
    """
    reward_cols = [name for name in rewards.columns if name != "state"]
    eliminated = []
    while rewards.limit(max_dense_states + 1).count() > max_dense_states:
        rewards, transitions = map(
            materialize, _eliminate_self_loops(rewards, transitions, reward_cols)
        )
        pivots = materialize(_find_independent_set(rewards, transitions))
        pivot_rewards = rewards.join(pivots, "state", "semi")
        pivot_transitions = transitions.join(pivots, "state", "semi")
        eliminated.append((pivot_rewards, pivot_transitions))

        other_rewards = rewards.join(pivots, "state", "anti")
        other_transitions = transitions.join(pivots, "state", "anti")
        rewards = materialize(
            _add_expected_values(
                other_rewards, other_transitions, pivot_rewards, reward_cols
            )
        )
        transitions = materialize(
            _eliminate_states(other_transitions, pivot_transitions, pivots)
        )

    solution = _solve_dense(rewards, transitions, reward_cols)
    for pivot_rewards, pivot_transitions in reversed(eliminated):
        solution = materialize(
            solution.unionByName(
                _add_expected_values(
                    pivot_rewards, pivot_transitions, solution, reward_cols
                )
            )
        )
    return solution


def _eliminate_self_loops(
    rewards: DataFrame, transitions: DataFrame, reward_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Remove self-loops, rescaling rewards and transition probabilities to preserve the solution."""
    self_loops = transitions.filter("state = to_state").selectExpr(
        "state", "share AS stay"
    )
    scaled_rewards = [
        f"{name} / (1 - zeroifnull(stay)) AS {name}" for name in reward_cols
    ]
    outgoing = lookup(
        transitions.filter("state != to_state"),
        self_loops,
        ["state"],
        spread_by="to_state",
    )
    return (
        rewards.join(self_loops, "state", "left").selectExpr("state", *scaled_rewards),
        outgoing.selectExpr(
            "state", "to_state", "share / (1 - zeroifnull(stay)) AS share"
        ),
    )


def _find_independent_set(rewards: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return states with a lower degree than all their neighbours, breaking ties by hash. No two are adjacent."""
    edges = transitions.selectExpr(
        "stack(2, state, to_state, to_state, state) AS (state, neighbour)"
    )
    ranks = edges.groupBy("state").agg(
        F.expr("struct(count(*), xxhash64(state), state) AS rank")
    )
    neighbour_ranks = ranks.selectExpr("state AS neighbour", "rank")
    neighbours_by_state = lookup(
        edges, neighbour_ranks, ["neighbour"], spread_by="state"
    ).groupBy("state")
    excluded_states = ranks.join(
        neighbours_by_state.agg(F.min("rank").alias("lowest")), "state"
    ).filter("lowest < rank")
    return rewards.select("state").join(excluded_states, "state", "anti")


def _add_expected_values(
    rewards: DataFrame,
    transitions: DataFrame,
    state_values: DataFrame,
    reward_cols: Sequence[str],
) -> DataFrame:
    """Add the probability-weighted ``state_values`` of each state's successors to its rewards."""
    successor_values = state_values.withColumnRenamed("state", "to_state")
    joined_df = lookup(
        transitions, successor_values, ["to_state"], spread_by="state", how="inner"
    )
    weighted_df = joined_df.selectExpr(
        "state", *(f"share * {name} AS {name}" for name in reward_cols)
    )
    return (
        rewards.unionByName(weighted_df)
        .groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in reward_cols))
    )


def _eliminate_states(
    other_transitions: DataFrame, pivot_transitions: DataFrame, pivots: DataFrame
) -> DataFrame:
    """Replace each transition into a pivot state with transitions to that state's successors."""
    exits = pivot_transitions.selectExpr(
        "state AS to_state", "to_state AS exit", "share AS exit_share"
    )
    indirect = lookup(
        other_transitions, exits, ["to_state"], spread_by="state", how="inner"
    ).selectExpr("state", "exit AS to_state", "share * exit_share AS share")
    direct = lookup(
        other_transitions,
        pivots.selectExpr("state AS to_state"),
        ["to_state"],
        spread_by="state",
        how="anti",
    )
    return (
        direct.unionByName(indirect)
        .groupBy("state", "to_state")
        .agg(F.sum("share").alias("share"))
    )


def _solve_dense(
    rewards: DataFrame, transitions: DataFrame, reward_cols: Sequence[str]
) -> DataFrame:
    rows = rewards.select("state", *reward_cols).collect()
    if not rows:
        return rewards
    state_index = {row.state: index for index, row in enumerate(rows)}
    coefficients = np.eye(len(rows))
    for state, to_state, probability in transitions.select(
        "state", "to_state", "share"
    ).collect():
        coefficients[state_index[state], state_index[to_state]] -= probability
    solution = np.linalg.solve(coefficients, np.array([row[1:] for row in rows]))
    return create_literal_df(
        rewards.sparkSession,
        state=list(state_index),
        **dict(zip(reward_cols, solution.T.tolist())),
    )
