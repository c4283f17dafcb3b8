"""Test the iterative operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from steplens.operators.components import find_connected_components
from steplens.operators.hierarchy import resolve_roots, aggregate_descendants
from steplens.operators.markov import solve_expected_rewards
from steplens.plans.common_sql import EVENTS
from steplens.plans.feed import completion_outlook
from tests.samples import make_df
from tests.support import assert_rows, create_duckdb_views


@pytest.fixture(scope="module")
def nodes():
    """Build long paths ending at a root, a missing parent or a cycle, plus cycles of varied length and random branches."""
    rng, parents = random.Random(0), {}
    for prefix, first_parent, length in [
        ("top", None, 130),
        ("broken", "unknown", 33),
        ("tail", "loop5-0", 20),
    ]:
        parents |= {
            f"{prefix}{i}": f"{prefix}{i - 1}" if i else first_parent
            for i in range(length)
        }
    for length in (1, 2, 3, 4, 5, 16, 150):
        parents |= {
            f"loop{length}-{i}": f"loop{length}-{(i + 1) % length}"
            for i in range(length)
        }
    for i in range(100):
        parents[f"branch{i}"] = rng.choice(list(parents))
    amounts = {
        node: rng.choice([None, 5, rng.randrange(-9, 1_000)]) for node in parents
    }
    parents |= {"paid": "unpaid", "unpaid": "paid", "tied1": "tied2", "tied2": "tied1"}
    amounts |= {"paid": 9, "unpaid": None, "tied1": 4, "tied2": 4}
    return [(node, parent, amounts[node]) for node, parent in parents.items()]


def get_ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_roots_matches_brute_force_traversal(spark, nodes):
    parents = {node: parent for node, parent, _ in nodes}
    expected = []
    for node in parents:
        *path_below_root, root = get_ancestor_path(node, parents)
        status = (
            "loop" if parents[root] in parents else "broken" if parents[root] else "top"
        )
        expected.append(
            (node, status, None, None)
            if status == "loop"
            else (node, status, root, len(path_below_root))
        )
    assert_rows(
        resolve_roots(make_df(spark, "id string, parent string, amount int", nodes)),
        expected,
    )


@pytest.mark.parametrize("prefix", ["", "loop16"])
def test_aggregation_counts_each_descendant_once(spark, nodes, prefix):
    nodes = [node for node in nodes if node[0].startswith(prefix)]
    parents = {node: parent for node, parent, _ in nodes}
    descendants_by_node = defaultdict(list)
    for node, parent, amount in nodes:
        for ancestor in get_ancestor_path(node, parents)[1:]:
            descendants_by_node[ancestor].append((parent, amount))
    expected = []
    for node, descendants in descendants_by_node.items():
        amounts = [amount for _, amount in descendants if amount is not None]
        child_count = sum(parent == node for parent, _ in descendants)
        expected.append(
            (
                node,
                child_count,
                len(descendants),
                sum(amounts) if amounts else None,
                max(amounts, default=None),
            )
        )
    assert_rows(
        aggregate_descendants(
            make_df(spark, "id string, parent string, amount int", nodes)
        ),
        expected,
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        (5_000, 5_000),
    ]
    edges += [(2_999, leaf) for leaf in range(2_000, 2_300)] * 2
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(170)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        find_connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_state_elimination_matches_dense_solver(spark):
    rng, num_states = np.random.default_rng(0), 40
    transition_matrix = np.zeros((num_states, num_states))
    for state in range(num_states):
        targets = (
            range(num_states)
            if state < 3
            else {state, rng.integers(3), rng.integers(num_states)}
        )
        transition_matrix[state, list(targets)] = (
            rng.dirichlet(np.ones(len(targets))) * 0.9
        )
    rewards = rng.random((num_states, 2))
    rewards_df = make_df(
        spark,
        "state string, x double, y double",
        [(str(s), *rewards[s]) for s in range(num_states)],
    )
    transitions = [
        (str(s), str(t), transition_matrix[s, t])
        for s, t in zip(*transition_matrix.nonzero())
    ]
    result_df = solve_expected_rewards(
        rewards_df,
        make_df(spark, "state string, to_state string, share double", transitions),
        10,
    )
    expected = np.linalg.solve(np.eye(num_states) - transition_matrix, rewards).tolist()
    assert_rows(
        result_df, [(str(state), *values) for state, values in enumerate(expected)]
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_completion_outlook_satisfies_markov_equations(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    transitions_sql = f"WITH {EVENTS} SELECT state, lead(state) OVER (PARTITION BY run_id ORDER BY seq) FROM ev"
    transition_counts = defaultdict(Counter)
    for state, target in create_duckdb_views(data_dir).sql(transitions_sql).fetchall():
        transition_counts[state][target] += 1
    outlook = completion_outlook(spark, data_dir).collect()
    values = {None: np.zeros(2)} | {row.state: np.array(row[2:]) for row in outlook}
    expected = []
    for state, targets in transition_counts.items():
        expectation = sum(
            count * values[target] for target, count in targets.items()
        ) / targets.total() + [0, 1]
        expected.append(
            (
                state,
                targets.total(),
                *(
                    [1.0, 0.0]
                    if state == "DOCUMENT_PROCESSED"
                    else expectation.tolist()
                ),
            )
        )
    assert_rows(outlook, expected)
