import pytest

from steplens.chain import DEFAULT_CHAIN, DEFAULT_STATES, MAX_STEPS, Chain, Span
from steplens.sources.dataset import read_chain


def test_default_chain_has_lettered_steps():
    assert DEFAULT_CHAIN.states == DEFAULT_STATES
    assert DEFAULT_CHAIN.steps[0].coded_label == "A.NEW -> QUEUED_FOR_PROCESSING"
    assert (
        DEFAULT_CHAIN.steps[-1].coded_label == "K.POST_PROCESSING -> DOCUMENT_PROCESSED"
    )


def test_long_chain_labels_sort_in_chain_order():
    labels = [
        step.coded_label for step in Chain.of_states([f"s{i}" for i in range(30)])
    ]
    assert labels == sorted(labels)
    assert labels[0] == "01.s0 -> s1"


def test_read_chain_ignores_stored_row_order(spark, empty_dir):
    assert read_chain(spark, empty_dir).steps == DEFAULT_CHAIN.steps


def test_steps_before_returns_preceding_steps_and_rejects_unknown_state():
    assert [step.code for step in DEFAULT_CHAIN.steps_before("PRE_PROCESSING")] == [
        "A",
        "B",
    ]
    with pytest.raises(ValueError, match="not a state"):
        DEFAULT_CHAIN.steps_before("FAILED")


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("A", "x", "y"), ("B", "z", "w")],
        [("A", "x", "y"), ("B", "y", "x")],
        [("A", "x", "y"), ("a", "y", "z")],
        [("A'", "x", "y")],
        [(f"{i:02d}", str(i), str(i + 1)) for i in range(MAX_STEPS + 1)],
    ],
)
def test_rejects_invalid_chains(rows):
    with pytest.raises(ValueError):
        Chain(rows)


def test_span_requires_distinct_states():
    with pytest.raises(ValueError):
        Span("x", "x")
