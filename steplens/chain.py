"""Domain model of a run: its states, the steps between them and the span used to measure processing time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase

# The states that the document-processing service logs on the happy path, in order.
DEFAULT_STATES = (
    "NEW",
    "QUEUED_FOR_PROCESSING",
    "PRE_PROCESSING",
    "FILE_TO_TIFF_CONVERSION_PROCESSING",
    "FILE_TO_TIFF_CONVERSION_FINISHED",
    "OCR_PROCESSING",
    "OCR_FINISHED",
    "PRE_PROCESSING_FINISHED",
    "PIPELINE_PROCESSING",
    "PIPELINE_FINISHED",
    "POST_PROCESSING",
    "DOCUMENT_PROCESSED",
)
PROCESSED = "DOCUMENT_PROCESSED"
FINAL_STATES = (PROCESSED, "FAILED", "CANCELLED")
ATTEMPT_STATES = ("NEW", "RETRY_SCHEDULED")

STEP_SEPARATOR = " -> "

# Limited because a run's visited chain states are tracked in a single bigint bitmask.
MAX_STEPS = 61


@dataclass(frozen=True)
class Span:
    """The interval between two states of a run, which need not be adjacent."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if self.start == self.end:
            raise ValueError(
                f"A span needs two different states, got {self.start!r} twice"
            )

    @property
    def time_columns(self) -> dict[str, str]:
        """Mapping from state-matrix column name to state."""
        return {"start_ms": self.start, "end_ms": self.end}


PROCESSING_SPAN = Span("PRE_PROCESSING", "PIPELINE_FINISHED")
QUEUE_SPAN = Span("QUEUED_FOR_PROCESSING", "PRE_PROCESSING")
REMAINING_SPAN = Span("PRE_PROCESSING_FINISHED", PROCESSED)


@dataclass(frozen=True)
class Step:
    """A state transition in a chain, with the state-matrix columns that hold its start and end timestamps."""

    code: str
    from_state: str
    to_state: str
    from_column: str
    to_column: str

    @property
    def label(self) -> str:
        return f"{self.from_state}{STEP_SEPARATOR}{self.to_state}"

    @property
    def coded_label(self) -> str:
        """The label prefixed with the step code, so that labels sort in chain order."""
        return f"{self.code}.{self.label}"

    @property
    def duration_column(self) -> str:
        return f"{self.code.lower()}_ms"

    @property
    def duration(self) -> str:
        """The step's duration as a SQL expression over the state matrix."""
        return f"({self.to_column} - {self.from_column})"


class Chain:
    """A linear sequence of steps, given as ``(code, from_state, to_state)`` rows and ordered by code."""

    def __init__(self, rows: Iterable[tuple[str, str, str]]) -> None:
        transitions = sorted(tuple(row) for row in rows)
        _validate_transitions(transitions)
        columns = [
            "start_ms",
            *(f"after_{code.lower()}_ms" for code, _, _ in transitions),
        ]
        self.steps = tuple(
            Step(*transition, *ts_cols)
            for transition, ts_cols in zip(transitions, pairwise(columns))
        )
        self.states = (
            self.steps[0].from_state,
            *(step.to_state for step in self.steps),
        )
        self.time_columns = dict(zip(columns, self.states))

    @classmethod
    def of_states(cls, states: Sequence[str]) -> Chain:
        """Build a chain from ordered states, with step codes A, B, ... or, for more than 26 steps, 01, 02, ..."""
        pairs = list(pairwise(states))
        codes = (
            ascii_uppercase
            if len(pairs) <= 26
            else [f"{number:02d}" for number in range(1, len(pairs) + 1)]
        )
        return cls((code, *pair) for code, pair in zip(codes, pairs))

    def steps_before(self, state: str) -> tuple[Step, ...]:
        """Return the steps completed by the time a run enters ``state``."""
        if state not in self.states:
            raise ValueError(f"{state!r} is not a state of the chain")
        return self.steps[: self.states.index(state)]

    def __repr__(self) -> str:
        return (
            f"Chain({[(step.code, step.from_state, step.to_state) for step in self]})"
        )

    def __iter__(self) -> Iterator[Step]:
        return iter(self.steps)

    def __len__(self) -> int:
        return len(self.steps)


def _validate_transitions(transitions: Sequence[tuple[str, str, str]]) -> None:
    if not 1 <= len(transitions) <= MAX_STEPS:
        raise ValueError(f"A chain needs 1 to {MAX_STEPS} steps")
    codes, from_states, to_states = zip(*transitions)
    if len(
        {code.lower() for code in codes if re.fullmatch(r"[A-Za-z0-9]+", code)}
    ) != len(codes):
        raise ValueError(
            f"Step codes must be distinct and made of letters and digits, got {codes}"
        )
    if from_states[1:] != to_states[:-1]:
        raise ValueError(
            "Each step must start in the state where the step before it ends"
        )
    if len({*from_states, *to_states}) != len(transitions) + 1:
        raise ValueError("A chain cannot pass through a state twice")


DEFAULT_CHAIN = Chain.of_states(DEFAULT_STATES)
