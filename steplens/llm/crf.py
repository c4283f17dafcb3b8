"""A linear-chain conditional random field (CRF) for BIO tagging, vectorised across sequences.

Sequences are concatenated, and ``lengths`` holds their token counts, which must be positive. ``features`` has one row
per template and one column per token, and holds row indices into the weight matrix. Each sequence starts from an
implicit ``OUTSIDE`` tag, and transitions from ``OUTSIDE`` to ``INSIDE`` are not allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from steplens.llm.arrays import lengths_to_offsets, expand_ranges
from steplens.llm.fitting import minimise_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


def _timestep_indices(
    lengths: np.ndarray, backwards: bool = False
) -> Iterator[np.ndarray]:
    """Yield the token indices at each timestep after the first, across all sequences that are long enough."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    timesteps = np.arange(1, lengths.max(initial=0))[:: -1 if backwards else 1]
    return (
        starts[:num_active] + t
        for t, num_active in zip(
            timesteps, np.searchsorted(-lengths[order], -timesteps)
        )
    )


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        l2_penalty: float,
        num_steps: int,
    ) -> ChainCrf:
        """Fit ``num_features`` weight rows by maximising the L2-regularised conditional log-likelihood of ``tags``."""
        feature_ids, inverse_indices = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((len(feature_ids), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        )
        parameters = model.weights, model.transitions

        def compute_gradients() -> list[np.ndarray]:
            grads = model.gradients(
                inverse_indices.reshape(features.shape), lengths, tags
            )
            return [grad + l2_penalty * param for grad, param in zip(grads, parameters)]

        minimise_adam(parameters, compute_gradients, num_steps, rate=0.4)
        weights = np.zeros((num_features, len(TAGS)), np.float32)
        weights[feature_ids] = model.weights
        return cls(weights, model.transitions)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding.

        A sequence skips decoding and is tagged all ``OUTSIDE`` if, for every token, the emission margin of ``OUTSIDE``
        exceeds the maximum possible gain from the two adjacent transitions.
        """
        emissions = self.emissions(features)
        transitions = self.transitions + _TRANSITION_MASK
        offsets = lengths_to_offsets(lengths)
        max_transition_gain = (
            transitions.max()
            + transitions[:, OUTSIDE].max()
            - 2 * transitions[OUTSIDE, OUTSIDE]
        )
        is_candidate = (
            emissions[:, OUTSIDE]
            - np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            <= max_transition_gain
        )
        candidate_seqs = np.flatnonzero(
            np.diff(lengths_to_offsets(is_candidate)[offsets])
        )
        _, token_idx = expand_ranges(
            offsets[candidate_seqs], offsets[candidate_seqs + 1]
        )
        tags = np.full(len(emissions), OUTSIDE)
        tags[token_idx] = _viterbi(
            emissions[token_idx].astype(np.float64),
            transitions,
            lengths[candidate_seqs],
        )
        return tags

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed feature and transition counts using the forward-backward algorithm."""
        emissions = self.emissions(features)
        exp_transitions = np.exp(self.transitions + _TRANSITION_MASK)
        potentials = np.exp(emissions - emissions[:, [OUTSIDE]])
        starts = lengths_to_offsets(lengths)[:-1]
        one_hot = np.eye(len(TAGS))

        forward = np.tile(one_hot[OUTSIDE], (len(tags), 1))
        backward = potentials.copy()
        for token_idx in _timestep_indices(lengths):
            forward[token_idx] = _normalise_rows(
                forward[token_idx - 1] @ exp_transitions * potentials[token_idx - 1]
            )
        for token_idx in _timestep_indices(lengths, backwards=True):
            backward[token_idx - 1] *= _normalise_rows(
                backward[token_idx] @ exp_transitions.T
            )
        incoming = forward @ exp_transitions
        backward /= (incoming * backward).sum(axis=1, keepdims=True)

        prev_tags = np.roll(tags, 1)
        prev_tags[starts] = OUTSIDE
        residuals = np.tile((incoming * backward - one_hot[tags]).T, len(features))
        weight_grads = np.column_stack(
            [np.bincount(features.ravel(), row, len(self.weights)) for row in residuals]
        )
        return (
            weight_grads,
            forward.T @ backward * exp_transitions
            - one_hot[prev_tags].T @ one_hot[tags],
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the best tags, overwriting the emissions in ``scores`` with the best path score per token and tag."""
    scores[lengths_to_offsets(lengths)[:-1]] += transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for token_idx in _timestep_indices(lengths):
        path_scores = scores[token_idx - 1, None, :] + transitions.T
        backpointers[token_idx] = path_scores.argmax(axis=2)
        scores[token_idx] += path_scores.max(axis=2)
    tags = scores.argmax(axis=1)
    for token_idx in _timestep_indices(lengths, backwards=True):
        tags[token_idx - 1] = backpointers[token_idx, tags[token_idx]]
    return tags
