"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments, each either a single non-entity token or a candidate span
with an entity label. A segmentation's score is the sum of its span feature weights and label
transition weights, so boundaries and labels are predicted jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0

# The candidate spans ending at one token, as a mapping from start index to feature names.
Candidates = dict[int, list[str]]


class Entity(NamedTuple):
    """The half-open token span ``[first, past)`` and its 1-based entity ``label``."""

    first: int
    past: int
    label: int


class _LatticeStep(NamedTuple):
    """Candidates in array form: span starts, feature ids and each feature's candidate index."""

    firsts: np.ndarray
    features: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class SemiMarkovModel:
    """A fitted semi-Markov CRF, as returned by :func:`train`.

    Attributes:
        feature_numbers: Row index of each known feature. Row 0 is reserved for unknown features
            and stays zero.
        weights: Feature weights, indexed by feature and entity label. Label 1 is column 0.
        transitions: Transition weights, indexed by previous and next label.
    """

    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Iterable[Candidates]) -> list[Entity]:
        """Return the entities of the Viterbi segmentation, in time linear in the candidates."""
        entry_scores = [self.transitions[OUTSIDE_LABEL]]
        outside_backpointers = np.full(len(self.transitions), OUTSIDE_LABEL)
        best_prev_labels = [outside_backpointers]
        best_starts = []
        for position, candidates in enumerate(lattice):
            if not candidates:
                best_starts.append([position])
                best_prev_labels.append(outside_backpointers)
                entry_scores.append(
                    entry_scores[position][OUTSIDE_LABEL]
                    + self.transitions[OUTSIDE_LABEL]
                )
                continue
            starts, scores = self._segments(self._step(candidates), position)
            path_scores = np.array([entry_scores[start] for start in starts]) + scores
            next_scores = path_scores.max(0)[:, None] + self.transitions
            best_starts.append(starts[path_scores.argmax(0)])
            best_prev_labels.append(next_scores.argmax(0))
            entry_scores.append(next_scores.max(0))

        entities = []
        end = len(best_starts)
        label = OUTSIDE_LABEL
        while end:
            label = int(best_prev_labels[end][label])
            start = int(best_starts[end - 1][label])
            if label != OUTSIDE_LABEL:
                entities.append(Entity(start, end, label))
            end = start
        return entities[::-1]

    def _step(self, candidates: Candidates) -> _LatticeStep:
        get_feature_id = self.feature_numbers.get
        feature_ids = [
            get_feature_id(name, 0) for names in candidates.values() for name in names
        ]
        candidate_indices = np.repeat(
            np.arange(len(candidates)), [len(n) for n in candidates.values()]
        )
        return _LatticeStep(
            np.array([*candidates], int), np.array(feature_ids, int), candidate_indices
        )

    def _segments(
        self, step: _LatticeStep, position: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and label scores for the candidates, then the non-entity token."""
        scores = np.full((len(step.firsts) + 1, len(self.transitions)), -np.inf)
        scores[-1, OUTSIDE_LABEL] = 0
        if len(step.firsts):
            offsets = np.searchsorted(step.owners, np.arange(len(step.firsts)))
            scores[:-1, 1:] = np.add.reduceat(self.weights[step.features], offsets)
        return np.append(step.firsts, position), scores

    def _expectations(
        self, steps: Sequence[_LatticeStep]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each candidate's entity label marginals and the expected transition counts."""
        segments = [
            self._segments(step, position) for position, step in enumerate(steps)
        ]
        # Log-space forward (alpha) and backward (beta) scores per label, at segment ends and starts.
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, len(steps) + 1, len(self.transitions)), -np.inf
        )
        alpha_end[0, OUTSIDE_LABEL] = beta_start[-1, OUTSIDE_LABEL] = 0
        alpha_start[0] = self.transitions[OUTSIDE_LABEL]
        for end, (starts, scores) in enumerate(segments, start=1):
            alpha_end[end] = np.logaddexp.reduce(alpha_start[starts] + scores)
            alpha_start[end] = np.logaddexp.reduce(
                alpha_end[end, :, None] + self.transitions
            )
        log_z = alpha_start[-1, OUTSIDE_LABEL]

        marginals = []
        for end, (starts, scores) in reversed(list(enumerate(segments, start=1))):
            beta_end[end] = np.logaddexp.reduce(self.transitions + beta_start[end], 1)
            np.logaddexp.at(beta_start, starts, scores + beta_end[end])
            marginals.append(
                np.exp(alpha_start[starts] + scores + beta_end[end] - log_z)[:-1, 1:]
            )
        transition_probs = np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :] - log_z
        )
        return marginals[::-1], transition_probs.sum(0)


def train(
    examples: Sequence[tuple[Sequence[Candidates], Sequence[Entity]]],
    label_count: int,
    epochs: int = 2,
    learning_rate: float = 0.5,
) -> SemiMarkovModel:
    """Fit by maximum likelihood with AdaGrad. Each gold entity must be a candidate in its lattice."""
    feature_names = {
        name
        for lattice, _ in examples
        for c in lattice
        for names in c.values()
        for name in names
    }
    model = SemiMarkovModel(
        {
            name: feature_id
            for feature_id, name in enumerate(sorted(feature_names), start=1)
        },
        np.zeros((len(feature_names) + 1, label_count)),
        np.zeros((label_count + 1, label_count + 1)),
    )
    encoded_examples = [
        (list(map(model._step, lattice)), entities) for lattice, entities in examples
    ]
    weight_sq_sum = np.ones_like(model.weights)
    transition_sq_sum = np.ones_like(model.transitions)
    for epoch in range(epochs):
        Random(epoch).shuffle(encoded_examples)
        for steps, entities in encoded_examples:
            feature_ids, weight_grad, transition_grad = _compute_gradient(
                model, steps, entities
            )
            weight_sq_sum[feature_ids] += weight_grad**2
            transition_sq_sum += transition_grad**2
            model.weights[feature_ids] -= (
                learning_rate * weight_grad / weight_sq_sum[feature_ids] ** 0.5
            )
            model.transitions[:] -= (
                learning_rate * transition_grad / transition_sq_sum**0.5
            )
    return model


def _compute_gradient(
    model: SemiMarkovModel, steps: Sequence[_LatticeStep], entities: Sequence[Entity]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return active feature ids and the weight and transition gradients (expected - gold counts)."""
    residuals, transition_grad = model._expectations(steps)
    labels, prev_end = [OUTSIDE_LABEL], 0
    for start, end, label in sorted(entities):
        residuals[end - 1][steps[end - 1].firsts == start, label - 1] -= 1
        labels += [OUTSIDE_LABEL] * (start - prev_end) + [label]
        prev_end = end
    labels += [OUTSIDE_LABEL] * (len(steps) - prev_end + 1)
    np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)

    feature_ids, row_indices = np.unique_inverse(
        np.concatenate([step.features for step in steps])
    )
    weight_grad = np.zeros((len(feature_ids), model.weights.shape[1]))
    np.add.at(
        weight_grad,
        row_indices,
        np.concatenate([r[step.owners] for r, step in zip(residuals, steps)]),
    )
    return feature_ids, weight_grad, transition_grad
