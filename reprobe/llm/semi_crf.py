"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling selects non-overlapping segments and assigns each a label starting at 1; everything else
has label 0 (outside). Its score is the sum of the selected segments' feature weights and the
transition weights. One dynamic programme over the segment boundaries provides both Viterbi decoding
and the forward-backward sums needed for training.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.7
_SCORING_BATCH_SIZE = 4096

# (start, exclusive end, label)
Entity = tuple[int, int, int]


class Segment(NamedTuple):
    """A candidate token span. All segments have the same number of features."""

    start: int
    end: int
    features: tuple[str, ...]


def _forward_pass(
    edges: np.ndarray, scores: np.ndarray, transitions: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward scores by node and label, before and after the transition at each node.

    ``edges`` holds each segment's start and end node. Label 0 connects each node to the next.
    """
    end_scores = np.full((edges.max() + 1, len(transitions)), -np.inf)
    entry_scores = np.empty_like(end_scores)
    end_scores[0, 0], entry_scores[0] = 0, transitions[0]
    order = np.argsort(edges[:, 1], kind="stable")
    starts, scores = edges[order, 0], scores[order]
    offsets = np.searchsorted(
        edges[order, 1], np.arange(1, len(end_scores) + 1)
    ).tolist()
    for node, incoming in enumerate(map(slice, offsets, offsets[1:]), start=1):
        end_scores[node, 0] = entry_scores[node - 1, 0]
        if incoming.start < incoming.stop:
            end_scores[node, 1:] = combine.reduce(
                entry_scores[starts[incoming], 1:] + scores[incoming]
            )
        entry_scores[node] = combine.reduce(end_scores[node, :, None] + transitions)
    return end_scores, entry_scores


def _index_boundaries(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct boundary positions and each segment as a pair of indices into them."""
    positions, edges = np.unique(bounds, return_inverse=True)
    return positions, edges.reshape(-1, 2)


def viterbi_decode(
    bounds: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[Entity]:
    """Return the highest-scoring entity sequence, given segment bounds and per-label scores."""
    positions, edges = _index_boundaries(bounds)
    end_scores, entry_scores = _forward_pass(edges, scores, transitions, np.maximum)
    order = np.argsort(edges[:, 1], kind="stable")
    offsets = np.searchsorted(edges[order, 1], np.arange(len(positions) + 1))
    entities, node, label = [], len(positions) - 1, 0
    while node:
        label = int(np.argmax(end_scores[node] + transitions[:, label]))
        start = node - 1
        if label:
            incoming = order[offsets[node] : offsets[node + 1]]
            start = edges[
                incoming[
                    np.argmax(
                        entry_scores[edges[incoming, 0], label]
                        + scores[incoming, label - 1]
                    )
                ],
                0,
            ]
            entities.append((int(positions[start]), int(positions[node]), label))
        node = start
    return entities[::-1]


def expected_counts(
    bounds: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment and label, and expected transition counts.

    Outside-to-outside transitions are not counted: they cost nothing, however many nodes they span.
    """
    edges = _index_boundaries(bounds)[1]
    end_scores, entry_scores = _forward_pass(edges, scores, transitions, np.logaddexp)
    backward = _forward_pass(
        edges.max() - edges[:, ::-1], scores, transitions.T, np.logaddexp
    )
    start_scores, exit_scores = (table[::-1] for table in backward)
    log_z = entry_scores[-1, 0]
    marginals = np.exp(
        entry_scores[edges[:, 0], 1:] + scores + exit_scores[edges[:, 1], 1:] - log_z
    )
    transition_counts = np.exp(
        end_scores[:, :, None] + transitions + start_scores[:, None] - log_z
    ).sum(axis=0)
    transition_counts[0, 0] = 0
    return marginals, transition_counts


@dataclass(frozen=True)
class SemiCrf:
    """A trained semi-Markov CRF.

    Attributes:
        rows: Maps each feature to its row in ``weights``. Unknown features use the last, all-zero row.
        weights: Feature weights, with one column per label starting at label 1.
        transitions: Transition weights from the previous label (row) to the next (column).
    """

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def encode(self, segments: Sequence[Segment]) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments' bounds and their features' row indices in ``weights``."""
        feature_ids = [
            [self.rows.get(name, -1) for name in segment.features]
            for segment in segments
        ]
        return np.array([segment[:2] for segment in segments]), np.array(feature_ids)

    def label(self, segments: Iterable[Segment]) -> list[Entity]:
        """Return the best labelling, first pruning segments whose low score no transitions can offset."""
        prune_threshold = -2 * np.ptp(self.transitions)
        candidates = []
        segments = iter(segments)
        while batch := list(islice(segments, _SCORING_BATCH_SIZE)):
            bounds, feature_ids = self.encode(batch)
            scores = self.weights[feature_ids].sum(axis=1)
            if (keep_mask := scores.max(axis=1) > prune_threshold).any():
                candidates.append((bounds[keep_mask], scores[keep_mask]))
        return (
            viterbi_decode(*map(np.concatenate, zip(*candidates)), self.transitions)
            if candidates
            else []
        )


def observed_counts(
    bounds: np.ndarray, entities: list[Entity], num_labels: int
) -> tuple[np.ndarray, ...]:
    """Return the gold labelling's segment and transition counts, shaped like :func:`expected_counts`."""
    segment_counts = np.zeros((len(bounds), num_labels))
    transition_counts = np.zeros((num_labels + 1, num_labels + 1))
    prev_end, prev_label = 0, 0
    for start, end, label in sorted(entities):
        matches = (bounds == (start, end)).all(axis=1)
        if matches.any() and start >= prev_end:
            if start > prev_end:
                transition_counts[prev_label, 0] += 1
                prev_label = 0
            segment_counts[matches, label - 1] = 1
            transition_counts[prev_label, label] += 1
            prev_end, prev_label = end, label
    transition_counts[prev_label, 0] += 1
    transition_counts[0, 0] = 0
    return segment_counts, transition_counts


def train(
    examples: Sequence[tuple[list[Segment], list[Entity]]], num_labels: int, epochs: int
) -> SemiCrf:
    """Maximise the conditional likelihood with AdaGrad, processing examples in the given order.

    Entities that match no candidate or overlap an earlier entity cannot be learned and are ignored.
    """
    feature_names = sorted(
        {
            name
            for candidates, _ in examples
            for segment in candidates
            for name in segment.features
        }
    )
    weights = np.zeros((len(feature_names) + 1, num_labels))
    transitions = np.zeros((num_labels + 1, num_labels + 1))
    model = SemiCrf(
        {name: row for row, name in enumerate(feature_names)}, weights, transitions
    )
    encoded_examples = []
    for segments, entities in (example for example in examples if example[0]):
        bounds, feature_ids = model.encode(segments)
        active_ids, local_ids = np.unique(feature_ids, return_inverse=True)
        observed = observed_counts(bounds, entities, num_labels)
        encoded_examples.append(
            (bounds, active_ids, local_ids.reshape(feature_ids.shape), observed)
        )

    weight_grad_sq_sum = weights + 1e-2
    transition_grad_sq_sum = transitions + 1e-2
    for bounds, active_ids, local_ids, (segment_counts, transition_counts) in (
        encoded_examples * epochs
    ):
        expected = expected_counts(
            bounds, weights[active_ids][local_ids].sum(axis=1), transitions
        )
        gradient = np.zeros((len(active_ids), num_labels))
        np.add.at(gradient, local_ids, (segment_counts - expected[0])[:, None])
        weight_grad_sq_sum[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq_sum[active_ids])
        )
        gradient = transition_counts - expected[1]
        transition_grad_sq_sum += gradient**2
        transitions += _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq_sum)
    return model
