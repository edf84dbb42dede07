"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two labels.

A batch of sequences is a `Ragged` with one feature row per element. Operations are vectorised across sequences,
so Python loops once per position rather than once per element.
"""

from dataclasses import dataclass

import numpy as np

from cartwake.llm.arrays import Ragged, group_indices, concat_ranges, softmax

_LABELS = 2


def _indices_by_position(sequences: Ragged) -> list[np.ndarray]:
    """Group element indices by position within their sequence, skipping the first position."""
    return list(group_indices(concat_ranges(sequences.lengths)))[1:]


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with `emission[feature, label]` and `transition[label, next label]` weights."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, sequences: Ragged) -> np.ndarray:
        """Return the most likely labelling of each sequence using Viterbi decoding. Ties go to label 0."""
        scores = sequences.values @ self.emission
        timesteps = _indices_by_position(sequences)
        backpointers = np.zeros(scores.shape, np.int64)
        for indices in timesteps:
            path_scores = scores[indices - 1, :, None] + self.transition
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return per-element label probabilities and expected transition counts, using forward-backward."""
        unary = softmax(sequences.values @ self.emission)
        timesteps = _indices_by_position(sequences)
        pairwise = np.exp(self.transition)
        forward = unary.copy()
        backward = np.ones(unary.shape)
        expected_transitions = np.zeros(pairwise.shape)
        for indices in timesteps:
            forward[indices] = _normalise_rows(
                forward[indices - 1] @ pairwise * unary[indices]
            )
        for indices in reversed(timesteps):
            alpha = forward[indices - 1]
            weighted_next_beta = unary[indices] * backward[indices]
            beta = weighted_next_beta @ pairwise.T
            expected_transitions += (
                (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T
                @ weighted_next_beta
                * pairwise
            )
            backward[indices - 1] = _normalise_rows(beta)
        return _normalise_rows(forward * backward), expected_transitions


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def train_crf(
    sequences: Ragged, labels: np.ndarray, steps: int = 120, l2_penalty: float = 0.05
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of `labels` with RMSProp."""
    features = Ragged(sequences.values.astype(np.float64), sequences.offsets)
    one_hot = np.eye(_LABELS)[labels]
    next_indices = np.flatnonzero(concat_ranges(sequences.lengths))
    observed_transitions = one_hot[next_indices - 1].T @ one_hot[next_indices]
    weights = np.zeros((features.values.shape[1] + _LABELS, _LABELS))
    squared_grads = np.full(weights.shape, 1e-9)
    model = ChainCrf(weights[:-_LABELS], weights[-_LABELS:])
    for _ in range(steps):
        marginals, expected_transitions = model.marginals(features)
        gradient = np.vstack(
            [
                features.values.T @ (one_hot - marginals),
                observed_transitions - expected_transitions,
            ]
        )
        gradient -= l2_penalty * weights
        squared_grads = 0.9 * squared_grads + gradient**2
        weights += 0.3 * gradient / np.sqrt(squared_grads)
    return model
