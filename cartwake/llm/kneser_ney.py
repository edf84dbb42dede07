"""Interpolated Kneser-Ney n-gram models (Chen and Goodman, 1998) over a small vocabulary.

Each n-gram is encoded as an integer with one digit per token, using the vocabulary size as the base. The last
digit is the predicted token.
"""

from dataclasses import dataclass

import numpy as np

from cartwake.llm.arrays import Ragged, positions

# Beginning-of-sequence token that left-pads every text.
START_TOKEN = 0

DISCOUNT = 0.75


def ngrams(tokens: Ragged, order: int, vocab_size: int) -> Ragged:
    """Return the encoded n-gram ending at each token."""
    grams = tokens.values.astype(np.int64)
    start_offsets = tokens.offsets[:-1][tokens.lengths > 0]
    for _ in range(order - 1):
        grams = np.roll(grams, 1)
        grams[start_offsets] = START_TOKEN
        grams *= vocab_size
        grams += tokens.values
    return Ragged(grams, tokens.offsets)


def continuation_shares(grams: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return add-one smoothed continuation probabilities, computed from the distinct bigram suffixes of `grams`."""
    counts = (
        np.bincount(np.unique(grams % vocab_size**2) % vocab_size, minlength=vocab_size)
        + 1
    )
    return counts / counts.sum()


@dataclass(frozen=True)
class _Level:
    """Statistics for one n-gram order. `discounted` and `backoff_weights` end with a default for unseen keys."""

    grams: np.ndarray
    discounted: np.ndarray
    histories: np.ndarray
    backoff_weights: np.ndarray


class KneserNey:
    """A Kneser-Ney model fitted on `grams` that backs off to `base_distribution` below the unigram level."""

    def __init__(self, grams: np.ndarray, order: int, base_distribution: np.ndarray):
        self._floor = base_distribution
        vocab_size = len(base_distribution)
        self._levels: list[_Level] = []
        for length in range(order, 0, -1):
            # Below the highest order, `grams` is already deduplicated, so this gives each suffix's continuation count.
            grams, counts = np.unique(grams % vocab_size**length, return_counts=True)
            histories, history_idx, num_successors = np.unique(
                grams // vocab_size, return_inverse=True, return_counts=True
            )
            totals = np.bincount(history_idx, counts, len(histories))
            discounted = np.append((counts - DISCOUNT) / totals[history_idx], 0.0)
            self._levels.insert(
                0,
                _Level(
                    grams,
                    discounted,
                    histories,
                    np.append(DISCOUNT * num_successors / totals, 1.0),
                ),
            )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its history."""
        vocab_size = len(self._floor)
        probabilities = self._floor[grams % vocab_size]
        for length, level in enumerate(self._levels, 1):
            suffixes = grams % vocab_size**length
            weights = level.backoff_weights[
                positions(suffixes // vocab_size, level.histories)
            ]
            probabilities = (
                level.discounted[positions(suffixes, level.grams)]
                + weights * probabilities
            )
        return probabilities
