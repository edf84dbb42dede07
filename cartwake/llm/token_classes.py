"""Token classes for a factored softmax.

A network that predicts a class gives no information about the token within that class. The loss is smallest when
the tokens of a class have similar predecessors, so tokens are clustered by predecessor distribution, using k-means
with the Kullback-Leibler divergence (Dhillon, Mallela and Kumar, 2003).
"""

import numpy as np

from cartwake.llm.arrays import slice_by_rows

# Predecessors beyond this frequency rank share a single bucket.
_MAX_PREDECESSORS = 1024
_ITERATIONS = 10
_TOKENS_PER_BATCH = 4096

# Pseudo-counts for smoothing per-token and per-class predecessor distributions toward the global distribution.
_TOKEN_SMOOTHING, _CLASS_SMOOTHING = 50, 5


def _smoothed_log_probs(counts: np.ndarray, prior_counts: np.ndarray) -> np.ndarray:
    smoothed = counts + prior_counts
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _select_seeds(
    counts: np.ndarray, global_probs: np.ndarray, classes: int
) -> list[int]:
    """Select seeds greedily, taking the token whose predecessors lose the most likelihood under the existing seeds."""
    prior = _TOKEN_SMOOTHING * global_probs
    batches = (counts[s] for s in slice_by_rows(len(counts), _TOKENS_PER_BATCH))
    self_loglik = np.concatenate(
        [
            np.einsum("ij,ij->i", batch, _smoothed_log_probs(batch, prior))
            for batch in batches
        ]
    )
    best_loglik = counts @ np.log(global_probs)
    seeds = []
    for _ in range(classes):
        seed = int(np.argmax(self_loglik - best_loglik))
        best_loglik = np.maximum(
            best_loglik, counts @ _smoothed_log_probs(counts[seed], prior)
        )
        best_loglik[seed] = np.inf
        seeds.append(seed)
    return seeds


def pair_table_shape(vocab_size: int) -> tuple[int, int]:
    """Return the shape of the pair count table: one row per token and one column per predecessor bucket."""
    return vocab_size, min(vocab_size, _MAX_PREDECESSORS)


def pair_table_indices(token_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return each token's index in the flattened pair count table. The last token wraps around to precede the first."""
    width = pair_table_shape(vocab_size)[1]
    ids = token_ids.astype(np.min_scalar_type(vocab_size * width))
    return ids * width + np.minimum(np.roll(ids, 1), width - 1)


def cluster_by_predecessor(pair_counts: np.ndarray, classes: int) -> np.ndarray:
    """Cluster tokens by `pair_counts` and return the class of each. Tokens are numbered by descending frequency.

    No class is empty unless there are fewer tokens than classes. Unseen tokens are assigned to the class
    whose predecessor distribution is closest to the global one.
    """
    counts, (vocab_size, width) = pair_counts.astype(np.float32), pair_counts.shape
    global_probs = (counts.sum(axis=0) + 1) / (counts.sum() + width)
    classes = min(classes, vocab_size)
    counts[~counts.any(axis=1)] = global_probs / vocab_size

    seeds = _select_seeds(counts, global_probs, classes)
    class_counts = counts[seeds]
    for _ in range(_ITERATIONS):
        assignments = np.argmax(
            counts
            @ _smoothed_log_probs(class_counts, _CLASS_SMOOTHING * global_probs).T,
            axis=1,
        )
        assignments[seeds] = np.arange(classes)
        class_counts = np.eye(classes, dtype=np.float32)[assignments].T @ counts
    return assignments
