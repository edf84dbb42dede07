"""Jaccard similarity join within one tile: index sorted sets in a trie and probe it with batches of other sets."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from cartwake.llm.arrays import Ragged, slice_by_rows

# Probes are processed in batches to keep the token-by-probe membership matrix within this size.
_TABLE_BYTES = 2**25


@dataclass
class _Node:
    """A trie node whose sets share the prefix ending at it. Non-branching token runs are compressed into one `edge`."""

    edge: np.ndarray
    ending_here: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


class PrefixTree:
    """A trie over the rows of `sets` listed in `members`. Each row must be sorted ascending, and any can be a probe.

    A token that occurs in only one set cannot contribute to an overlap. It counts towards that set's size but is
    omitted from its path, so near duplicates share longer prefixes.
    """

    def __init__(self, sets: Ragged, members: np.ndarray):
        _, token_idx, token_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = token_counts > 1
        self._sizes = sets.lengths
        self._tokens = int(is_shared.sum())
        self._paths = Ragged((np.cumsum(is_shared) - 1)[token_idx], sets.offsets).where(
            is_shared[token_idx]
        )
        self._roots = self._build(members)

    def _build(self, members: np.ndarray) -> list[_Node]:
        paths, roots = list(self._paths), []
        sorted_members = sorted(
            members.tolist(), key=lambda member: paths[member].astype(">i4").tobytes()
        )
        stack = [(sorted_members, 0, roots)] if sorted_members else []
        while stack:
            subtree_members, start, siblings = stack.pop()
            depth = _common_prefix_length(
                paths[subtree_members[0]], paths[subtree_members[-1]]
            )
            branches = defaultdict(list)
            for member in subtree_members:
                branches[
                    paths[member][depth] if len(paths[member]) > depth else None
                ].append(member)
            node = _Node(
                edge=paths[subtree_members[0]][start:depth],
                ending_here=np.array(branches.pop(None, []), np.int64),
                longest_rest=max(len(paths[member]) for member in subtree_members)
                - depth,
                smallest_size=self._sizes[subtree_members].min(),
            )
            siblings.append(node)
            stack.extend((branch, depth, node.children) for branch in branches.values())
        return roots

    def similar(
        self, probes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, member) pairs with Jaccard similarity of at least `threshold`, excluding self-matches."""
        batches = slice_by_rows(len(probes), max(1, _TABLE_BYTES // (self._tokens + 1)))
        matches = [
            pairs for batch in batches for pairs in self._walk(probes[batch], threshold)
        ]
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *matches], axis=1)
        return tuple(pairs[:, pairs[0] != pairs[1]])

    def _walk(self, probes: np.ndarray, threshold: Fraction) -> Iterator[np.ndarray]:
        """Traverse the trie and yield matching pairs, computing each prefix overlap once for the whole subtree."""
        paths = self._paths.take(probes)
        sizes = self._sizes[probes]
        membership = np.zeros((self._tokens, len(probes)), np.uint8)
        membership[paths.values, paths.rows] = 1
        probe_token_keys = paths.rows * self._tokens + paths.values
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlaps: np.ndarray, summed_sizes: np.ndarray
        ) -> np.ndarray:
            return overlaps * (numerator + denominator) >= summed_sizes * numerator

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = (
                overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            last_token = node.edge[-1] if len(node.edge) else -1
            suffix_lengths = paths.offsets[active + 1] - probe_token_keys.searchsorted(
                active * self._tokens + last_token, "right"
            )
            can_match = meets_threshold(
                overlaps + np.minimum(suffix_lengths, node.longest_rest),
                sizes[active] + node.smallest_size,
            )
            active, overlaps = active[can_match], overlaps[can_match]
            if len(active) and len(node.ending_here):
                summed_sizes = sizes[active, None] + self._sizes[node.ending_here]
                probe_idx, member_idx = np.nonzero(
                    meets_threshold(overlaps[:, None], summed_sizes)
                )
                yield np.stack(
                    [probes[active[probe_idx]], node.ending_here[member_idx]]
                )
            if len(active):
                stack.extend((child, active, overlaps) for child in node.children)
