"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead in bytes, so that empty texts also count toward the chunk size.
_ROW_BYTES = 16


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_parts(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values, lengths = zip(
            *((part.values, part.lengths) for part in parts), strict=True
        )
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_lengths(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy byte view of a string or binary array that contains no nulls."""
        _, offsets_buffer, data_buffer = (
            binary := texts.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[
                np.repeat(self.offsets[:-1][indices], lengths) + concat_ranges(lengths)
            ],
            lengths,
        )

    def sets(self, max_occurrences: int = 1) -> "Ragged":
        """Sort each row in ascending order and keep at most `max_occurrences` copies of each value."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        mask = np.ones(len(self.values), bool)
        mask[max_occurrences:] = (
            sorted_rows.values[max_occurrences:]
            != sorted_rows.values[:-max_occurrences]
        )
        for i in range(max_occurrences):
            mask[self.offsets[:-1][self.lengths > i] + i] = True
        return sorted_rows.where(mask)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, returning 0 for empty rows. `terms` must have one entry per value."""
        totals = np.zeros(
            (len(self), *terms.shape[1:]),
            np.float64 if terms.dtype.kind == "f" else np.int64,
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of `keys` differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def group_indices(*keys: np.ndarray) -> Ragged:
    """Group indices by each distinct combination of `keys`, in ascending key order."""
    order = np.lexsort(keys[::-1])
    starts = np.flatnonzero(run_start_mask(*(key[order] for key in keys)))
    return Ragged(order, np.append(starts, len(order)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions(values: np.ndarray | pa.Array, keys: np.ndarray | pa.Array) -> np.ndarray:
    """Return each value's index in `keys`, or -1 if missing, which selects a default appended to a lookup table."""
    return np.asarray(pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, without sorting the full input."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        np.asarray(encoded.dictionary), return_inverse=True
    )
    return unique_values, inverse.astype(np.int32)[np.asarray(encoded.indices)]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=-1, keepdims=True)


def slice_by_rows(num_rows: int, max_rows: int) -> Iterator[slice]:
    """Split `num_rows` rows into slices of at most `max_rows`."""
    return (
        slice(start, min(start + max_rows, num_rows))
        for start in range(0, num_rows, max_rows)
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into slices of at most `max_bytes` to bound task memory. An oversized text gets its own slice."""
    offsets = Ragged.of_bytes(texts).offsets + _ROW_BYTES * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
