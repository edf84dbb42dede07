"""Vectorized splitting of text batches into words and shingles.

By default, words are delimited by ASCII whitespace. An *alphabet* overrides this: it is a `bytes.translate`
table that maps every separator byte to a space.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.arrays import Ragged, mix64, concat_ranges

# Shingle hashes leave the high bits of a positive 64-bit integer free for callers to use.
SHINGLE_BITS = 59

_CELL_BYTES = 8
_CELL_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(_CELL_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def alphabet(separators: str, *, lower: bool) -> bytes:
    """Build a translation table that maps the ASCII `separators` to spaces and optionally lowercases A to Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = alphabet(string.whitespace, lower=False)
LOWER_CASE = alphabet(string.whitespace, lower=True)


def to_space_prefixed_bytes(texts: pa.Array, translation_table: bytes) -> Ragged:
    """Return each text's bytes, prefixed with a space and mapped through `translation_table`."""
    prefixed = Ragged.of_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
    )
    return Ragged(
        np.frombuffer(prefixed.values.tobytes().translate(translation_table), np.uint8),
        prefixed.offsets,
    )


class WordSpans:
    """Byte spans of the words in a batch of texts. Words are read in 8-byte cells, and most fit in one."""

    def __init__(self, texts: pa.Array, translation_table: bytes = LOWER_CASE):
        prefixed = to_space_prefixed_bytes(texts, translation_table)
        boundaries = np.flatnonzero(
            np.diff(prefixed.values != ord(" "), prepend=False, append=False)
        )
        self._bytes = prefixed.values.tobytes() + b" " * _CELL_BYTES
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, prefixed.offsets)

    def _cells(
        self, byte_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        cell_view = np.ndarray(
            len(self._bytes) - _CELL_BYTES, "<u8", self._bytes, strides=(1,)
        )
        return (
            cell_view[byte_offsets]
            & _CELL_MASKS[np.minimum(remaining_bytes, _CELL_BYTES)]
        )

    def _cell_hashes(
        self, byte_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            mix64(self._cells(byte_offsets, remaining_bytes))
            + remaining_bytes.view(np.uint64)
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        hashes = self._cell_hashes(self._starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _CELL_BYTES)
        extra_cells = (self.lengths[long_words] - 1) // _CELL_BYTES
        indices = np.repeat(long_words, extra_cells)
        offsets = _CELL_BYTES * (concat_ranges(extra_cells) + 1)
        np.add.at(
            hashes,
            indices,
            self._cell_hashes(
                self._starts[indices] + offsets, self.lengths[indices] - offsets
            ),
        )
        return Ragged(hashes, self.offsets)

    def stems(self, size: int) -> np.ndarray:
        """Pack the first `size` bytes (at most 8) of each word into an integer. Shorter words are used in full."""
        return self._cells(self._starts, np.minimum(self.lengths, size))

    def listed(self) -> pa.Array:
        """Return all words as a flat binary array, in text order."""
        packed = np.frombuffer(self._bytes.translate(None, b" "), np.uint8)
        return Ragged.of_lengths(packed, self.lengths).to_binaries()

    def numbered(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word indices and the dictionary."""
        words = self.listed().dictionary_encode()
        return Ragged(np.asarray(words.indices), self.offsets), words.dictionary.cast(
            pa.string()
        )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct hashes of each text's shingles of `width` lowercased words, in ascending order.

    A text with fewer than `width` words yields one shingle of all its words. A text with no words yields none.
    """
    words = WordSpans(texts).hashes()
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    hashes = mix64(
        window_hashes[np.repeat(starts, counts) + concat_ranges(counts)]
    ) >> np.uint64(64 - SHINGLE_BITS)
    return Ragged.of_lengths(hashes.view(np.int64), counts).sets()
