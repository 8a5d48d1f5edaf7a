"""Vectorised helpers that represent the texts, words and sets of a batch of documents as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# The mask at index n selects the n least significant bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_VECTORISED_WORD_BYTES = 48


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Build from the bytes of a string or binary column, reinterpreted as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        return cls(
            column.flatten().to_numpy(),
            sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def to_lists(self, dtype: type) -> pa.Array:
        """Convert to an Arrow list column, reinterpreting the values as ``dtype``."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(dtype)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance and each value's index into them, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_slices(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each slice ``hashes[start:end]``, in O(1) per slice using prefix sums."""
    bases = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (np.cumprod(np.full(len(hashes), base)) for base in bases)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes.view(np.uint64) * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the character codes of ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | in_char_range(data, "\t", "\r")


def hash_words(texts: RaggedArray, word_mask: np.ndarray) -> RaggedArray:
    """Return a 64-bit hash of every word in each text, where a word is a run of bytes selected by ``word_mask``."""
    prev_in_word = np.concatenate([[False], word_mask])
    next_in_word = np.concatenate([word_mask, [False]])
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return RaggedArray(
        _hash_spans(texts.values, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in vectorised 8-byte steps, falling back to per-span xxHash for the rare long ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(uint64_windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ (
                uint64_windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA
