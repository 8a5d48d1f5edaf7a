"""Word-shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_words,
    is_space,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    in_char_range,
)

EMPTY_BIN = np.iinfo(np.uint64).max

# Each bin stores the round number above this many hash bits, so values from earlier rounds always compare smaller.
ROUND_SHIFT = np.uint64(40)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words has one
    shingle containing all of them; a text without words has none.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    lowercased = text_bytes.values + in_char_range(
        text_bytes.values, "A", "Z"
    ) * np.uint8(32)
    words = hash_words(
        RaggedArray(lowercased, text_bytes.offsets), ~is_space(lowercased)
    )

    # Zero-pad each text so that shingles never cross into the next one and short texts still fill a shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    window_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step + len(window_hashes)]
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    return _deduplicate_sorted_rows(
        RaggedArray(
            splitmix64(window_hashes[concat_ranges(starts, counts)]),
            sizes_to_offsets(counts),
        )
    )


def _deduplicate_sorted_rows(rows: RaggedArray) -> RaggedArray:
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values), bool)
    is_first[1:] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets[:-1][rows.sizes > 0]] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), rows.offsets)
    return RaggedArray(rows.values[is_first], rows.offsets - duplicates_before)


def similarity_sketches(sets: RaggedArray, n_bins: int) -> np.ndarray:
    """Return a sketch of ``n_bins`` bins per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    In each of the first ``n_bins`` rounds every element is hashed to a random bin. In each of the next ``n_bins``
    rounds all elements go to one fixed bin, so no bin of a non-empty set stays empty. A bin keeps its smallest
    (round, hash), and a set is skipped once all its bins are filled. This costs O(size + n_bins log n_bins) instead of
    MinHash's O(size * n_bins), and the number of matching bins is concentrated at least as tightly.
    """
    sketches = np.full((len(sets), n_bins), EMPTY_BIN)
    active = np.flatnonzero(sets.sizes)
    rounds_done = 0
    while len(active):
        # Few elements remain after the first rounds, so later rounds are processed in increasingly large batches.
        rounds = np.arange(
            rounds_done,
            min(2 * n_bins, rounds_done + 1 + rounds_done // 2),
            dtype=np.uint64,
        )[:, None]
        sizes = sets.sizes[active]
        hashes = splitmix64(
            sets.values[concat_ranges(sets.offsets[active], sizes)]
            + (rounds + np.uint64(1)) * GOLDEN_GAMMA
        )
        bin_indices = (hashes >> ROUND_SHIFT) * np.uint64(n_bins) >> (
            np.uint64(64) - ROUND_SHIFT
        )
        uses_fixed_bin = rounds[:, 0] >= n_bins
        bin_indices[uses_fixed_bin] = rounds[uses_fixed_bin] - np.uint64(n_bins)
        hashes &= (np.uint64(1) << ROUND_SHIFT) - np.uint64(1)
        hashes |= rounds << ROUND_SHIFT
        flat_indices = bin_indices.view(np.int64) + np.repeat(active * n_bins, sizes)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), hashes.ravel())
        active = active[sketches[active].max(axis=1) == EMPTY_BIN]
        rounds_done += len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> RaggedArray:
    """Hash each band of each sketch to an LSH bucket key. Sketches share a key when they match in that entire band."""
    band_values = sketches.reshape(len(sketches), n_bands, -1)
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for i in range(band_values.shape[2]):
        keys = splitmix64(keys * GOLDEN_GAMMA + band_values[:, :, i])
    return RaggedArray(keys.ravel(), np.arange(len(sketches) + 1) * n_bands)
