"""Simple-8b: unsigned integers packed into 64-bit words (Anh and Moffat, 2010).

The top 4 bits of a word are a selector for how many values its 60-bit payload holds, and words are packed greedily. A
value wider than 60 bits stores its low bits in one word, followed by an *escape* word with the high bits.

No word spans two blocks of ``BLOCK_VALUES`` values. Any block can therefore be decoded from its offset alone, and the
encoder, which is sequential within a block, can be vectorised across blocks.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import sizes_to_offsets

BLOCK_VALUES = 480

# Values per word and bits per value, indexed by selector. The last selector marks an escape word.
SELECTOR_COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 240, 0])
SELECTOR_BIT_WIDTHS = np.array(
    [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 0], np.uint64
)
ESCAPE_SELECTOR = 15

_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode an array of unsigned ``values``, returning the packed words and the word offset of each block."""
    densest_selectors = _densest_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    ends = np.minimum(block_starts + BLOCK_VALUES, len(values))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[densest_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS))
        * (SELECTOR_BIT_WIDTHS > 0)
    ):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= (
                values[slot:][value_offsets].astype(np.uint64)
                << np.uint64(slot) * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    single_value_indices = np.flatnonzero(selectors == 0)
    high_bits = values[starts[single_value_indices]].astype(np.uint64) >> _PAYLOAD_BITS
    overflow_indices = single_value_indices[high_bits > 0]
    block_offsets = np.searchsorted(starts, block_starts)
    escape_words = (
        np.uint64(ESCAPE_SELECTOR) << _PAYLOAD_BITS | high_bits[high_bits > 0]
    )
    return np.insert(
        words, overflow_indices + 1, escape_words
    ), block_offsets + np.searchsorted(overflow_indices, block_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any sequence of complete blocks. All words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS))
        * (SELECTOR_BIT_WIDTHS > 0)
    ):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        mask = (np.uint64(1) << SELECTOR_BIT_WIDTHS[selector]) - np.uint64(1)
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][value_offsets] = payload & mask
            payload >>= SELECTOR_BIT_WIDTHS[selector]
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[starts[escape_indices] - 1] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    selectors = np.zeros(len(values), np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    window_max, window_size = values, 1
    for count, width in zip(
        SELECTOR_COUNTS[1:ESCAPE_SELECTOR].tolist(),
        SELECTOR_BIT_WIDTHS[1:ESCAPE_SELECTOR].tolist(),
    ):
        while window_size < count:
            step = min(window_size, count - window_size)
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window_size = window_size + step
        fits = (window_max < 1 << width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] += fits
    return selectors
