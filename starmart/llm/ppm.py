"""Byte-level prediction by partial matching (PPM) with static statistics (method C with exclusions).

A byte is coded in the longest known context in which it was observed. Each longer known context costs an *escape*,
weighted by the number of distinct bytes seen there, and those bytes are excluded from shorter contexts. Below the
empty context all remaining bytes are equally likely, so the probabilities in every context sum to exactly one.

An *n-gram* packs a byte and its context into one integer, with the predicted byte in the lowest position. Masking off
high bytes shortens the context.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import LOW_BYTE_MASKS, RaggedArray

MAX_ORDER = 6
_BITS_PER_BYTE = np.uint64(8)


def byte_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.values])
    ngrams = np.ndarray(len(texts.values), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    for position in range(order):
        ngrams[
            texts.offsets[:-1][texts.sizes > position] + position
        ] |= ~LOW_BYTE_MASKS[position + 1]
    ngrams &= LOW_BYTE_MASKS[order + 1]
    return ngrams


class ContextLevel(NamedTuple):
    """The nodes of a context tree at one depth. Each array is sorted by n-gram or by context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of this context's bytes in the next shorter context, where they are excluded after an escape.
    excludes: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language, with a level for each context length from 0 to the model order."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def of_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build the tree from the counts of the full-length n-grams."""
        levels: list[ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                ngrams & LOW_BYTE_MASKS[length + 1], return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices = np.unique(
                level_ngrams >> _BITS_PER_BYTE, return_inverse=True
            )
            if levels:
                backoff_counts = levels[-1].counts[
                    np.searchsorted(
                        levels[-1].grams, level_ngrams & LOW_BYTE_MASKS[length]
                    )
                ]
            else:
                backoff_counts = np.ones(len(level_ngrams))
            sums = (
                np.bincount(context_indices, weights)
                for weights in (level_counts, None, backoff_counts)
            )
            levels.append(ContextLevel(level_ngrams, level_counts, contexts, *sums))
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(uncoded)
            nodes, context_found = _search_sorted_keys(
                level.contexts,
                (ngrams[rows] & LOW_BYTE_MASKS[length + 1]) >> _BITS_PER_BYTE,
            )
            rows = rows[context_found]
            nodes = nodes[context_found]
            leaves, ngram_found = _search_sorted_keys(
                level.grams, ngrams[rows] & LOW_BYTE_MASKS[length + 1]
            )
            escape_count = level.distinct[nodes]
            probability[rows] *= np.where(
                ngram_found, level.counts[leaves], escape_count
            )
            probability[rows] /= level.totals[nodes] - excluded[rows] + escape_count
            excluded[rows], uncoded[rows] = level.excludes[nodes], ~ngram_found
        probability[uncoded] /= 256 - excluded[uncoded]
        return -np.log2(probability)


def _search_sorted_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys
