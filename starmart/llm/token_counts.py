"""Exact token counts for every prefix of a text, with helpers for truncation and token budgets.

The counts are computed once (:mod:`starmart.llm.prefix_bpe`) and can be stored as an ordinary array column. The
helpers are column expressions over that array, so no text is tokenized again. Counts are not monotonic: they can
decrease when an extra character completes a long token, so truncating at the n-th token is not equivalent.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from starmart.llm.arrays import RaggedArray
from starmart.llm.prefix_bpe import PrefixCounter
from starmart.llm.tasks import kept_for_stage, map_chunks, select_id_and_text
from starmart.llm.tokens import PieceCache

_TEXT_BYTES_PER_STEP = 2 << 20


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_bytes`` and ``prefix_tokens`` for each row of ``docs``, without a shuffle.

    ``prefix_tokens[k]`` is the token count of the first k characters, from k = 0 to the full text, with no length
    limit. A null text is treated as empty. Rows are processed independently, so duplicate rows and null ids pass
    through. Other columns are ignored, and empty input produces an empty result.
    """

    def count_chunk(chunk: pa.RecordBatch) -> list:
        deltas = _build_token_delta_cache(tokenizer_file)(chunk["text"])
        cumulative = np.cumsum(
            np.insert(deltas.values, deltas.offsets[:-1], 0), dtype=np.int32
        )
        offsets = deltas.offsets + np.arange(len(deltas) + 1)
        counts = RaggedArray(
            cumulative - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)), offsets
        )
        return [
            chunk["doc_id"],
            chunk["text"],
            pc.binary_length(chunk["text"]).fill_null(0),
            counts.to_lists(np.int32),
        ]

    schema_ddl = "doc_id long, text string, n_bytes long, prefix_tokens array<int>"
    return map_chunks(
        select_id_and_text(docs), count_chunk, schema_ddl, _TEXT_BYTES_PER_STEP
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``max_chars`` characters."""
    return prefix_tokens[
        greatest(least(lit(max_chars), size(prefix_tokens) - 1), lit(0))
    ].cast("long")


def max_chars_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or 0 for a negative budget."""
    valid_lengths = transform(
        prefix_tokens,
        lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars).otherwise(0),
    )
    return array_max(valid_lengths)


def truncate_to_budget(counts_df: DataFrame, budget: Column | int) -> DataFrame:
    """Return ``doc_id``, the longest prefix of ``text`` within ``budget`` tokens, and its ``n_tokens``."""
    counts = col("prefix_tokens")
    fits_budget = total_tokens(counts) <= budget
    cutoff_df = counts_df.withColumn(
        "cut",
        when(fits_budget, size(counts) - 1).otherwise(
            max_chars_within_budget(counts, budget)
        ),
    )
    return cutoff_df.select(
        "doc_id",
        left("text", "cut").alias("text"),
        tokens_in_prefix(counts, col("cut")).alias("n_tokens"),
    )


@kept_for_stage
def _build_token_delta_cache(tokenizer_file: str) -> PieceCache:
    """Build a cache that maps texts to their per-character token count deltas."""
    counter = PrefixCounter(tokenizer_file)

    def compute_deltas(pieces: list[str]) -> Iterator[Iterator[int]]:
        return (
            map(operator.sub, counts, [0, *counts])
            for counts in map(counter.counts, pieces)
        )

    return PieceCache(compute_deltas)
