"""Line deduplication by pairwise alignment.

Two documents overlap if they share a *seed*: the shortest run of consecutive lines, starting or ending at a given line,
that is long enough to be removed. A long line is a seed by itself. For each of its seeds, a document is paired with the
smallest-id document containing that seed, so a seed shared by n documents yields n - 1 pairs rather than O(n^2), for
any n. Each pair's line hashes are aligned with patience diff, and aligned blocks are removed from the later document.

A single alignment misses reordered passages and finds no anchor in repeated ones, so the remaining seeds are then
matched at any position in the earlier document. Seeds cover every sufficiently long block, so a line is removed if and
only if it lies in such a block that also occurs in an earlier document. The first document with a line always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import RaggedArray, hash_slices, sizes_to_offsets
from starmart.llm.tasks import (
    map_batches,
    materialise,
    materialise_distinct,
    select_id_and_text,
)
from starmart.operators.joins import lookup

_WHITE_SPACE = " \t\v\f\r"


def deduplicate_lines(docs: DataFrame, min_block_chars: int = 40) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``removed_lines`` and ``aligned_with`` for each input row.
    ``removed_lines`` holds zero-based line indices, and ``aligned_with`` lists the earlier documents they matched.
    Lines are trimmed and compared by 64-bit hash. Aligned blocks shorter than ``min_block_chars`` are kept; all others
    are removed, regardless of how many documents contain them.

    Texts are never truncated. Null text stays null, and a text with every line removed becomes empty. Rows sharing an
    id are not deduplicated against each other, and duplicate rows are processed once and get the same result. Rows
    with a null id pass through unchanged. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs).withColumn("version", xxhash64("doc_id", "text"))
    lines = split("text", "\n")
    hashes = transform(lines, lambda line: xxhash64(_trim_line(line))).alias("hashes")
    line_lengths = transform(lines, lambda line: length(_trim_line(line))).alias(
        "chars"
    )
    fingerprints = materialise_distinct(
        texts.dropna().select("doc_id", "version", hashes, line_lengths),
        ["doc_id", "version"],
    )
    pairs = _find_overlapping_pairs(fingerprints, min_block_chars)
    removals = materialise(_find_lines_to_remove(pairs, fingerprints, min_block_chars))

    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), removed_indices)
    deduped_text = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    # Removals grow with the corpus but are far smaller, so use a shuffle hash join to avoid sorting the texts.
    with_removals = texts.join(
        removals.hint("shuffle_hash"), ["doc_id", "version"], "left"
    )
    return with_removals.withColumn("lines", lines).select(
        "doc_id",
        when(size(removed_indices) > 0, deduped_text)
        .otherwise(col("text"))
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        removed_indices.alias("removed_lines"),
        coalesce("aligned_with", array().cast("array<long>")).alias("aligned_with"),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE))


def _compute_seeds(
    hashes: RaggedArray, line_lengths: RaggedArray, min_block_chars: int
) -> RaggedArray:
    """Return each document's seeds as rows of (hash, start line, exclusive end line)."""
    doc_indices = line_lengths.rows()
    char_offsets = sizes_to_offsets(line_lengths.values)
    min_chars = max(min_block_chars, 1)
    line_indices = np.arange(len(doc_indices))
    doc_starts = line_lengths.offsets[doc_indices]
    starts = np.column_stack(
        [
            line_indices,
            np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1,
        ]
    )
    ends = np.column_stack(
        [np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), line_indices + 1]
    )
    is_valid = (starts >= doc_starts[:, None]) & (
        ends <= line_lengths.offsets[doc_indices + 1, None]
    )
    # A long line's forward and backward seeds are both the line itself, so keep only one.
    is_valid[:, 1] &= line_lengths.values < min_chars
    seed_lines = np.nonzero(is_valid)[0]
    starts = starts[is_valid]
    ends = ends[is_valid]
    seed_hashes = hash_slices(hashes.values, starts, ends).view(np.int64)
    seeds = np.column_stack(
        [seed_hashes, starts - doc_starts[seed_lines], ends - doc_starts[seed_lines]]
    )
    return RaggedArray(seeds, np.searchsorted(seed_lines, line_lengths.offsets))


def _find_overlapping_pairs(fingerprints: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each document (``doc_id``, ``version``) with the first ``earlier`` document containing each of its seeds."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            seeds = _compute_seeds(
                RaggedArray.of_lists(batch["hashes"]),
                RaggedArray.of_lists(batch["chars"]),
                min_block_chars,
            )
            yield [
                batch["doc_id"],
                batch["version"],
                RaggedArray(seeds.values[:, 0], seeds.offsets).to_lists(np.int64),
            ]

    seed_lists = map_batches(
        fingerprints, extract_seeds, "doc_id long, version long, seeds array<long>"
    )
    doc_seeds = seed_lists.select(
        "doc_id", "version", explode(array_distinct("seeds")).alias("seed")
    )
    seed_stats = doc_seeds.groupBy("seed").agg(
        F.min("doc_id").alias("earlier"), count("*").alias("holders")
    )
    return (
        lookup(doc_seeds, seed_stats.filter(col("holders") > 1), ["seed"], "inner")
        .filter(col("earlier") < col("doc_id"))
        .select("doc_id", "version", "earlier")
        .distinct()
    )


def _find_lines_to_remove(
    pairs: DataFrame, fingerprints: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return the duplicate line indices of each affected document and the earlier documents they matched."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            columns = "earlier_hashes", "earlier_chars", "hashes", "chars"
            earlier, earlier_lengths, later, later_lengths = (
                RaggedArray.of_lists(batch[name]) for name in columns
            )
            pair_inputs = (
                [row.tolist() for row in rows]
                for rows in zip(earlier, later, later_lengths)
            )
            aligned = (
                _find_aligned_lines(*args, min_block_chars) for args in pair_inputs
            )
            seeds = _compute_seeds(
                earlier, earlier_lengths, min_block_chars
            ), _compute_seeds(later, later_lengths, min_block_chars)
            line_indices = list(map(_add_shared_seed_lines, aligned, *seeds))
            yield [batch["doc_id"], batch["version"], batch["earlier"], line_indices]

    earlier_docs = fingerprints.selectExpr(
        "doc_id AS earlier", "hashes AS earlier_hashes", "chars AS earlier_chars"
    )
    pair_fingerprints = pairs.join(earlier_docs, "earlier").join(
        fingerprints, ["doc_id", "version"]
    )
    return (
        map_batches(
            pair_fingerprints,
            align_pairs,
            "doc_id long, version long, earlier long, places array<int>",
        )
        .withColumn("place", explode("places"))
        .groupBy("doc_id", "version")
        .agg(
            sort_array(collect_set("place")).alias("removed_lines"),
            sort_array(collect_set("earlier")).alias("aligned_with"),
        )
    )


def _find_aligned_lines(
    earlier: list[int], later: list[int], line_lengths: list[int], min_block_chars: int
) -> list[int]:
    """Return the indices of ``later`` lines in sufficiently long blocks of matches contiguous in both documents."""
    aligned = []
    matches = enumerate(patience_matches(earlier, later))
    for _, block in groupby(
        matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        line_indices = [i for _, (_, i) in block]
        if sum(line_lengths[i] for i in line_indices) >= min_block_chars:
            aligned += line_indices
    return aligned


def _add_shared_seed_lines(
    aligned: list[int], earlier_seeds: np.ndarray, seeds: np.ndarray
) -> list[int]:
    """Return the ``aligned`` line indices plus those of any ``seeds`` that occur anywhere in the earlier document."""
    line_indices = set(aligned)
    earlier_hashes = set(earlier_seeds[:, 0].tolist())
    for seed_hash, start, end in seeds.tolist():
        if seed_hash in earlier_hashes:
            line_indices.update(range(start, end))
    return sorted(line_indices)


def patience_matches(left: Sequence, right: Sequence) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs matched by patience diff, in ascending order.

    The common prefix and suffix are matched first. Among items that occur exactly once on each side, the longest
    common subsequence provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        left_unique, right_unique = _unique_item_positions(
            left, left_start, left_end
        ), _unique_item_positions(right, right_start, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (i, right_unique[item])
                for item, i in left_unique.items()
                if item in right_unique
            ]
        )
        matches += anchors
        for left_index, right_index in (
            [*anchors, (left_end, right_end)] if anchors else []
        ):
            gaps.append((left_start, left_index, right_start, right_index))
            left_start = left_index + 1
            right_start = right_index + 1
    return sorted(matches)


def _unique_item_positions(items: Sequence, start: int, end: int) -> dict:
    positions: dict = {}
    for i in range(start, end):
        positions[items[i]] = None if items[i] in positions else i
    return {item: i for item, i in positions.items() if i is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
