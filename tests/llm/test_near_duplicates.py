"""Test similarity sketches, connected components and near-duplicate groups against brute-force references."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starmart.llm.components import connected_components
from starmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.llm.queries import near_duplicates
from starmart.llm.sketches import EMPTY_BIN, shingle_sets, similarity_sketches
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import make_df, collect_sorted_rows


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(
    texts: Mapping[int, str | None], shingle_size: int
) -> list[tuple]:
    doc_shingles = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = (
            len(left & right)
            if 0 < 4 * len(left) <= 5 * len(right) <= 6.25 * len(left)
            else 0
        )
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    roots = find_component_roots(
        doc_shingles,
        (
            (a, b)
            for a, b in combinations(doc_shingles, 2)
            if is_near_duplicate(doc_shingles[a], doc_shingles[b])
        ),
    )
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in doc_shingles
    )


def apply_random_edits(text: str, num_edits: int, random: Random) -> str:
    words = text.split()
    for position in random.sample(range(len(words)), num_edits):
        words[position] = f"edit{random.random()}"
    return " ".join(words)


def test_shingle_set_sizes_and_overlaps_match_reference() -> None:
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "É b",
        "é b",
        "a b " * 9,
        "q" * 60 + "1",
        "q" * 60 + "2",
        "x\x00",
        generate_text(1, 50),
    ]
    hashed_sets = [set(row.tolist()) for row in shingle_sets(pa.array(texts), 4)]
    exact_sets = [shingles(text, 4) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in exact_sets] for b in exact_sets
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size: int) -> None:
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"{pair_id}-{index}" for index in range(start, start + size))

    texts = [
        make_text(pair_id, start) for pair_id in range(60) for start in (0, size // 3)
    ]
    sketches = similarity_sketches(shingle_sets(pa.array(texts), 1), 200)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert jaccard_estimates.std() < 1.3 * (0.25 / 200) ** 0.5


def test_union_sketch_is_elementwise_minimum_of_sketches() -> None:
    left, right, union = similarity_sketches(
        shingle_sets(
            pa.array(["a", generate_text(1, 900), f"a {generate_text(1, 900)}"]), 1
        ),
        64,
    )
    assert np.array_equal(np.minimum(left, right), union)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_chains_stars_and_cycles(
    spark: SparkSession, links_per_task: int
) -> None:
    chain = Random(1).sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 160))]
    edges += [(70, 71), (71, 72), (72, 70), (5000, 5000)]
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges * 2).repartition(3), links_per_task
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_near_similarity_threshold_match_brute_force(
    spark: SparkSession,
) -> None:
    random = Random(2)
    shared_prefix = generate_text(3, 60)
    texts = [
        apply_random_edits(generate_text(1, 100), random.randint(1, 4), random)
        for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(1, 40)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 93])
        for start in range(0, 300, 10)
    ]
    texts += [
        generate_text(4, 83),
        generate_text(4, 103),
        generate_text(5, 82),
        generate_text(5, 103),
        generate_text(6, 30_000),
        generate_text(6, 29_000),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One Two", "one\n two"]
    random.shuffle(texts)
    corpus = dict(zip([-(2**63), *range(len(texts) - 2), 2**63 - 1], texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, corpus), SimilarityConfig(shingle_words=4, block_weight=8000)
    )
    assert collect_sorted_rows(groups_df) == deduplicate_brute_force(corpus, 4)


def test_sample_corpus_groups_match_brute_force(
    spark: SparkSession, sample_dir: str
) -> None:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert collect_sorted_rows(
        near_duplicates(spark, sample_dir)
    ) == deduplicate_brute_force(dict(zip(table["doc_id"], table["text"])), 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark: SparkSession) -> None:
    text = generate_text(1, 80)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (6, None),
        (7, "b"),
        (7, "a"),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (3, text),
        (5, None),
        (6, None),
        (7, "a"),
    ]


def test_document_pair_is_compared_once_despite_duplicate_rows(
    spark: SparkSession,
) -> None:
    docs_df = documents(
        spark, [(1, generate_text(1, 80)), (2, generate_text(1, 81))] * 50
    )
    with patch(
        "starmart.llm.near_duplicates.connected_components", wraps=connected_components
    ) as components_spy:
        assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
            (1, 76, 1, True),
            (2, 77, 1, False),
        ]
    assert [call.args[0].count() for call in components_spy.call_args_list] == [1]


def test_empty_input_returns_no_groups(spark: SparkSession) -> None:
    assert find_near_duplicate_groups(documents(spark, {})).isEmpty()
