"""Test water-filling targets against an exact rational reference, and the mixtures sampled to meet them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from starmart.llm.mixing import MixConfig, build_mixed_corpus, compute_mixture
from starmart.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import with_clashing_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    doc_rows = [
        (doc_id, source, None if num_words is None else "w " * num_words)
        for doc_id, source, num_words in rows
    ]
    return with_clashing_columns(
        make_df(spark, "doc_id BIGINT, source STRING, text STRING", doc_rows)
    )


def compute_exact_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while unallocated_sources := sizes.keys() - targets.keys():
        water_level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated_sources
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in unallocated_sources
            if water_level * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: water_level * weights[source] for source in unallocated_sources
        }
    return targets


def check_training_mix(rows: list[Row]) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in compute_exact_targets(
        sizes, dict(zip(sorted_sources, cycle((3, 1, 2))))
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_sample_corpus_meets_targets_without_python_udfs(
    spark: SparkSession, sample_dir: str
) -> None:
    result_df = source_mix(spark, sample_dir)
    check_training_mix(result_df.collect())
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_epoch_caps_cascade_and_result_is_independent_of_partitioning(
    spark: SparkSession,
) -> None:
    doc_counts = {"a": 2, "b": 400, "Z": 30, "": 45, "🌿": 60, "Ａ": 5, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, n % 17) for n, source in enumerate(sources)] + [
        (-1, "silent", None),
        (None, "b", 900),
    ]
    docs_df = make_corpus_df(spark, rows)
    result_df = compute_mixture(docs_df, TRAINING_MIX)
    check_training_mix(result_df.collect())
    assert collect_sorted_rows(
        compute_mixture(docs_df.repartition(5), TRAINING_MIX)
    ) == collect_sorted_rows(result_df)


def test_excludes_unlisted_and_zero_weight_sources_and_preserves_columns(
    spark: SparkSession,
) -> None:
    docs_df = make_corpus_df(
        spark,
        [
            (1, "a", 5),
            (1, "a", 5),
            (2, None, 50_000),
            (3, "zero", 9),
            (4, "unlisted", 9),
        ],
    )
    weights_df = make_df(
        spark,
        "source STRING, weight DOUBLE",
        [("a", 1.0), (None, 0.1), ("zero", 0.0), ("absent", 5.0)],
    )
    mixed_df = build_mixed_corpus(
        docs_df, MixConfig(weights_df, total_epochs=9, max_epochs=3)
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copies")) == {
        (1, "extra"): 6,
        (2, "extra"): 3,
    }


def test_seed_determines_sample_for_fractional_epoch(spark: SparkSession) -> None:
    docs_df = make_corpus_df(spark, [(n, "a", 1) for n in range(100)])
    first_sample, second_sample = (
        collect_sorted_rows(
            build_mixed_corpus(docs_df, MixConfig(total_epochs=0.3, seed=seed)),
            "doc_id",
        )
        for seed in (1, 2)
    )
    assert len(first_sample) == len(second_sample) == 30
    assert first_sample != second_sample


def test_empty_input_returns_empty_mixture(spark: SparkSession) -> None:
    assert compute_mixture(make_corpus_df(spark, []), TRAINING_MIX).isEmpty()
