"""Test PPM code lengths against a reference implementation, and accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.arrays import RaggedArray
from starmart.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_models,
)
from starmart.llm.queries import document_languages, read_table
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

TRAINING_TEXTS = {
    "one": ["abracadabra abba", "cabra é"],
    "two": ["xyzzy zyx xyz", "zé"],
}


def make_labelled_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, "lang STRING, text STRING", rows))


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def extract_context_byte_pairs(sample: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + sample.encode()
        return [
            (data[position - order : position], data[position])
            for position in range(order, len(data))
        ]

    training_pairs = [
        pair for sample in training_texts for pair in extract_context_byte_pairs(sample)
    ]
    bits = 0.0
    for context, byte in extract_context_byte_pairs(text):
        excluded: set[int] = set()
        for start in range(order + 1):
            counts = Counter(
                next_byte
                for training_context, next_byte in training_pairs
                if training_context.endswith(context[start:])
            )
            if counts:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    spark: SparkSession, order: int
) -> None:
    rows = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    models = train_language_models(
        make_labelled_df(spark, [*rows, *rows, (None, "unlabelled"), ("mute", None)]),
        order,
    )
    texts = ["abra", "", "zebra é 日本", "a"]
    expected = [
        [
            compute_reference_bits(training_texts, text, order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert models.languages == tuple(TRAINING_TEXTS)
    assert models.code_lengths(RaggedArray.of_bytes(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )
    for context in (b"abr", b"zbr", b"qqq"):
        ngrams = np.array(
            [
                int.from_bytes(context[3 - order :] + bytes([byte]))
                for byte in range(256)
            ],
            np.uint64,
        )
        assert np.exp2(-models.trees[0].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_edge_cases_and_filters_low_confidence_rows(
    spark: SparkSession,
) -> None:
    models = train_language_models(
        make_labelled_df(
            spark, [("one", "abra " * 9), ("two", "xyz " * 9), ("twin", "xyz " * 9)]
        )
    )
    long_text = "xyz " * 1000 + "abra " * 400_000
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3"),
            (4, "xyz"),
            (4, "xyz"),
            (5, "Вера"),
            (None, long_text),
        ],
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, models).filter("doc_id <=> 5 = false"),
        "doc_id",
        "lang_pred",
        "score",
    ) == [
        (None, "one", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *[(4, "twin", pytest.approx(0.5))] * 2,
    ]
    filtered_df = filter_by_language_confidence(docs_df, models)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(None,)],
    )
    assert collect_sorted_rows(
        filter_by_language_confidence(docs_df, models, min_score=0.4), "doc_id"
    ) == [(None,), (4,), (4,)]
    assert identify_languages(documents(spark, {}), models).isEmpty()


def test_empty_training_set_predicts_undetermined_and_keeps_documents_with_letters(
    spark: SparkSession,
) -> None:
    models = train_language_models(make_labelled_df(spark, []))
    docs_df = documents(spark, {1: "word", 2: "12"})
    assert collect_sorted_rows(identify_languages(docs_df, models)) == [
        (1, "und", 0.0, None),
        (2, "und", 0.0, None),
    ]
    assert collect_sorted_rows(
        filter_by_language_confidence(docs_df, models), "doc_id"
    ) == [(1,)]


def test_training_downsamples_only_large_languages(spark: SparkSession) -> None:
    rows = [("large", generate_text(seed, 10)) for seed in range(500)] + [
        ("small", "tiny"),
        ("small", "wee"),
    ]
    large_tree, small_tree = train_language_models(
        make_labelled_df(spark, rows), max_bytes=8000
    ).trees
    assert 3000 < large_tree.levels[0].totals[0] <= 4000
    assert small_tree.levels[0].totals[0] == 7


def test_accuracy_on_held_out_documents(spark: SparkSession, sample_dir: str) -> None:
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 100
    )
