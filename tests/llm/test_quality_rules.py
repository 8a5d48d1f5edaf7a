"""Test quality counts against a pure Python reference, and the pass/fail results of the rule thresholds."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql import SparkSession

from starmart.llm.quality_rules import QualityRule, apply_quality_rules
from starmart.llm.queries import document_quality, read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark: SparkSession) -> None:
    random = Random(1)
    texts = [
        "".join(
            random.choices(["a ", "b ", "a\n", "#\r\n", "\n "], [9, 3, 2, 1, 1], k=n)
        )
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 40_000)} {generate_text(1, 11)}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    quality_df = apply_quality_rules(documents(spark, rows))
    assert collect_sorted_rows(quality_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_low_quality_text(spark: SparkSession) -> None:
    words = generate_text(1, 40).split()

    def format_words(template: str, separator: str = " ") -> str:
        return separator.join(map(template.format, words))

    # Synthetic, deliberately corrupted text, keyed by the rule it should fail. The empty key passes every rule.
    texts = {
        "": format_words("the {}"),
        "too_short": "the cat",
        "word_length": format_words("the {0}{0}{0}{0}{0}{0}"),
        "symbols": format_words("the {}###"),
        "digits": format_words("the {}1234567"),
        "capitals": format_words("{}").upper() + " the end of it",
        "stop_words": format_words("{}"),
        "repeated_words": format_words("the {}") + " " + format_words("the {}"),
        "stutter": format_words("the {0} {0} {0}"),
        "repeated_lines": format_words("the {}\nMenu\nHome\nHelp", "\n"),
        "bullet_lines": format_words("- the {}", "\n"),
        "ellipsis_lines": format_words("the {}...", "\n"),
    }
    quality_df = apply_quality_rules(documents(spark, enumerate(texts.values())))
    assert collect_sorted_rows(
        quality_df, "doc_id", "array_join(failed_rules, ',')", "kept"
    ) == [(doc_id, rule_name, not rule_name) for doc_id, rule_name in enumerate(texts)]


def test_thresholds_can_be_loaded_from_table(spark: SparkSession) -> None:
    schema = "name STRING, count STRING, per STRING, minimum DOUBLE, maximum DOUBLE"
    rules_df = make_df(
        spark, schema, [QualityRule("two_to_three", "n_words", None, 2.0, 3.0)]
    )
    docs_df = documents(spark, {n: "w " * n for n in range(1, 5)})
    assert collect_sorted_rows(
        apply_quality_rules(docs_df, rules_df.collect()).where("kept"), "doc_id"
    ) == [(2,), (3,)]
    assert apply_quality_rules(docs_df, []).where("kept").count() == 4
    assert apply_quality_rules(documents(spark, {})).isEmpty()


def test_results_match_labels_without_shuffle_or_python_udfs(
    spark: SparkSession, sample_dir: str
) -> None:
    quality_df = document_quality(spark, sample_dir)
    labelled_rows = (
        quality_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )
    plan = get_executed_plan(
        apply_quality_rules(
            spark.read.parquet(f"{sample_dir}/documents.parquet").limit(1)
        )
    )
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
