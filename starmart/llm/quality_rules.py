"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on the executors. Each text is split and counted once, however many rules read
the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from starmart.llm.words import WORD_PATTERN, split_words


class QualityRule(NamedTuple):
    """A document passes if ``minimum <= count / per <= maximum``. Without ``per`` the count itself is tested.

    ``count`` and ``per`` name counts of :func:`apply_quality_rules`. A ratio whose ``per`` is 0 passes.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


QUALITY_RULES = (
    QualityRule("too_short", "n_words", minimum=20),
    QualityRule("word_length", "word_chars", "n_words", minimum=2, maximum=15),
    QualityRule("symbols", "n_symbols", "n_words", maximum=0.2),
    QualityRule("digits", "n_digits", "word_chars", maximum=0.3),
    QualityRule("capitals", "n_capitals", "word_chars", maximum=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", minimum=0.03),
    QualityRule("repeated_words", "n_repeat_words", "n_words", maximum=0.3),
    QualityRule("stutter", "n_stutters", "n_words", maximum=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", maximum=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", maximum=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", maximum=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this have from at or not
    de la le et les des en un du une pour que est par dans qui pas sur au il
    der die und den von das zu mit sich für auf ist im dem nicht ein eine
    el y los se las del por con no una para su es al lo
""".split()

REPEAT_WINDOW = 8


def apply_quality_rules(
    docs: DataFrame,
    rules: Iterable[Sequence] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts below, ``failed_rules`` (names) and ``kept`` (none failed).

    - ``n_words`` and their code points, ``word_chars``. Of the words, ``n_stop_words`` are in ``stop_words``, as given
      or capitalised, and ``n_stutters`` equal the word before.
    - ``n_symbols`` (of ``#*$%&|<>``), ``n_digits`` and ``n_capitals``, all characters.
    - ``n_lines`` with a word; of these, ``n_dup_lines`` equal an earlier one, ``n_bullet_lines`` start with a bullet
      and ``n_ellipsis_lines`` end in an ellipsis.
    - ``n_repeat_words``, the words in 8-word windows that occur more than once, the first occurrence included.

    ``rules`` are :class:`Rule` tuples, or the collected rows of a table with those columns. Texts of any length are
    read whole, and a null one counts as empty. Every row is judged alone, so repeated rows and null ids pass through.
    Other columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(
        "doc_id", inline(array(evaluate_quality(col("text"), rules, stop_words)))
    )


def evaluate_quality(
    text: Column,
    rules: Iterable[Sequence] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """The result of :func:`apply_quality_rules` as one struct, for example for ``docs.where(verdict(text).kept)``."""
    table = [QualityRule(*rule) for rule in rules]

    def judge(counts: Column) -> Column:
        failed = array_compact(
            array(
                *(when(_violates_rule(rule, counts), rule.name) for rule in table)
            ).cast("array<string>")
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(text.cast("string"), lit(""))
    parts = struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return _evaluate_once(
        _evaluate_once(
            parts,
            lambda split: _compute_text_stats(
                text, split["words"], split["lines"], stop_words
            ),
        ),
        judge,
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row even where ``use`` reads it in a loop."""
    return transform(array(value), lambda bound: use(bound))[0]


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _compute_text_stats(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def characters(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_stop_words": size(
            F.filter(
                words, lambda word: word.isin(*stop_words, *map(str.title, stop_words))
            )
        ),
        "n_stutters": size(
            F.filter(words, lambda word, place: word == get(words, place - 1))
        ),
        "n_digits": characters("[0-9]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": size(
            F.filter(
                lines, lambda line: right(rtrim(line), lit(4)).rlike(r"(\.{3}|…)$")
            )
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side. Most texts have none and are spared the sort."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    all_windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                get(ordered, place - 1)["window"], get(ordered, place + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        gaps = transform(repeats, lambda start, place: start - get(repeats, place - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
        )

    def count(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        repeats = _evaluate_once(sort_array(numbered), repeated_starts)
        return when(
            size(array_distinct(windows)) < size(windows),
            _evaluate_once(repeats, covered),
        ).otherwise(0)

    return _evaluate_once(all_windows, count)
