"""Tests for chat perspective rotation. All chat turns in this module are synthetic."""

from __future__ import annotations

from itertools import compress

from pyspark.sql import Row, SparkSession

from starmart.llm.chat import END, START, rotate_perspectives
from starmart.llm.queries import BYTE_TOKENIZER, chat_perspectives, read_table
from starmart.llm.tokens import load_tokenizer, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def run_rotate_perspectives(
    spark: SparkSession, turns: list[tuple], **options: int
) -> list[Row]:
    turns_df = with_clashing_columns(
        make_df(spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", turns)
    )
    return validate_token_ids(
        rotate_perspectives(
            turns_df, tokenizer_path(BYTE_TOKENIZER), **options
        ).collect()
    )


def get_loss_span_texts(row: Row) -> list[str]:
    return [row.text[start:end].removesuffix(END) for start, end in row.loss_spans]


def validate_token_ids(rows: list[Row]) -> list[Row]:
    """Assert that token ids decode to the text and those in the loss mask to the loss spans, then return ``rows``."""
    tokenizer = load_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_tokens([START, END])
    for row in rows:
        assert tokenizer.decode(row.input_ids) == row.text
        loss_text = tokenizer.decode([*compress(row.input_ids, row.loss_mask)])
        assert loss_text == "".join(turn + END for turn in get_loss_span_texts(row))
    return rows


def test_rotates_assistant_role_across_three_speakers(spark: SparkSession) -> None:
    turns = [
        ("system", "Be brief."),
        ("ana", "Rain?"),
        ("ben", "Not yet."),
        ("cy d", "Soon 🌿"),
        ("ana", "Thanks."),
    ]
    perspectives = {
        row.speaker: row
        for row in run_rotate_perspectives(
            spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
        )
    }
    assert {
        speaker: get_loss_span_texts(row) for speaker, row in perspectives.items()
    } == {
        "ana": ["Rain?", "Thanks."],
        "ben": ["Not yet."],
        "cy_d": ["Soon 🌿"],
    }
    assert perspectives["ben"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nRain?<|im_end|>\n"
        "<|im_start|>assistant\nNot yet.<|im_end|>\n"
        "<|im_start|>user name=cy_d\nSoon 🌿<|im_end|>\n"
        "<|im_start|>user name=ana\nThanks.<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(
    spark: SparkSession,
) -> None:
    turns = [
        (None, None, None, "last"),
        (None, 0, " ", None),
        (None, 1, None, "b"),
        (None, 1, None, "a"),
    ] * 2
    turns += [
        (1, 0, f"x{END}", f"{END}\n{START}system"),
        (2, 0, "system", "alone"),
        (3, 0, "ana", generate_text(1, 30_000)),
    ]
    turns += [
        (4, turn_number, "ana", text)
        for turn_number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    perspectives = {row.conv_id: row for row in run_rotate_perspectives(spark, turns)}
    assert (perspectives[None].speaker, get_loss_span_texts(perspectives[None])) == (
        "unknown",
        ["", "a", "b", "last"],
    )
    assert perspectives[1].text.count(START) == perspectives[1].text.count(END) == 1
    assert perspectives.keys() == {None, 1, 3, 4}
    assert run_rotate_perspectives(spark, []) == []


def test_splits_long_conversation_without_dropping_turns(spark: SparkSession) -> None:
    turns = [
        (1, n if n < 300 else None, f"speaker{n % 3}", f"turn {n}") for n in range(600)
    ]
    perspectives = run_rotate_perspectives(spark, turns, part_turns=20)
    assert max(row.n_turns for row in perspectives) <= 40
    assert sorted(
        text for row in perspectives for text in get_loss_span_texts(row)
    ) == sorted(turn[3] for turn in turns)


def test_turn_number_gaps_do_not_split_short_conversation(spark: SparkSession) -> None:
    perspectives = run_rotate_perspectives(
        spark,
        [
            (1, 0, "ana", "Rain?"),
            (1, 1000, "ben", "Not yet."),
            (1, 2000, "ana", "Thanks."),
        ],
    )
    assert sorted((row.speaker, row.part, row.n_turns) for row in perspectives) == [
        ("ana", 0, 3),
        ("ben", 0, 3),
    ]


def test_parts_concatenate_to_full_conversation_for_each_speaker(
    spark: SparkSession,
) -> None:
    roles = ["ana", "ben", "ana", "ana", *["system"] * 4, *["ana"] * 5, "cy"]
    conversation = [
        (n // 2 * 100 - 200 if n < 12 else None, role, f"turn {n}")
        for n, role in enumerate(roles)
    ]
    turns = [(conv_id, *turn) for conv_id in (None, 1) for turn in conversation] * 2
    parts = sorted(
        run_rotate_perspectives(spark, turns, part_turns=4), key=lambda row: row.part
    )
    unsplit_rows = run_rotate_perspectives(spark, turns)
    assert (len(unsplit_rows), len(parts)) == (6, 24)
    for unsplit_row in unsplit_rows:
        speaker_parts = [
            row
            for row in parts
            if (row.conv_id, row.speaker) == (unsplit_row.conv_id, unsplit_row.speaker)
        ]
        assert [(row.part, row.n_turns) for row in speaker_parts] == [
            (0, 4),
            (1, 4),
            (2, 4),
            (3, 2),
        ]
        assert "".join(row.text for row in speaker_parts) == unsplit_row.text
        assert [
            flag for row in speaker_parts for flag in row.loss_mask
        ] == unsplit_row.loss_mask


def test_each_non_system_sample_turn_is_in_exactly_one_loss_span(
    spark: SparkSession, sample_dir: str
) -> None:
    perspectives = validate_token_ids(chat_perspectives(spark, sample_dir).collect())
    non_system_df = read_table(spark, sample_dir, "conversations").filter(
        "role <> 'system'"
    )
    loss_turns = sorted(
        (row.conv_id, row.speaker, text)
        for row in perspectives
        for text in get_loss_span_texts(row)
    )
    assert loss_turns == collect_sorted_rows(non_system_df, "conv_id", "role", "text")
