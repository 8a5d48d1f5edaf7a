"""Tests for cached encoding, prefix token counts, Simple-8b and token shards, using the tokenizer as the reference."""

from __future__ import annotations

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from starmart.llm import simple8b
from starmart.llm.prefix_bpe import PrefixCounter
from starmart.llm.queries import (
    BYTE_TOKENIZER,
    SHARD_TOKENIZER,
    document_token_counts,
    stored_token_ids,
)
from starmart.llm.token_counts import (
    prefix_token_counts,
    tokens_in_prefix,
    truncate_to_budget,
)
from starmart.llm.token_shards import ShardReader, read_token_shards, write_token_shards
from starmart.llm.tokens import (
    WIDE_SPACES,
    PieceCache,
    load_tokenizer,
    text_encoder,
    tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from tests.support import settings as spark_settings

FRAGMENTS = [
    *" \n\t\r.,'!<|>19é́Σ日🌿\x1c",
    *WIDE_SPACES,
    "  ",
    "'re",
    "'ll",
    "'s",
    "the",
    "ing",
    "aaa",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)
deterministic_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

get_tokenizer = cache(lambda name: load_tokenizer(tokenizer_path(name)))
get_prefix_counter = cache(lambda: PrefixCounter(tokenizer_path(BYTE_TOKENIZER)))


def encode_to_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return (
        get_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
    )


def count_prefix_tokens(text: str) -> list[int]:
    return [
        len(encode_to_ids(BYTE_TOKENIZER, text[:end])) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, SHARD_TOKENIZER])
@deterministic_settings
@given(st.lists(st.none() | edge_case_texts, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(
    name: str, texts: list[str | None]
) -> None:
    encode = text_encoder(tokenizer_path(name))
    assert isinstance(encode, PieceCache)
    assert [row.tolist() for row in encode(pa.array(texts, pa.string()))] == [
        encode_to_ids(name, text) for text in texts
    ]


def test_encoder_falls_back_to_full_text_when_tokens_span_pieces(
    tmp_path: Path,
) -> None:
    tokenizer = load_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoded = text_encoder(str(tmp_path / "spaced.json"))(
        pa.array(["one, two.\nthree"])
    )
    assert encoded.values.tolist() == tokenizer.encode("one, two.\nthree").ids


def test_cache_eviction_does_not_change_results() -> None:
    length_cache = PieceCache(
        lambda pieces: ([len(piece)] for piece in pieces), capacity=2000
    )
    for seed in (1, 2, 1):
        assert length_cache(pa.array([generate_text(seed, 200)])).values.sum() == len(
            generate_text(seed, 200)
        )


@deterministic_settings
@given(edge_case_texts)
def test_prefix_counts_match_encoding_each_prefix(text: str) -> None:
    assert get_prefix_counter().counts(text) == count_prefix_tokens(text)[1:]


def test_prefix_counter_requires_byte_level_tokenizer() -> None:
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(tokenizer_path(SHARD_TOKENIZER))


def test_prefix_counts_support_lookup_and_truncation_to_budget(
    spark: SparkSession,
) -> None:
    texts = [
        text and text[:300]
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(1, 40),
            "an internationalization, unquestionably.",
        ]
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    counts_df = prefix_token_counts(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER)
    ).cache()
    expected = {text: count_prefix_tokens(text or "") for _, text in rows}
    assert [(row.doc_id, row.prefix_tokens) for row in counts_df.collect()] == [
        (doc_id, expected[text]) for doc_id, text in rows
    ]

    ten_char_counts = counts_df.select(
        tokens_in_prefix(col("prefix_tokens"), 10)
    ).collect()
    assert [row[0] for row in ten_char_counts] == [
        expected[text][:11][-1] for _, text in rows
    ]
    for (_, text), row in zip(
        rows, truncate_to_budget(counts_df, 3).collect(), strict=True
    ):
        cutoff = max(end for end, count in enumerate(expected[text]) if count <= 3)
        assert (row.text, row.n_tokens) == (
            text and text[:cutoff],
            expected[text][cutoff],
        )
    assert prefix_token_counts(
        documents(spark, {}), tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()


bit_width_int_lists = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=70)
)


@settings(deterministic_settings, max_examples=150)
@given(st.lists(bit_width_int_lists | st.just([0] * 500), max_size=12))
def test_simple8b_round_trips_from_every_block_offset(runs: list[list[int]]) -> None:
    values = np.array([value for run in runs for value in run], np.uint64)
    words, block_offsets = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    for block, offset in enumerate(block_offsets):
        assert np.array_equal(
            simple8b.decode(words[offset:]), values[block * simple8b.BLOCK_VALUES :]
        )


@pytest.mark.parametrize(
    ("value", "n_words"),
    [(0, 2), (1, 8), (255, 69), (32767, 120), (32768, 160), (2**60, 960)],
)
def test_simple8b_packs_maximum_values_per_word(value: int, n_words: int) -> None:
    assert len(simple8b.encode(np.full(480, value, np.uint64))[0]) == n_words


def test_shards_round_trip_in_order_and_ignore_orphaned_files(
    spark: SparkSession, tmp_path: Path
) -> None:
    long_text = "ab cd " * 800_000
    sorted_rows = [
        (-(2**63), long_text),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice")] * 2,
        (2**63 - 1, "z"),
        (None, "n"),
    ]
    output_dir = str(tmp_path / "the team's tokens")
    docs_df = documents(spark, sorted_rows[::-1])
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_shards(
            docs_df, output_dir, tokenizer_path(SHARD_TOKENIZER), 2, shard_tokens=5
        ).collect()
    first_shard = Path(output_dir, "shards", min(shard.file for shard in manifest))
    # Simulate a partial file left by a failed attempt of the first task.
    first_shard.with_name("000000-0000-lost.s8b").write_bytes(
        first_shard.read_bytes()[:-9]
    )

    start, expected = 0, []
    for doc_id, text in sorted_rows:
        ids = (
            encode_to_ids(SHARD_TOKENIZER, "ab cd") * 800_000
            if text is long_text
            else encode_to_ids(SHARD_TOKENIZER, text)
        )
        expected.append(
            (start, doc_id, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        )
        start += len(ids) + 1
    assert len(manifest) > 1
    assert (
        collect_sorted_rows(
            read_token_shards(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )
    with pa.OSFile(str(first_shard)) as file:
        assert (
            ShardReader.open(file).ids(1001, 1500).tobytes()
            == expected[0][3][4004:6000]
        )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader.open(pa.BufferReader(first_shard.read_bytes()[:-9]))


def test_empty_input_produces_no_shards(spark: SparkSession, tmp_path: Path) -> None:
    write_token_shards(
        documents(spark, {}), str(tmp_path / "none"), tokenizer_path(SHARD_TOKENIZER), 2
    )
    assert read_token_shards(spark, str(tmp_path / "none")).isEmpty()


def test_sample_corpus_queries_match_reference_tokenizers(
    spark: SparkSession, data_dir: Path
) -> None:
    source_dir = str(data_dir / "sf0.001")
    start = 0
    expected_stored = []
    expected_counts = []
    for row in (
        pq.read_table(f"{source_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*encode_to_ids(SHARD_TOKENIZER, row["text"]), 2], "<u4")
        count = len(encode_to_ids(BYTE_TOKENIZER, row["text"]))
        expected_stored.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), count, count > 512)
        )
        start += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, source_dir)) == expected_stored
    assert (
        collect_sorted_rows(document_token_counts(spark, source_dir)) == expected_counts
    )
