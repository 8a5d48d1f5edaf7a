"""Chat formatting by perspective rotation: every participant of a dialogue gets a turn at being the assistant.

A rendering is in ChatML. The chosen speaker's turns are the assistant's and are trained on; all other speakers are
users with their names, and system turns stay as they are::

    <|im_start|>user name=ana
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starmart.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from starmart.llm.tasks import map_chunks, materialise
from starmart.llm.tokens import load_tokenizer, text_encoder
from starmart.operators.joins import lookup
from starmart.operators.keys import number_in_order

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_RENDERING_KEYS = ("conv_id", "speaker", "part", "sub_part")
_RENDERING_SCHEMA = (
    "conv_id long, speaker string, part long, sub_part long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>, input_ids array<int>, loss_mask array<boolean>"
)


def rotate_perspectives(
    turns: DataFrame, tokenizer_file: str, speaker: str = "role", part_turns: int = 256
) -> DataFrame:
    """One rendering per conversation and participant, from ``conv_id``, ``turn``, ``text`` and the column ``speaker``.

    A row has ``conv_id``, ``speaker``, ``part``, ``sub_part``, ``n_turns``, the ``text``, its ``loss_spans`` (the
    characters of the speaker's turns with their end markers, from 0, end excluded), ``input_ids`` and ``loss_mask``.
    Headers and turns are encoded apart, so no token straddles the mask. The two markers take the two ids after the
    vocabulary, and ``<|`` in a turn becomes ``< |``, so that no text can forge a marker.

    No task holds a conversation of unbounded length: it is rendered in parts of ``part_turns`` successive turns,
    whatever their numbers. Every participant gets every part, with nothing to train on where they are silent, so their
    parts join up to the whole dialogue. ``part`` counts from 0, and ``sub_part`` is always 0. A conversation with only
    system turns has no participant and gives no row.

    Repeated rows count once. Turns with equal numbers are ordered by speaker and text, and those without a number
    close the conversation. A null text is empty, a null or blank speaker is ``unknown``, and a null ``conv_id`` is a
    conversation like any other. Other columns are ignored, and an empty table gives an empty result.
    """
    name = regexp_replace(trim(col(speaker).cast("string")), r"[\s<>|]+", "_")
    cleaned = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        coalesce(nullif(name, lit("")), lit(UNKNOWN)).alias("name"),
        replace(
            coalesce(col("text").cast("string"), lit("")), lit("<|"), lit("< |")
        ).alias("body"),
    )
    views = _explode_by_speaker(cleaned, part_turns).withColumn(
        "sub_part", lit(0).cast("long")
    )
    messages = transform(
        "turns", lambda turn: _render_turn(col("speaker"), turn)
    ).alias("messages")
    lines = transform(
        "messages",
        lambda each: concat(lit(START), each.header, each.body, lit(f"{END}\n")),
    )
    rendered = views.select(*_RENDERING_KEYS, messages).withColumn(
        "text", array_join(lines, "")
    )
    return map_chunks(
        rendered,
        lambda chunk: _tokenize_with_loss_masks(chunk, tokenizer_file),
        _RENDERING_SCHEMA,
    )


def _explode_by_speaker(turns: DataFrame, part_turns: int) -> DataFrame:
    """The distinct, ordered ``turns`` of each bounded ``part`` of a conversation, once for each ``speaker`` in it."""
    sizes = turns.groupBy("conv_id").agg(
        count_distinct(xxhash64("turn", "name", "body")).alias("size")
    )
    # As a stored table its size is known, so while few conversations are long the others are shuffled only once.
    long_ids = materialise(sizes.filter(col("size") > part_turns).select("conv_id"))
    short, long = (
        lookup(turns, long_ids, ["conv_id"], how) for how in ("left_anti", "left_semi")
    )

    participants = array_remove(array_distinct(col("turns.name")), SYSTEM)
    whole = _group_turns_by_part(
        short.withColumn("part", lit(0).cast("long"))
    ).withColumn("speaker", explode(participants))

    # A window would rank all of a conversation in one task, whereas sorted ranges spread it out.
    ranked = number_in_order(
        long.distinct(), "rank", ["conv_id", asc_nulls_last("turn"), "name", "body"]
    )
    speakers = array_remove(collect_set("name"), SYSTEM).alias("speakers")
    conversations = ranked.groupBy("conv_id").agg(
        F.min("rank").alias("first"), speakers
    )
    placed = lookup(ranked, conversations.drop("speakers"), ["conv_id"], "inner")
    parts = _group_turns_by_part(
        placed.withColumn("part", expr(f"(rank - first) DIV {int(part_turns)}"))
    )
    split = lookup(parts, conversations.drop("first"), ["conv_id"], "inner")
    return whole.unionByName(
        split.withColumn("speaker", explode("speakers")).drop("speakers")
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    entry = struct(col("turn").isNull().alias("unnumbered"), "turn", "name", "body")
    return turns.groupBy("conv_id", "part").agg(
        sort_array(collect_set(entry)).alias("turns")
    )


def _render_turn(speaker: Column, turn: Column) -> Column:
    own = turn["name"] == speaker
    role = when(own, "assistant").when(turn["name"] == SYSTEM, SYSTEM)
    header = concat(role.otherwise(concat(lit("user name="), turn["name"])), lit("\n"))
    return struct(
        header.alias("header"),
        turn["body"].alias("body"),
        own.alias("own"),
        length(header).alias("header_chars"),
        length(turn["body"]).alias("body_chars"),
    )


def _tokenize_with_loss_masks(chunk: pa.RecordBatch, tokenizer_file: str) -> Iterator:
    messages = chunk["messages"].flatten()
    counts = chunk["messages"].value_lengths().to_numpy()
    firsts = sizes_to_offsets(counts)
    own = messages.field("own").to_numpy(zero_copy_only=False)
    yield from (*(chunk[key] for key in _RENDERING_KEYS), counts, chunk["text"])

    trained_chars = messages.field("body_chars").to_numpy() + len(END)
    chars = sizes_to_offsets(
        len(START) + messages.field("header_chars").to_numpy() + trained_chars + 1
    )
    ends = chars[1:] - 1 - np.repeat(chars[firsts[:-1]], counts)
    spans = pa.StructArray.from_arrays(
        [(ends - trained_chars)[own], ends[own]], ["start", "end"]
    )
    yield pa.ListArray.from_arrays(
        sizes_to_offsets(own)[firsts].astype(np.int32), spans
    )

    encode = text_encoder(tokenizer_file)
    start_id = _vocabulary_size(tokenizer_file)
    start, end = (
        RaggedArray(np.full(len(own), start_id + step), np.arange(len(own) + 1))
        for step in (0, 1)
    )
    header, body, line_end = map(
        encode,
        (messages.field("header"), messages.field("body"), pa.repeat("\n", len(own))),
    )
    segments = (
        (start, False),
        (header, False),
        (body, True),
        (end, True),
        (line_end, False),
    )
    offsets = sizes_to_offsets(sum(segment.sizes for segment, _ in segments))
    ids = np.empty(offsets[-1], np.int32)
    mask = np.empty(offsets[-1], bool)
    filled = offsets[:-1]
    for segment, trained in segments:
        places = concat_ranges(filled, segment.sizes)
        ids[places], mask[places] = segment.values, np.repeat(
            own & trained, segment.sizes
        )
        filled = filled + segment.sizes
    yield RaggedArray(ids, offsets[firsts]).to_lists(np.int32)
    yield RaggedArray(mask, offsets[firsts]).to_lists(bool)


@lru_cache
def _vocabulary_size(tokenizer_file: str) -> int:
    return load_tokenizer(tokenizer_file).get_vocab_size()
