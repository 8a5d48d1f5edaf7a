"""Batch tokenization with a cache, so that each distinct piece of text is encoded only once.

A tokenizer that splits on whitespace never produces a token that crosses the end of a word. Texts are therefore split
into *pieces* at those boundaries and each piece's token ids are cached, saving about 90% of tokenizer work on prose.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.arrays import RaggedArray, is_space, in_char_range
from starmart.llm.tasks import kept_for_stage

CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 140
_PIECES_PER_CALL = 4096

# Non-ASCII characters that Unicode classifies, or used to classify, as whitespace.
WIDE_SPACES = (
    "\x85\xa0\u1680\u180e"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WIDE_SPACE_ENDINGS = np.isin(
    np.arange(1 << 16), [int.from_bytes(space.encode()[-2:]) for space in WIDE_SPACES]
)

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Encoded both whole and piece by piece to check whether piecewise encoding is safe for a tokenizer.
_PROBE_TEXT = "One, two.\nIt's  three...\n\n\tfour.\r\n 56 789 e.g. (x),\n- é, \xa0 ß.  New York, of the .com\n "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder`` (default: ``TOKENIZER_DIR``). It must also be valid on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON file, with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_bounds(texts: RaggedArray) -> np.ndarray:
    """Return the start offset of each piece, followed by the end offset.

    Texts are split at whitespace after a word, and at a period or comma after a letter.
    """
    data = texts.values
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(next_bytes) & (prev_bytes > ord(" "))
    non_ascii_idx = np.flatnonzero(is_boundary[1:-1] & (prev_bytes > 127))
    is_boundary[non_ascii_idx + 1] = ~_WIDE_SPACE_ENDINGS[
        data[non_ascii_idx - 1].astype(np.int32) << 8 | data[non_ascii_idx]
    ]
    is_boundary[1:-1] |= (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    ) & in_char_range(prev_bytes | np.uint8(32), "a", "z")
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class PieceCache:
    """Size-bounded cache that maps texts to 32-bit integers piece by piece, calling ``compute`` on cache misses."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Iterable[int]]],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def __call__(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_bytes(column)
        bounds = piece_bounds(texts)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(texts.values)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        results = pa.array(
            self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        piece_values = RaggedArray.of_bytes(results.take(pieces.indices), np.int32)
        return RaggedArray(
            piece_values.values,
            piece_values.offsets[np.searchsorted(bounds, texts.offsets)],
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, pieces))
        miss_indices = [idx for idx, result in enumerate(results) if result is None]
        for start in range(0, len(miss_indices), _PIECES_PER_CALL):
            batch_indices = miss_indices[start : start + _PIECES_PER_CALL]
            computed = self._compute(
                [pieces[idx].decode(errors="replace") for idx in batch_indices]
            )
            for idx, values in zip(batch_indices, computed):
                results[idx] = self._known[pieces[idx]] = array("i", values).tobytes()
                self._held += _BYTES_PER_ENTRY + len(pieces[idx]) + len(results[idx])
        # Frequent pieces are cached early, so evicting the newest half retains most of the useful entries.
        if self._held > self._capacity:
            while self._held > self._capacity // 2:
                self._held -= _BYTES_PER_ENTRY + sum(map(len, self._known.popitem()))
        return results


@kept_for_stage
def text_encoder(path: str) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that encodes texts to token ids without adding special tokens. Nulls are treated as empty.

    Falls back to encoding whole texts if the tokenizer's tokens cross piece boundaries.
    """
    tokenizer = load_tokenizer(path)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_whole(column: pa.Array) -> RaggedArray:
        return RaggedArray.of_lists(
            pa.array(encode(column.fill_null("").to_pylist()), pa.list_(pa.int32()))
        )

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        word_matches = list(map(word_pattern.fullmatch, pieces))
        fallback_ids = iter(
            encode(
                [piece for piece, is_word in zip(pieces, word_matches) if not is_word]
            )
        )
        return [
            (
                [
                    token.id
                    for token in tokenize_word(piece.translate(translation_table))
                ]
                if is_word
                else next(fallback_ids)
            )
            for piece, is_word in zip(pieces, word_matches)
        ]

    (word_pattern, translation_table), tokenize_word = (
        _build_word_fast_path(tokenizer),
        tokenizer.model.tokenize,
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _LETTERS, _PROBE_TEXT])])
    cached_encoder = PieceCache(encode_pieces)
    return (
        cached_encoder
        if np.array_equal(cached_encoder(probe).values, encode_whole(probe).values)
        else encode_whole
    )


def _build_word_fast_path(tokenizer: Tokenizer) -> tuple[re.Pattern, dict[int, str]]:
    """Return a regex for pieces that pre-tokenize to a single word, and a translation table that normalises them.

    Matching pieces can be passed directly to the model, which takes a third of the time of the full pipeline.
    """

    def build_char_map(chars: str, prefix: str) -> dict[str, str]:
        char_map = {}
        for char in chars:
            text = f"{prefix}{char}a"
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            words = (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)
                if tokenizer.pre_tokenizer
                else []
            )
            if len(words) == 1:
                char_map[char] = words[0][0][len(prefix) : -1]
        return char_map

    space_map = build_char_map(" \n", "")
    letter_map = build_char_map(_LETTERS, "a")
    pattern = (
        f"(?:{'|'.join(space_map)})?[{''.join(letter_map)}]+" if letter_map else "(?!)"
    )
    return re.compile(pattern), str.maketrans(space_map | letter_map)
