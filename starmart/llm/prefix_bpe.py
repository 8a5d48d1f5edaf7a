"""Exact byte-pair encoding (BPE) token counts for every prefix of a text, computed by dynamic programming.

Any prefix of a BPE token sequence is itself the encoding of the bytes it covers. So the encoding of a text prefix is
that of a shorter prefix plus one token: the only token ending there that is compatible with (would not be merged
with) the shorter prefix's last token. Storing the last token and count of each prefix gives all counts in one pass.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache
from itertools import accumulate

from starmart.llm.tokens import WIDE_SPACES, load_tokenizer

# Fast path for the common case: a word with an optional leading line break and trailing punctuation. The capture
# groups are its pre-tokens, in every prefix too, so the pre-tokenizer call can be skipped.
_PLAIN_WORD = re.compile("(\n(?! ))?( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
_SPACES = " \t\n\v\f\r" + WIDE_SPACES

# Contractions that split into two pre-tokens when truncated to their first two characters.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_PAIR_CACHE_SIZE = 1 << 17
_PREFIX_CACHE_SIZE = 1 << 16
_CACHED_PREFIX_BYTES = 6


class PrefixCounter:
    """Prefix token counter for a byte-level BPE ``tokenizers`` JSON file. Other tokenizer types raise ``ValueError``."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        self._rank = {bytes([byte]): -1 for byte in range(256)}
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._merge_rank: dict[tuple[bytes, bytes], int] = {}
        char_to_byte = _byte_alphabet()
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = (
                part.translate(char_to_byte).encode("latin-1") for part in merge
            )
            if (
                left in self._rank
                and right in self._rank
                and self._stay_apart(left, right)
            ):
                self._rank[left + right], self._halves[left + right] = rank, (
                    left,
                    right,
                )
            self._merge_rank[left, right] = rank
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._opening = lru_cache(_PREFIX_CACHE_SIZE)(self._table)

    def counts(self, text: str) -> list[int]:
        """Return the number of tokens in the first 1, 2, ... characters of ``text``."""
        counts: list[int] = []
        base_count = 0
        if (word_match := _PLAIN_WORD.fullmatch(text)) and not self._added.search(text):
            for pre_token in filter(None, word_match.groups()):
                counts += self._within_pre_token(pre_token, counts[-1] if counts else 0)
            return counts
        for added_match in self._added.finditer(text):
            # A prefix that ends partway through an added token tokenizes it as ordinary text.
            counts += [
                base_count + count
                for count in self._ordinary(text[len(counts) : added_match.end() - 1])
            ]
            base_count = (
                counts[added_match.start() - 1] if added_match.start() else 0
            ) + 1
            counts.append(base_count)
        return counts + [
            base_count + count for count in self._ordinary(text[len(counts) :])
        ]

    def _ordinary(self, text: str) -> list[int]:
        """Return the prefix token counts of a text that contains no added tokens.

        A prefix has the full text's pre-tokens with the last one truncated, except in the two cases handled here.
        """
        counts: list[int] = []
        base_count = 0
        previous = ""
        previous_base_count = 0
        for _, (start, end) in self._pre_tokenize(text):
            pre_token = text[start:end]
            counts += self._within_pre_token(pre_token, base_count)
            total = counts[-1]
            if pre_token in _LONG_CONTRACTIONS:
                counts[start + 1] = base_count + 2
            if (
                previous
                and pre_token[0] in _SPACES
                and len(self._pre_tokenize(previous + pre_token[0])) == 1
            ):
                # The last character of a whitespace run only joins the next word once the prefix reaches that word.
                counts[start] = self._within_pre_token(
                    previous + pre_token[0], previous_base_count
                )[-1]
            base_count, previous, previous_base_count = total, pre_token, base_count
        return counts

    def _within_pre_token(self, text: str, base_count: int) -> list[int]:
        """Return the prefix token counts within one pre-token, offset by the ``base_count`` tokens before it."""
        data = text.encode()
        # There are far fewer distinct word prefixes than words, so the DP table for the leading bytes is cached.
        last_tokens, counts = map(list, self._opening(data[:_CACHED_PREFIX_BYTES]))
        self._extend(data, last_tokens, counts)
        char_ends = (
            range(1, len(data) + 1)
            if len(data) == len(text)
            else accumulate(map(len, map(str.encode, text)))
        )
        return [base_count + counts[end] for end in char_ends]

    def _table(self, data: bytes) -> tuple[list[bytes], list[int]]:
        last_tokens, counts = [b"", data[:1]], [0, 1]
        self._extend(data, last_tokens, counts)
        return last_tokens, counts

    def _extend(self, data: bytes, last_tokens: list[bytes], counts: list[int]) -> None:
        """Extend the DP table (last token and token count per prefix) in place to the end of ``data``."""
        vocab = self._rank
        is_compatible = self._may_follow
        start = len(last_tokens) - 1 - len(last_tokens[-1])
        for end in range(len(last_tokens), len(data) + 1):
            # Exactly one start is valid. Try the likeliest first: extend the last token, then later starts, then earlier.
            initial_start = start
            while not (
                (token := data[start:end]) in vocab
                and (start == 0 or is_compatible(last_tokens[start], token))
            ):
                start = (
                    start + 1
                    if initial_start <= start < end - 1
                    else min(start, initial_start) - 1
                )
            last_tokens.append(token)
            counts.append(counts[start] + 1)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether ``left + right`` encodes to exactly these two tokens.

        Their merges are undone in reverse order. The pair is compatible unless, at some step, the two tokens adjacent
        to the boundary would have been merged before the most recently undone merge.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable Latin-1 bytes they represent in a byte-level vocabulary."""
    remapped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    return dict(enumerate(remapped_bytes, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported_options)
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer without a normalizer."
        )
