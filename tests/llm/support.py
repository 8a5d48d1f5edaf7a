"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zi bo du fe".split()

# Covers null and blank text, assorted whitespace, special-token strings, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "It's they're we've I'll'd  \n\n  spaced\tout \xa0 wide　　 gaps \x85 \x1c ᠎ end  ",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|startoftext|>c <|endof",
    "ÉCOLE é é İstanbul ΟΔΟΣ 日本語のテキスト 🌿🌿 Вера, 12.345,6 \x00 nul",
    "z" * 3000,
]

# Column names that the operators use themselves, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """size source_size target taken copies lot row place node root digest buckets n_shingles component_id kept
    version lines hashes chars earlier text_hash item_id score lang_pred prediction step start n_tokens part name
    count words header payload address weight rank""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that is unlikely to overlap with the text of another seed."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices(SYLLABLES, k=random.randint(2, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_COLUMNS`` that ``rows`` does not already have."""
    return rows.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``CLASHING_COLUMNS``."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    return with_clashing_columns(
        make_df(spark, "doc_id BIGINT, text STRING", pairs).coalesce(2)
    )
