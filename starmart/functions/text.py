"""String expressions. Collations are applied inside each expression, so results keep the default collation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat_ws, instr, length, lit, replace, rtrim


def equals_any(column: Column | str, *values: str) -> Column:
    """Return whether the string equals any of ``values``, ignoring case and trailing spaces but not accents."""
    return _collate_ignore_case(rtrim(column)).isin(
        *(value.rstrip(" ") for value in values)
    )


def like_ignore_case(column: Column | str, pattern: str) -> Column:
    """Apply a case-insensitive SQL ``LIKE``; accents and whitespace remain significant."""
    return _collate_ignore_case(column).like(pattern)


def position_ignore_case(column: Column | str, substring: str) -> Column:
    """Return the 1-based position of the first case-insensitive match of ``substring``, or 0 if not found."""
    return instr(_collate_ignore_case(column), substring)


def replace_ignore_case(column: Column | str, old: str, new: str) -> Column:
    """Replace every case-insensitive match of ``old`` with ``new``."""
    return replace(_collate_ignore_case(column), lit(old), lit(new)).cast("string")


def unpadded_length(column: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(column))


def concat_text(*columns: Column | str) -> Column:
    """Concatenate the columns, treating nulls as empty strings."""
    return concat_ws("", *columns)


def _collate_ignore_case(column: Column | str) -> Column:
    return collate(column, "UTF8_LCASE")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
