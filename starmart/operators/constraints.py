"""Integrity checks. Parquet tables do not enforce constraints, so load jobs run these checks explicitly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from starmart.operators.joins import lookup
from starmart.operators.relational import label_matches

# Maps each rule name to a SQL condition that must be true. A null result counts as a violation.
Rules = Mapping[str, str]


class IntegrityError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def not_null_sql(*columns: str) -> str:
    """Return a SQL condition requiring all ``columns`` to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def satisfies_all_rules(rules: Rules) -> Column:
    """Return a predicate for rows that satisfy every rule. Spark can push down each conjunct separately."""
    return expr(" AND ".join(f"({condition})" for condition in rules.values()))


def first_violated_rule(rules: Rules) -> Column:
    """Return a column with the name of the first rule that a row violates, or null if it is valid."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def find_rule_violations(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's name in ``rule_name``."""
    is_violated = {
        name: expr(f"({condition}) IS NOT TRUE") for name, condition in rules.items()
    }
    return label_matches(
        rows.filter(~satisfies_all_rules(rules).eqNullSafe(True)),
        "rule_name",
        is_violated,
    )


def find_column_violations(
    rows: DataFrame,
    keep_columns: Sequence[str],
    required_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Return one row per null in ``required_columns`` and per string that exceeds its limit in ``max_lengths``.

    The result has the ``keep_columns``, ``column_name``, ``problem`` (``missing`` or ``too_long``) and
    ``text_length``.
    """
    # Each check evaluates to null for a valid value, 0 for a missing one, or the length of an oversized string.
    null_checks = [f"IF({name} IS NULL, 0, NULL)" for name in required_columns]
    # Check the byte length first: it is an upper bound on the code point count, which is slow to compute.
    length_checks = [
        f"IF(octet_length({name}) > {max_length} AND length({name}) > {max_length}, length({name}), NULL)"
        for name, max_length in max_lengths.items()
    ]
    names_sql = ", ".join(f"'{name}'" for name in [*required_columns, *max_lengths])
    results = rows.selectExpr(
        *keep_columns,
        f"posexplode(array({', '.join(null_checks + length_checks)})) AS (position, finding)",
    )
    return results.filter("finding IS NOT NULL").selectExpr(
        *keep_columns,
        f"array({names_sql})[position] AS column_name",
        "IF(finding = 0, 'missing', 'too_long') AS problem",
        "nullif(finding, 0) AS text_length",
    )


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` values that are duplicated or contain a null, with their row count in ``copies``."""
    key_counts = rows.groupBy(*key).agg(count("*").alias("copies"))
    return key_counts.filter(
        " OR ".join(["copies > 1", *(f"{column} IS NULL" for column in key)])
    )


def require_primary_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`IntegrityError` unless ``key`` is unique and non-null."""
    if violation := find_key_violations(rows, key).first():
        raise IntegrityError(f"Primary key is null or repeated: {violation.asDict()}")


def find_orphan_keys(
    rows: DataFrame,
    foreign_key: Sequence[str],
    parents: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """Return the non-null ``foreign_key`` values with no matching parent, with their row count in ``orphan_rows``.

    Both sides are reduced to one row per key before the join, so a hot key adds no cost. If ``parents`` is
    small, Spark pushes the join below the aggregation instead, and only the orphans are shuffled.
    """
    key_counts = rows.groupBy(*foreign_key).agg(count("*").alias("orphan_rows"))
    distinct_parents = parents.select(*parent_key).toDF(*foreign_key).distinct()
    return lookup(
        key_counts.filter(not_null_sql(*foreign_key)),
        distinct_parents,
        foreign_key,
        "left_anti",
    )
