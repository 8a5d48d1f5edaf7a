"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark broadcasts a side that it measures to be small and otherwise shuffles both. It can then split a
skewed partition, but only on a side whose rows are preserved or inner-joined, and only if both sides
come directly from a shuffle. These functions satisfy both conditions wherever a key may be hot, and
never request a broadcast of anything that grows with the data.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

# Bloom filter size, in 64-bit words.
_FILTER_WORDS = 1 << 18

# Number of hash slots per shuffle partition used to detect hot keys.
_SLOTS_PER_PARTITION = 64


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` using null-safe equality. ``table`` must be unique on ``keys``.

    Use this directly before or after an aggregation by ``keys``. A plain join would share its partitioning with that
    aggregation, which prevents skew splitting; a null-safe join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(key_aliases[key])) for key in keys)
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_distinct(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``rows`` and apply :func:`lookup`. Eagerly scans the ``key`` column to check for skew.

    Normally, one shuffle by ``key`` serves both the deduplication and the join. If a key is null or has more rows than
    an average partition, two are used: rows are then deduplicated map-side, and the join can split the hot key.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_balanced_sql = (
        f"max(count) * {num_partitions} <= sum(count) AND count(slot) = count(*)"
    )
    if (
        count_rows_per_hash_slot(rows, key, num_partitions * _SLOTS_PER_PARTITION)
        .selectExpr(is_balanced_sql)
        .first()[0]
    ):
        return (
            rows.repartition(key)
            .distinct()
            .join(table, key, "left")
            .select(*rows.columns, *table.drop(key).columns)
        )
    return lookup(rows.distinct(), table, [key])


def count_rows_per_hash_slot(rows: DataFrame, key: str, num_slots: int) -> DataFrame:
    """Return the row ``count`` per hash ``slot`` of ``key``. Null keys get a null slot.

    A slot's count is an upper bound for each of its keys, and a task shuffles at most one row per slot
    regardless of key cardinality.
    """
    slot = when(col(key).isNotNull(), pmod(F.hash(key), lit(num_slots)))
    return rows.groupBy(slot.alias("slot")).count()


def null_salted_join_condition(rows: DataFrame, key: str, other_key: str) -> Column:
    """Return the join condition ``key = other_key``, salted so that null keys do not all land in one partition.

    Rows with a null key never match, but an outer join still shuffles them. The second equality distributes them by
    their other columns; for non-null keys it holds whenever the first does, since the hash ignores null inputs.
    """
    columns_sql = ", ".join(f"`{name}`" for name in rows.columns)
    key_type = rows.schema[key].dataType.simpleString()
    salted_hash = f"xxhash64({key}, IF({key} IS NULL, xxhash64({columns_sql}), NULL))"
    return expr(
        f"{key} = {other_key} AND {salted_hash} = xxhash64(try_cast({other_key} AS {key_type}))"
    )


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` from the version of ``key`` with ``start_date <= date_col < end_date``, or nulls if none matches.

    A null ``end_date`` is open-ended. This is an equi-join on ``key``, so each row is compared only with the
    versions of its own key. With ``how="inner"``, rows without a matching version are dropped.
    """
    candidates = versions.selectExpr(
        f"{key} AS _member", "start_date AS _from", "end_date AS _until", *columns
    )
    keys_match = col(key) == col("_member")
    key_type = rows.schema[key].dataType.simpleString()
    in_range = expr(f"_from <= {date_col} AND (_until IS NULL OR {date_col} < _until)")
    if how == "left" and key_type in ("int", "bigint", "string"):
        # Salt null keys in place to avoid a second join key, which the sort would have to compute on every tie.
        salt = F.hash(*(f"`{name}`" for name in rows.columns)).cast(key_type)
        salted = rows.withColumns(
            {key: coalesce(key, salt), "_has_key": col(key).isNotNull()}
        )
        joined = salted.join(candidates, keys_match & col("_has_key") & in_range, how)
        joined = joined.withColumn(key, when(col("_has_key"), col(key)))
    else:
        joined = rows.join(
            candidates,
            (
                null_salted_join_condition(rows, key, "_member")
                if how == "left"
                else keys_match
            )
            & in_range,
            how,
        )
    return joined.drop("_member", "_from", "_until", "_has_key")


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on all columns of ``keys_df``, which must have the same types on both sides.

    A bounded-size Bloom filter drops most non-matching rows map-side, so only the rest reach the exact join.
    ``keys_df`` is read twice, so materialise it first.
    """
    word_index = pmod(xxhash64(*keys_df.columns), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*keys_df.columns), lit(64))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return lookup(
        rows.join(broadcast(bloom_filter), might_contain, "left_semi"),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def find_childless_parents(
    parents: DataFrame, children: DataFrame, key: str, foreign_key: str
) -> DataFrame:
    """Return the parents that no child references.

    Spark cannot split skewed partitions on the child side of a parent-preserving outer join. An inner join unioned
    with these rows gives the same result, and here a hot key is deduplicated before the shuffle.
    """
    return lookup(
        parents,
        children.selectExpr(f"{foreign_key} AS {key}").dropna().distinct(),
        [key],
        "left_anti",
    )
