"""INSERT, UPDATE and DELETE semantics implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, first, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from starmart.operators.joins import lookup

# Prefix of the error message raised when a target row matches multiple source rows.
MULTIPLE_MATCHES_ERROR = "Several changes are offered for the row"

# A condition and the column assignments to apply to matching rows.
Update = tuple[Column, Mapping[str, Column]]


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    defaults: Mapping[str, str] | None = None,
    exempt: str = "false",
) -> DataFrame:
    """Conform ``rows`` to ``schema`` for insertion: match columns by name and cast them to the target types.

    A missing column gets its SQL default or null; an explicit null is never replaced. A null in a
    ``NOT NULL`` column fails the write job unless the row satisfies the SQL condition ``exempt``.
    The check runs inline, so it needs no separate validation pass.
    """
    input_columns = {name.lower() for name in rows.columns}

    def build_column_sql(field: StructField) -> str:
        source_sql = (
            f"`{field.name}`"
            if field.name.lower() in input_columns
            else (defaults or {}).get(field.name, "NULL")
        )
        cast_sql = f"CAST({source_sql} AS {field.dataType.simpleString()})"
        if not field.nullable:
            error_sql = f"raise_error('Required column {field.name} is null')"
            cast_sql = f"coalesce({cast_sql}, IF({exempt}, NULL, {error_sql}))"
        return f"{cast_sql} AS `{field.name}`"

    return rows.selectExpr(*map(build_column_sql, schema))


def update_where(rows: DataFrame, *updates: Update) -> DataFrame:
    """Apply ``updates`` sequentially, each to the previous result. A null condition leaves the row unchanged."""
    for condition, assignments in updates:
        rows = rows.withColumns(
            {
                name: when(condition, value).otherwise(col(name))
                for name, value in assignments.items()
            }
        )
    return rows


def update_joined(
    rows: DataFrame, source: DataFrame, key: str, *updates: Update
) -> DataFrame:
    """Update the rows that match ``source`` on ``key``. The updates may reference columns of ``source``.

    An update never duplicates rows. If a row has multiple matches, the job that computes the result fails; matches
    are counted in that same job, with map-side partial aggregation.
    """
    value_columns = [name for name in source.columns if name != key]
    source_by_key = (
        source.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("_partners"),
            *(first(name).alias(name) for name in value_columns),
        )
    )
    error = raise_error(
        concat(lit(f"{MULTIPLE_MATCHES_ERROR} with {key} "), col(key).cast("string"))
    )
    joined = lookup(rows, source_by_key, [key]).filter(
        when(col("_partners") > 1, error).otherwise(True)
    )
    matched_updates = (
        (col("_partners").isNotNull() & condition, assignments)
        for condition, assignments in updates
    )
    return update_where(joined, *matched_updates).select(*rows.columns)


def update_by_key(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``changes``, nulls included. Unmatched keys are ignored."""
    aliases = {name: f"_new_{name}" for name in changes.columns if name != key}
    assignments = {name: col(alias) for name, alias in aliases.items()}
    return update_joined(
        rows, changes.withColumnsRenamed(aliases), key, (lit(True), assignments)
    )


def upsert(rows: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the rows whose key is in ``changes`` and insert the rest of ``changes``."""
    return rows.join(changes, list(key), "left_anti").unionByName(changes)


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows for which ``condition`` is true. Rows for which it is null are kept."""
    return rows.filter(~condition.eqNullSafe(True))


def delete_joined(
    rows: DataFrame, source: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Remove the rows that join to a row of ``source`` on both ``key`` and ``condition``."""
    renamed_source = source.withColumnRenamed(key, "_partner")
    return rows.join(
        renamed_source, (col(key) == col("_partner")) & condition, "left_anti"
    )
