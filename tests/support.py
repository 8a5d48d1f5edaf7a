"""Helpers for building source directories and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.schemas import SCHEMAS
from starmart.sql_specs import get_omitted_columns, build_sql_spec


def make_arrow_table(schema_ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a small DataFrame with the given DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame with the schema of a source table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for table_name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_spec(spec_name: str, source_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a SQL specification in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(build_sql_spec(spec_name))
        return result.columns, result.fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats are ignored so that rounding error cannot affect the order."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-9, abs=1e-6, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(
    spec_name: str, source_dir: str | Path, columns: Sequence[str], rows: Sequence
) -> None:
    """Assert that a query's collected result matches its SQL specification."""
    spec_columns, expected_rows = run_spec(spec_name, source_dir)
    assert [
        column for column in columns if column not in get_omitted_columns(spec_name)
    ] == spec_columns
    assert_same_rows(
        ([row[column] for column in spec_columns] for row in rows), expected_rows
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )
