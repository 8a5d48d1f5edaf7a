"""Test every query against its SQL specification, using sample and edge-case data."""

from __future__ import annotations

from configparser import ConfigParser
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from starmart.registry import find_queries

QUERIES = find_queries()

# These queries have no SQL spec; other test modules check their properties or compare them with a Python reference.
QUERIES_WITHOUT_SPEC = {
    "approx_active_customers",
    "approx_order_value_percentiles",
    "check_exported_star",
    "check_star",
    "import_star",
    "predict_late_shipments",
    "segment_customers",
}


@pytest.mark.prefetched
@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_declared_schema(results: dict, name: str, data: str) -> None:
    declared_schemas = ConfigParser()
    declared_schemas.read(Path(__file__).with_name("result_columns.ini"))
    schema, _ = results[name, data].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(declared_schemas["columns"][name]).simpleString()
    )


def check_omitted_column(column: str, rows: list[Row]) -> None:
    """Assert that keys are 1..n, run IDs are unique, both increase across loads, and compaction reduces file counts."""
    non_null_rows = sorted(
        (row for row in rows if row[column] is not None), key=lambda row: row[column]
    )
    assert len(non_null_rows) == len(rows) or column == "detail_id"
    values = [row[column] for row in non_null_rows]
    if column.endswith("_key") or column == "detail_id":
        assert values == list(range(1, len(values) + 1))
    if column.startswith("files_"):
        assert all(row.files_after < row.files_before for row in rows)
        return
    if column == "run_id":
        assert len(set(values)) == len(values)
    for load_column in {"loaded_on", "first_seen", "etl_load", "round_no"} & set(
        rows[0].asDict()
    ):
        if isinstance(values[0], int):
            assert all(
                earlier[load_column] <= later[load_column]
                for earlier, later in pairwise(non_null_rows)
            )
