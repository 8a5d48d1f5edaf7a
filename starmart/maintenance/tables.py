"""Operational tables modified by the maintenance jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse

# call_id identifies the last request applied to the customer, or is null if none has been applied.
RETAIL_CUSTOMERS = Table(
    "retail",
    "customers",
    "retail_id BIGINT NOT NULL, full_name STRING, age INT, city STRING, call_id BIGINT",
)


def create_warehouse_with_table(table: Table, rows: DataFrame) -> Warehouse:
    """Create a scratch warehouse with ``rows`` copied into ``table``, so that changes do not affect the source."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    with warehouse.run(f"copy_{table.name}") as run:
        run.count(run.append(table, rows))
    return warehouse


def rewrite_table(
    warehouse: Warehouse,
    table: Table,
    job: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``table``, overwrite the table in one audited run, and return its new contents."""
    with warehouse.run(job) as run:
        run.count(run.replace(table, transform(warehouse.read(table))))
    return warehouse.read(table)
