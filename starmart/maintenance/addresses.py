"""Update customer addresses from the shipping addresses of their open orders."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.maintenance.tables import rewrite_table, create_warehouse_with_table
from starmart.operators.constraints import IntegrityError
from starmart.operators.joins import lookup
from starmart.operators.mutations import MULTIPLE_MATCHES_ERROR, update_by_key
from starmart.session import checkpoint, run_concurrently
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

ADDRESS_COLUMNS = ("address", "city", "region", "postal_code", "country")
_ADDRESS_SCHEMA = ", ".join(
    ["customer_id STRING NOT NULL", *(f"{name} STRING" for name in ADDRESS_COLUMNS)]
)

CUSTOMER_ADDRESSES = Table("accounts", "customer_addresses", _ADDRESS_SCHEMA)
CONFLICTING_ADDRESSES = Table("accounts", "conflicting_addresses", _ADDRESS_SCHEMA)

_JOB = "update_addresses"


def get_unshipped_addresses(orders: DataFrame) -> DataFrame:
    """Return the distinct shipping addresses of each customer's unshipped orders."""
    unshipped_df = orders.filter("shipped_date IS NULL AND customer_id IS NOT NULL")
    return unshipped_df.selectExpr(
        "customer_id", *(f"ship_{name} AS {name}" for name in ADDRESS_COLUMNS)
    ).distinct()


def apply_changes_atomically(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Overwrite the stored addresses with ``changes_df``, including nulls. Unknown customers are ignored.

    Raises:
        IntegrityError: If a stored customer matches multiple changes. The table is left unchanged.
    """
    try:
        rewrite_table(
            warehouse,
            CUSTOMER_ADDRESSES,
            _JOB,
            lambda target_df: update_by_key(target_df, changes_df, "customer_id"),
        )
    except PySparkException as error:
        if MULTIPLE_MATCHES_ERROR in str(error):
            raise IntegrityError("A customer has several new addresses.") from error
        raise


def apply_unambiguous_changes(run: Run, changes_df: DataFrame) -> None:
    """Quarantine the changes for stored customers with multiple new addresses, and apply the rest."""
    target_df = run.warehouse.read(CUSTOMER_ADDRESSES)
    with_counts_df = lookup(
        changes_df, _count_changes_per_customer(changes_df), ["customer_id"]
    )
    conflicts_df = with_counts_df.filter("change_count > 1").join(
        target_df, "customer_id", "left_semi"
    )
    updated_df = update_by_key(
        target_df,
        with_counts_df.filter("change_count = 1").drop("change_count"),
        "customer_id",
    )
    row_count, run.record.rejected_rows = run_concurrently(
        run.warehouse.spark,
        lambda: run.replace(CUSTOMER_ADDRESSES, updated_df),
        lambda: run.replace(CONFLICTING_ADDRESSES, conflicts_df),
    )
    run.count(row_count)


def update_addresses_from_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update customers whose unshipped orders have a single address, and return all customers with their outcome."""
    sources = Sources(spark, source_dir)
    warehouse = create_warehouse_with_table(
        CUSTOMER_ADDRESSES,
        sources.newest("src_customers", "customer_id", *ADDRESS_COLUMNS),
    )
    changes_df = checkpoint(
        get_unshipped_addresses(sources.newest_with_repeats("src_orders"))
    )
    try:
        apply_changes_atomically(warehouse, changes_df)
    except IntegrityError:
        with warehouse.run(_JOB) as run:
            apply_unambiguous_changes(run, changes_df)
    with_counts_df = lookup(
        warehouse.read(CUSTOMER_ADDRESSES),
        _count_changes_per_customer(changes_df),
        ["customer_id"],
    )
    outcome_expr = "CASE change_count WHEN 0 THEN 'untouched' WHEN 1 THEN 'updated' ELSE 'conflict' END AS outcome"
    return with_counts_df.fillna(0, ["change_count"]).selectExpr("*", outcome_expr)


def _count_changes_per_customer(changes_df: DataFrame) -> DataFrame:
    return changes_df.groupBy("customer_id").agg(count("*").alias("change_count"))
