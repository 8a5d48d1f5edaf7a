"""Batch implementations of the retail desk's three procedures, each applied to a table of calls.

Calls are applied in event-time order rather than arrival order, and duplicate deliveries of a call
are processed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starmart.maintenance.tables import (
    RETAIL_CUSTOMERS,
    rewrite_table,
    create_warehouse_with_table,
)
from starmart.operators.constraints import first_violated_rule
from starmart.operators.keys import highest_key, assign_sequential_keys, number_in_order
from starmart.operators.mutations import update_by_key
from starmart.operators.relational import first_per_group, union_all
from starmart.session import checkpoint, run_concurrently
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

CALL_ORDER = ("called_at", "call_id")
CUSTOMER_ATTRIBUTES = ("full_name", "age", "city")

SALES = Table(
    "retail",
    "sales",
    """sale_id BIGINT NOT NULL, call_id BIGINT NOT NULL, sold_at TIMESTAMP_NTZ NOT NULL,
    customer STRING NOT NULL, total DECIMAL(10,2)""",
)
SALE_DETAILS = Table(
    "retail",
    "sale_details",
    """detail_id BIGINT NOT NULL, sale_id BIGINT NOT NULL, product STRING NOT NULL, quantity INT NOT NULL,
    price DECIMAL(10,2) NOT NULL""",
)
ACCEPTED_ADDS = Table("retail", "accepted_adds", "call_id BIGINT NOT NULL")
REJECTED_CALLS = Table(
    "retail",
    "refused_calls",
    "call_id BIGINT NOT NULL, called_at TIMESTAMP_NTZ NOT NULL, reason STRING NOT NULL",
)

ADD_RULES = {
    "null_id": "retail_id IS NOT NULL",
    "id_taken": "is_stored IS NULL AND is_first",
}
SALE_RULES = {
    "no_customer": "full_name IS NOT NULL",
    "incomplete_detail": """detail_count = 0
        OR forall(details, d -> d.product IS NOT NULL AND d.quantity IS NOT NULL AND d.price IS NOT NULL)""",
    "total_too_large": "detail_count = 0 OR total IS NOT NULL",
}


def get_procedure_calls(
    calls: DataFrame, procedure: str, *argument_columns: str
) -> DataFrame:
    """Return the deduplicated calls to ``procedure`` with their ``argument_columns``."""
    return (
        calls.filter(col("procedure_name") == procedure)
        .select(*CALL_ORDER, *argument_columns)
        .distinct()
    )


def insert_customers(run: Run, calls: DataFrame) -> None:
    """Append customers from ``add_customer`` calls, rejecting those that would violate the primary key.

    Calls accepted or rejected by an earlier run are skipped.
    """
    warehouse = run.warehouse
    requests = _filter_unprocessed_calls(
        warehouse,
        get_procedure_calls(calls, "add_customer", "retail_id", *CUSTOMER_ATTRIBUTES),
        ACCEPTED_ADDS,
    )
    with_id = requests.filter("retail_id IS NOT NULL")
    first_calls = first_per_group(with_id, ["retail_id"], CALL_ORDER).selectExpr(
        "call_id", "true AS is_first"
    )
    existing_ids = warehouse.read(RETAIL_CUSTOMERS).selectExpr(
        "retail_id", "true AS is_stored"
    )
    flagged = with_id.join(existing_ids, "retail_id", "left").join(
        first_calls, "call_id", "left"
    )
    with_reason = union_all([flagged, requests.filter("retail_id IS NULL")]).withColumn(
        "reason", first_violated_rule(ADD_RULES)
    )
    validated = checkpoint(with_reason)
    inserted, *_ = run_concurrently(
        warehouse.spark,
        lambda: run.append(RETAIL_CUSTOMERS, validated.filter("reason IS NULL")),
        lambda: run.append(ACCEPTED_ADDS, validated.filter("reason IS NULL")),
        lambda: run.append(REJECTED_CALLS, validated.filter("reason IS NOT NULL")),
    )
    run.count_changes(inserted)


def apply_updates(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Overwrite each customer with their latest ``update_customer`` call. Unknown ids are ignored."""
    requests = calls.filter(
        "procedure_name = 'update_customer' AND retail_id IS NOT NULL"
    )
    latest = first_per_group(
        requests, ["retail_id"], [desc(name) for name in CALL_ORDER]
    )
    return update_by_key(
        customers,
        latest.select("retail_id", *CUSTOMER_ATTRIBUTES, "call_id"),
        "retail_id",
    )


def validate_sales(calls: DataFrame) -> DataFrame:
    """Return ``post_sale`` calls, duplicates included, with ``detail_count``, ``total`` and a ``reason`` if invalid."""
    total_sql = "aggregate(details, CAST(0 AS DECIMAL(38,2)), (sum, d) -> sum + d.quantity * d.price)"
    with_totals = calls.filter("procedure_name = 'post_sale'").selectExpr(
        *CALL_ORDER,
        "full_name",
        "details",
        "coalesce(array_size(details), 0) AS detail_count",
        f"IF(array_size(details) > 0, try_cast({total_sql} AS DECIMAL(10,2)), NULL) AS total",
    )
    return with_totals.withColumn("reason", first_violated_rule(SALE_RULES))


def post_sales(run: Run, calls: DataFrame) -> None:
    """Write a header and detail rows for every valid ``post_sale`` call not yet posted or rejected.

    Each call is fully validated before anything is written, and both tables become visible together when
    the run finishes, so a sale is posted atomically.
    """
    warehouse = run.warehouse
    existing_sales = warehouse.read(SALES)
    existing_details = warehouse.read(SALE_DETAILS)
    deduplicated = first_per_group(validate_sales(calls), ["call_id"], CALL_ORDER)
    validated, max_sale_id, max_detail_id = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(_filter_unprocessed_calls(warehouse, deduplicated, SALES)),
        lambda: highest_key(existing_sales, "sale_id"),
        lambda: highest_key(existing_details, "detail_id"),
    )
    sales = number_in_order(
        validated.filter("reason IS NULL"), "sale_id", CALL_ORDER, after=max_sale_id
    )
    details = assign_sequential_keys(
        sales.selectExpr("sale_id", "inline(details)"), "detail_id", after=max_detail_id
    )
    posted, *_ = run_concurrently(
        warehouse.spark,
        lambda: run.append(
            SALES,
            sales.withColumnsRenamed({"called_at": "sold_at", "full_name": "customer"}),
        ),
        lambda: run.append(SALE_DETAILS, details),
        lambda: run.append(REJECTED_CALLS, validated.filter("reason IS NOT NULL")),
    )
    run.count_changes(posted)


def add_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all ``add_customer`` calls and return the retail customers. The first call for an unused id wins."""
    sources = Sources(spark, source_dir)
    warehouse = create_warehouse_with_table(
        RETAIL_CUSTOMERS, sources.table("retail_customers")
    )
    with warehouse.run("add_customers") as run:
        insert_customers(run, sources.table("procedure_calls"))
    return warehouse.read(RETAIL_CUSTOMERS)


def update_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all ``update_customer`` calls and return the retail customers. The latest call per id wins."""
    sources = Sources(spark, source_dir)
    calls = sources.table("procedure_calls")
    warehouse = create_warehouse_with_table(
        RETAIL_CUSTOMERS, sources.table("retail_customers")
    )
    return rewrite_table(
        warehouse,
        RETAIL_CUSTOMERS,
        "update_customers",
        lambda df: apply_updates(df, calls),
    )


def post_sales_with_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post all ``post_sale`` calls and return the stored headers joined to their details."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.run("post_sales") as run:
        post_sales(run, Sources(spark, source_dir).table("procedure_calls"))
    return warehouse.read(SALES).join(warehouse.read(SALE_DETAILS), "sale_id", "left")


def _filter_unprocessed_calls(
    warehouse: Warehouse, calls: DataFrame, accepted_table: Table
) -> DataFrame:
    processed_ids = (
        warehouse.read(accepted_table)
        .select("call_id")
        .union(warehouse.read(REJECTED_CALLS).select("call_id"))
    )
    return calls.join(processed_ids, "call_id", "left_anti")
