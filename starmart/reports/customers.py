"""Reports that join customers to their orders and to suppliers in the same region.

Orders may be heavily skewed toward one customer. Spark can only split a skewed key when orders are on the preserved
side of an outer join or in an inner join, so customers without orders are computed separately and unioned in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from starmart.operators.joins import find_childless_parents, lookup
from starmart.operators.relational import union_all
from starmart.sources.snapshots import Sources

_OUTPUT_COLUMNS = ("customer_id", "company_name", "order_id", "freight")


def customers_inner_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders joined to their customers, excluding unmatched rows."""
    customers, orders = _read_customers_and_orders(spark, source_dir)
    return customers.join(orders, col("customer_id") == col("ordered_by")).select(
        *_OUTPUT_COLUMNS
    )


def customers_left_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all customers with their orders. Customers without orders appear once, with null order columns."""
    customers, orders = _read_customers_and_orders(spark, source_dir)
    matched = customers.join(orders, col("customer_id") == col("ordered_by"))
    return union_all(
        [
            matched,
            find_childless_parents(customers, orders, "customer_id", "ordered_by"),
        ]
    ).select(*_OUTPUT_COLUMNS)


def customers_right_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all orders with their customers. Customer columns are null if the customer ID is null or unmatched."""
    customers, orders = _read_customers_and_orders(spark, source_dir)
    return customers.join(
        orders, col("customer_id") == col("ordered_by"), "right"
    ).select(*_OUTPUT_COLUMNS)


def customers_full_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full outer join of customers and orders; ``side`` indicates which inputs each row came from."""
    customers, orders = _read_customers_and_orders(spark, source_dir)
    all_orders = customers.join(
        orders, col("customer_id") == col("ordered_by"), "right"
    )
    side = (
        when(isnull("order_id"), "customer_only")
        .when(isnull("customer_id"), "order_only")
        .otherwise("both")
    )
    return union_all(
        [
            all_orders,
            find_childless_parents(customers, orders, "customer_id", "ordered_by"),
        ]
    ).withColumn("side", side)


def customers_with_local_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer with the count and lowest ID of the suppliers in the same country and region.

    The join is null-safe. Suppliers are aggregated by location before the join to avoid many-to-many fan-out.
    """
    sources = Sources(spark, source_dir)
    join_keys = ["country", "region"]
    supplier_stats = (
        sources.newest("src_suppliers", "supplier_id", *join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("local_suppliers"),
            F.min("supplier_id").alias("first_supplier_id"),
        )
    )
    return lookup(
        sources.newest("src_customers", "customer_id", *join_keys),
        supplier_stats,
        join_keys,
    ).fillna(0, "local_suppliers")


def _read_customers_and_orders(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, source_dir)
    customers = sources.newest("src_customers", "customer_id", "company_name")
    orders = sources.newest("src_orders", "order_id", "freight", "customer_id")
    return customers, orders.withColumnRenamed("customer_id", "ordered_by")
