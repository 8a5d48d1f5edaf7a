"""Catalog tables and views derived from queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    lower,
    ltrim,
    substring,
    to_date,
    trim,
    upper,
    when,
)

from starmart.functions.text import concat_text, replace_ignore_case, unpadded_length
from starmart.maintenance.inserts import create_keyed_table, insert_by_name
from starmart.sources.snapshots import Sources
from starmart.storage.catalog import scratch_database

# User-facing labels that consumers of these tables expect.
NO_PHONE = "No Disponible"
RECENT = "Reciente"
OLD = "Antiguo"

RECENT_DAYS = 30


def normalise_customers(
    customers: DataFrame, long_city: str = "Quilmora", short_city: str = "Quil"
) -> DataFrame:
    """Derive normalised variants of retail customer names, and trim, abbreviate and uppercase their cities."""
    return customers.select(
        "retail_id",
        col("full_name").alias("source_name"),
        upper(ltrim("full_name")).alias("upper_name"),
        lower("full_name").alias("lower_name"),
        unpadded_length("full_name").alias("name_length"),
        substring("full_name", 1, 3).alias("prefix"),
        ltrim("full_name").alias("left_trimmed"),
        concat_text("full_name", lit(" - "), "age").alias("name_age"),
        upper(replace_ignore_case(trim("city"), long_city, short_city)).alias(
            "city_normal"
        ),
    )


def order_recency(sources: Sources) -> DataFrame:
    """Return order lines with customer, phone and product, labelled recent or old as of the latest snapshot."""
    customers = sources.newest(
        "src_customers", "customer_id", "company_name", "phone"
    ).selectExpr(
        "customer_id",
        "upper(company_name) AS customer_name",
        f"coalesce(phone, '{NO_PHONE}') AS phone",
    )
    age_days = datediff("snapshot_date", to_date("order_date"))
    orders = sources.newest(
        "src_orders", "order_id", "customer_id", "order_date", "snapshot_date"
    ).select(
        "order_id",
        "customer_id",
        when(age_days < RECENT_DAYS, RECENT).otherwise(OLD).alias("status"),
    )
    return (
        sources.newest("src_order_details", "order_id", "product_id")
        .join(
            sources.newest("src_products", "product_id", "product_name"), "product_id"
        )
        .join(orders.join(customers, "customer_id"), "order_id")
        .select(
            "order_id", "product_id", "customer_name", "phone", "product_name", "status"
        )
    )


def create_recency_table(sources: Sources, database: str) -> str:
    """Save :func:`order_recency` as a new table and return its name. Fails if the table exists."""
    table = f"{database}.order_recency"
    order_recency(sources).write.saveAsTable(
        table, format="parquet", mode="errorifexists"
    )
    return table


def create_old_orders_view(spark: SparkSession, database: str) -> str:
    """Create or replace the view of old order lines in the recency table and return its name."""
    view = f"{database}.old_orders"
    spark.sql(
        f"""CREATE OR REPLACE VIEW {view} AS
        SELECT customer_name, product_name, status FROM {database}.order_recency WHERE status = '{OLD}'"""
    )
    return view


def clean_customer_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write normalised retail customers to a keyed table created from the query's schema, and return the table."""
    cleaned = normalise_customers(Sources(spark, source_dir).table("retail_customers"))
    table = f"{scratch_database(spark)}.clean_customers"
    create_keyed_table(spark, table, cleaned.schema, ["retail_id"])
    insert_by_name(cleaned, table)
    return spark.table(table)


def order_recency_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create and return the table of order lines labelled recent or old."""
    return spark.table(
        create_recency_table(Sources(spark, source_dir), scratch_database(spark))
    )


def old_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the recency table and return its old order lines through a view."""
    database = scratch_database(spark)
    create_recency_table(Sources(spark, source_dir), database)
    return spark.table(create_old_orders_view(spark, database))


def append_contact_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers, suppliers and retail customers into one contact table; omitted columns get their defaults."""
    sources = Sources(spark, source_dir)
    table = f"{scratch_database(spark)}.contact_directory"
    spark.sql(f"""CREATE TABLE {table} (
            kind STRING DEFAULT 'customer', source_id STRING, company_name STRING, contact_name STRING,
            city STRING, phone STRING DEFAULT '{NO_PHONE}', age INT
        ) USING parquet""")
    company_columns = ("company_name", "contact_name", "city", "phone")
    customers, suppliers = map(
        sources.newest_with_repeats, ("src_customers", "src_suppliers")
    )
    retail = sources.table("retail_customers")
    for contacts in (
        customers.selectExpr("customer_id AS source_id", *company_columns),
        suppliers.selectExpr(
            "supplier_id AS source_id", *company_columns, "'supplier' AS kind"
        ),
        retail.selectExpr(
            "retail_id AS source_id",
            "full_name AS contact_name",
            "age",
            "city",
            "'retail' AS kind",
        ),
    ):
        insert_by_name(contacts, table)
    return spark.table(table)
