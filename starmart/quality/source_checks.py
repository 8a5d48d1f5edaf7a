"""Data quality checks on source snapshots. Each returns the violating rows or keys, so an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from starmart.operators.constraints import (
    find_rule_violations,
    find_column_violations,
    first_violated_rule,
    find_key_violations,
    find_orphan_keys,
)
from starmart.operators.differences import diff_snapshots
from starmart.operators.joins import lookup
from starmart.operators.relational import union_all
from starmart.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from starmart.sources.snapshots import Sources

# Columns that must be non-null for a row to be loaded into the star schema.
REQUIRED_COLUMNS = {
    "src_orders": ("customer_id", "employee_id", "order_date", "ship_via")
}

# Maximum string lengths in the warehouse, in code points.
TEXT_WIDTHS = {
    "src_customers": {
        "company_name": 40,
        "contact_name": 30,
        "contact_title": 30,
        "address": 60,
        "city": 15,
        "region": 15,
        "postal_code": 10,
        "country": 15,
    },
    "src_orders": {
        "ship_name": 40,
        "ship_address": 60,
        "ship_city": 15,
        "ship_region": 15,
        "ship_postal_code": 10,
        "ship_country": 15,
    },
}

# The fact table's value rules, applied to unrounded source values. Spark treats NaN as greater than any number.
LINE_RULES = {
    "quantity_positive": "quantity > 0",
    "price_positive": "unit_price > 0",
    "discount_range": "discount BETWEEN 0 AND 1",
}


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find nulls in required columns and strings over the maximum length in all customer and order snapshots."""
    sources = Sources(spark, source_dir)
    id_columns = ["table_name", "snapshot_date", "row_id"]

    def find_violations(table_name: str) -> DataFrame:
        rows = sources.table(table_name).withColumns(
            {"table_name": lit(table_name), "row_id": _concat_primary_key(table_name)}
        )
        return find_column_violations(
            rows,
            id_columns,
            REQUIRED_COLUMNS.get(table_name, ()),
            TEXT_WIDTHS[table_name],
        )

    return union_all(map(find_violations, TEXT_WIDTHS)).distinct()


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate primary keys within each snapshot of the eight order-entry tables."""
    sources = Sources(spark, source_dir)
    return union_all(
        find_key_violations(
            sources.table(table_name), ["snapshot_date", *key_columns]
        ).select(
            lit(table_name).alias("table_name"),
            "snapshot_date",
            _concat_primary_key(table_name).alias("key_text"),
            "copies",
        )
        for table_name, key_columns in PRIMARY_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values with no parent in the same snapshot, and count the orphan rows for each."""
    sources = Sources(spark, source_dir)

    def find_orphans(child_table: str, column: str, parent_table: str) -> DataFrame:
        rows = (
            sources.table(child_table)
            .select(
                *dict.fromkeys([*PRIMARY_KEYS[child_table], column]), "snapshot_date"
            )
            .distinct()
        )
        parent_key = [*PRIMARY_KEYS[parent_table], "snapshot_date"]
        return find_orphan_keys(
            rows, [column, "snapshot_date"], sources.table(parent_table), parent_key
        ).selectExpr(
            f"'{child_table}' AS table_name",
            f"'{column}' AS column_name",
            "snapshot_date",
            f"string({column}) AS missing_id",
            "orphan_rows",
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def check_sales_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order lines in any snapshot that violate the fact table's quantity, price or discount rules."""
    violations = find_rule_violations(
        Sources(spark, source_dir).table("src_order_details"), LINE_RULES
    )
    columns = (
        "snapshot_date",
        "order_id",
        "product_id",
        "rule_name",
        "quantity",
        "unit_price",
        "discount",
    )
    return violations.select(*columns).distinct()


def unlanded_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that landing drops from each snapshot, and report whether the category or supplier is missing."""
    sources = Sources(spark, source_dir)
    products = sources.table("src_products")
    for parent_table, key in (
        ("src_categories", "category_id"),
        ("src_suppliers", "supplier_id"),
    ):
        parent_keys = (
            sources.table(parent_table)
            .select(key, "snapshot_date")
            .distinct()
            .selectExpr("*", f"true AS has_{key}")
        )
        products = lookup(products, parent_keys, [key, "snapshot_date"])
    reason = first_violated_rule(
        {"category": "has_category_id", "supplier": "has_supplier_id"}
    )
    validated = products.select(
        "snapshot_date", "product_id", "product_name", reason.alias("reason")
    )
    return validated.filter("reason IS NOT NULL").distinct()


def diff_order_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between consecutive snapshots."""
    sources = Sources(spark, source_dir)
    return diff_snapshots(
        sources.table("src_orders"), "order_id", sources.snapshot_dates("src_orders")
    )


def _concat_primary_key(table: str) -> Column:
    return concat_ws("/", *PRIMARY_KEYS[table])
