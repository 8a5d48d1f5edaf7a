"""A small star schema built from a second order source, whose tables follow the TPC-H schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starmart.operators.calendar import build_calendar
from starmart.operators.constraints import satisfies_all_rules
from starmart.operators.keys import number_in_order
from starmart.reports.sales import rolled_up_measures
from starmart.session import run_concurrently
from starmart.sources.snapshots import Sources

# The source columns are doubles. The rules accept values that round to 1..32767 units and a discount of 0..1, and
# compare the raw columns to allow predicate pushdown. Spark orders NaN above all other doubles, so NaN is rejected.
LINE_RULES = {
    "quantity": "l_quantity >= 0.5D AND l_quantity < 32767.5D",
    "discount": "l_discount > -0.005D AND l_discount < 1.005D",
}
PRICE_RULE = "unit_price > 0 AND unit_price < 1000000000"

# Casting a double to a decimal involves a string conversion, so skip the cast for whole-percent discounts.
_DISCOUNT_PERCENT = """IF(rint(l_discount * 100) / 100 = l_discount,
    int(rint(l_discount * 100)), int(CAST(l_discount AS DECIMAL(3,2)) * 100))"""


def star_from_shared_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer, product and calendar dimensions and report net sales by year and product category."""
    sources = Sources(spark, source_dir)
    source_customers = sources.table("customer").selectExpr(
        "c_custkey AS customer_id", "c_name AS company_name"
    )
    source_products = sources.table("part").selectExpr(
        "p_partkey AS product_id",
        "p_name AS product_name",
        "p_type AS category",
        "try_cast(p_retailprice AS DECIMAL(15,2)) AS unit_price",
    )
    customers, products = run_concurrently(
        spark,
        partial(number_in_order, source_customers, "customer_key", ["customer_id"]),
        partial(number_in_order, source_products, "product_key", ["product_id"]),
    )
    calendar = build_calendar(sources.table("orders"), "o_orderdate")

    orders = sources.table("orders").selectExpr(
        "o_orderkey AS order_number",
        "o_custkey AS customer_id",
        "to_date(o_orderdate) AS date",
    )
    valid_lines = sources.table("lineitem").filter(satisfies_all_rules(LINE_RULES))
    lines = valid_lines.selectExpr(
        "l_orderkey AS order_number",
        "l_partkey AS product_id",
        "int(l_quantity + 0.5D) AS order_qty",
        f"{_DISCOUNT_PERCENT} AS discount_percent",
    )
    # Look up the customer and date keys once per order rather than once per line.
    keyed_orders = orders.join(customers, "customer_id").join(
        calendar.select("date", "date_key"), "date"
    )
    facts = (
        lines.join(
            keyed_orders.select("order_number", "customer_key", "date_key"),
            "order_number",
        )
        .join(
            products.filter(PRICE_RULE).select("product_id", "product_key"),
            "product_id",
        )
        .select(
            "date_key", "customer_key", "product_key", "order_qty", "discount_percent"
        )
    )
    # Each product has a single price, so pre-aggregate its lines as integers and apply the price to the totals.
    product_totals = facts.groupBy(
        expr("int(date_key DIV 10000) AS year"), "product_key"
    ).agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum(expr("order_qty * (100 - discount_percent)")).alias("paid_percent"),
    )
    enriched_df = product_totals.join(
        products.select("product_key", "category", "unit_price"), "product_key"
    )
    net_amount = expr(
        "CAST(paid_percent * (CAST(unit_price AS DECIMAL(11,2)) * 0.01) AS DECIMAL(38,4))"
    )
    return (
        enriched_df.withColumn("net_amount", net_amount)
        .groupBy("year", "category")
        .agg(*rolled_up_measures())
    )
