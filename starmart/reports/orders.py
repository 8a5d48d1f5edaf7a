"""Order reports computed directly from the latest source snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    desc,
    expr,
    floor,
    month,
    quarter,
    row_number,
    to_date,
    try_divide,
    year,
)

from starmart.functions.dates import month_name, weekday_name
from starmart.operators.joins import join_as_of
from starmart.plans.dimensions import CUSTOMER
from starmart.plans.star import derived_dimension
from starmart.sources.snapshots import Sources


def compute_order_amounts(sources: Sources) -> DataFrame:
    """Return the ``amount`` of each order with line items: the exact sum of quantity * price, before discount."""
    lines_df = sources.newest(
        "src_order_details", "order_id", "product_id", "quantity", "unit_price"
    )
    return lines_df.groupBy("order_id").agg(
        expr("CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS amount")
    )


def customer_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order count and the total, average, minimum and maximum order amount for each customer."""
    sources = Sources(spark, source_dir)
    orders_df = sources.newest("src_orders", "order_id", "customer_id").join(
        compute_order_amounts(sources), "order_id", "left"
    )
    return orders_df.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        try_divide(F.sum("amount").cast("double"), count("amount")).alias(
            "average_amount"
        ),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def big_spenders(
    spark: SparkSession, source_dir: str, threshold: int = 5000
) -> DataFrame:
    """Return the customers whose total order amount exceeds ``threshold``."""
    totals_df = customer_order_totals(spark, source_dir).select(
        "customer_id", "total_amount"
    )
    return totals_df.filter(
        col("customer_id").isNotNull() & (col("total_amount") > threshold)
    )


def top_orders(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` orders by amount. Only the top N rows of each partition are ranked globally."""
    sources = Sources(spark, source_dir)
    orders_df = sources.newest("src_orders", "order_id", "customer_id", "order_date")
    sort_cols = (desc("amount"), "order_id")
    top_df = (
        orders_df.join(compute_order_amounts(sources), "order_id")
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def order_date_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's date plus ten days, its date parts and names, and its age as of the latest snapshot.

    The age in years counts year boundaries, so 31 December to 1 January is one year.
    """
    orders_df = Sources(spark, source_dir).newest(
        "src_orders", "order_id", "order_date", "snapshot_date"
    )
    order_date = to_date("order_date")
    return orders_df.select(
        "order_id",
        "order_date",
        expr("order_date + INTERVAL 10 DAYS AS plus_ten_days"),
        quarter(order_date).alias("quarter"),
        month(order_date).alias("month"),
        month_name(order_date).alias("month_name"),
        weekday_name(order_date).alias("weekday_name"),
        datediff("snapshot_date", order_date).alias("days_elapsed"),
        (year("snapshot_date") - year(order_date)).alias("years_elapsed"),
    )


def amount_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's freight rounded to one decimal place, along with its ceiling and floor."""
    return (
        Sources(spark, source_dir)
        .newest("src_orders", "order_id", "freight")
        .withColumns(
            {
                "freight_rounded": F.round("freight", 1).cast("decimal(19,1)"),
                "freight_ceiling": ceil("freight").cast("bigint"),
                "freight_floor": floor("freight").cast("bigint"),
            }
        )
    )


def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to its customer's address as of the order date.

    An order placed on the day of an address change gets the new address.
    """
    sources = Sources(spark, source_dir)
    orders_df = sources.newest("src_orders", "order_id", "customer_id", "order_date")
    address_cols = ["address", "city", "region", "country"]
    versions_df = derived_dimension(sources, CUSTOMER, address_cols)
    return join_as_of(
        orders_df,
        versions_df,
        "customer_id",
        "to_date(order_date)",
        ["start_date", "is_current", *address_cols],
    )
