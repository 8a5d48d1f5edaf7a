"""Market basket analysis and per-product sales forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.operators.baskets import frequent_pairs
from starmart.plans.staging import read_latest_sales
from starmart.session import checkpoint_and_measure
from starmart.sources.snapshots import Sources


def products_bought_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    order_lines = Sources(spark, source_dir).newest_with_repeats("src_order_details")
    return frequent_pairs(
        order_lines.selectExpr("order_id AS basket", "product_id AS item"), min_orders
    ).toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift")


def linear_forecast(sales: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares trend to each product's monthly sales and extrapolate it by ``months_ahead``.

    All products use the same month range, and months without sales count as 0. Zeros do not affect the two sums
    that determine the fit, so a single aggregation fits every product without materialising a dense time series.
    """
    sales_with_month = sales.selectExpr(
        "product_id",
        "amount",
        "year(order_date) * 12 + month(order_date) - 1 AS month_no",
    )
    product_sums, month_range = checkpoint_and_measure(
        sales_with_month.groupBy("product_id").agg(
            expr("sum(amount) AS total"),
            expr("sum(amount * month_no) AS moment"),
            expr("min(month_no) AS first_month"),
            expr("max(month_no) AS last_month"),
        ),
        first="coalesce(min(first_month), 0)",
        last="coalesce(max(last_month), 0)",
    )
    first_month = month_range["first"]
    last_month = month_range["last"]
    num_months = last_month - first_month + 1
    # Subtract in decimal before casting to double to avoid catastrophic cancellation with large month numbers.
    slope_sql = f"coalesce(try_divide(6 * double(2 * moment - {first_month + last_month} * total), {num_months**3 - num_months}), 0)"
    trends = product_sums.selectExpr(
        "product_id",
        f"{slope_sql} AS monthly_trend",
        f"double(total) / {num_months} AS mean",
        f"explode(sequence({last_month + 1}, {last_month + months_ahead})) AS month_no",
    )
    return trends.selectExpr(
        "product_id",
        "add_months(DATE '0001-01-01', month_no - 12) AS forecast_month",
        "monthly_trend",
        f"mean + monthly_trend * (2 * month_no - {first_month + last_month}) / 2 AS forecast_amount",
    )


def forecast_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's monthly trend and its forecast for the three months after the latest sale."""
    return linear_forecast(read_latest_sales(Sources(spark, source_dir)))
