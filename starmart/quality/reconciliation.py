"""Reports on rejected and late-arriving sales, and reconciliation between the staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, when

from starmart.functions.dates import month_start
from starmart.functions.money import total
from starmart.operators.constraints import first_violated_rule
from starmart.plans import staging
from starmart.plans.facts import (
    FACT_SALES,
    KEY_RULES,
    LINE_KEY,
    ORDER_MONTH,
    VALUE_RULES,
    DimensionFrames,
    resolve_order_keys,
    resolve_product_keys,
)
from starmart.plans.mart import build_incremental_warehouse
from starmart.plans.star import derived_dimensions
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

SALES_QUARANTINE = Table(
    "mart",
    "sales_quarantine",
    """order_id BIGINT NOT NULL, product_id BIGINT NOT NULL, unit_price DECIMAL(19,4), quantity SMALLINT,
    discount FLOAT, customer_id STRING, employee_id BIGINT, ship_via BIGINT, order_date TIMESTAMP_NTZ,
    reason STRING NOT NULL""",
)


def quarantine_lines(
    run: Run, orders: DataFrame, lines: DataFrame, dimensions: DimensionFrames
) -> None:
    """Quarantine lines rejected by staging or a full fact load, with their source values and first violated rule.

    Order-level dimension keys are looked up once per order; lines only carry a flag for whether each key matched.
    """
    key_columns = ("customer_key", "employee_key", "shipper_key", "order_date_key")
    headers = orders.selectExpr(
        "order_id", "customer_id", "employee_id", "ship_via AS shipper_id", "order_date"
    )
    with_keys = resolve_order_keys(headers, dimensions).withColumnRenamed(
        "shipper_id", "ship_via"
    )
    with_match_flags = with_keys.withColumns(
        {key: when(col(key).isNotNull(), True) for key in key_columns}
    )
    priced = staging.build_priced_lines(
        with_match_flags, lines, ("order_day", *key_columns)
    )
    validated = priced.withColumn(
        "reason",
        coalesce(
            first_violated_rule(staging.SALES_RULES), first_violated_rule(VALUE_RULES)
        ),
    )
    resolved = resolve_product_keys(validated, dimensions)
    rejected = resolved.withColumn(
        "reason", coalesce("reason", first_violated_rule(KEY_RULES))
    ).filter("reason IS NOT NULL")
    quarantine_rows = rejected.selectExpr(
        "order_number AS order_id",
        "product_id",
        "source_price AS unit_price",
        "units AS quantity",
        "source_discount AS discount",
        "customer_id",
        "employee_id",
        "shipper_id AS ship_via",
        "order_date",
        "reason",
    )
    run.count(run.replace(SALES_QUARANTINE, quarantine_rows))


def late_lines(warehouse: Warehouse) -> DataFrame:
    """Return lines rejected by the fact loads because they first arrived dated on or before the high-water mark."""
    late_rejects = warehouse.read_rejects(FACT_SALES).filter("reason = 'late'")
    days_behind_expr = "datediff(high_water_day, to_date(order_date)) AS days_behind"
    return late_rejects.selectExpr(
        *LINE_KEY,
        "to_date(etl_load) AS seen_on",
        "high_water_day",
        "order_date",
        days_behind_expr,
        "amount",
    )


def build_monthly_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Compare line counts and amounts in the sales staging and fact tables by order month (staged minus fact).

    Differences come from late, rejected, corrected and deleted lines, and from rounding: staging rounds the amount,
    whereas the fact table rounds price and discount.
    """
    staged_totals = (
        warehouse.read(staging.SALES.table)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(count("*").alias("staged_lines"), total("amount").alias("staged_amount"))
    )
    fact_totals = (
        warehouse.read(FACT_SALES)
        .groupBy(expr(ORDER_MONTH).alias("order_month"))
        .agg(
            count("*").alias("fact_lines"),
            total("extended_amount").alias("fact_amount"),
        )
    )
    measures = ("staged_lines", "staged_amount", "fact_lines", "fact_amount")
    joined = staged_totals.join(fact_totals, "order_month", "full").selectExpr(
        "order_month", *(f"coalesce({name}, 0) AS {name}" for name in measures)
    )
    return joined.selectExpr(
        "*",
        "staged_lines - fact_lines AS line_difference",
        "staged_amount - fact_amount AS amount_difference",
    )


def rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines in the latest snapshot that a full fact load rejects, with the rejection reason."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    orders = sources.newest_with_repeats("src_orders")
    lines = sources.newest_with_repeats("src_order_details")
    with warehouse.run("quarantine_sales") as run:
        quarantine_lines(run, orders, lines, derived_dimensions(sources))
    return warehouse.read(SALES_QUARANTINE).select("order_id", "product_id", "reason")


def late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental loads, then return the lines rejected as late-arriving."""
    return late_lines(build_incremental_warehouse(Sources(spark, source_dir)))


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental loads, then reconcile the stored staging and fact tables by month."""
    return build_monthly_reconciliation(
        build_incremental_warehouse(Sources(spark, source_dir))
    )
