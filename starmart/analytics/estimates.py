"""Approximate distinct counts and percentiles using sketches, which merge map-side and so tolerate skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from starmart.functions.money import total
from starmart.operators.joins import lookup
from starmart.plans.staging import read_latest_sales
from starmart.session import checkpoint
from starmart.sources.snapshots import Sources

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Number of quantile steps used to break ties between amounts that are equal as doubles.
_TIE_BREAK_STEPS = 250


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per month, year and all time, by shipping country and overall.

    Orders are aggregated into one HyperLogLog sketch per month and country; coarser levels merge those sketches.
    """
    orders = Sources(spark, source_dir).newest(
        "src_orders", "order_id", "customer_id", "order_date", "ship_country"
    )
    monthly_sketches = (
        orders.filter(
            "customer_id IS NOT NULL AND order_date IS NOT NULL AND ship_country IS NOT NULL"
        ).groupBy(
            year("order_date").alias("year"),
            month("order_date").alias("month"),
            "ship_country",
        )
        # Hash the ID first because the sketch ignores empty strings.
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    periods = (["year", "month"], ["year"], [])
    grouping_sets = [
        period + country for period in periods for country in (["ship_country"], [])
    ]
    return monthly_sketches.groupingSets(
        grouping_sets, "year", "month", "ship_country"
    ).agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
    )


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and shipper."""
    sales = read_latest_sales(Sources(spark, source_dir))
    orders = sales.groupBy(
        year("order_date").alias("year"), "shipper_id", "order_number"
    ).agg(total("amount", scale=2).alias("value"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = checkpoint(orders.drop("order_number"))
    return amount_percentiles(
        order_values, ["year", "shipper_id"], quantiles
    ).withColumnRenamed("count", "order_count")


def amount_percentiles(
    rows: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` and approximate quantiles of ``value`` per group, each an input value exact to the cent.

    Sketches operate on doubles, which lose precision on large amounts. The first pass therefore only finds the double
    at the target rank, and a second pass ranks the amounts that round to that double by their offset from it in cents.
    """
    double_value = col("value").cast("double")
    approx_thresholds = percentile_approx(
        double_value, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    quantile_grid = expr(
        f"array({', '.join(f'{step / _TIE_BREAK_STEPS}D' for step in range(_TIE_BREAK_STEPS + 1))})"
    )

    def refine_percentile(threshold: Column, quantile: float) -> Column:
        is_tied = double_value == threshold
        base = threshold.cast("decimal(36,2)")
        cents = when(
            is_tied,
            (
                (col("value").cast("decimal(36,2)") - base).cast("decimal(18,2)") * 100
            ).cast("long"),
        )
        tie_quantile = (
            quantile * count("*") - count_if(double_value < threshold)
        ) / count_if(is_tied)
        step = least(
            greatest(floor(tie_quantile * _TIE_BREAK_STEPS), lit(0)),
            lit(_TIE_BREAK_STEPS),
        ).cast("int")
        offset = percentile_approx(cents, quantile_grid, PERCENTILE_ACCURACY)[step]
        return (F.max(base) + offset * expr("0.01BD")).cast("decimal(38,2)")

    with_thresholds = lookup(
        rows,
        rows.groupBy(*group_cols).agg(approx_thresholds.alias("thresholds")),
        group_cols,
    )
    return with_thresholds.groupBy(*group_cols).agg(
        count("*").alias("count"),
        *(
            refine_percentile(col("thresholds")[i], quantile).alias(name)
            for i, (name, quantile) in enumerate(quantiles.items())
        ),
    )
