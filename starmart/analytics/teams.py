"""The employee reporting hierarchy and sales rolled up by team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.hierarchy import roll_up
from starmart.plans.staging import read_latest_sales
from starmart.sources.snapshots import Sources


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's root manager, depth and subordinate count. Root and depth are null in a cycle."""
    hierarchy = roll_up(
        _read_latest_employees(Sources(spark, source_dir)),
        "employee_id",
        "reports_to",
        ["people"],
    )
    return hierarchy.selectExpr(
        "employee_id", "top_id", "depth", "total_people - 1 AS people_below"
    )


def team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's own sales, plus the size and sales of their team (them and all subordinates)."""
    sources = Sources(spark, source_dir)
    sales_by_employee = (
        read_latest_sales(sources)
        .groupBy("employee_id")
        .agg(F.sum("amount").alias("sold"))
    )
    employees = (
        _read_latest_employees(sources)
        .join(sales_by_employee, "employee_id", "left")
        .selectExpr("*", "CAST(coalesce(sold, 0) AS DECIMAL(38,2)) AS amount")
    )
    return roll_up(
        employees, "employee_id", "reports_to", ["people", "amount"]
    ).selectExpr(
        "employee_id",
        "total_people AS team_size",
        "amount AS own_amount",
        "total_amount AS team_amount",
    )


def _read_latest_employees(sources: Sources) -> DataFrame:
    return sources.newest("src_employees", "employee_id", "reports_to").selectExpr(
        "*", "1L AS people"
    )
