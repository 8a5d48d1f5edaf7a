"""Retail customer reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    grouping,
    isnull,
    left,
    lit,
    reverse,
    right,
    rtrim,
)

from starmart.functions.text import (
    concat_text,
    equals_any,
    like_ignore_case,
    position_ignore_case,
)
from starmart.operators.keys import number_in_order
from starmart.operators.relational import label_matches
from starmart.session import write_and_reread
from starmart.sources.snapshots import Sources

NAME_PATTERNS = ("A%", "%er%", "%r", "_el%")


def filter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment customers by city and age, returning one row per customer and matching segment."""
    segments = {
        "in_city": equals_any("city", "Valdorín"),
        "elsewhere": ~equals_any("city", "Valdorín"),
        "no_city": isnull("city"),
        "thirty_plus": col("age") >= 30,
        "young_in_cities": col("age").between(20, 35)
        & equals_any("city", "Valdorín", "Quilmora"),
    }
    return label_matches(
        _read_customers(spark, source_dir), "segment", segments
    ).selectExpr(
        "segment",
        "retail_id",
        "upper(full_name) AS customer",
        "age",
        "coalesce(upper(city), 'DESCONOCIDO') AS city",
    )


def search_customers(
    spark: SparkSession, source_dir: str, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Return one row per ``LIKE`` pattern and customer whose name matches it case-insensitively."""
    conditions = {
        pattern: like_ignore_case("full_name", pattern) for pattern in patterns
    }
    matched_df = label_matches(
        _read_customers(spark, source_dir), "name_pattern", conditions
    )
    return matched_df.select("name_pattern", "retail_id", "full_name")


def sort_customers_by_age(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write customers by descending age and return them with their sort position. File names preserve the order."""
    customers_df = _read_customers(spark, source_dir).selectExpr(
        "retail_id", "upper(full_name) AS customer", "age", "upper(city) AS city"
    )
    numbered_df = number_in_order(
        customers_df, "sort_position", [desc_nulls_last("age"), "retail_id"]
    )
    return write_and_reread(
        numbered_df.select("retail_id", "sort_position", "customer", "age", "city"),
        folder,
    )


def customer_text_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive labels, substrings, match positions and codes from each customer's name, city and age."""
    return _read_customers(spark, source_dir).select(
        "retail_id",
        concat_text("full_name", lit(" ("), "city", lit(")")).alias("label"),
        left("full_name", lit(3)).alias("initials"),
        right("full_name", lit(3)).alias("ending"),
        rtrim("full_name").alias("right_trimmed"),
        position_ignore_case("full_name", "er").alias("er_position"),
        reverse("full_name").alias("reversed_name"),
        concat_ws("-", "city", "age").alias("code"),
    )


def retail_customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer counts and age statistics per city (ignoring case and trailing spaces), plus a grand total."""
    customers_df = _read_customers(spark, source_dir).selectExpr(
        "upper(rtrim(city)) AS city", "age"
    )
    return customers_df.rollup("city").agg(
        (grouping("city") == 1).alias("is_total"),
        count("*").alias("customers"),
        count("age").alias("known_ages"),
        avg("age").alias("average_age"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
    )


def _read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).table("retail_customers")
