"""Small relational building blocks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def label_matches(
    rows: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and matching condition, with its name in ``label_col``. Uses a single scan."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return rows.withColumn(label_col, explode(labels)).filter(
        col(label_col).isNotNull()
    )


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in the column ``place``.

    Spark applies the limit map-side before the shuffle, so a hot group is never sent in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(rows, group_by, order_by, 1).drop("place")
