"""Sequential surrogate keys without a global window.

A row's key is the row count of all preceding partitions plus its position within its own. Only one count per
partition is collected, and no rows are shuffled. Positions come from a checkpoint, whose partitioning and row order
are fixed in shared storage, so a task retried after an executor failure produces the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from starmart.session import checkpoint

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"


def assign_sequential_keys(rows: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Add a gapless ``key`` column starting at ``after + 1``, in stored row order.

    ``rows`` must be a checkpoint, or be derived from one using only filters, projections or explodes.
    """
    row_counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=after + 1,
    )
    offsets_sql = f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)"
    return rows.withColumn(
        key, expr(f"{offsets_sql}[spark_partition_id()] + {_PARTITION_ROW_INDEX_SQL}")
    )


def number_in_order(
    rows: DataFrame, key: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add a gapless ``key`` column starting at ``after + 1``, sorted by ``order``, which must be a total order.

    The result matches a global ``row_number`` regardless of input partitioning, and stays sorted when written. Range
    partitioning uses all ``order`` columns, so a hot value in the leading column is spread over many partitions.
    """
    return assign_sequential_keys(checkpoint(rows.orderBy(*order)), key, after)


def highest_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if there is none."""
    return rows.agg(F.max(key)).first()[0] or 0
