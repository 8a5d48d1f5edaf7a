"""Tables maintained from the stream of retail desk calls, which can be late, out of order or duplicated.

Late calls must never be dropped, so neither job uses a watermark.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, to_date
from pyspark.sql.streaming import DataStreamWriter

from starmart.maintenance.retail_desk import (
    CALL_ORDER,
    CUSTOMER_ATTRIBUTES,
    validate_sales,
)
from starmart.maintenance.tables import RETAIL_CUSTOMERS, create_warehouse_with_table
from starmart.session import checkpoint_and_measure, run_concurrently
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse
from starmart.streaming.ingest import (
    split_unordered,
    replay_deliveries,
    build_audited_writer,
)

# Customers are hash-partitioned into shards by id, so a micro-batch reads and rewrites only the affected shards.
NUM_SHARDS = 16

_CALL_STRUCT = "STRUCT<called_at: TIMESTAMP_NTZ, call_id: BIGINT, full_name: STRING, age: INT, city: STRING>"

# is_original flags customers that existed before any call. add_customer calls have no effect on them.
LIVE_CUSTOMERS = Table(
    "retail",
    "live_customers",
    f"{RETAIL_CUSTOMERS.columns}, is_original BOOLEAN NOT NULL, shard INT NOT NULL",
    {"is_original": "true"},
    partition_by="shard",
)
DECISIVE_CALLS = Table(
    "retail",
    "decisive_calls",
    f"retail_id BIGINT NOT NULL, first_add {_CALL_STRUCT}, last_update {_CALL_STRUCT}, shard INT NOT NULL",
    partition_by="shard",
)
COUNTED_CALLS = Table(
    "retail",
    "counted_calls",
    """call_id BIGINT NOT NULL, sale_day DATE NOT NULL, is_posted BOOLEAN NOT NULL, detail_count INT,
    total DECIMAL(10,2)""",
)
DAILY_SALES = Table(
    "retail",
    "daily_sales",
    """sale_day DATE NOT NULL, posted_calls BIGINT, refused_calls BIGINT, detail_count BIGINT,
    total_amount DECIMAL(38,2)""",
)


def add_shard_column(rows: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Add a ``shard`` column by hashing the customer id. A table and its stream must use the same shard count."""
    return rows.withColumn("shard", expr(f"pmod(hash(retail_id), {shards})"))


def decisive_calls(calls: DataFrame) -> DataFrame:
    """Return each customer's ``first_add`` and ``last_update``, the only calls that can affect the final row.

    Min and max are unaffected by arrival order and duplicates, and they support map-side partial aggregation.
    """
    call_struct = f"struct({', '.join(CALL_ORDER + CUSTOMER_ATTRIBUTES)})"
    customer_calls = calls.filter(
        "retail_id IS NOT NULL AND procedure_name IN ('add_customer', 'update_customer')"
    )
    return customer_calls.groupBy("retail_id").agg(
        expr(
            f"min(IF(procedure_name = 'add_customer', {call_struct}, NULL)) AS first_add"
        ),
        expr(
            f"max(IF(procedure_name = 'update_customer', {call_struct}, NULL)) AS last_update"
        ),
    )


def upsert_customers(run: Run, calls: DataFrame, shards: int = NUM_SHARDS) -> None:
    """Upsert the customers whose first add or last update changed. An update made before the add has no effect.

    These calls are stored in a table rather than in streaming state, which would grow without bound on the
    executors. That table and the customer table are committed atomically.
    """
    warehouse = run.warehouse
    incoming_df, batch_metrics = checkpoint_and_measure(
        add_shard_column(decisive_calls(calls), shards),
        shards=_collect_shards_expr("true"),
    )
    shard_filter = col("shard").isin(*json.loads(batch_metrics["shards"]))
    state_df = (
        warehouse.read(DECISIVE_CALLS)
        .filter(shard_filter)
        .drop("shard")
        .toDF("retail_id", "old_add", "old_update")
    )
    existing_df = (
        warehouse.read(LIVE_CUSTOMERS)
        .filter(shard_filter)
        .select("retail_id", "is_original", "call_id")
    )
    merged_df = incoming_df.join(state_df, "retail_id", "left").withColumns(
        {
            "first_add": least("first_add", "old_add"),
            "last_update": greatest("last_update", "old_update"),
        }
    )
    changed_calls = merged_df.filter(
        "first_add IS DISTINCT FROM old_add OR last_update IS DISTINCT FROM old_update"
    )
    resolved_df = changed_calls.join(existing_df, "retail_id", "left").selectExpr(
        *DECISIVE_CALLS.schema.names,
        "is_original IS NULL AS is_new",
        "is_original IS TRUE AS is_original",
        """CASE WHEN is_original THEN last_update
                WHEN first_add IS NOT NULL THEN greatest(first_add, last_update) END AS decisive""",
        "decisive IS NOT NULL AND decisive.call_id IS DISTINCT FROM call_id AS takes_effect",
    )
    changes_df, metrics = checkpoint_and_measure(
        resolved_df,
        new="count_if(takes_effect AND is_new)",
        modified="count_if(takes_effect AND NOT is_new)",
        call_shards=_collect_shards_expr("true"),
        customer_shards=_collect_shards_expr("takes_effect"),
    )
    customers_df = changes_df.filter("takes_effect").select("*", "decisive.*")
    run_concurrently(
        warehouse.spark,
        lambda: run.upsert(
            DECISIVE_CALLS,
            json.loads(metrics["call_shards"]),
            changes_df,
            ["retail_id"],
        ),
        lambda: run.upsert(
            LIVE_CUSTOMERS,
            json.loads(metrics["customer_shards"]),
            customers_df,
            ["retail_id"],
        ),
    )
    run.count_changes(metrics["new"], metrics["modified"])


def customer_calls_writer(
    calls: DataFrame, warehouse: Warehouse, shards: int = NUM_SHARDS
) -> DataStreamWriter:
    """Build a writer that maintains the customer table as if all calls had been applied in event-time order."""
    return build_audited_writer(
        calls,
        warehouse,
        "stream_customer_calls",
        partial(upsert_customers, shards=shards),
    )


def add_to_daily_sales(run: Run, calls: DataFrame) -> None:
    """Deduplicate ``post_sale`` calls and add the new ones to the daily totals.

    Processed call ids are stored in a table rather than in streaming state, which would grow without
    bound on the executors. That table and the totals are committed atomically.
    """
    warehouse = run.warehouse
    incoming_df = validate_sales(calls).selectExpr(
        "call_id",
        "to_date(called_at) AS sale_day",
        "reason IS NULL AS is_posted",
        "detail_count",
        "total",
    )
    # A redelivered call keeps its original date, so Parquet statistics can be used to skip files for other dates.
    date_bounds = (
        calls.select(agg_func(to_date("called_at"))).scalar()
        for agg_func in (F.min, F.max)
    )
    processed_df = warehouse.read(COUNTED_CALLS).filter(
        col("sale_day").between(*date_bounds)
    )
    new_calls = incoming_df.distinct().join(processed_df, "call_id", "left_anti")
    run.count_changes(run.append(COUNTED_CALLS, new_calls))
    increments_df = run.written(COUNTED_CALLS).selectExpr(
        "sale_day",
        "int(is_posted) AS posted_calls",
        "int(NOT is_posted) AS refused_calls",
        "IF(is_posted, detail_count, 0) AS detail_count",
        "IF(is_posted, coalesce(total, 0), 0) AS total_amount",
    )
    sales_by_day = (
        warehouse.read(DAILY_SALES).unionByName(increments_df).groupBy("sale_day")
    )
    run.replace(
        DAILY_SALES,
        sales_by_day.agg(
            *(F.sum(name).alias(name) for name in increments_df.columns[1:])
        ),
    )


def daily_sales_writer(calls: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer for daily totals of posted and refused sales that includes late calls and drops duplicates."""
    return build_audited_writer(
        calls, warehouse, "stream_daily_posted_sales", add_to_daily_sales
    )


def stream_customer_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all calls out of order, with one restart midway, and return the retail customers."""
    sources = Sources(spark, source_dir)
    warehouse = create_warehouse_with_table(
        LIVE_CUSTOMERS, add_shard_column(sources.table("retail_customers"))
    )
    deliveries = split_unordered(sources.table("procedure_calls"))
    replay_deliveries(
        "procedure_calls",
        deliveries,
        lambda calls: customer_calls_writer(calls, warehouse),
    )
    return warehouse.read(LIVE_CUSTOMERS).drop("is_original", "shard")


def stream_daily_posted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all calls out of order, with one restart midway, and return the daily totals."""
    warehouse = Warehouse.scratch(spark)
    deliveries = split_unordered(Sources(spark, source_dir).table("procedure_calls"))
    replay_deliveries(
        "procedure_calls",
        deliveries,
        lambda calls: daily_sales_writer(calls, warehouse),
    )
    return warehouse.read(DAILY_SALES)


def _collect_shards_expr(condition: str) -> str:
    """Build a SQL aggregate of the shards of matching rows, as JSON because observations return only scalar values."""
    return f"to_json(collect_set(IF({condition}, shard, NULL)))"
