"""Streaming versions of the landing, dimension and fact loads. They share their logic with the batch jobs.

Each ``*_writer`` function returns a configured writer; the caller sets a trigger and starts it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.plans import landing, staging
from starmart.plans.dimensions import (
    CUSTOMER,
    Dimension,
    backfill_dimensions,
    merge_snapshots,
)
from starmart.plans.facts import append_facts, facts_with_natural_ids
from starmart.sources.snapshots import Sources, list_snapshot_dates, filter_snapshot
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse
from starmart.streaming.ingest import (
    build_foreach_batch_writer,
    split_unordered,
    split_by_snapshot_date,
    replay_deliveries,
    build_audited_writer,
)

# A micro-batch is not a full snapshot, so streamed orders use a separate table that retains snapshot_date.
STREAMED_ORDERS = Table(
    "landing",
    "streamed_orders",
    f"{landing.ORDERS.table.columns}, snapshot_date DATE NOT NULL",
)


def order_landing_writer(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends each incoming order row to the landing table exactly once."""

    def append_batch(run: Run, batch_df: DataFrame) -> None:
        run.count(run.append(STREAMED_ORDERS, batch_df))

    return build_audited_writer(orders, warehouse, "stream_land_orders", append_batch)


def dimension_writer(
    snapshots: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataStreamWriter:
    """Build a writer that merges incoming snapshot rows into a dimension.

    Snapshot dates must be non-decreasing, but a micro-batch may contain a partial snapshot or several snapshots.
    """

    def merge_batch(run: Run, batch_df: DataFrame) -> None:
        merge_snapshots(run, dimension, dimension.fit(dimension.stage.clean(batch_df)))

    return build_audited_writer(
        snapshots, warehouse, f"stream_dim_{dimension.name}", merge_batch
    )


def fact_writer(
    lines: DataFrame, warehouse: Warehouse, source_dir: str
) -> DataStreamWriter:
    """Build a writer that stages each incoming order line snapshot with that day's orders and appends its facts.

    Each snapshot in a micro-batch gets its own run, which is skipped on replay, so the result does not depend on
    restarts or on the number of snapshots per micro-batch. If a later micro-batch contains more rows of a snapshot,
    they get a separate run: lines at or below the current high-water mark are rejected as late, as in any other
    run, and the rest are loaded.
    """
    job = "stream_fact_sales"
    staging_table = staging.SALES.table

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for snapshot_date in list_snapshot_dates(batch_df):
            last_outcome = warehouse.audit.latest(job, snapshot_date)
            if last_outcome and last_outcome.stream_batch == batch_id:
                continue
            orders = filter_snapshot(
                Sources(warehouse.spark, source_dir).table("src_orders"), snapshot_date
            )
            with warehouse.run(job, snapshot_date, batch_id) as run:
                if not last_outcome or warehouse.audit.emptied_since(
                    staging_table, last_outcome
                ):
                    run.truncate(staging_table)
                run.append(
                    staging_table,
                    staging.screen_sales(
                        orders, filter_snapshot(batch_df, snapshot_date)
                    ),
                )
                append_facts(run, run.written(staging_table))

    return build_foreach_batch_writer(lines, warehouse, job, process_batch)


def stream_land_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all order rows, with one restart midway, and return the landing table."""
    warehouse = Warehouse.scratch(spark)
    deliveries = split_unordered(Sources(spark, source_dir).table("src_orders"))
    replay_deliveries(
        "src_orders", deliveries, lambda orders: order_landing_writer(orders, warehouse)
    )
    return warehouse.read(STREAMED_ORDERS, stamped=True).drop("etl_load")


def stream_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all customer snapshots, with one restart midway, and return the customer dimension."""
    warehouse = Warehouse.scratch(spark)
    deliveries = split_by_snapshot_date(Sources(spark, source_dir), "src_customers")
    replay_deliveries(
        "src_customers",
        deliveries,
        lambda snapshots: dimension_writer(snapshots, warehouse, CUSTOMER),
    )
    return warehouse.read(CUSTOMER.table)


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all order line snapshots against static dimensions, with one restart midway, and return the fact table."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_dimensions(warehouse, sources, date.today())
    deliveries = split_by_snapshot_date(sources, "src_order_details")
    replay_deliveries(
        "src_order_details",
        deliveries,
        lambda lines: fact_writer(lines, warehouse, source_dir),
    )
    return facts_with_natural_ids(warehouse)
