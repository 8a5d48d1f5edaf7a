"""Failure recovery scenarios: interrupt a load at a critical point, restart it and measure the stored data.

A crash is simulated by leaving the run's audit row incomplete, which is the same state a real crash leaves.
The restart calls the regular entry point on a reopened warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, isnull, lit

from starmart.functions.dates import date_key, date_literal
from starmart.functions.money import total
from starmart.operators.relational import union_all
from starmart.plans import landing, mart, staging
from starmart.plans.dimensions import CALENDAR, DIMENSIONS
from starmart.plans.facts import INITIAL_HIGH_WATERMARK, FACT_SALES, LINE_KEY, ORDER_DAY
from starmart.plans.refresh import (
    drop_derived_layers,
    land_and_stage,
    refresh,
    replay_landing,
)
from starmart.plans.setup import ALL_TABLES, CORE_TABLES
from starmart.session import generate_unique_name, work_folder
from starmart.sources.schemas import ORDER_ENTRY_TABLES
from starmart.sources.snapshots import Sources
from starmart.storage.audit import AUDIT
from starmart.storage.catalog import Catalog
from starmart.storage.warehouse import Warehouse


def resume_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt the last order line landing run after its write but before its audit commit, then rerun twice.

    The uncommitted batch is invisible to staging and all other readers, and the retry lands it under a new run ID.
    Returns the row count and total units of each stored batch, along with its audited row count.
    """
    feed = landing.ORDER_DETAILS
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    days = sources.snapshot_dates(feed.source)
    landing.land_sources(warehouse, sources, days[:-1], [feed])
    if days:
        landing.land_snapshot(warehouse.start(feed.job, days[-1]), sources, feed)

    for _ in range(2):
        warehouse = warehouse.reopened()
        landing.land_sources(warehouse, sources, days, [feed])

    batch_totals = (
        warehouse.read(feed.table, stamped=True)
        .groupBy("etl_load", "etl_execution")
        .agg(count("*").alias("landed_rows"), F.sum("quantity").alias("units"))
    )
    audit_counts = warehouse.audit.table().selectExpr(
        "run_id AS etl_execution", "row_count AS audited_rows"
    )
    return batch_totals.join(audit_counts, "etl_execution").select(
        *batch_totals.columns, "audited_rows"
    )


def resume_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt the last refresh after the customer and employee dimensions commit, then rerun that date twice.

    Returns the :func:`control_totals` of the fully loaded star schema.
    """
    sources = Sources(spark, source_dir)
    location = work_folder(spark)
    prefix = generate_unique_name()
    days = sources.snapshot_dates(*ORDER_ENTRY_TABLES)
    warehouse = refresh(sources, location, days[:-1], prefix)
    if days:
        land_and_stage(warehouse, sources, days[-1])
        customer_job, employee_job, product_job, *_ = mart.build_dimension_jobs(
            days[-1]
        )
        warehouse.run_jobs([customer_job, employee_job])
        warehouse.start(product_job.name, product_job.load_date)

    for _ in range(2):
        warehouse = refresh(sources, location, days[-1:], prefix)
    return control_totals(warehouse)


def catch_up_late_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate late-arriving data: refresh without the last date's order lines, then twice after they arrive.

    Returns the order line reconciliation counts after each of the three refreshes.
    """
    sources = Sources(spark, source_dir)
    location = work_folder(spark)
    prefix = generate_unique_name()
    partial_sources = sources.before_arrival_of(
        landing.ORDER_DETAILS.source, sources.last_date(*ORDER_ENTRY_TABLES)
    )
    sources_by_phase = {
        "waiting": partial_sources,
        "caught_up": sources,
        "repeated": sources,
    }
    return union_all(
        line_account(
            refresh(phase_sources, location, database_prefix=prefix)
        ).selectExpr(f"'{phase}' AS phase", "*")
        for phase, phase_sources in sources_by_phase.items()
    )


def rebuild_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the mart for the last date only, drop the mart and staging layers, and rebuild both from landing.

    Returns each table's row count after the drop and after the rebuild, plus the net amount of both sales tables.
    """
    sources, warehouse = Sources(spark, source_dir), Warehouse.scratch(spark)
    catalog = Catalog(warehouse, generate_unique_name())
    days = sources.snapshot_dates(*ORDER_ENTRY_TABLES)
    landing.land_sources(warehouse, sources, days)
    for day in days[-1:]:
        staging.stage_tables(warehouse, day)
        mart.load_star(warehouse, day)
    catalog.publish(ALL_TABLES)

    drop_derived_layers(catalog)
    after_drop_dfs = {
        table: warehouse.read(table)
        for table in CORE_TABLES
        if table not in (AUDIT, CALENDAR)
    }
    warehouse = warehouse.reopened()
    replay_landing(Catalog(warehouse, catalog.prefix))

    amount_exprs = {
        staging.SALES.table: total("amount"),
        FACT_SALES: total("extended_amount"),
    }
    return union_all(
        union_all(
            [after_drop_df.selectExpr("1 AS left_over"), warehouse.read(table)]
        ).agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("left_over").alias("rows_after_drop"),
            count_if(isnull("left_over")).alias("row_count"),
            amount_exprs.get(table, lit(None))
            .cast("decimal(38,4)")
            .alias("net_amount"),
        )
        for table, after_drop_df in after_drop_dfs.items()
    )


def line_account(warehouse: Warehouse) -> DataFrame:
    """Return one row of landed, staged, unloaded and loaded line counts, plus fact net amount and high watermark."""
    staged_df = warehouse.read(staging.SALES.table)
    facts_df = warehouse.read(FACT_SALES)
    with_date_key = staged_df.withColumn("order_date_key", date_key("order_date"))
    dfs_by_metric = {
        "landed_lines": warehouse.read(landing.ORDER_DETAILS.table),
        "staged_lines": staged_df,
        "unloaded_lines": with_date_key.join(
            facts_df, [*LINE_KEY, "order_date_key"], "left_anti"
        ),
    }
    indicator_dfs = [
        df.selectExpr(f"1 AS {name}") for name, df in dfs_by_metric.items()
    ]
    indicator_dfs.append(
        facts_df.selectExpr(
            "1 AS fact_lines", "extended_amount", f"{ORDER_DAY} AS order_day"
        )
    )
    return union_all(indicator_dfs).agg(
        *(count(name).alias(name) for name in (*dfs_by_metric, "fact_lines")),
        total("extended_amount").alias("net_amount"),
        coalesce(F.max("order_day"), date_literal(INITIAL_HIGH_WATERMARK)).alias(
            "high_water_day"
        ),
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct natural keys and max surrogate key per dimension and fact table, plus net sales."""
    table_specs = [
        (dim.table, dim.rules.natural_key, dim.rules.surrogate_key, lit(None))
        for dim in DIMENSIONS
    ]
    table_specs.append(
        (FACT_SALES, "order_number", "fact_sales_key", total("extended_amount"))
    )
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(natural_key).alias("members"),
            coalesce(F.max(surrogate_key), lit(0)).alias("max_key"),
            amount_expr.cast("decimal(38,4)").alias("net_amount"),
        )
        for table, natural_key, surrogate_key, amount_expr in table_specs
    )
