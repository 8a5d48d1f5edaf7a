"""Aggregate tables for the sales dashboards, refreshed incrementally after each load.

Facts are immutable, so a refresh aggregates only the unprocessed fact batches and appends the result. Aggregates
are stored by surrogate key and joined to the dimensions at read time: a renamed product or category appears under
its new name in every past month without rescanning the fact table.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.operators.relational import union_all
from starmart.plans.facts import FACT_SALES, ORDER_MONTH, read_dimensions
from starmart.plans.mart import load_star_from_sources
from starmart.reports.sales import MEASURES, rolled_up_measures, summed_measures
from starmart.session import run_concurrently
from starmart.sources.schemas import ORDER_ENTRY_TABLES
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse, run_id_range

DASHBOARD_JOB = "refresh_dashboards"

# Maps each dimension to its datasets, and each dataset to its (member ID, member name) SQL expressions.
DATASETS = {
    "customer": {
        "customer": ("customer_id", "company_name"),
        "customer_country": ("country", "country"),
    },
    "employee": {"employee": ("employee_id", "full_name")},
    "product": {
        "product": ("product_id", "product_name"),
        "category": ("category_name", "category_name"),
    },
    "shipper": {
        "shipper": ("shipper_id", "company_name"),
        "total": ("'all'", "'All sales'"),
    },
}
SUMMARY_TABLES = {
    name: Table(
        "dashboards",
        f"monthly_{name}_sales",
        f"order_month DATE, {name}_key BIGINT, line_count BIGINT, units BIGINT, net_amount DECIMAL(38,4)",
    )
    for name in DATASETS
}


def refresh_dashboards(warehouse: Warehouse, load_date: date) -> None:
    """Add newly loaded facts to the aggregate tables, or run a full refresh if the fact table was rebuilt."""
    with warehouse.run(DASHBOARD_JOB, load_date) as run:
        _aggregate_new_facts(run)


def monthly_datasets(warehouse: Warehouse) -> DataFrame:
    """Return one row per dataset, month and member from the aggregate tables.

    Each dataset sums to the fact table totals. Customers appear under their current name, but their sales are
    attributed to their country as of the order date.
    """
    dimensions = read_dimensions(warehouse)
    current_name = expr(
        "first(company_name) OVER (PARTITION BY customer_id ORDER BY is_current DESC)"
    )
    dim_dfs = dimensions._replace(
        customer=dimensions.customer.withColumn("company_name", current_name)
    )._asdict()

    def build_datasets(name: str) -> DataFrame:
        args = ", ".join(
            f"'{dataset}', string({key}), {label}"
            for dataset, (key, label) in DATASETS[name].items()
        )
        unpivot_expr = (
            f"stack({len(DATASETS[name])}, {args}) AS (dataset, member_id, member_name)"
        )
        summary_df = warehouse.read(SUMMARY_TABLES[name]).join(
            dim_dfs[name], f"{name}_key"
        )
        return summary_df.selectExpr(unpivot_expr, "order_month", *MEASURES)

    grouped = union_all(map(build_datasets, DATASETS)).groupBy(
        "dataset", "order_month", "member_id", "member_name"
    )
    return grouped.agg(*rolled_up_measures())


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema for every snapshot, refresh the aggregates after each load and return the datasets."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    pending_jobs: list[Job] = []
    for load_date in sources.snapshot_dates(*ORDER_ENTRY_TABLES):
        load_star_from_sources(warehouse, sources, [load_date], alongside=pending_jobs)
        pending_jobs = [Job(DASHBOARD_JOB, load_date, _aggregate_new_facts)]
    warehouse.run_jobs(pending_jobs)
    return monthly_datasets(warehouse)


def _aggregate_new_facts(run: Run) -> None:
    warehouse = run.warehouse
    last_refresh = warehouse.audit.latest(DASHBOARD_JOB)
    is_full_refresh = not last_refresh or warehouse.audit.emptied_since(
        FACT_SALES, last_refresh
    )
    new_run_ids = None if is_full_refresh else run_id_range(last_refresh.last_run)
    if not is_full_refresh and not warehouse.batches(FACT_SALES, new_run_ids):
        return

    facts_df = warehouse.read(FACT_SALES, new_run_ids).withColumn(
        "order_month", expr(ORDER_MONTH)
    )
    # Combined, the aggregates can have more rows than the facts, so each table scans only the columns it needs
    # instead of sharing a materialized intermediate result.
    agg_dfs = (
        facts_df.groupBy("order_month", f"{name}_key").agg(*summed_measures())
        for name in SUMMARY_TABLES
    )
    write_fn = run.replace if is_full_refresh else run.append
    writes = (
        partial(write_fn, table, df)
        for table, df in zip(SUMMARY_TABLES.values(), agg_dfs)
    )
    run.count(sum(run_concurrently(warehouse.spark, *writes)))
