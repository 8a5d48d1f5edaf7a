"""Mart layer: load the dimensions and calendar first, then the facts that reference them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.plans import staging
from starmart.plans.dimensions import (
    CALENDAR_JOB,
    DIMENSIONS,
    backfill_dimensions,
    extend_calendar,
    merge_staged,
)
from starmart.plans.facts import (
    FACT_JOB,
    append_facts,
    facts_with_natural_ids,
    replace_facts,
)
from starmart.plans.landing import ORDERS
from starmart.sources.schemas import ORDER_ENTRY_TABLES
from starmart.sources.snapshots import Sources
from starmart.storage.warehouse import Job, Run, Warehouse


def build_dimension_jobs(day: date) -> list[Job]:
    """Build the jobs that update the five dimensions and the calendar from the staging tables."""
    merge_jobs = [
        Job(dim.job, day, partial(merge_staged, dimension=dim), [dim.stage.table])
        for dim in DIMENSIONS
    ]
    calendar = Job(
        CALENDAR_JOB,
        day,
        lambda run: extend_calendar(run, _read_staged_sales(run)),
        [staging.SALES.table],
    )
    return [*merge_jobs, calendar]


def build_fact_job(day: date) -> Job:
    """Build the job that appends new order lines from the sales staging table to the fact table."""
    input_tables = [staging.SALES.table, *(dimension.table for dimension in DIMENSIONS)]
    return Job(
        FACT_JOB,
        day,
        lambda run: append_facts(run, _read_staged_sales(run)),
        input_tables,
    )


def load_star(warehouse: Warehouse, day: date, resume: bool = False) -> None:
    """Load the star schema from the staging tables. This is the entry point of the mart layer.

    The load is idempotent. With ``resume``, jobs that have already completed for ``day`` on their
    current input are skipped.
    """
    for jobs in (build_dimension_jobs(day), [build_fact_job(day)]):
        warehouse.run_jobs(warehouse.pending(jobs) if resume else jobs)


def load_star_from_sources(
    warehouse: Warehouse,
    sources: Sources,
    days: Iterable[date],
    alongside: Sequence[Job] = (),
) -> None:
    """Load the star schema date by date from sources that retain their own snapshots. Only sales are staged.

    The ``alongside`` jobs run concurrently with the first date's jobs and see the warehouse state before this call.
    """
    fact_jobs: list[Job] = []
    for day in days:
        reader = staging.latest_source_reader(sources, day)
        merge_jobs = [
            Job(dim.job, day, partial(merge_staged, dimension=dim, batches=reader))
            for dim in DIMENSIONS
        ]
        calendar = Job(
            CALENDAR_JOB, day, partial(extend_calendar, orders=reader(ORDERS))
        )
        # The previous date's fact load runs concurrently. It commits first, so it cannot see this date's changes.
        jobs = [
            *fact_jobs,
            *staging.build_stage_jobs(day, reader, [staging.SALES]),
            *merge_jobs,
            calendar,
        ]
        warehouse.run_jobs([*alongside, *warehouse.pending(jobs)])
        alongside, fact_jobs = (), [build_fact_job(day)]
    warehouse.run_jobs([*alongside, *warehouse.pending(fact_jobs)])


def rebuild_facts(
    warehouse: Warehouse, day: date, sales: DataFrame | None = None
) -> None:
    """Overwrite the fact table with a full load of ``sales``, which defaults to the sales staging table."""
    with warehouse.run("rebuild_fact_sales", day) as run:
        replace_facts(run, _read_staged_sales(run) if sales is None else sales)


def build_incremental_warehouse(sources: Sources) -> Warehouse:
    """Create a scratch warehouse and run an incremental load for every snapshot date."""
    warehouse = Warehouse.scratch(sources.spark)
    load_star_from_sources(
        warehouse, sources, sources.snapshot_dates(*ORDER_ENTRY_TABLES)
    )
    return warehouse


def build_full_load_warehouse(sources: Sources) -> Warehouse:
    """Create a scratch warehouse, backfill the dimensions from all snapshots and fully load the latest sales."""
    warehouse = Warehouse.scratch(sources.spark)
    today = date.today()
    backfill_dimensions(warehouse, sources, today)
    rebuild_facts(warehouse, today, staging.read_latest_sales(sources))
    return warehouse


def load_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and load every snapshot date, and return the audit trail of the dimension and fact loads."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for day in sources.snapshot_dates(*ORDER_ENTRY_TABLES):
        staging.stage_tables(
            warehouse, day, batches=staging.latest_source_reader(sources, day)
        )
        load_star(warehouse, day)
    audit_df = warehouse.audit.table().filter(
        col("job").isin(*(dimension.job for dimension in DIMENSIONS), FACT_JOB)
    )
    return audit_df.select(
        "etl_load", "job", "run_id", "new_rows", "modified_rows", "row_count"
    )


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after an incremental load per snapshot date, each using that date's dimensions."""
    return facts_with_natural_ids(
        build_incremental_warehouse(Sources(spark, source_dir))
    )


def rebuild_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact table after a full load of the latest sales against the backfilled dimensions."""
    return facts_with_natural_ids(
        build_full_load_warehouse(Sources(spark, source_dir))
    ).drop("loaded_on")


def _read_staged_sales(run: Run) -> DataFrame:
    return run.warehouse.read(staging.SALES.table)
