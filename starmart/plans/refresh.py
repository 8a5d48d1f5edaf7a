"""End-to-end warehouse refresh: landing, staging, dimensions and facts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import landing, mart, staging
from starmart.plans.dimensions import CALENDAR_JOB, DIMENSIONS
from starmart.plans.facts import FACT_JOB
from starmart.plans.setup import ALL_TABLES
from starmart.plans.star import stored_star
from starmart.reports.sales import by_year_and_category
from starmart.session import generate_unique_name, work_folder
from starmart.sources.schemas import ORDER_ENTRY_TABLES
from starmart.sources.snapshots import Sources
from starmart.storage.catalog import Catalog
from starmart.storage.warehouse import Job, Warehouse


def refresh(
    sources: Sources,
    location: str,
    run_dates: Iterable[date] | None = None,
    database_prefix: str = "starmart",
) -> Warehouse:
    """Load each run date through all layers of the warehouse at ``location``.

    ``run_dates`` defaults to every snapshot date on or after the last staged date. Missing layers and tables are
    created first, and the result is published to the catalog databases ``<database_prefix>_<layer>`` at the end.
    A job runs if it has not completed for a date, or if its input has an unprocessed batch. Repeating the call
    therefore resumes an interrupted refresh, propagates late-arriving data to the fact table, and is otherwise
    a no-op.
    """
    warehouse = Warehouse(sources.spark, location)
    catalog = Catalog(warehouse, database_prefix)
    catalog.create_missing(ALL_TABLES)
    if run_dates is None:
        last_staged_day = _get_last_staged_day(warehouse)
        run_dates = [
            day
            for day in sources.snapshot_dates(*ORDER_ENTRY_TABLES)
            if day >= last_staged_day
        ]
    fact_jobs: list[Job] = []
    for day in sorted(run_dates):
        land_and_stage(warehouse, sources, day, alongside=fact_jobs)
        fact_jobs = _load_dimensions(warehouse, day)
    warehouse.run_jobs(fact_jobs)
    catalog.publish(ALL_TABLES)
    return warehouse


def land_and_stage(
    warehouse: Warehouse, sources: Sources, day: date, alongside: Sequence[Job] = ()
) -> None:
    """Run the landing and staging jobs that are pending for ``day``.

    The ``alongside`` jobs, such as the previous date's fact load, run concurrently with the landing jobs and commit
    before them. They run even if ``day`` is rejected.

    Raises:
        ValueError: A later date is already staged, so loading ``day`` would revert the dimensions to stale values.
    """
    # Reject an out-of-order date before landing any of its data.
    try:
        _get_pending_stage_jobs(warehouse, day)
    except ValueError:
        warehouse.run_jobs(alongside)
        raise
    warehouse.run_jobs(
        [*alongside, *landing.get_pending_landing_jobs(warehouse, sources, [day])]
    )
    warehouse.run_jobs(_get_pending_stage_jobs(warehouse, day))


def drop_derived_layers(catalog: Catalog) -> None:
    """Drop the mart and staging layers and recreate them empty. Landing and audit rows are preserved."""
    job_names = [
        *(stage.job for stage in staging.ALL_STAGES),
        *(dim.job for dim in DIMENSIONS),
        CALENDAR_JOB,
        FACT_JOB,
    ]
    catalog.recreate_layers(
        [table for table in ALL_TABLES if table.layer in ("stage", "mart")], job_names
    )


def replay_landing(catalog: Catalog) -> None:
    """Replay landed snapshots from the last staged date onward into staging and the mart, without source reads."""
    warehouse = catalog.warehouse
    last_staged_day = _get_last_staged_day(warehouse)
    landed_days = {
        day
        for feed in landing.ALL_FEEDS
        for day in landing.list_landed_snapshots(warehouse, feed)
    }
    fact_jobs: list[Job] = []
    for day in sorted(day for day in landed_days if day >= last_staged_day):
        # The previous date's fact load runs concurrently. It commits first, so it cannot see this date's staged data.
        warehouse.run_jobs([*fact_jobs, *_get_pending_stage_jobs(warehouse, day)])
        fact_jobs = _load_dimensions(warehouse, day)
    warehouse.run_jobs(fact_jobs)
    catalog.publish(ALL_TABLES)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every snapshot into a new warehouse, then report net sales by year and category from its star schema."""
    warehouse = refresh(
        Sources(spark, source_dir),
        work_folder(spark),
        database_prefix=generate_unique_name(),
    )
    return by_year_and_category(stored_star(warehouse))


def _load_dimensions(warehouse: Warehouse, day: date) -> list[Job]:
    """Run the pending dimension jobs for ``day``, then return its fact job if that is pending."""
    warehouse.run_jobs(warehouse.pending(mart.build_dimension_jobs(day)))
    return warehouse.pending([mart.build_fact_job(day)])


def _get_pending_stage_jobs(warehouse: Warehouse, day: date) -> list[Job]:
    jobs = warehouse.pending(
        staging.build_stage_jobs(day, staging.latest_landed_reader(warehouse, day))
    )
    if jobs and day < _get_last_staged_day(warehouse):
        raise ValueError(
            f"Cannot load {day}, because a later day has been staged already."
        )
    return jobs


def _get_last_staged_day(warehouse: Warehouse) -> date:
    return max(
        (
            day
            for stage in staging.ALL_STAGES
            for day in warehouse.audit.outcomes(stage.job)
        ),
        default=date.min,
    )
