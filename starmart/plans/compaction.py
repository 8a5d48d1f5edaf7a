"""Small-file compaction for tables that are loaded in many small batches."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from starmart.functions.money import total
from starmart.plans.landing import ORDER_DETAILS
from starmart.sources.snapshots import Sources
from starmart.storage.audit import AUDIT
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse

DELIVERIES_PER_DAY = 8


def compact_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact the small batches of ``tables`` and the audit log files, preserving all rows and audit columns.

    Replaced files are deleted if this ``Warehouse`` instance wrote them. Older files are marked obsolete instead.
    """
    for table in tables:
        warehouse.compact(table)
        warehouse.remove_own_obsolete(table)
    warehouse.audit.compact()
    warehouse.remove_own_obsolete(AUDIT)


def count_data_files(warehouse: Warehouse, table: Table) -> int:
    """Count the Parquet files in a table's directory, including those no longer in use."""
    if not warehouse.files.exists(warehouse.folder(table)):
        return 0
    reader = warehouse.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(warehouse.folder(table)).count()


def compact_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest order lines in eight batches a day, compact before the final batch, and return per-run metrics.

    The final batch is loaded by a reopened warehouse, which resumes the run ID sequence from storage.
    """
    feed = ORDER_DETAILS
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)

    def ingest_batch(run: Run, batch_index: int) -> None:
        lines = feed.snapshot(sources, run.load_date)
        run.count(
            run.append(
                feed.table,
                lines.filter(pmod("order_id", lit(DELIVERIES_PER_DAY)) == batch_index),
            )
        )

    days = sources.snapshot_dates(feed.source)
    jobs = [
        Job(feed.job, day, partial(ingest_batch, batch_index=i))
        for day in days
        for i in range(DELIVERIES_PER_DAY)
    ]
    warehouse.run_jobs(jobs[:-1])
    files_before = count_data_files(warehouse, feed.table)
    compact_tables(warehouse, [feed.table])
    files_after = count_data_files(warehouse, feed.table)
    warehouse = warehouse.reopened()
    warehouse.run_jobs(jobs[-1:])

    run_totals = (
        warehouse.read(feed.table, stamped=True)
        .groupBy(col("etl_execution").alias("run_id"))
        .agg(
            count("*").alias("landed_rows"),
            F.sum("quantity").alias("units"),
            total(col("quantity") * col("unit_price")).alias("gross_amount"),
        )
    )
    runs = warehouse.audit.table().join(run_totals, "run_id", "left")
    return runs.selectExpr(
        "run_id AS etl_execution",
        "etl_load",
        "row_count AS audited_rows",
        *(f"coalesce({name}, 0) AS {name}" for name in run_totals.columns[1:]),
        f"{files_before}L AS files_before",
        f"{files_after}L AS files_after",
    )
