"""Warehouse setup: create the four layers and their declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.relational import union_all
from starmart.plans import landing, staging
from starmart.plans.dimensions import CALENDAR, DIMENSIONS
from starmart.plans.facts import FACT_SALES, SEEN_LINES
from starmart.session import generate_unique_name
from starmart.sources.snapshots import Sources
from starmart.storage.audit import AUDIT
from starmart.storage.catalog import Catalog
from starmart.storage.warehouse import Warehouse

CORE_TABLES = (
    AUDIT,
    *(feed.table for feed in landing.CORE_FEEDS),
    *(stage.table for stage in staging.CORE_STAGES),
    *(dimension.table for dimension in DIMENSIONS),
    CALENDAR,
    FACT_SALES,
)
ALL_TABLES = (
    *CORE_TABLES,
    landing.SUPPLIERS.table,
    staging.SUPPLIERS.table,
    SEEN_LINES,
    *(dimension.change_log for dimension in DIMENSIONS),
)


def init_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up a warehouse, run routine catalog operations and return the row count of each core table.

    Inserts shippers directly into the landing and staging tables, reruns the setup, which must preserve
    existing data, then drops and recreates the staging table, which leaves it empty.
    """
    catalog = Catalog(Warehouse.scratch(spark), generate_unique_name())
    catalog.create_missing(CORE_TABLES)

    shippers = Sources(spark, source_dir).table("src_shippers")
    catalog.insert(landing.SHIPPERS.table, shippers)
    catalog.insert(staging.SHIPPERS.table, shippers)

    catalog.create_missing(CORE_TABLES)
    catalog.recreate(staging.SHIPPERS.table)
    return union_all(
        spark.table(catalog.name(table)).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
        )
        for table in CORE_TABLES
    )
