"""Import a star schema exported from a legacy warehouse, preserving its surrogate keys.

No constraints were enforced on the export, so every table is validated before it is written. Dimensions load first
and facts are validated against the stored dimension rows, so rejecting a member also rejects its facts. Rejected
rows are written to ``mart.refused_<table>`` with their values and the first check they failed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from starmart.functions.money import total
from starmart.operators.relational import union_all
from starmart.plans.dimensions import CALENDAR, DIMENSIONS, Dimension
from starmart.plans.facts import FACT_SALES, DimensionFrames, read_dimensions
from starmart.plans.star import Star
from starmart.quality.star_checks import (
    GAP,
    flag_days,
    flag_facts,
    flag_members,
    integrity_report,
)
from starmart.session import checkpoint, run_concurrently
from starmart.sources.schemas import SCHEMAS
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse

_EXPORTED_COLUMNS = {
    dimension.table: dimension.table.columns.replace(" NOT NULL", "")
    for dimension in DIMENSIONS
}
_EXPORTED_COLUMNS |= {
    CALENDAR: SCHEMAS["star_dim_date"],
    FACT_SALES: SCHEMAS["star_fact_sales"],
}

# Maps each star schema table to its reject table.
REJECT_TABLES = {
    table: Table(
        "mart", f"refused_{table.name}", f"{columns}, failed_check STRING NOT NULL"
    )
    for table, columns in _EXPORTED_COLUMNS.items()
}


def read_exported_tables(sources: Sources) -> dict[Table, DataFrame]:
    """Read each exported star schema table, including duplicates, using the mart's column names."""

    def read_dimension(dimension: Dimension) -> DataFrame:
        rules = dimension.rules
        rows = sources.table("star_versions" if rules.versioned else "star_members")
        dimension_rows = rows.filter(col("table_name") == dimension.table.name)
        return dimension_rows.withColumnsRenamed(
            {
                "member_key": rules.surrogate_key,
                "member_id": rules.natural_key,
                "member_name": dimension.label,
            }
        )

    calendar_and_facts = {
        CALENDAR: sources.table("star_dim_date"),
        FACT_SALES: sources.table("star_fact_sales"),
    }
    return {
        dimension.table: read_dimension(dimension) for dimension in DIMENSIONS
    } | calendar_and_facts


def import_star_tables(warehouse: Warehouse, exported: dict[Table, DataFrame]) -> None:
    """Import the seven tables with one audited run each, skipping any that were already imported.

    Raises:
        ValueError: If a target table contains rows from another load, whose keys could collide with the export's.
    """

    def is_imported(table: Table) -> bool:
        last_run = warehouse.audit.latest(_get_job_name(table))
        return bool(last_run and warehouse.batches(table))

    pending_tables = [table for table in exported if not is_imported(table)]
    if non_empty_tables := [
        table.name for table in pending_tables if warehouse.batches(table)
    ]:
        raise ValueError(
            f"A star can only be imported into an empty mart, but there is {', '.join(non_empty_tables)}."
        )

    def validate_facts(facts: DataFrame) -> DataFrame:
        dimensions = read_dimensions(warehouse)
        flagged = flag_facts(Star(checkpoint(facts), dimensions))
        with_product_id = flagged.join(
            dimensions.product.select("product_key", "product_id"),
            "product_key",
            "left",
        )
        return with_product_id.withColumn(
            "order_year", expr("order_date_key DIV 10000")
        )

    dimension_validators = {
        dimension.table: partial(flag_members, dimension=dimension)
        for dimension in DIMENSIONS
    }
    for validators in (
        dimension_validators | {CALENDAR: flag_days},
        {FACT_SALES: validate_facts},
    ):
        warehouse.run_jobs(
            Job(
                _get_job_name(table),
                date.today(),
                partial(_import_table, table=table, rows=exported[table], flag=flag),
            )
            for table, flag in validators.items()
            if table in pending_tables
        )


def check_exported_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count integrity violations in the exported star schema per table and check, without importing it."""
    *dimensions, facts = read_exported_tables(Sources(spark, source_dir)).values()
    return integrity_report(Star(facts, DimensionFrames(*dimensions)))


def import_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the exported star schema into an empty mart, and count duplicate, rejected and stored rows per table."""
    warehouse = Warehouse.scratch(spark)
    exported = read_exported_tables(Sources(spark, source_dir))
    import_star_tables(warehouse, exported)
    runs = warehouse.audit.table()

    def build_metric_rows(table: Table) -> DataFrame:
        amount_expr = "extended_amount" if table is FACT_SALES else "NULL"
        metric_dfs = [
            exported[table].selectExpr("1 AS sent"),
            runs.filter(col("job") == _get_job_name(table)).selectExpr(
                "row_count + rejected_rows AS distinct_rows"
            ),
            warehouse.read(REJECT_TABLES[table]).selectExpr("1 AS refused"),
            warehouse.read(table).selectExpr(
                f"bigint({table.schema.names[0]}) AS key", f"{amount_expr} AS amount"
            ),
        ]
        return union_all(metric_dfs).withColumn("table_name", lit(table.name))

    by_table = union_all(map(build_metric_rows, exported)).groupBy("table_name")
    return by_table.agg(
        count("sent").alias("source_rows"),
        (count("sent") - F.sum("distinct_rows")).alias("copies"),
        count("refused").alias("rejected_rows"),
        count("key").alias("stored_rows"),
        coalesce(F.max("key"), lit(0)).alias("max_key"),
        when(col("table_name") == FACT_SALES.name, total("amount")).alias("net_amount"),
    )


def _get_job_name(table: Table) -> str:
    return f"import_{table.name}"


def _import_table(
    run: Run, table: Table, rows: DataFrame, flag: Callable[[DataFrame], DataFrame]
) -> None:
    flagged = flag(rows.distinct())
    check_names = (
        name for name in flagged.schema["faults"].dataType.names if name != GAP
    )
    first_failed_check = coalesce(
        *(when(col("faults")[name], name) for name in check_names)
    )
    validated = checkpoint(
        flagged.withColumn("failed_check", first_failed_check).drop("faults")
    )
    valid_rows = validated.filter("failed_check IS NULL")
    if table.sort_by:
        valid_rows = valid_rows.repartitionByRange(table.sort_by, table.schema.names[0])
    stored_count, run.record.rejected_rows = run_concurrently(
        run.warehouse.spark,
        lambda: run.append(table, valid_rows),
        lambda: run.append(
            REJECT_TABLES[table], validated.filter("failed_check IS NOT NULL")
        ),
    )
    run.count_changes(stored_count)
