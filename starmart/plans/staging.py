"""Staging layer: overwrite each table with the latest landed batch, cleaned and deduplicated.

Strings are truncated to the staging column widths, but whitespace is never trimmed. Null regions get a default.
Sales lines are joined to their orders and priced; lines that fail either step are rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from starmart.functions.money import round_to_four_decimals, net_amount
from starmart.operators.constraints import (
    satisfies_all_rules,
    not_null_sql,
    first_violated_rule,
)
from starmart.operators.joins import lookup_distinct
from starmart.operators.relational import union_all
from starmart.plans import landing
from starmart.plans.landing import Feed
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse

# Returns the snapshot to stage for a given feed.
BatchReader = Callable[[Feed], DataFrame]

# Placeholder for null regions.
DEFAULT_REGION = "SR"

_LOCATION_EXPRS = (
    "left(city, 15) AS city",
    f"left(coalesce(region, '{DEFAULT_REGION}'), 15) AS region",
    "left(country, 15) AS country",
    "left(postal_code, 10) AS postal_code",
)
_COMPANY_EXPRS = (
    "left(contact_name, 40) AS contact_name",
    "left(company_name, 40) AS company_name",
    "left(contact_title, 40) AS contact_title",
    "left(address, 60) AS address",
    *_LOCATION_EXPRS,
)

# Values that are non-finite or overflow their column become null after pricing. Typical values always fit, so
# checking for them first short-circuits the rule and avoids computing the amount just to filter on it.
_NUMERIC_RANGE_RULE = """abs(source_price) < 1000000 AND abs(source_discount) < 100
    OR unit_price IS NOT NULL AND discount IS NOT NULL AND amount IS NOT NULL"""
SALES_RULES = {
    "no_order": "has_order",
    "incomplete": f"{not_null_sql('customer_id', 'employee_id', 'shipper_id', 'order_date')} AND ({_NUMERIC_RANGE_RULE})",
}


def clean_customers(batch: DataFrame) -> DataFrame:
    """Clean and deduplicate customers, dropping phone and fax."""
    return _select_distinct(batch, "customer_id", *_COMPANY_EXPRS)


def clean_suppliers(batch: DataFrame) -> DataFrame:
    """Clean and deduplicate suppliers, dropping phone and fax."""
    return _select_distinct(batch, "supplier_id", *_COMPANY_EXPRS)


def clean_employees(batch: DataFrame) -> DataFrame:
    """Clean and deduplicate employees, keeping names, address, title and hire date and deriving the full name."""
    return _select_distinct(
        batch,
        "employee_id",
        "left(last_name, 40) AS last_name",
        "left(first_name, 20) AS first_name",
        "concat_ws(' ', left(first_name, 20), left(last_name, 40)) AS full_name",
        "left(address, 120) AS address",
        *_LOCATION_EXPRS,
        "left(title, 30) AS title",
        "to_date(hire_date) AS hire_date",
    )


def clean_products(batch: DataFrame) -> DataFrame:
    """Clean and deduplicate products. A list price that overflows the staging column becomes null."""
    return _select_distinct(
        batch,
        "product_id",
        "left(product_name, 50) AS product_name",
        "try_cast(unit_price AS DECIMAL(15,2)) AS unit_price",
        "left(category_name, 15) AS category_name",
        "supplier_id",
        "left(supplier_name, 40) AS supplier_name",
        "left(quantity_per_unit, 20) AS quantity_per_unit",
        "discontinued",
    )


def clean_shippers(batch: DataFrame) -> DataFrame:
    """Clean and deduplicate shippers, keeping the ID and company name."""
    return _select_distinct(
        batch, "shipper_id", "left(company_name, 40) AS company_name"
    )


def _select_distinct(batch: DataFrame, *columns: str) -> DataFrame:
    return batch.selectExpr(*columns, "snapshot_date").distinct()


def build_priced_lines(
    orders: DataFrame, lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate one snapshot's lines, join them to their orders, and compute the rounded price, discount and amount.

    Unrounded values are preserved in ``source_price`` and ``source_discount``. Lines are shuffled once, unless a
    skewed order has to be split. ``extra_columns`` lists additional order columns to include.
    """
    headers = orders.select(
        "order_id",
        "customer_id",
        "employee_id",
        "ship_via",
        "order_date",
        *extra_columns,
    ).distinct()
    # Spark hashes, sorts and copies decimals of up to 18 digits as longs. Wider prices are shuffled as strings.
    items = lines.withColumn(
        "price", expr("try_cast(unit_price AS DECIMAL(18,4))")
    ).selectExpr(
        "order_id",
        "product_id",
        "quantity",
        "discount",
        "price",
        "string(nullif(unit_price, price)) AS long_price",
    )
    price = coalesce(
        *(
            col(name).cast(lines.schema["unit_price"].dataType)
            for name in ("long_price", "price")
        )
    )
    joined = lookup_distinct(
        items, headers.selectExpr("*", "true AS has_order"), "order_id"
    )
    with_rate = joined.withColumns(
        {"unit_price": price, "rate": round_to_four_decimals("discount")}
    )
    return with_rate.withColumn(
        "amount", net_amount("unit_price", "quantity", "rate")
    ).selectExpr(
        "order_id AS order_number",
        "product_id",
        "customer_id",
        "employee_id",
        "ship_via AS shipper_id",
        "order_date",
        "int(quantity) AS units",
        "try_cast(unit_price AS DECIMAL(15,2)) AS unit_price",
        "try_cast(rate AS DECIMAL(15,2)) AS discount",
        "amount",
        *extra_columns,
        "has_order",
        "unit_price AS source_price",
        "discount AS source_discount",
    )


def screen_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Price and validate all lines. Invalid lines get a rejection ``reason`` and retain their source values."""
    validated = build_priced_lines(orders, lines).withColumn(
        "reason", first_violated_rule(SALES_RULES)
    )
    source_columns = ("source_price", "source_discount")
    return validated.withColumns(
        {name: expr(f"IF(reason IS NULL, NULL, {name})") for name in source_columns}
    )


def build_valid_sales(
    orders: DataFrame, lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows for the sales staging table without writing them."""
    return (
        build_priced_lines(orders, lines, extra_columns)
        .filter(satisfies_all_rules(SALES_RULES))
        .select(*SALES.table.schema.names, *extra_columns)
    )


def read_latest_sales(sources: Sources) -> DataFrame:
    """Read the latest orders and lines directly from the source and apply the staging transformations."""
    return build_valid_sales(
        sources.newest_with_repeats("src_orders"),
        sources.newest_with_repeats("src_order_details"),
    )


@dataclass(frozen=True, eq=False)
class Stage:
    """A staging table, its input feeds, and the cleaning function that takes one batch per feed."""

    table: Table
    feeds: tuple[Feed, ...]
    clean: Callable[..., DataFrame]

    @property
    def job(self) -> str:
        """The job name recorded in the audit log."""
        return f"stage_{self.table.name}"

    def rows(self, batches: BatchReader) -> DataFrame:
        """Read one batch per feed and return the cleaned rows."""
        return self.clean(*map(batches, self.feeds))


_LOCATION_COLUMNS = "city STRING, region STRING, country STRING, postal_code STRING"
_COMPANY_COLUMNS = f"contact_name STRING, company_name STRING, contact_title STRING, address STRING, {_LOCATION_COLUMNS}"

CUSTOMERS = Stage(
    Table("stage", "customers", f"customer_id STRING NOT NULL, {_COMPANY_COLUMNS}"),
    feeds=(landing.CUSTOMERS,),
    clean=clean_customers,
)
EMPLOYEES = Stage(
    Table(
        "stage",
        "employees",
        f"""employee_id BIGINT NOT NULL, last_name STRING, first_name STRING, full_name STRING, address STRING,
        {_LOCATION_COLUMNS}, title STRING, hire_date DATE""",
    ),
    feeds=(landing.EMPLOYEES,),
    clean=clean_employees,
)
PRODUCTS = Stage(
    Table(
        "stage",
        "products",
        """product_id BIGINT NOT NULL, product_name STRING, unit_price DECIMAL(15,2), category_name STRING,
        supplier_id BIGINT, supplier_name STRING, quantity_per_unit STRING, discontinued BOOLEAN""",
    ),
    feeds=(landing.PRODUCTS,),
    clean=clean_products,
)
SHIPPERS = Stage(
    Table("stage", "shippers", "shipper_id BIGINT NOT NULL, company_name STRING"),
    feeds=(landing.SHIPPERS,),
    clean=clean_shippers,
)
SALES = Stage(
    Table(
        "stage",
        "sales",
        """order_number BIGINT NOT NULL, product_id BIGINT NOT NULL, customer_id STRING NOT NULL,
        employee_id BIGINT NOT NULL, shipper_id BIGINT NOT NULL, order_date TIMESTAMP_NTZ NOT NULL, units INT NOT NULL,
        unit_price DECIMAL(15,2) NOT NULL, discount DECIMAL(15,2) NOT NULL, amount DECIMAL(15,2) NOT NULL""",
        reject_columns="""order_number BIGINT, product_id BIGINT, customer_id STRING, employee_id BIGINT,
        shipper_id BIGINT, order_date TIMESTAMP_NTZ, units INT, source_price DECIMAL(19,4), source_discount FLOAT,
        reason STRING""",
    ),
    feeds=(landing.ORDERS, landing.ORDER_DETAILS),
    clean=screen_sales,
)
SUPPLIERS = Stage(
    Table("stage", "suppliers", f"supplier_id BIGINT NOT NULL, {_COMPANY_COLUMNS}"),
    feeds=(landing.SUPPLIERS,),
    clean=clean_suppliers,
)

CORE_STAGES = (CUSTOMERS, EMPLOYEES, PRODUCTS, SHIPPERS, SALES)
ALL_STAGES = (*CORE_STAGES, SUPPLIERS)


def latest_landed_reader(warehouse: Warehouse, load_date: date) -> BatchReader:
    """Return a reader for each feed's latest landed batch as of ``load_date``. Orders and lines have separate run IDs."""
    return lambda feed: landing.read_landed_snapshot(warehouse, feed, until=load_date)


def landed_run_reader(warehouse: Warehouse, run_ids: Mapping[Feed, int]) -> BatchReader:
    """Return a reader for the batches landed by the given runs, used to roll back to an earlier source state.

    Feeds missing from ``run_ids`` are treated as empty.

    Raises:
        ValueError: If a run landed no batch for its feed. Staging it would silently empty the table.
    """
    for feed, run_id in run_ids.items():
        if not any(
            run_id in runs
            for runs in landing.list_landed_snapshots(warehouse, feed).values()
        ):
            raise ValueError(f"Run {run_id} landed no batch of {feed.table.full_name}.")
    return lambda feed: landing.read_landed_batch(warehouse, feed, run_ids.get(feed))


def latest_source_reader(sources: Sources, load_date: date) -> BatchReader:
    """Return a reader for each feed's latest source snapshot as of ``load_date``, for loads that skip landing."""

    def read_batch(feed: Feed) -> DataFrame:
        latest_date = max(
            (
                snapshot_date
                for snapshot_date in sources.snapshot_dates(feed.source)
                if snapshot_date <= load_date
            ),
            default=None,
        )
        return feed.snapshot(sources, latest_date)

    return read_batch


def replace_stage(run: Run, stage: Stage, batches: BatchReader) -> None:
    """Overwrite the entire staging table."""
    run.count(run.replace(stage.table, stage.rows(batches)))


def build_stage_jobs(
    load_date: date, batches: BatchReader, stages: Sequence[Stage] = ALL_STAGES
) -> list[Job]:
    """Build one job per staging table."""
    return [
        Job(
            stage.job,
            load_date,
            partial(replace_stage, stage=stage, batches=batches),
            [feed.table for feed in stage.feeds],
        )
        for stage in stages
    ]


def stage_tables(
    warehouse: Warehouse,
    load_date: date,
    stages: Sequence[Stage] = ALL_STAGES,
    batches: BatchReader | None = None,
) -> None:
    """Rebuild the staging tables, by default from the latest landed batches. This is the layer's entry point."""
    warehouse.run_jobs(
        build_stage_jobs(
            load_date, batches or latest_landed_reader(warehouse, load_date), stages
        )
    )


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and stage the latest customer snapshot, and return the staging table."""
    return _stage_and_read_table(spark, source_dir, CUSTOMERS)


def stage_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and stage the latest employee snapshot, and return the staging table."""
    return _stage_and_read_table(spark, source_dir, EMPLOYEES).drop(
        "title", "hire_date"
    )


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and stage the latest product snapshot, and return the staging table."""
    return _stage_and_read_table(spark, source_dir, PRODUCTS).drop(
        "quantity_per_unit", "discontinued"
    )


def stage_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and stage the latest shipper snapshot, and return the staging table."""
    return _stage_and_read_table(spark, source_dir, SHIPPERS)


def stage_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and stage the latest orders and lines, and return the staging table with one row per order and product."""
    return _stage_and_read_table(spark, source_dir, SALES)


def stage_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the five core tables twice, and return each run's audited and stored row counts."""
    warehouse, load_date = _land_stage_inputs(Sources(spark, source_dir), CORE_STAGES)
    run_id_dfs = []
    for _ in range(2):
        stage_tables(warehouse, load_date, CORE_STAGES)
        run_id_dfs += [
            warehouse.read(stage.table, stamped=True).select("etl_execution")
            for stage in CORE_STAGES
        ]
    stored_counts = (
        union_all(run_id_dfs).groupBy(col("etl_execution").alias("run_id")).count()
    )
    runs = warehouse.audit.table().filter(
        col("job").isin([stage.job for stage in CORE_STAGES])
    )
    return runs.join(stored_counts, "run_id", "left").selectExpr(
        "row_number() OVER (PARTITION BY job ORDER BY run_id) AS round_no",
        "job",
        "run_id",
        "row_count",
        "coalesce(count, 0) AS stored_rows",
    )


def restage_earlier_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the latest sales, then roll the staging table back to the previous batches using only landed data."""
    warehouse, load_date = _land_stage_inputs(Sources(spark, source_dir), [SALES])
    stage_tables(warehouse, load_date, [SALES])
    landed_runs = {
        feed: list(landing.list_landed_snapshots(warehouse, feed).values())
        for feed in SALES.feeds
    }
    previous_run_ids = {
        feed: snapshots[-2:][0][-1]
        for feed, snapshots in landed_runs.items()
        if snapshots
    }
    stage_tables(
        warehouse, load_date, [SALES], landed_run_reader(warehouse, previous_run_ids)
    )
    return warehouse.read(SALES.table)


def _land_stage_inputs(
    sources: Sources, stages: Sequence[Stage]
) -> tuple[Warehouse, date]:
    """Land all snapshots required by ``stages`` in a new warehouse, and return it with the latest snapshot date."""
    feeds = [feed for stage in stages for feed in stage.feeds]
    return landing.build_landed_warehouse(sources, *feeds), sources.last_date(
        *(feed.source for feed in feeds)
    )


def _stage_and_read_table(
    spark: SparkSession, source_dir: str, stage: Stage
) -> DataFrame:
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    load_dates = sorted({sources.last_date(feed.source) for feed in stage.feeds})
    landing.land_sources(warehouse, sources, load_dates, stage.feeds)
    stage_tables(warehouse, load_dates[-1], [stage])
    return warehouse.read(stage.table)
