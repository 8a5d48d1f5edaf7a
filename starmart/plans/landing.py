"""Landing layer: append each source snapshot unchanged, as a batch with load metadata and an audited row count.

Landing retains the history that the sources overwrite, so downstream layers can be rebuilt without the sources.
Except for the product feed, each batch needs one scan and one write, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, to_date

from starmart.operators.joins import lookup
from starmart.sources.schemas import ORDER_ENTRY_TABLES
from starmart.sources.snapshots import Sources, filter_snapshot
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse, run_id_range

# Reads a source table by name.
Reader = Callable[[str], DataFrame]


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table and its target landing table. If set, ``extract`` replaces the default table scan."""

    source: str
    table: Table
    extract: Callable[[Reader], DataFrame] | None = None

    @property
    def job(self) -> str:
        """The job name recorded in the audit table."""
        return f"land_{self.table.name}"

    def snapshot(self, sources: Sources, day: date | None) -> DataFrame:
        """Return the rows to land for one snapshot date."""
        return self._rows(lambda name: filter_snapshot(sources.table(name), day))

    def history(self, sources: Sources) -> DataFrame:
        """Return the rows to land from all snapshots, including their ``snapshot_date``."""
        return self._rows(sources.table)

    def _rows(self, read: Reader) -> DataFrame:
        return self.extract(read) if self.extract else read(self.source)


def _extract_enriched_products(read: Reader) -> DataFrame:
    """Join products to the category and supplier names of the same snapshot, dropping those missing either match."""
    products = read("src_products").filter(
        "category_id IS NOT NULL AND supplier_id IS NOT NULL"
    )
    suppliers = read("src_suppliers").selectExpr(
        "supplier_id", "company_name AS supplier_name", "snapshot_date"
    )
    with_category = lookup(
        products,
        read("src_categories").distinct(),
        ["category_id", "snapshot_date"],
        "inner",
    )
    return lookup(
        with_category, suppliers.distinct(), ["supplier_id", "snapshot_date"], "inner"
    )


_COMPANY_COLUMNS = """company_name STRING NOT NULL, contact_name STRING, contact_title STRING, address STRING,
    city STRING, region STRING, postal_code STRING, country STRING, phone STRING, fax STRING"""
_EMPLOYEE_COLUMNS = """employee_id BIGINT NOT NULL, last_name STRING NOT NULL, first_name STRING NOT NULL,
    title STRING, title_of_courtesy STRING, birth_date TIMESTAMP_NTZ, hire_date TIMESTAMP_NTZ, address STRING,
    city STRING, region STRING, postal_code STRING, country STRING, home_phone STRING, extension STRING,
    photo BINARY, notes STRING, reports_to BIGINT, photo_path STRING"""
_ORDER_LINE_COLUMNS = """order_id BIGINT NOT NULL, product_id BIGINT NOT NULL, unit_price DECIMAL(19,4) NOT NULL,
    quantity SMALLINT NOT NULL, discount FLOAT NOT NULL"""
_ORDER_COLUMNS = """order_id BIGINT NOT NULL, customer_id STRING, employee_id BIGINT, order_date TIMESTAMP_NTZ,
    required_date TIMESTAMP_NTZ, shipped_date TIMESTAMP_NTZ, ship_via BIGINT, freight DECIMAL(19,4),
    ship_name STRING, ship_address STRING, ship_city STRING, ship_region STRING, ship_postal_code STRING,
    ship_country STRING"""
_PRODUCT_COLUMNS = """product_id BIGINT NOT NULL, product_name STRING, category_name STRING, supplier_id BIGINT,
    supplier_name STRING, quantity_per_unit STRING, unit_price DECIMAL(19,4), units_in_stock SMALLINT,
    units_on_order SMALLINT, reorder_level SMALLINT, discontinued BOOLEAN"""
_SHIPPER_COLUMNS = (
    "shipper_id BIGINT NOT NULL, company_name STRING NOT NULL, phone STRING"
)

CUSTOMERS = Feed(
    "src_customers",
    Table("landing", "customers", f"customer_id STRING NOT NULL, {_COMPANY_COLUMNS}"),
)
EMPLOYEES = Feed("src_employees", Table("landing", "employees", _EMPLOYEE_COLUMNS))
ORDER_DETAILS = Feed(
    "src_order_details", Table("landing", "order_details", _ORDER_LINE_COLUMNS)
)
ORDERS = Feed("src_orders", Table("landing", "orders", _ORDER_COLUMNS))
PRODUCTS = Feed(
    "src_products",
    Table("landing", "products", _PRODUCT_COLUMNS),
    _extract_enriched_products,
)
SHIPPERS = Feed("src_shippers", Table("landing", "shippers", _SHIPPER_COLUMNS))
SUPPLIERS = Feed(
    "src_suppliers",
    Table("landing", "suppliers", f"supplier_id BIGINT NOT NULL, {_COMPANY_COLUMNS}"),
)

# Products already include the supplier name, so only the supplier dimension needs the supplier feed.
CORE_FEEDS = (CUSTOMERS, EMPLOYEES, ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS)
ALL_FEEDS = (*CORE_FEEDS, SUPPLIERS)


def land_snapshot(run: Run, sources: Sources, feed: Feed) -> None:
    """Append the snapshot for the run's load date. If there is none, the previous batch remains the latest."""
    if run.load_date in sources.snapshot_dates(feed.source):
        run.count(run.append(feed.table, feed.snapshot(sources, run.load_date)))


def land_sources(
    warehouse: Warehouse,
    sources: Sources,
    days: Iterable[date],
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> None:
    """Run one landing job per date and feed. This is the entry point of the landing layer.

    Completed jobs are skipped, unless they found no snapshot and one has since arrived.
    """
    warehouse.run_jobs(get_pending_landing_jobs(warehouse, sources, days, feeds))


def get_pending_landing_jobs(
    warehouse: Warehouse,
    sources: Sources,
    days: Iterable[date],
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> list[Job]:
    """Return the jobs that :func:`land_sources` would run."""
    # Cache the snapshot dates of all feeds in a single scan, so later calls are only lookups.
    sources.snapshot_dates(*(feed.source for feed in feeds))

    def is_pending(feed: Feed, day: date) -> bool:
        outcome = warehouse.audit.latest(feed.job, day)
        return not outcome or (
            not outcome.wrote and day in sources.snapshot_dates(feed.source)
        )

    return [
        Job(feed.job, day, partial(land_snapshot, sources=sources, feed=feed))
        for day in dict.fromkeys(days)
        for feed in feeds
        if is_pending(feed, day)
    ]


def list_landed_snapshots(warehouse: Warehouse, feed: Feed) -> dict[date, range]:
    """Map each landed snapshot date, in ascending order, to the range of run IDs that loaded it."""
    outcomes = sorted(warehouse.audit.outcomes(feed.job).items())
    landed = (
        (day, job)
        for day, job in outcomes
        if job.wrote and not warehouse.audit.emptied_since(feed.table, job)
    )
    return {
        day: run_id_range(outcome.first_run, outcome.last_run)
        for day, outcome in landed
    }


def read_landed_snapshot(warehouse: Warehouse, feed: Feed, until: date) -> DataFrame:
    """Read all batches of the latest snapshot on or before ``until``, adding ``snapshot_date``."""
    snapshots = list_landed_snapshots(warehouse, feed)
    latest_day = max((day for day in snapshots if day <= until), default=None)
    landing_df = warehouse.read(
        feed.table, snapshots.get(latest_day, range(0)), stamped=True
    )
    return filter_snapshot(
        landing_df.withColumn("snapshot_date", to_date("etl_load")), latest_day
    )


def read_landed_batch(
    warehouse: Warehouse, feed: Feed, run_id: int | None
) -> DataFrame:
    """Read the rows landed by one run, adding ``snapshot_date``. Other batches are neither listed nor scanned."""
    landing_df = warehouse.read(
        feed.table, run_id_range(run_id, run_id) if run_id else range(0), stamped=True
    )
    query = "SELECT *, to_date(etl_load) AS snapshot_date FROM {landing} WHERE etl_execution = :run_id"
    return warehouse.spark.sql(query, args={"run_id": run_id}, landing=landing_df)


def get_run_lineage(warehouse: Warehouse, feed: Feed, run_id: int) -> DataFrame:
    """Join the rows landed by a run to its audit record. The result is empty for an unknown run."""
    audit_df = warehouse.audit.table().filter(col("run_id") == run_id)
    batch_df = (
        read_landed_batch(warehouse, feed, run_id)
        .drop("etl_load")
        .withColumnRenamed("etl_execution", "run_id")
    )
    # A run ID matches at most one audit row, so it is safe to broadcast.
    return batch_df.join(broadcast(audit_df), "run_id")


def build_landed_warehouse(sources: Sources, *feeds: Feed) -> Warehouse:
    """Create a scratch warehouse and land every snapshot of ``feeds`` in it."""
    warehouse = Warehouse.scratch(sources.spark)
    land_sources(
        warehouse,
        sources,
        sources.snapshot_dates(*(feed.source for feed in feeds)),
        feeds,
    )
    return warehouse


def land_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each customer snapshot and return the landing table."""
    return _land_and_read_table(spark, source_dir, CUSTOMERS)


def land_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each employee snapshot and return the landing table. Pay and email columns are excluded."""
    return _land_and_read_table(spark, source_dir, EMPLOYEES)


def land_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each order line snapshot and return the landing table."""
    return _land_and_read_table(spark, source_dir, ORDER_DETAILS)


def land_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each order snapshot and return the landing table."""
    return _land_and_read_table(spark, source_dir, ORDERS)


def land_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each product snapshot, enriched with category and supplier names, and return the landing table."""
    return _land_and_read_table(spark, source_dir, PRODUCTS)


def land_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each shipper snapshot and return the landing table."""
    return _land_and_read_table(spark, source_dir, SHIPPERS)


def land_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six core feeds for every date on which any source has a snapshot, and return the audit trail."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    land_sources(
        warehouse, sources, sources.snapshot_dates(*ORDER_ENTRY_TABLES), CORE_FEEDS
    )
    return warehouse.audit.table().select(
        "run_id", "job", "etl_load", "row_count", "user_name", "machine_name"
    )


def batch_lineage(spark: SparkSession, source_dir: str, run_id: int = 2) -> DataFrame:
    """Land all order snapshots, then query the stored tables for the orders loaded by ``run_id``."""
    warehouse = build_landed_warehouse(Sources(spark, source_dir), ORDERS)
    return get_run_lineage(warehouse, ORDERS, run_id).select(
        "run_id",
        "job",
        "etl_load",
        "row_count",
        "order_id",
        "customer_id",
        "order_date",
        "freight",
    )


def _land_and_read_table(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    return build_landed_warehouse(Sources(spark, source_dir), feed).read(
        feed.table, stamped=True
    )
