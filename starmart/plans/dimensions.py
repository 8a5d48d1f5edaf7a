"""Dimension definitions and load jobs for the sales star schema.

Customers are SCD Type 2 for location changes and Type 1 otherwise; suppliers are Type 2 for all attributes;
employees, products and shippers are Type 1. Members deleted from the source are retained unchanged, and
a surrogate key never changes once assigned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.functions.dates import date_literal
from starmart.operators import scd
from starmart.operators.calendar import build_calendar
from starmart.operators.constraints import IntegrityError, require_primary_key
from starmart.operators.keys import highest_key, assign_sequential_keys
from starmart.operators.relational import union_all
from starmart.operators.scd import ScdConfig
from starmart.plans import staging
from starmart.plans.staging import BatchReader, Stage
from starmart.session import checkpoint_and_measure, run_concurrently
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse


@dataclass(frozen=True, eq=False)
class Dimension:
    """The definition of a dimension: its staging source, schema and SCD configuration.

    Attributes:
        columns: DDL for the natural key and the attributes.
        label: The attribute used as a member's display name.
        widths: Maximum lengths of the attributes that are narrower here than in staging.
        first_start: The start date of a member's first version.
    """

    name: str
    stage: Stage
    columns: str
    rules: ScdConfig
    label: str
    widths: Mapping[str, int] = field(default_factory=dict)
    first_start: date = scd.INITIAL_START_DATE

    @property
    def job(self) -> str:
        """The name of the load job in the audit log."""
        return f"load_dim_{self.name}"

    @property
    def source(self) -> str:
        """The source table whose snapshots drive the loads."""
        return self.stage.feeds[0].source

    @cached_property
    def table(self) -> Table:
        """The dimension table. Closed versions are immutable, so they are partitioned separately from current ones."""
        base_ddl = f"{self.rules.surrogate_key} BIGINT NOT NULL, {self.columns}"
        if not self.rules.versioned:
            return Table("mart", f"dim_{self.name}", base_ddl)
        validity_ddl = (
            "start_date DATE NOT NULL, end_date DATE, is_current BOOLEAN NOT NULL"
        )
        defaults = {"start_date": f"DATE '{self.first_start}'", "is_current": "true"}
        return Table(
            "mart",
            f"dim_{self.name}",
            f"{base_ddl}, {validity_ddl}",
            defaults,
            partition_by="is_current",
        )

    @cached_property
    def change_log(self) -> Table:
        """The change log table, which holds the new values of each modified member, one row per change."""
        columns = (
            f"{self.columns}, change_type STRING NOT NULL, snapshot_date DATE NOT NULL"
        )
        return Table("mart", f"dim_{self.name}_changes", columns)

    def fit(self, staged: DataFrame) -> DataFrame:
        """Truncate staged string columns to the dimension's column widths."""
        return staged.withColumns(
            {
                name: expr(f"left({name}, {width})")
                for name, width in self.widths.items()
            }
        )

    def snapshot(self, sources: Sources, snapshot_date: date) -> DataFrame:
        """Return the members of one source snapshot with their ``snapshot_date``, cleaned as in staging."""
        return self.fit(
            self.stage.rows(lambda feed: feed.snapshot(sources, snapshot_date))
        )

    def history(self, sources: Sources) -> DataFrame:
        """Return the members of all source snapshots with their ``snapshot_date``, cleaned as in staging."""
        return self.fit(self.stage.rows(lambda feed: feed.history(sources)))


_COMPANY_COLUMNS = """company_name STRING NOT NULL, contact_name STRING, contact_title STRING, address STRING,
    city STRING, region STRING, postal_code STRING, country STRING"""
_COMPANY_COLUMN_WIDTHS = {"contact_name": 30, "contact_title": 30}
_COMPANY_ATTRIBUTES = (
    "company_name",
    "contact_name",
    "contact_title",
    "address",
    "postal_code",
)
_LOCATION_COLUMNS = ("city", "region", "country")

CUSTOMER = Dimension(
    "customer",
    staging.CUSTOMERS,
    f"customer_id STRING NOT NULL, {_COMPANY_COLUMNS}",
    ScdConfig(
        "customer_key",
        "customer_id",
        versioned=_LOCATION_COLUMNS,
        overwritten=_COMPANY_ATTRIBUTES,
    ),
    label="company_name",
    widths=_COMPANY_COLUMN_WIDTHS,
)
EMPLOYEE = Dimension(
    "employee",
    staging.EMPLOYEES,
    """employee_id BIGINT NOT NULL, full_name STRING NOT NULL, city STRING, region STRING, country STRING,
    title STRING, hire_date DATE""",
    ScdConfig(
        "employee_key",
        "employee_id",
        overwritten=("full_name", *_LOCATION_COLUMNS),
        carried=("title", "hire_date"),
    ),
    label="full_name",
)
PRODUCT = Dimension(
    "product",
    staging.PRODUCTS,
    """product_id BIGINT NOT NULL, product_name STRING NOT NULL, category_name STRING NOT NULL,
    supplier_id BIGINT NOT NULL, supplier_name STRING NOT NULL, quantity_per_unit STRING, discontinued BOOLEAN""",
    ScdConfig(
        "product_key",
        "product_id",
        overwritten=("product_name", "category_name", "supplier_id", "supplier_name"),
        carried=("quantity_per_unit", "discontinued"),
    ),
    label="product_name",
    widths={"product_name": 40},
)
SHIPPER = Dimension(
    "shipper",
    staging.SHIPPERS,
    "shipper_id BIGINT NOT NULL, company_name STRING NOT NULL",
    ScdConfig("shipper_key", "shipper_id", overwritten=("company_name",)),
    label="company_name",
)
SUPPLIER = Dimension(
    "supplier",
    staging.SUPPLIERS,
    f"supplier_id BIGINT NOT NULL, {_COMPANY_COLUMNS}",
    ScdConfig(
        "supplier_key", "supplier_id", versioned=_COMPANY_ATTRIBUTES + _LOCATION_COLUMNS
    ),
    label="company_name",
    widths=_COMPANY_COLUMN_WIDTHS,
)
DIMENSIONS = (CUSTOMER, EMPLOYEE, PRODUCT, SHIPPER, SUPPLIER)

CALENDAR_JOB = "build_dim_date"
CALENDAR = Table(
    "mart",
    "dim_date",
    """date_key INT NOT NULL, date DATE NOT NULL, day SMALLINT NOT NULL, month SMALLINT NOT NULL,
    month_name STRING NOT NULL, quarter SMALLINT NOT NULL, year SMALLINT NOT NULL, week_of_year SMALLINT NOT NULL,
    is_weekend BOOLEAN NOT NULL""",
)


def merge_snapshots(run: Run, dimension: Dimension, snapshots: DataFrame) -> None:
    """Merge members from any number of snapshot dates into the dimension table and log the changes.

    The dimension and its change log are updated together. Closed versions are never rewritten, and nothing is
    written if there are no changes.

    Raises:
        IntegrityError: A snapshot contains duplicates of a member with different values, or a Type 2 change
            predates the member's current version.
    """
    config = dimension.rules
    key = dimension.rules.surrogate_key
    existing = run.warehouse.read(dimension.table)
    compute_timeline = partial(
        checkpoint_and_measure,
        scd.merge_timeline(existing, snapshots, config, dimension.first_start),
        new="count_if(change_type = 'new')",
        modified=f"count_if({scd.IS_MODIFIED})",
        differing="count_if(change_type <> 'stored')",
        unkeyed=f"count_if({key} IS NULL)",
        highest=f"coalesce(max({key}), 0)",
        conflict=f"min(IF(is_conflict, {config.natural_key}, NULL))",
        backdated=f"min(IF(end_date < start_date, {config.natural_key}, NULL))",
    )
    # The timeline excludes previously closed versions, but in an imported dimension one may have the highest key.
    has_closed = any(
        "is_current=false" in batch.partitions
        for batch in run.warehouse.batches(dimension.table)
    )
    (timeline, metrics), max_closed_key = run_concurrently(
        run.warehouse.spark,
        compute_timeline,
        lambda: (
            highest_key(existing.filter("NOT is_current"), key) if has_closed else 0
        ),
    )
    if metrics["conflict"] is not None:
        raise IntegrityError(
            f"One snapshot holds {dimension.name} {metrics['conflict']} with different values."
        )
    if metrics["backdated"] is not None:
        raise IntegrityError(
            f"A change to {dimension.name} {metrics['backdated']} predates its current version."
        )

    run.count_changes(metrics["new"], metrics["modified"])

    def write_dimension() -> None:
        versions = scd.build_versions(timeline, config)
        keyed_dfs = [versions.filter(f"{key} IS NOT NULL")]
        if metrics["unkeyed"]:
            max_key = max(metrics["highest"], max_closed_key)
            keyed_dfs.append(
                assign_sequential_keys(
                    versions.filter(f"{key} IS NULL"), key, after=max_key
                )
            )
        if config.versioned:
            run.replace_partitions(dimension.table, [True], union_all(keyed_dfs))
        else:
            run.replace(dimension.table, union_all(keyed_dfs))

    def write_change_log() -> None:
        if metrics["modified"]:
            run.append(dimension.change_log, timeline.filter(scd.IS_MODIFIED))

    if metrics["differing"]:
        run_concurrently(run.warehouse.spark, write_dimension, write_change_log)


def insert_new_members(run: Run, dimension: Dimension, members: DataFrame) -> None:
    """Insert members that are not yet in the dimension, leaving existing rows unchanged.

    Also used to seed an empty dimension. Validity columns take the table's default values.
    """
    natural_key = dimension.rules.natural_key
    key = dimension.rules.surrogate_key
    existing = run.warehouse.read(dimension.table)
    new_rows, metrics = checkpoint_and_measure(
        members.join(existing, natural_key, "left_anti"), rows="count(*)"
    )
    run.count_changes(metrics["rows"])
    if metrics["rows"]:
        _, max_key = run_concurrently(
            run.warehouse.spark,
            partial(require_primary_key, new_rows, [natural_key]),
            partial(highest_key, existing, key),
        )
        run.append(
            dimension.table, assign_sequential_keys(new_rows, key, after=max_key)
        )


def merge_staged(
    run: Run, dimension: Dimension, batches: BatchReader | None = None
) -> None:
    """Merge the dimension's staging table as of the run's load date, or clean and merge ``batches`` if given."""
    staged = (
        dimension.stage.rows(batches)
        if batches
        else run.warehouse.read(dimension.stage.table)
    )
    merge_snapshots(
        run,
        dimension,
        dimension.fit(staged).withColumn("snapshot_date", date_literal(run.load_date)),
    )


def extend_calendar(run: Run, orders: DataFrame) -> None:
    """Rewrite the date dimension to cover its existing dates, every ``order_date`` and the following two years."""
    run.count(
        run.replace(
            CALENDAR,
            build_calendar(orders, "order_date", existing=run.warehouse.read(CALENDAR)),
        )
    )


def replay_snapshots(
    warehouse: Warehouse,
    sources: Sources,
    dimensions: Sequence[Dimension],
    load: Callable[[Run, Dimension, DataFrame], None] = merge_snapshots,
) -> None:
    """Load dimensions directly from the source, with one audited run per dimension and snapshot."""

    def load_snapshot(run: Run, dimension: Dimension) -> None:
        load(run, dimension, dimension.snapshot(sources, run.load_date))

    for day in sources.snapshot_dates(*(dimension.source for dimension in dimensions)):
        to_load = [
            dimension
            for dimension in dimensions
            if day in sources.snapshot_dates(dimension.source)
        ]
        jobs = [
            Job(dimension.job, day, partial(load_snapshot, dimension=dimension))
            for dimension in to_load
        ]
        warehouse.run_jobs(warehouse.pending(jobs))


def backfill_dimensions(
    warehouse: Warehouse, sources: Sources, load_date: date
) -> None:
    """Backfill the five empty dimensions and the date dimension from the full source history, in one run each."""

    def backfill(run: Run, dimension: Dimension) -> None:
        merge_snapshots(run, dimension, dimension.history(sources))

    jobs = [
        Job(dimension.job, load_date, partial(backfill, dimension=dimension))
        for dimension in DIMENSIONS
    ]
    warehouse.run_jobs(
        [
            *jobs,
            Job(
                CALENDAR_JOB,
                load_date,
                partial(extend_calendar, orders=sources.table("src_orders")),
            ),
        ]
    )


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the customer dimension, one run per snapshot (Type 2 for location, otherwise Type 1)."""
    return _load_and_read_dimension(spark, source_dir, CUSTOMER)


def load_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the employee dimension, one run per snapshot (Type 1 name and location)."""
    return _load_and_read_dimension(spark, source_dir, EMPLOYEE)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the product dimension, one run per snapshot (Type 1 name, category and supplier)."""
    return _load_and_read_dimension(spark, source_dir, PRODUCT)


def load_dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the shipper dimension, one run per snapshot (Type 1 name)."""
    return _load_and_read_dimension(spark, source_dir, SHIPPER)


def load_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the supplier dimension, one run per snapshot (Type 2 for all attributes)."""
    return _load_and_read_dimension(spark, source_dir, SUPPLIER)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the date dimension covering the orders in all snapshots."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.run(CALENDAR_JOB) as run:
        extend_calendar(run, Sources(spark, source_dir).table("src_orders"))
    return warehouse.read(CALENDAR)


def seed_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the customer and shipper dimensions from their first snapshots and return the customers."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)

    def seed(run: Run, dimension: Dimension) -> None:
        insert_new_members(run, dimension, dimension.snapshot(sources, run.load_date))

    warehouse.run_jobs(
        Job(f"seed_dim_{dimension.name}", first_day, partial(seed, dimension=dimension))
        for dimension in (CUSTOMER, SHIPPER)
        for first_day in sources.snapshot_dates(dimension.source)[:1]
    )
    return warehouse.read(CUSTOMER.table)


def insert_new_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the employee dimension insert-only and return each employee's initial values and first-seen date."""
    warehouse = Warehouse.scratch(spark)
    replay_snapshots(
        warehouse, Sources(spark, source_dir), [EMPLOYEE], load=insert_new_members
    )
    return warehouse.read(EMPLOYEE.table, stamped=True).selectExpr(
        "employee_key",
        "employee_id",
        *EMPLOYEE.rules.overwritten,
        "to_date(etl_load) AS first_seen",
    )


def classify_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change type of each customer in each snapshot: new, historical, changing or unchanged."""
    classified = scd.classify_changes(
        CUSTOMER.history(Sources(spark, source_dir)), CUSTOMER.rules
    )
    return classified.select("customer_id", "snapshot_date", "change_type")


def dimension_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer, employee, product and shipper dimensions and return the union of their change logs."""
    dimensions = (CUSTOMER, EMPLOYEE, PRODUCT, SHIPPER)
    warehouse = Warehouse.scratch(spark)
    replay_snapshots(warehouse, Sources(spark, source_dir), dimensions)
    return union_all(
        warehouse.read(dimension.change_log, stamped=True).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"string({dimension.rules.natural_key}) AS member_id",
            "etl_load",
            "change_type",
            f"{dimension.label} AS member_name",
        )
        for dimension in dimensions
    )


def _load_and_read_dimension(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay_snapshots(warehouse, Sources(spark, source_dir), [dimension])
    return warehouse.read(dimension.table).drop(*dimension.rules.carried)
