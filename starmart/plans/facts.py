"""The sales fact table: one row per order line, referencing the dimension versions valid on its order date.

Loads are incremental. Only lines dated after the high watermark are loaded, which makes reruns idempotent.
Late-arriving, invalid and unmatched lines are stored alongside the facts as rejects, with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.functions.dates import date_from_key
from starmart.functions.money import extended_amount
from starmart.operators.constraints import not_null_sql, first_violated_rule
from starmart.operators.joins import bloom_semi_join, join_as_of
from starmart.operators.keys import assign_sequential_keys
from starmart.operators.relational import union_all
from starmart.plans.dimensions import CALENDAR, DIMENSIONS
from starmart.session import checkpoint, run_concurrently, write_and_reread
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse, run_id_range

FACT_JOB = "load_fact_sales"

# The high watermark date of an empty fact table.
INITIAL_HIGH_WATERMARK = date(1900, 1, 1)

# The natural key of an order line, stored in the fact table as a degenerate dimension.
LINE_KEY = ["order_number", "product_id"]

_FACT_KEY_COLUMNS = (
    "order_date_key",
    *(dimension.rules.surrogate_key for dimension in DIMENSIONS),
    *LINE_KEY,
)

FACT_SALES = Table(
    "mart",
    "fact_sales",
    """fact_sales_key BIGINT NOT NULL, order_date_key INT NOT NULL, customer_key BIGINT NOT NULL,
    product_key BIGINT NOT NULL, employee_key BIGINT NOT NULL, shipper_key BIGINT NOT NULL,
    supplier_key BIGINT NOT NULL, order_number BIGINT NOT NULL, product_id BIGINT NOT NULL,
    order_qty INT NOT NULL, unit_price DECIMAL(19,4) NOT NULL, discount DECIMAL(5,4) NOT NULL,
    extended_amount DECIMAL(19,4) NOT NULL, order_year INT NOT NULL""",
    partition_by="order_year",
    sort_by="order_date_key",
    reject_columns="""order_number BIGINT, product_id BIGINT, customer_id STRING, employee_id BIGINT,
    shipper_id BIGINT, order_date TIMESTAMP_NTZ, units INT, staged_price DECIMAL(15,2),
    staged_discount DECIMAL(15,2), amount DECIMAL(15,2), high_water_day DATE, reason STRING""",
)

# The keys of all lines loaded or rejected by earlier runs. Bucketed so that lookups do not shuffle this table.
SEEN_LINES = Table(
    "mart",
    "seen_lines",
    "order_number BIGINT, product_id BIGINT, set_aside BOOLEAN",
    bucket_by=tuple(LINE_KEY),
)

# SQL expressions for a fact's order date and the first day of its month.
ORDER_DAY = "make_date(order_year, int(order_date_key DIV 100) - order_year * 100, pmod(order_date_key, 100))"
ORDER_MONTH = "make_date(order_year, int(order_date_key DIV 100) - order_year * 100, 1)"

# Validation rules for staged lines: required columns, value constraints and the six foreign keys.
VALUE_RULES = {
    "incomplete": not_null_sql(
        *LINE_KEY, "customer_id", "employee_id", "shipper_id", "order_date"
    ),
    "too_old": f"order_day > DATE '{INITIAL_HIGH_WATERMARK}'",
    "quantity": "units > 0",
    "price": "unit_price > 0",
    "discount": "discount BETWEEN 0 AND 1",
}
KEY_RULES = {
    "customer": "customer_key IS NOT NULL",
    "employee": "employee_key IS NOT NULL",
    "product": "product_key IS NOT NULL",
    "shipper": "shipper_key IS NOT NULL",
    "supplier": "supplier_key IS NOT NULL",
    "calendar": "order_date_key IS NOT NULL",
}
FACT_RULES = VALUE_RULES | KEY_RULES


class DimensionFrames(NamedTuple):
    """DataFrames for the six dimensions."""

    customer: DataFrame
    employee: DataFrame
    product: DataFrame
    shipper: DataFrame
    supplier: DataFrame
    calendar: DataFrame


class HighWatermark(NamedTuple):
    """The latest order date and highest surrogate key loaded into the fact table."""

    day: date = INITIAL_HIGH_WATERMARK
    key: int = 0


def read_dimensions(warehouse: Warehouse) -> DimensionFrames:
    """Read the six dimension tables from the warehouse."""
    dimension_dfs = {
        dimension.name: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    return DimensionFrames(**dimension_dfs, calendar=warehouse.read(CALENDAR))


def get_high_watermark(warehouse: Warehouse) -> HighWatermark:
    """Return the latest order date and highest surrogate key in the fact table.

    Both increase monotonically across loads, so only the latest batch containing facts is read.
    """
    batches = [batch for batch in warehouse.batches(FACT_SALES) if batch.has_rows]
    if not batches:
        return HighWatermark()
    latest = max(batches, key=lambda batch: batch.last_run)
    # Manually inserted rows have negative run IDs and no ordering guarantee, so scan the full table if any exist.
    facts = warehouse.read(
        FACT_SALES,
        (
            run_id_range(latest.first_run)
            if all(b.first_run > 0 for b in batches)
            else None
        ),
    )
    max_date_key, max_key = facts.selectExpr(
        "max(order_date_key)", "max(fact_sales_key)"
    ).first()
    return HighWatermark(date_from_key(max_date_key), max_key)


def resolve_keys(sales: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Add ``order_day`` and the six surrogate keys to staged sales. Unmatched keys are null."""
    return resolve_product_keys(resolve_order_keys(sales, dimensions), dimensions)


def resolve_order_keys(orders: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Add ``order_day`` and the employee, customer, shipper and date keys to orders or order lines.

    These joins keep the lines of an order adjacent, which makes them cheap to sort and compress.
    """
    with_employee = orders.join(
        dimensions.employee.select("employee_id", "employee_key"), "employee_id", "left"
    )
    with_order_day = with_employee.selectExpr(
        "*", "CAST(order_date AS DATE) AS order_day"
    )
    return (
        join_as_of(
            with_order_day,
            dimensions.customer,
            "customer_id",
            "order_day",
            ["customer_key"],
        )
        .join(
            dimensions.shipper.select("shipper_id", "shipper_key"), "shipper_id", "left"
        )
        .join(
            dimensions.calendar.selectExpr(
                "date AS order_day", "date_key AS order_date_key"
            ),
            "order_day",
            "left",
        )
    )


def resolve_product_keys(lines: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Add the product key and the key of the supplier version valid on ``order_day``."""
    joined = lines.join(
        dimensions.product.select("product_id", "product_key", "supplier_id"),
        "product_id",
        "left",
    )
    return join_as_of(
        joined, dimensions.supplier, "supplier_id", "order_day", ["supplier_key"]
    )


def to_fact_rows(resolved: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Project valid, resolved lines to the fact schema, omitting ``fact_sales_key`` unless in ``extra_columns``."""
    return resolved.withColumn(
        "extended_amount", extended_amount("unit_price", "units", "discount")
    ).selectExpr(
        *extra_columns,
        *_FACT_KEY_COLUMNS,
        "units AS order_qty",
        "CAST(unit_price AS DECIMAL(19,4)) AS unit_price",
        "CAST(discount AS DECIMAL(5,4)) AS discount",
        "extended_amount",
        "year(order_day) AS order_year",
    )


def append_facts(run: Run, sales: DataFrame) -> None:
    """Append the lines of a persisted sales staging table that are dated after the high watermark.

    Each snapshot contains the full history, so most older lines have already been processed. Older lines skip the
    dimension joins, and a reject is recorded only by the first run that cannot load the line.
    """
    warehouse = run.warehouse

    def split_facts_and_rejects() -> tuple[DataFrame, DataFrame]:
        watermark, dimensions = run_concurrently(
            warehouse.spark,
            lambda: get_high_watermark(warehouse),
            lambda: read_dimensions(warehouse),
        )
        is_late = f"CAST(order_date AS DATE) <= DATE '{watermark.day}'"
        facts, invalid = _validate_and_split(
            sales.filter(f"NOT ({is_late}) OR order_date IS NULL"),
            dimensions,
            watermark,
        )
        late = sales.filter(is_late).selectExpr("*", "'late' AS reason")
        return facts, _to_reject_rows(union_all([invalid, late]), watermark)

    (facts, rejects), _ = run_concurrently(
        warehouse.spark, split_facts_and_rejects, lambda: _record_seen_lines(run)
    )
    run.count_changes(
        run.append(FACT_SALES, union_all([facts, find_new_rejects(run, rejects)]))
    )


def find_new_rejects(run: Run, rejects: DataFrame) -> DataFrame:
    """Return the rejects that pass :func:`filter_unseen_rejects`.

    Nearly all have been seen before, so the lookup uses only the key columns and ``reason`` instead of full rows.
    """
    if not run.warehouse.batches(SEEN_LINES) and not run.warehouse.batches(FACT_SALES):
        return rejects
    with run.bucketed(SEEN_LINES) as seen:
        return bloom_semi_join(
            rejects,
            write_and_reread(
                filter_unseen_rejects(rejects.select(*LINE_KEY, "reason"), seen)
            ),
        )


def filter_unseen_rejects(rejects: DataFrame, seen: DataFrame) -> DataFrame:
    """Filter out lines that were already rejected, and late lines that were already loaded."""
    seen_keys = seen.toDF("seen_order", "seen_product", "set_aside")
    keys_match = "order_number = seen_order AND product_id = seen_product"
    return rejects.join(
        seen_keys, expr(f"{keys_match} AND (set_aside OR reason = 'late')"), "left_anti"
    )


def replace_facts(run: Run, sales: DataFrame) -> None:
    """Fully refresh the fact table from staged lines, picking up late-arriving and corrected ones."""
    facts, invalid = _validate_and_split(
        sales, read_dimensions(run.warehouse), HighWatermark()
    )
    run.truncate(SEEN_LINES)
    run.count_changes(
        run.replace(
            FACT_SALES, union_all([facts, _to_reject_rows(invalid, HighWatermark())])
        )
    )


def facts_with_natural_ids(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with dimension surrogate keys replaced by natural keys and version start dates."""
    dimensions = read_dimensions(warehouse)
    lookups = {
        "shipper_key": dimensions.shipper.selectExpr("shipper_key", "shipper_id"),
        "employee_key": dimensions.employee.selectExpr("employee_key", "employee_id"),
        "product_key": dimensions.product.selectExpr("product_key", "product_id"),
        "supplier_key": dimensions.supplier.selectExpr(
            "supplier_key", "supplier_id", "start_date supplier_start_date"
        ),
        "customer_key": dimensions.customer.selectExpr(
            "customer_key", "customer_id", "start_date customer_start_date"
        ),
    }
    facts = warehouse.read(FACT_SALES, stamped=True).drop("product_id")
    for key, lookup_df in lookups.items():
        facts = facts.join(lookup_df, key)
    return facts.selectExpr(
        "fact_sales_key",
        "order_date_key",
        *LINE_KEY,
        "customer_id",
        "customer_start_date",
        "employee_id",
        "shipper_id",
        "supplier_id",
        "supplier_start_date",
        "order_qty",
        "unit_price",
        "discount",
        "extended_amount",
        "to_date(etl_load) AS loaded_on",
    )


def _record_seen_lines(run: Run) -> None:
    """Append the line keys of the fact loads that ``SEEN_LINES`` does not cover yet.

    A run records only earlier loads, so the range starts with the run that last updated the table.
    """
    warehouse = run.warehouse
    seen_run_ids = [batch.last_run for batch in warehouse.batches(SEEN_LINES)]
    run_range = run_id_range(max(seen_run_ids)) if seen_run_ids else None
    if warehouse.batches(FACT_SALES, run_range):
        run.append(
            SEEN_LINES,
            warehouse.read_stored(FACT_SALES, run_range).withColumnRenamed(
                "rejected", "set_aside"
            ),
        )


def _validate_and_split(
    sales: DataFrame, dimensions: DimensionFrames, watermark: HighWatermark
) -> tuple[DataFrame, DataFrame]:
    """Validate staged lines and split them into facts with surrogate keys and invalid lines.

    Facts are range-partitioned so that each file covers few days. A checkpoint is always scanned in full, so the
    few invalid lines are checkpointed separately.
    """
    validated = checkpoint(
        resolve_keys(sales, dimensions).withColumn(
            "reason", first_violated_rule(FACT_RULES)
        )
    )
    valid = validated.filter("reason IS NULL").select(
        *_FACT_KEY_COLUMNS, "order_day", "units", "unit_price", "discount"
    )
    keyed, invalid = run_concurrently(
        sales.sparkSession,
        lambda: assign_sequential_keys(valid, "fact_sales_key", after=watermark.key),
        lambda: checkpoint(validated.filter("reason IS NOT NULL")),
    )
    # Sorting by a single integer is cheap, and the writer's multi-column sort then receives presorted input.
    partitioned = keyed.repartitionByRange(
        "order_date_key", "fact_sales_key"
    ).sortWithinPartitions("order_date_key")
    # Compute amounts last, because sampling for the range boundaries evaluates the upstream plan a second time.
    return to_fact_rows(partitioned, ["fact_sales_key"]), invalid


def _to_reject_rows(rejects: DataFrame, watermark: HighWatermark) -> DataFrame:
    return rejects.selectExpr(
        *LINE_KEY,
        "customer_id",
        "employee_id",
        "shipper_id",
        "order_date",
        "units",
        "unit_price AS staged_price",
        "discount AS staged_discount",
        "amount",
        f"DATE '{watermark.day}' AS high_water_day",
        "reason",
    )
