"""Sales tables outside the star schema: a ledger that upserts corrections, and surrogate keys in load order."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from starmart.functions.dates import date_literal
from starmart.operators.keys import highest_key, number_in_order
from starmart.plans import staging
from starmart.plans.facts import LINE_KEY
from starmart.session import checkpoint, checkpoint_and_measure
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

_MONTH_KEY_TEMPLATE = "year({0}) * 100 + month({0})"

SALES_LEDGER = Table(
    "mart",
    "sales_ledger",
    f"""{staging.SALES.table.columns}, first_loaded DATE NOT NULL, last_changed DATE NOT NULL,
    revisions INT NOT NULL, order_month INT NOT NULL""",
    partition_by="order_month",
)
SALES_KEYS = Table(
    "mart",
    "sales_keys",
    "order_number BIGINT NOT NULL, product_id BIGINT NOT NULL, sales_key BIGINT NOT NULL",
)

# Sort order for assigning surrogate keys within a load. It has no ties, so the keys are deterministic.
LOAD_ORDER = (
    "customer_id",
    "employee_id",
    "product_id",
    "shipper_id",
    "order_day",
    "order_number",
)


def merge_into_ledger(run: Run, sales: DataFrame) -> None:
    """Upsert staged order lines by order and product, regardless of order date, and track each line's revision count.

    Only the ``order_month`` partitions that gain, lose or update a row are rewritten. Without changes, none are.
    """
    value_columns = [
        name for name in staging.SALES.table.schema.names if name not in LINE_KEY
    ]
    row_struct = f"struct({', '.join(value_columns)})"
    load_date_sql = f"DATE '{run.load_date}'"
    target = run.warehouse.read(SALES_LEDGER).selectExpr(
        *LINE_KEY, f"{row_struct} AS old", "first_loaded", "revisions"
    )
    new_or_changed = sales.join(target, LINE_KEY, "left").filter(
        f"{row_struct} IS DISTINCT FROM old"
    )
    changes, metrics = checkpoint_and_measure(
        new_or_changed.selectExpr(
            *LINE_KEY,
            *value_columns,
            f"coalesce(first_loaded, {load_date_sql}) AS first_loaded",
            f"{load_date_sql} AS last_changed",
            "coalesce(revisions + 1, 0) AS revisions",
            f"{_MONTH_KEY_TEMPLATE.format('order_date')} AS order_month",
            f"{_MONTH_KEY_TEMPLATE.format('old.order_date')} AS old_month",
        ),
        new="count_if(revisions = 0)",
        modified="count_if(revisions > 0)",
        months="to_json(array_union(collect_set(order_month), collect_set(old_month)))",
    )
    run.count_changes(metrics["new"], metrics["modified"])
    run.upsert(SALES_LEDGER, json.loads(metrics["months"]), changes, LINE_KEY)


def append_sales_keys(run: Run, sales: DataFrame) -> None:
    """Assign surrogate keys to staged order lines in load order, continuing from the maximum stored key."""
    lines = sales.withColumn("order_day", to_date("order_date")).select(*LOAD_ORDER)
    max_key = highest_key(run.warehouse.read(SALES_KEYS), "sales_key")
    run.count_changes(
        run.append(
            SALES_KEYS, number_in_order(lines, "sales_key", LOAD_ORDER, after=max_key)
        )
    )


def merge_sales_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every sales snapshot into the ledger and return each line's latest values and revision metadata."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for day in sources.snapshot_dates(*(feed.source for feed in staging.SALES.feeds)):
        orders, lines = map(
            staging.latest_source_reader(sources, day), staging.SALES.feeds
        )
        with warehouse.run("merge_sales_by_key", day) as run:
            merge_into_ledger(run, staging.build_valid_sales(orders, lines))
    return warehouse.read(SALES_LEDGER).drop("order_month")


def assign_sales_keys(
    spark: SparkSession, source_dir: str, second_load: date = date(2024, 1, 1)
) -> DataFrame:
    """Assign surrogate keys to the latest sales in two loads: orders before ``second_load``, then the rest."""
    warehouse = Warehouse.scratch(spark)
    staged_df = staging.read_latest_sales(Sources(spark, source_dir))
    sales = checkpoint(staged_df.drop("units", "unit_price", "discount", "amount"))
    is_first_load = to_date("order_date") < date_literal(second_load)
    for batch_df in (sales.filter(is_first_load), sales.filter(~is_first_load)):
        with warehouse.run("assign_sales_keys") as run:
            append_sales_keys(run, batch_df)
    return warehouse.read(SALES_KEYS)
