"""CSV imports of product versions from the CRM and categories from the ERP."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lead
from pyspark.sql.types import StructType

from starmart.operators.joins import lookup
from starmart.operators.relational import first_per_group
from starmart.sources.csv_files import read_archived_csv
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse

_REJECT_COLUMNS = "source_file STRING, line_text STRING, reason STRING"
_CATEGORY_TEXT_COLUMNS = "category_id STRING, category STRING, subcategory STRING"

CRM_PRODUCTS = Table(
    "landing",
    "crm_products",
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, prd_start_dt DATE, prd_end_dt DATE",
    reject_columns=_REJECT_COLUMNS,
)
ERP_CATEGORIES = Table(
    "landing",
    "erp_categories",
    f"{_CATEGORY_TEXT_COLUMNS}, maintenance BOOLEAN",
    reject_columns=_REJECT_COLUMNS,
)

# Reads a set of CSV files with the given schema, for example ``partial(read_csv_folder, spark, folder)``.
CsvReader = Callable[[StructType], DataFrame]


def import_products(run: Run, read: CsvReader) -> None:
    """Append the records from the product files, storing malformed lines as rejects."""
    run.count(run.append(CRM_PRODUCTS, read(CRM_PRODUCTS.schema)))


def import_categories(run: Run, read: CsvReader) -> None:
    """Append the records from the category files. A maintenance flag other than Yes or No becomes null."""
    records = read(StructType.fromDDL(f"{_CATEGORY_TEXT_COLUMNS}, maintenance STRING"))
    maintenance_flag = expr(
        "CASE lower(trim(maintenance)) WHEN 'yes' THEN true WHEN 'no' THEN false END"
    )
    run.count(
        run.append(ERP_CATEGORIES, records.withColumn("maintenance", maintenance_flag))
    )


# Maps each table to its subfolder of the import folder and its import function.
_IMPORTS = {
    CRM_PRODUCTS: ("crm/", import_products),
    ERP_CATEGORIES: ("erp/", import_categories),
}


def import_archive(warehouse: Warehouse, lines: DataFrame, *tables: Table) -> None:
    """Restore the CSV files for ``tables`` from their archived lines and import them."""

    def restore_and_import(run: Run, table: Table) -> None:
        subfolder, import_files = _IMPORTS[table]
        import_files(
            run,
            partial(
                read_archived_csv, lines.filter(col("file_name").startswith(subfolder))
            ),
        )

    today = date.today()
    warehouse.run_jobs(
        Job(f"import_{table.name}", today, partial(restore_and_import, table=table))
        for table in tables
    )


def build_product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity intervals for product versions and join their categories.

    Source end dates are unreliable, so each version ends when the next one starts. Versions with the same start
    date are deduplicated by keeping the highest ID, which also limits a product's window to one row per day.
    """
    valid = products.withColumnRenamed("prd_start_dt", "start_date").dropna(
        subset=["prd_id", "prd_key", "start_date"]
    )
    versions = first_per_group(
        valid, ["prd_key", "start_date"], [desc("prd_id"), "prd_nm", "prd_cost"]
    )
    end_date = lead("start_date").over(
        Window.partitionBy("prd_key").orderBy("start_date")
    )
    intervals = versions.select(
        "prd_key",
        "start_date",
        end_date.alias("end_date"),
        end_date.isNull().alias("is_current"),
        "prd_id",
        "prd_nm",
        "prd_cost",
        expr("replace(left(prd_key, 5), '-', '_') AS category_id"),
    )
    category_lookup = first_per_group(
        categories.drop("maintenance"), ["category_id"], ["category", "subcategory"]
    )
    return lookup(intervals, category_lookup, ["category_id"])


def import_product_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the product CSV files and return the accepted records."""
    return _build_imported_warehouse(spark, source_dir, CRM_PRODUCTS).read(CRM_PRODUCTS)


def import_category_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the category CSV files and return the accepted records."""
    return _build_imported_warehouse(spark, source_dir, ERP_CATEGORIES).read(
        ERP_CATEGORIES
    )


def csv_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the imported product versions as contiguous validity intervals, each with its category."""
    warehouse = _build_imported_warehouse(
        spark, source_dir, CRM_PRODUCTS, ERP_CATEGORIES
    )
    return build_product_history(
        warehouse.read(CRM_PRODUCTS), warehouse.read(ERP_CATEGORIES)
    )


def _build_imported_warehouse(
    spark: SparkSession, source_dir: str, *tables: Table
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    import_archive(warehouse, Sources(spark, source_dir).table("import_lines"), *tables)
    return warehouse
