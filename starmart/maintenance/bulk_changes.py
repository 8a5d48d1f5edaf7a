"""Conditional updates and deletes on the retail customers and staff tables.

A sequence of statements is combined into a single projection or filter, so the table is rewritten only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from starmart.functions.text import equals_any, like_ignore_case
from starmart.maintenance.tables import (
    RETAIL_CUSTOMERS,
    rewrite_table,
    create_warehouse_with_table,
)
from starmart.operators.mutations import (
    delete_joined,
    delete_where,
    update_joined,
    update_where,
)
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse

# age is a BIGINT because doubling it could overflow an INT.
WIDE_CUSTOMERS = Table(
    "retail",
    "customers",
    "retail_id BIGINT NOT NULL, full_name STRING, age BIGINT, city STRING",
)

# old_salary holds the source value. salary needs a higher precision to accommodate raises.
STAFF = Table(
    "personnel",
    "staff",
    """employee_id BIGINT NOT NULL, dept_id BIGINT, hire_date TIMESTAMP_NTZ, old_salary DECIMAL(10,2),
    salary DECIMAL(12,2)""",
)


def relabel_customers(customers: DataFrame) -> DataFrame:
    """Fill null cities, merge three cities into one, rename two groups and double selected ages, in that order."""
    return update_where(
        customers,
        (isnull("city"), {"city": lit("Sin Ciudad")}),
        (
            equals_any("city", "puerto Zélmar", "Valdorín", "Brenovik"),
            {"city": lit("Metropoli")},
        ),
        (like_ignore_case("full_name", "A%"), {"full_name": lit("Cliente Premium")}),
        (like_ignore_case("full_name", "%er%"), {"full_name": lit("silver customer")}),
        ((col("age") >= 30) & equals_any("city", "metropoli"), {"age": col("age") * 2}),
    )


def purge_customers(customers: DataFrame) -> DataFrame:
    """Delete the customers aged 25 to 30, then those whose name ends in ``r``."""
    remaining_df = delete_where(customers, col("age").between(25, 30))
    return delete_where(remaining_df, like_ignore_case("full_name", "%r"))


def raise_salaries(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Raise salaries by 5% in Sales, to a minimum of 11500 in Finance, and by 10% for IT staff hired before 2020."""
    return update_joined(
        staff,
        departments,
        "dept_id",
        (_in_department("Sales"), {"salary": expr("round(salary * 1.05, 2)")}),
        (_in_department("Finance") & expr("salary < 11500"), {"salary": lit(11500)}),
        (
            _in_department("IT") & expr("year(hire_date) < 2020"),
            {"salary": expr("round(salary * 1.10, 2)")},
        ),
    )


def dismiss_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Delete Human Resources, those in Finance earning under 12000 and those who joined Sales after 2020-01-01."""
    delete_condition = (
        _in_department("Human Resources")
        | (_in_department("Finance") & expr("salary < 12000"))
        | (_in_department("Sales") & expr("to_date(hire_date) > DATE '2020-01-01'"))
    )
    return delete_joined(staff, departments, "dept_id", delete_condition)


def update_customers_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply five conditional updates in sequence, each to the previous result, and return the retail customers."""
    warehouse = create_warehouse_with_table(
        WIDE_CUSTOMERS, Sources(spark, source_dir).table("retail_customers")
    )
    return rewrite_table(
        warehouse, WIDE_CUSTOMERS, "relabel_customers", relabel_customers
    )


def delete_customers_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete retail customers by age and by name, and return the remaining rows. Nulls match neither condition."""
    warehouse = create_warehouse_with_table(
        RETAIL_CUSTOMERS, Sources(spark, source_dir).table("retail_customers")
    )
    return rewrite_table(
        warehouse, RETAIL_CUSTOMERS, "purge_customers", purge_customers
    ).drop("call_id")


def update_salaries_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply two departmental raises and a salary floor, and return the staff with their old and new salaries."""
    warehouse, departments = _load_staff_and_departments(spark, source_dir)
    updated_df = rewrite_table(
        warehouse,
        STAFF,
        "raise_salaries",
        lambda staff: raise_salaries(staff, departments),
    )
    return updated_df.drop("hire_date")


def delete_staff_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete staff by department, salary and hire date, and return the remaining rows."""
    warehouse, departments = _load_staff_and_departments(spark, source_dir)
    remaining_df = rewrite_table(
        warehouse,
        STAFF,
        "dismiss_staff",
        lambda staff: dismiss_staff(staff, departments),
    )
    return remaining_df.selectExpr(
        "employee_id", "dept_id", "old_salary AS salary", "hire_date"
    )


def _in_department(name: str) -> Column:
    return equals_any("dept_name", name)


def _load_staff_and_departments(
    spark: SparkSession, source_dir: str
) -> tuple[Warehouse, DataFrame]:
    sources = Sources(spark, source_dir)
    staff = sources.newest(
        "src_employees", "employee_id", "dept_id", "hire_date", "salary"
    )
    return create_warehouse_with_table(
        STAFF, staff.withColumn("old_salary", col("salary"))
    ), sources.table("departments")
