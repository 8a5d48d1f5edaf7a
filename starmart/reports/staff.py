"""Reports on current employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from starmart.operators.keys import number_in_order
from starmart.sources.snapshots import Sources


def contact_fallbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's name, phone, first non-null email and bonus, with placeholders for missing values."""
    return _read_employees(
        spark, source_dir, "home_phone", "email", "secondary_email", "bonus"
    ).selectExpr(
        "employee_id",
        "full_name",
        "coalesce(home_phone, 'No Disponible') AS phone",
        "coalesce(email, secondary_email, 'Sin Correo') AS contact_email",
        "IF(bonus <> 0, concat('$', bonus), 'sin bono') AS bonus_label",
    )


def salary_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's salary band and bonus-to-salary ratio. A zero salary gives a null ratio, not an error.

    The middle band ends at 9999 and the high band starts at 10000, so a salary between the two falls in the low band.
    """
    return _read_employees(spark, source_dir, "salary", "bonus").selectExpr(
        "employee_id",
        "upper(full_name) AS full_name",
        "salary",
        "CASE WHEN salary >= 10000 THEN 'Alto' WHEN salary BETWEEN 5000 AND 9999 THEN 'Medio' ELSE 'Bajo' END AS band",
        "nullif(salary, 0) AS nonzero_salary",
        "try_divide(double(bonus), double(salary)) AS bonus_ratio",
    )


def staff_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employees who belong to a department, with row numbers ordered by department and name."""
    employees_df = _read_employees(spark, source_dir, "dept_id", "salary", "hire_date")
    joined_df = employees_df.join(
        Sources(spark, source_dir).table("departments"), "dept_id"
    )
    directory_df = joined_df.select(
        "dept_name", "full_name", "employee_id", "salary", "hire_date"
    )
    return number_in_order(
        directory_df, "line_no", ["dept_name", "full_name", "employee_id"]
    )


def _read_employees(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    employees_df = Sources(spark, source_dir).newest(
        "src_employees", "employee_id", "first_name", "last_name", *columns
    )
    return employees_df.withColumn(
        "full_name", concat_ws(" ", "first_name", "last_name")
    )
