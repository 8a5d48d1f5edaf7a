"""Tests for filters, updates, deletes and null handling, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_list, sort_array

from starmart.maintenance import bulk_changes
from starmart.maintenance.derived_tables import clean_customer_text
from starmart.reports import retail, staff
from tests.support import collect_sorted_rows, write_sources

CUSTOMERS = [
    (1, "Abel Ruiz", 24, "PUERTO ZÉLMAR"),
    (2, "Berta Sol", 30, "Lugo"),
    (3, "Iker", 19, None),
    (4, "Pilar", 41, "brenovik "),
    (5, "Olga", None, "Valdorin"),
    (6, None, 25, "Valdorín"),
    (7, "amer", 33, None),
]
DEPARTMENTS = [(1, "sales"), (2, "Finance"), (3, "IT"), (4, "Human Resources")]
# Fields: employee ID, department ID, hire date, salary, bonus, phone, email, secondary email.
STAFF = [
    (
        1,
        1,
        "2020-01-01 15:00",
        "10000",
        "250",
        "555-0101",
        "one@example.org",
        "uno@example.org",
    ),
    (2, 1, "2020-01-02", "9999.50", None, None, None, "two@example.org"),
    (3, 2, "2018-05-05", "5000", "0", "", None, None),
    (4, 2, "2018-05-05", "12000", "60", None, "", "four@example.org"),
    (5, 3, "2019-12-31", "4999.99", "1", None, None, None),
    (6, 3, "2020-01-01", "0", "100", None, None, None),
    (7, 4, "2015-01-01", "9999", None, None, None, None),
    (8, None, "2021-01-01", "7000", None, None, None, None),
    (9, 2, "2021-01-01", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    employees = [
        {
            "employee_id": employee_id,
            "first_name": "Kim",
            "last_name": "Lee",
            "dept_id": dept_id,
        }
        | {
            "hire_date": datetime.fromisoformat(hire_date),
            "snapshot_date": date(2024, 1, 1),
        }
        | {"salary": salary and Decimal(salary), "bonus": bonus and Decimal(bonus)}
        | {"home_phone": phone, "email": email, "secondary_email": secondary_email}
        for employee_id, dept_id, hire_date, salary, bonus, phone, email, secondary_email in STAFF
    ]
    tables = {
        "retail_customers": CUSTOMERS,
        "departments": DEPARTMENTS,
        "src_employees": employees,
    }
    return write_sources(tmp_path_factory.mktemp("worked"), **tables)


def test_customer_updates_apply_sequentially(spark: SparkSession, folder: str) -> None:
    assert collect_sorted_rows(bulk_changes.update_customers_where(spark, folder)) == [
        (1, "Cliente Premium", 24, "Metropoli"),
        (2, "silver customer", 30, "Lugo"),
        (3, "silver customer", 19, "Sin Ciudad"),
        (4, "Pilar", 82, "Metropoli"),
        (5, "Olga", None, "Valdorin"),
        (6, None, 25, "Metropoli"),
        (7, "Cliente Premium", 33, "Sin Ciudad"),
    ]


def test_deletes_use_inclusive_ranges_and_skip_null_predicates(
    spark: SparkSession, folder: str
) -> None:
    assert collect_sorted_rows(
        bulk_changes.delete_customers_where(spark, folder), "retail_id"
    ) == [(1,), (5,)]


def test_updates_salaries_by_department(spark: SparkSession, folder: str) -> None:
    updated_df = bulk_changes.update_salaries_by_department(spark, folder).filter(
        "NOT salary <=> old_salary"
    )
    expected = [
        (1, 10500),
        (2, Decimal("10499.48")),
        (3, 11500),
        (5, Decimal("5499.99")),
    ]
    assert collect_sorted_rows(updated_df, "employee_id", "salary") == expected


def test_deletes_staff_by_department(spark: SparkSession, folder: str) -> None:
    remaining_df = bulk_changes.delete_staff_by_department(spark, folder)
    assert collect_sorted_rows(remaining_df, "employee_id") == [
        (1,),
        (4,),
        (5,),
        (6,),
        (8,),
        (9,),
    ]


def test_ignores_trailing_spaces_and_concatenates_nulls_as_empty_strings(
    spark: SparkSession, folder: str
) -> None:
    cleaned_df = clean_customer_text(spark, folder).filter("retail_id BETWEEN 4 AND 6")
    assert collect_sorted_rows(
        cleaned_df, "retail_id", "name_length", "name_age", "city_normal"
    ) == [
        (4, 5, "Pilar - 41", "BRENOVIK"),
        (5, 4, "Olga - ", "VALDORIN"),
        (6, None, " - 25", "VALDORÍN"),
    ]


def test_filters_ignore_case_but_not_accents_and_never_match_nulls(
    spark: SparkSession, folder: str
) -> None:
    segments = (
        retail.filter_customers(spark, folder)
        .groupBy("segment")
        .agg(sort_array(collect_list("retail_id")))
    )
    assert dict(segments.collect()) == {
        "in_city": [6],
        "elsewhere": [1, 2, 4, 5],
        "no_city": [3, 7],
        "thirty_plus": [2, 4, 7],
        "young_in_cities": [6],
    }


def test_fallbacks_replace_nulls_but_not_empty_strings(
    spark: SparkSession, folder: str
) -> None:
    contacts_df = (
        staff.contact_fallbacks(spark, folder)
        .filter("employee_id <= 4")
        .drop("full_name")
    )
    assert collect_sorted_rows(contacts_df) == [
        (1, "555-0101", "one@example.org", "$250.00"),
        (2, "No Disponible", "two@example.org", "sin bono"),
        (3, "", "Sin Correo", "sin bono"),
        (4, "No Disponible", "", "$60.00"),
    ]


def test_salary_bands_and_bonus_ratios_at_boundary_values(
    spark: SparkSession, folder: str
) -> None:
    band_rows = collect_sorted_rows(
        staff.salary_bands(spark, folder), "employee_id", "band", "bonus_ratio"
    )
    assert (
        " ".join(band for _, band, _ in band_rows)
        == "Alto Bajo Medio Alto Bajo Bajo Medio Medio Bajo"
    )
    assert [band_rows[index][2] for index in (0, 1, 2, 5)] == [0.025, None, 0, None]
