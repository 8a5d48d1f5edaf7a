"""Test the star schema import against a row-by-row reference implementation of its validation rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from starmart.plans.dimensions import CALENDAR, SHIPPER
from starmart.plans.star_import import (
    check_exported_star,
    read_exported_tables,
    import_star,
    import_star_tables,
)
from starmart.sources.snapshots import Sources
from starmart.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows, write_sources


def filter_unique_rows(rows: set[Row], *key_columns: str) -> set[Row]:
    counts = Counter(tuple(row[column] for column in key_columns) for row in rows)
    return {
        row for row in rows if counts[tuple(row[column] for column in key_columns)] == 1
    }


def sound_version(row: Row, rows: set[Row]) -> bool:
    def overlaps(other: Row) -> bool:
        return max(row.start_date, other.start_date) < min(
            row.end_date or date.max, other.end_date or date.max
        )

    return (
        None not in (row.member_id, row.company_name, row.start_date)
        and row.is_current == (row.end_date is None)
        and row.start_date <= (row.end_date or date.max)
        and not any(
            overlaps(other)
            for other in rows - {row}
            if other.member_id == row.member_id and other.start_date
        )
    )


def sound_member(row: Row, rows: set[Row]) -> bool:
    product_attributes = row[-3:] if row.table_name == "dim_product" else ()
    is_unique = sum(other.member_id == row.member_id for other in rows) == 1
    return (
        None not in (row.member_id, row.member_name, *product_attributes) and is_unique
    )


def sound_day(row: Row, _rows: set[Row]) -> bool:
    if not (day := row.date):
        return False
    date_parts = (
        day.day,
        day.month,
        f"{day:%B}",
        (day.month + 2) // 3,
        day.year,
        day.isocalendar().week,
        day.weekday() > 4,
    )
    return row == (int(f"{day:%Y%m%d}"), day, *date_parts)


def test_sample_import_matches_row_by_row_validation(
    spark: SparkSession, data_dir: Path
) -> None:
    sources = Sources(spark, str(data_dir / "sf0.01"))
    valid_by_table = {}
    expected = []

    def add_expected_summary(
        table: str,
        source_name: str,
        is_valid: Callable[[Row, set[Row]], bool],
        *grain: str,
    ) -> None:
        raw_rows = [
            row
            for row in sources.table(source_name).collect()
            if "table_name" not in row or row.table_name == table
        ]
        rows = set(raw_rows)
        candidates = filter_unique_rows(rows, raw_rows[0].__fields__[0]) & (
            filter_unique_rows(rows, *grain) if grain else rows
        )
        valid_rows = valid_by_table[table] = {
            row[0]: row for row in candidates if is_valid(row, rows)
        }
        amount = (
            sum(row.extended_amount for row in valid_rows.values()) if grain else None
        )
        expected.append(
            (
                table,
                len(raw_rows),
                len(raw_rows) - len(rows),
                len(rows) - len(valid_rows),
                len(valid_rows),
                max(valid_rows),
                amount,
            )
        )

    def is_valid_fact(row: Row, _rows: set[Row]) -> bool:
        dimensions = ("date", "customer", "product", "employee", "shipper", "supplier")
        date_row, customer, *_, supplier = dim_rows = [
            valid_by_table[f"dim_{name}"].get(key)
            for name, key in zip(dimensions, row[1:7])
        ]
        if None in (*row, *dim_rows) or not (
            row.order_qty > 0 and row.unit_price > 0 and 0 <= row.discount <= 1
        ):
            return False
        amount = (row.order_qty * row.unit_price * (1 - row.discount)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        is_effective = all(
            version.start_date <= date_row.date < (version.end_date or date.max)
            for version in (customer, supplier)
        )
        return is_effective and amount == row.extended_amount

    for name in ("customer", "supplier"):
        add_expected_summary(f"dim_{name}", "star_versions", sound_version)
    for name in ("employee", "product", "shipper"):
        add_expected_summary(f"dim_{name}", "star_members", sound_member)
    add_expected_summary("dim_date", "star_dim_date", sound_day)
    add_expected_summary(
        "fact_sales",
        "star_fact_sales",
        is_valid_fact,
        "order_number",
        "product_key",
        "order_date_key",
    )
    assert collect_sorted_rows(import_star(spark, sources.folder)) == sorted(expected)


@pytest.fixture(scope="module")
def small_export(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic export with an SCD gap (customer 2) and overlap (customer 3); only facts 1 and 2 are valid."""
    min_date = date(1900, 1, 1)
    order_date = date(2019, 3, 2)
    change_date = date(2019, 6, 1)
    periods = [
        (1, 1, min_date, None),
        (2, 2, min_date, change_date),
        (3, 3, min_date, change_date),
        (4, 3, order_date, None),
        (5, 4, change_date, None),
    ]
    versions = [
        {
            "member_key": key,
            "table_name": table,
            "member_id": member_id,
            "company_name": "Core",
        }
        | {"start_date": start, "end_date": end, "is_current": not end}
        for table, rows in (("dim_customer", periods), ("dim_supplier", periods[:1]))
        for key, member_id, start, end in rows
    ]
    table_names = ("dim_employee", "dim_product", "dim_shipper")
    members = [
        (1, name, 1, "One", None, None, None, "Tools", 1, "Mill")
        for name in table_names
    ]
    # Each tuple is (fact key, customer key, order number, quantity).
    order_lines = [
        (1, 1, 1, 1),
        (2, 2, 2, 1),
        (3, 3, 3, 1),
        (4, 5, 4, 1),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
    ]
    order_lines += [(7, None, 7, 1), (8, 1, 8, 2)]
    facts = [
        (
            key,
            20190302,
            customer_key,
            1,
            1,
            1,
            1,
            order_number,
            quantity,
            Decimal(10),
            Decimal("0.5"),
            Decimal(5),
        )
        for key, customer_key, order_number, quantity in order_lines
    ]
    tables = {
        "star_versions": versions,
        "star_members": members,
        "star_fact_sales": facts,
    }
    date_rows = [(20190302, order_date, 2, 3, "March", 1, 2019, 9, True)]
    return write_sources(
        tmp_path_factory.mktemp("export"), star_dim_date=date_rows, **tables
    )


def test_export_check_counts_violations(spark: SparkSession, small_export: str) -> None:
    assert collect_sorted_rows(
        check_exported_star(spark, small_export).filter("violations > 0")
    ) == [
        ("dim_customer", "gap", 1),
        ("dim_customer", "overlap", 2),
        ("fact_sales", "computed_amount", 1),
        ("fact_sales", "customer_version", 1),
        ("fact_sales", "grain", 2),
        ("fact_sales", "required", 1),
    ]


def test_import_into_non_empty_mart_raises(
    warehouse: Warehouse, small_export: str
) -> None:
    with warehouse.run("seed") as run:
        run.append(
            SHIPPER.table,
            make_df(warehouse.spark, SHIPPER.table.columns, [(1, 1, "Swift")]),
        )
    with pytest.raises(ValueError, match="empty mart"):
        import_star_tables(
            warehouse, read_exported_tables(Sources(warehouse.spark, small_export))
        )
    assert warehouse.read(CALENDAR).isEmpty()
