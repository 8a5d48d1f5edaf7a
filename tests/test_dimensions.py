"""Tests for slowly changing dimensions (SCD) and the calendar dimension."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendar import build_calendar
from starmart.operators.constraints import IntegrityError
from starmart.operators.scd import INITIAL_START_DATE
from starmart.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EMPLOYEE,
    backfill_dimensions,
    insert_new_members,
    merge_snapshots,
    replay_snapshots,
)
from starmart.sources.snapshots import Sources
from starmart.storage.summary import RunRecord
from starmart.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows, make_source_df

JANUARY = date(2020, 1, 1)
JUNE = date(2020, 6, 1)
JULY = date(2020, 7, 1)
FIRST_SNAPSHOT = [
    ("A", "Acme", "Oslo"),
    ("B", "Bolt", "Lima"),
    ("C", "Core", "Rome"),
    ("D", "Dune", "Kobe"),
]
FIRST_SNAPSHOT += [("E", "Echo", None), ("F", "Fern", "Cork")]
SECOND_SNAPSHOT = [
    ("A", "Acme", "Oslo"),
    ("B", "Bolt Ltd", "Lima"),
    ("C", "Core", "Bari"),
    ("D", "Dune Ltd", "Nara"),
]
SECOND_SNAPSHOT += [("E", "Echo", None), ("G", "Gale", "Bern")]


def customers(
    spark: SparkSession, snapshot_date: date, members: list[tuple]
) -> DataFrame:
    columns = ("snapshot_date", "customer_id", "company_name", "city")
    return make_source_df(
        spark,
        "src_customers",
        [dict(zip(columns, (snapshot_date, *member))) for member in members],
    )


def load(warehouse: Warehouse, snapshot_date: date, members: list[tuple]) -> RunRecord:
    with warehouse.run(CUSTOMER.job, snapshot_date) as run:
        merge_snapshots(
            run, CUSTOMER, customers(warehouse.spark, snapshot_date, members)
        )
    return run.record


def read_customer_versions(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(CUSTOMER.table),
        "customer_id",
        "start_date",
        "end_date",
        "company_name",
        "city",
    )


def test_type2_changes_add_versions_and_type1_changes_overwrite(
    warehouse: Warehouse,
) -> None:
    load(warehouse, JANUARY, FIRST_SNAPSHOT)
    keys_before = collect_sorted_rows(
        warehouse.read(CUSTOMER.table), "customer_key", "customer_id", "start_date"
    )
    record = load(warehouse, JUNE, SECOND_SNAPSHOT)

    assert read_customer_versions(warehouse) == [
        ("A", INITIAL_START_DATE, None, "Acme", "Oslo"),
        ("B", INITIAL_START_DATE, None, "Bolt Ltd", "Lima"),
        ("C", INITIAL_START_DATE, JUNE, "Core", "Rome"),
        ("C", JUNE, None, "Core", "Bari"),
        ("D", INITIAL_START_DATE, JUNE, "Dune", "Kobe"),
        ("D", JUNE, None, "Dune Ltd", "Nara"),
        ("E", INITIAL_START_DATE, None, "Echo", None),
        ("F", INITIAL_START_DATE, None, "Fern", "Cork"),
        ("G", INITIAL_START_DATE, None, "Gale", "Bern"),
    ]
    keys_after = collect_sorted_rows(
        warehouse.read(CUSTOMER.table), "customer_key", "customer_id", "start_date"
    )
    assert keys_after[:6] == keys_before
    assert [key for key, *_ in keys_after] == list(range(1, 10))
    assert (record.new_rows, record.modified_rows, record.row_count) == (1, 3, 4)
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER.change_log), "company_name", "change_type"
    ) == [
        ("Bolt Ltd", "changing"),
        ("Core", "historical"),
        ("Dune Ltd", "historical"),
    ]


def test_load_is_idempotent(warehouse: Warehouse) -> None:
    load(warehouse, JANUARY, FIRST_SNAPSHOT)
    load(warehouse, JUNE, SECOND_SNAPSHOT)
    record = load(warehouse, JUNE, SECOND_SNAPSHOT * 2)
    assert (record.row_count, record.written) == (0, [])


def test_expired_versions_are_not_rewritten(warehouse: Warehouse) -> None:
    for day, city in [(JANUARY, "Oslo"), (JUNE, "Bari"), (JULY, "Pisa")]:
        load(warehouse, day, [("A", "Acme", city)])
    versions_df = warehouse.reopened().read(CUSTOMER.table, stamped=True)
    assert collect_sorted_rows(
        versions_df, "customer_key", "city", "etl_execution"
    ) == [(1, "Oslo", 2), (2, "Bari", 3), (3, "Pisa", 3)]
    expected_obsolete = [
        warehouse.folder(CUSTOMER.table, 1),
        f"{warehouse.folder(CUSTOMER.table, 2)}/is_current=true",
    ]
    assert warehouse.obsolete_folders(CUSTOMER.table) == expected_obsolete


def test_surrogate_keys_continue_from_max_including_expired_versions(
    warehouse: Warehouse,
) -> None:
    expired_row = {
        "customer_key": 9,
        "customer_id": "Z",
        "company_name": "Zinc",
        "start_date": JANUARY,
        "end_date": JUNE,
    }
    with warehouse.run("import") as run:
        run.append(
            CUSTOMER.table,
            make_df(
                warehouse.spark,
                CUSTOMER.table.columns,
                [expired_row | {"is_current": False}],
            ),
        )
    load(warehouse, JULY, FIRST_SNAPSHOT[:1])
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER.table), "customer_key", "customer_id"
    ) == [(9, "Z"), (10, "A")]


def test_second_type2_change_on_same_day_leaves_zero_length_version(
    warehouse: Warehouse,
) -> None:
    for day, city in [(JANUARY, "Oslo"), (JUNE, "Bari"), (JUNE, "Oslo")]:
        load(warehouse, day, [("A", "Acme", city)])
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER.table), "customer_key", "start_date", "end_date", "city"
    ) == [
        (1, INITIAL_START_DATE, JUNE, "Oslo"),
        (2, JUNE, JUNE, "Bari"),
        (3, JUNE, None, "Oslo"),
    ]


@pytest.mark.parametrize(
    ("day", "members", "message"),
    [
        (
            JULY,
            [("A", "Acme", "Oslo"), ("A", "Acme Ltd", "Oslo")],
            "customer A with different values",
        ),
        (
            JULY,
            [("Z", "Zinc", "Oslo"), ("Z", "Zinc", None)],
            "customer Z with different values",
        ),
        (JANUARY, [("C", "Core", "Pisa")], "customer C predates"),
    ],
)
def test_conflicting_snapshot_fails_and_leaves_dimension_unchanged(
    warehouse: Warehouse, day: date, members: list[tuple], message: str
) -> None:
    load(warehouse, JANUARY, FIRST_SNAPSHOT)
    load(warehouse, JUNE, SECOND_SNAPSHOT)
    versions_before = read_customer_versions(warehouse)
    with pytest.raises(IntegrityError, match=message):
        load(warehouse, day, members)
    assert read_customer_versions(warehouse) == versions_before


def test_load_after_seeding_detects_no_changes(warehouse: Warehouse) -> None:
    with warehouse.run("seed", JANUARY) as run:
        insert_new_members(
            run, CUSTOMER, customers(warehouse.spark, JANUARY, FIRST_SNAPSHOT)
        )
    assert load(warehouse, JANUARY, FIRST_SNAPSHOT).written == []


def test_insert_only_load_rejects_duplicate_keys(warehouse: Warehouse) -> None:
    duplicates_df = customers(
        warehouse.spark, JANUARY, [("A", "Acme", "Oslo"), ("A", "Acme", "Bari")]
    )
    with pytest.raises(IntegrityError, match="Primary key"), warehouse.run(
        "seed"
    ) as run:
        insert_new_members(run, CUSTOMER, duplicates_df)


def test_untracked_attribute_is_updated_but_not_counted_or_logged(
    warehouse: Warehouse,
) -> None:
    for day, title in [(JANUARY, "Clerk"), (JUNE, "Manager")]:
        row = (1, "Kim Lee", None, "SR", None, title, None, day)
        with warehouse.run(EMPLOYEE.job, day) as run:
            merge_snapshots(
                run,
                EMPLOYEE,
                make_df(
                    warehouse.spark, f"{EMPLOYEE.columns}, snapshot_date DATE", [row]
                ),
            )
    assert collect_sorted_rows(
        warehouse.read(EMPLOYEE.table), "employee_key", "title"
    ) == [(1, "Manager")]
    assert run.record.row_count == 0
    assert warehouse.read(EMPLOYEE.change_log).isEmpty()


def test_backfill_matches_incremental_loads(
    spark: SparkSession, awkward_dir: str
) -> None:
    sources = Sources(spark, awkward_dir)
    backfilled = Warehouse.scratch(spark)
    incremental = Warehouse.scratch(spark)
    backfill_dimensions(backfilled, sources, JULY)
    replay_snapshots(incremental, sources, DIMENSIONS)
    for dimension in DIMENSIONS:
        key = dimension.rules.surrogate_key
        for table in (dimension.table, dimension.change_log):
            assert collect_sorted_rows(
                backfilled.read(table).drop(key)
            ) == collect_sorted_rows(incremental.read(table).drop(key))


def make_timestamp_df(spark: SparkSession, *timestamps: str | None) -> DataFrame:
    return make_df(spark, "text STRING", [(ts,) for ts in timestamps]).selectExpr(
        "CAST(text AS TIMESTAMP_NTZ) AS moment"
    )


def test_calendar_uses_iso_weeks_and_extends_two_years_ahead(
    spark: SparkSession,
) -> None:
    days = collect_sorted_rows(
        build_calendar(make_timestamp_df(spark, "2021-01-01 23:59:59", None), "moment")
    )
    assert days[:2] == [
        (20210101, date(2021, 1, 1), 1, 1, "January", 1, 2021, 53, False),
        (20210102, date(2021, 1, 2), 2, 1, "January", 1, 2021, 53, True),
    ]
    assert (len(days), days[-1][0]) == (3 * 365, 20231231)


def test_calendar_is_capped_at_year_9999(spark: SparkSession) -> None:
    assert collect_sorted_rows(
        build_calendar(make_timestamp_df(spark, "9999-12-30"), "moment"), "date_key"
    ) == [(99991230,), (99991231,)]
    assert build_calendar(make_timestamp_df(spark, "+10000-01-01"), "moment").isEmpty()
    assert build_calendar(make_timestamp_df(spark, None), "moment").isEmpty()


def test_calendar_rebuild_preserves_existing_dates(spark: SparkSession) -> None:
    existing_df = build_calendar(
        make_timestamp_df(spark, "2020-03-01", "2022-01-01"), "moment"
    )
    assert collect_sorted_rows(
        build_calendar(make_timestamp_df(spark, "2021-01-01"), "moment", existing_df)
    ) == collect_sorted_rows(existing_df)
