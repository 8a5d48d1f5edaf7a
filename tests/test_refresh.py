"""End-to-end load tests: point-in-time dimension lookups, high-water marks, restarts and star schema reports."""

from __future__ import annotations
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import landing, mart, staging
from starmart.plans.facts import FACT_SALES, facts_with_natural_ids
from starmart.plans.refresh import refresh, refresh_warehouse
from starmart.plans.sales_ledger import SALES_LEDGER, merge_into_ledger
from starmart.quality.star_checks import check_star
from starmart.reports.dashboards import (
    dashboard_datasets,
    monthly_datasets,
    refresh_dashboards,
)
from starmart.session import generate_unique_name, work_folder
from starmart.sources.snapshots import LiveSources, Sources
from starmart.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows, settings, write_sources

JUNE, JULY = date(2020, 6, 1), date(2020, 7, 1)


def shop(
    snapshot_date: date, city: str, orders: dict[int, str], order_lines: list[tuple]
) -> dict[str, list[dict]]:
    """Build a source snapshot with the given order dates and order lines, and one row in each other table."""
    foreign_keys = {"customer_id": "C", "employee_id": 1, "ship_via": 1}
    tables = {
        "src_customers": [{"customer_id": "C", "company_name": "Core", "city": city}],
        "src_employees": [{"employee_id": 1, "first_name": "Kim", "last_name": "Lee"}],
        "src_shippers": [{"shipper_id": 1, "company_name": "Swift"}],
        "src_suppliers": [{"supplier_id": 1, "company_name": "Mill"}],
        "src_categories": [{"category_id": 1, "category_name": "Tools"}],
        "src_products": [
            {"product_id": 1, "product_name": "Saw", "supplier_id": 1, "category_id": 1}
        ],
        "src_orders": [
            foreign_keys
            | {"order_id": order_id, "order_date": datetime.fromisoformat(ts)}
            for order_id, ts in orders.items()
        ],
        "src_order_details": [
            {
                "order_id": order_id,
                "product_id": product_id,
                "quantity": quantity,
                "unit_price": Decimal(20),
                "discount": discount,
            }
            for order_id, product_id, quantity, discount in order_lines
        ],
    }
    return {
        name: [row | {"snapshot_date": snapshot_date} for row in rows]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def shop_sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Sources:
    """Write June and July snapshots.

    In July, the customer's city changes, order 1 is corrected and order 2 arrives late, dated on the high-water mark.
    """
    june = shop(JUNE, "Rome", {1: "2020-06-01 09:00"}, [(1, 1, 5, 0.1)])
    order_dates = {
        1: "2020-06-01 09:00",
        2: "2020-06-01 15:00",
        3: "2020-06-30 23:59",
        4: "2020-07-01 00:00",
    }
    valid_lines = [(1, 1, 6, 0.1), (2, 1, 1, 0), (3, 1, 1, 0), (4, 1, 1, 0)]
    invalid_lines = [(4, 9, 1, 0), (5, 1, 0, 0), (6, 1, 1, 1.5), (7, 1, 1, 0)]
    july = shop(
        JULY,
        "Bari",
        order_dates | {5: "2020-07-02", 6: "2020-06-02"},
        valid_lines + invalid_lines,
    )
    source_dir = write_sources(
        tmp_path_factory.mktemp("shop"),
        **{name: june[name] + july[name] for name in june},
    )
    return Sources(spark, source_dir)


def facts(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        facts_with_natural_ids(warehouse),
        "order_number",
        "year(customer_start_date)",
        "extended_amount",
    )


def collect_total_sales(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        monthly_datasets(warehouse).filter("dataset = 'total'"),
        "order_month",
        "net_amount",
    )


def jobs_overlap_and_commit_in_order(
    warehouse: Warehouse, june_job: str, july_job: str
) -> bool:
    """Return whether the July job started before the June job finished but committed after it."""
    runs = {
        (run.job, run.etl_load.date()): run for run in warehouse.audit.table().collect()
    }
    june_run = runs[june_job, JUNE]
    july_run = runs[july_job, JULY]
    return (
        july_run.started_at < june_run.finished_at
        and june_run.sequence < july_run.sequence
    )


def test_incremental_load_rerun_and_rebuild(shop_sources: Sources) -> None:
    warehouse = refresh(
        shop_sources,
        work_folder(shop_sources.spark),
        database_prefix=generate_unique_name(),
    )
    expected_facts = [(1, 1900, 90), (3, 1900, 20), (4, 2020, 20)]
    expected_rejects = [(2, "late"), (4, "product"), (5, "quantity"), (6, "discount")]
    assert facts(warehouse) == expected_facts
    assert (
        collect_sorted_rows(
            warehouse.read_rejects(FACT_SALES), "order_number", "reason"
        )
        == expected_rejects
    )
    staging_rejects = collect_sorted_rows(
        warehouse.read_rejects(staging.SALES.table),
        "order_number",
        "source_price",
        "reason",
    )
    assert staging_rejects == [(7, 20, "no_order")]

    refresh_dashboards(warehouse, JULY)
    mart.load_star(warehouse, JULY)
    refresh_dashboards(warehouse, JULY)
    assert facts(warehouse) == expected_facts
    assert (
        collect_sorted_rows(
            warehouse.read_rejects(FACT_SALES), "order_number", "reason"
        )
        == expected_rejects
    )
    assert collect_total_sales(warehouse) == [(JUNE, 110), (JULY, 20)]

    mart.rebuild_facts(warehouse, JULY)
    refresh_dashboards(warehouse, JULY)
    assert facts(warehouse) == [
        (1, 1900, 108),
        (2, 1900, 20),
        (3, 1900, 20),
        (4, 2020, 20),
    ]
    assert collect_total_sales(warehouse) == [(JUNE, 148), (JULY, 20)]


def test_refresh_skips_completed_date_and_rejects_earlier_date(
    shop_sources: Sources,
) -> None:
    location = work_folder(shop_sources.spark)
    prefix = generate_unique_name()
    run_count = refresh(shop_sources, location, [JULY], prefix).audit.table().count()
    assert shop_sources.spark.table(f"{prefix}_mart.fact_sales").count() == 4

    with pytest.raises(ValueError, match="later day"):
        refresh(shop_sources, location, [JUNE], prefix)
    for load_dates in ([JULY], None):
        assert (
            refresh(shop_sources, location, load_dates, prefix).audit.table().count()
            == run_count
        )


def test_late_arriving_table_is_loaded_into_facts_on_next_refresh(
    shop_sources: Sources,
) -> None:
    location = work_folder(shop_sources.spark)
    prefix = generate_unique_name()
    partial_warehouse = refresh(
        shop_sources.before_arrival_of("src_order_details", JULY),
        location,
        database_prefix=prefix,
    )
    assert facts(partial_warehouse) == [(1, 1900, 90)]

    warehouse = refresh(shop_sources, location, database_prefix=prefix)
    assert facts(warehouse) == [(1, 1900, 90), (3, 1900, 20), (4, 2020, 20)]
    output_dfs = warehouse.read(FACT_SALES), *map(
        warehouse.read_rejects, (FACT_SALES, staging.SALES.table)
    )
    output_keys = sorted(
        key
        for df in output_dfs
        for key in collect_sorted_rows(df, "order_number", "product_id")
    )
    assert output_keys == collect_sorted_rows(
        shop_sources.newest("src_order_details", "order_id", "product_id")
    )
    rerun_jobs = collect_sorted_rows(
        warehouse.audit.table().filter("run_id > 40"), "job"
    )
    assert rerun_jobs == [
        ("build_dim_date",),
        ("land_order_details",),
        ("load_fact_sales",),
        ("stage_sales",),
    ]


def test_failed_fact_load_aborts_concurrent_landing_and_restart_completes_both(
    shop_sources: Sources, monkeypatch: pytest.MonkeyPatch
) -> None:
    def fail(*_: object) -> None:
        raise OSError("Stopped on purpose.")

    location = work_folder(shop_sources.spark)
    prefix = generate_unique_name()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(mart, "append_facts", fail)
        refresh(shop_sources, location, database_prefix=prefix)

    warehouse = refresh(shop_sources, location, database_prefix=prefix)
    landing_runs = collect_sorted_rows(
        warehouse.audit.table().filter("job = 'land_orders'"),
        "run_id",
        "date(etl_load)",
        "row_count",
    )
    assert [run[1:] for run in landing_runs] == [(JUNE, 1), (JULY, None), (JULY, 6)]
    assert warehouse.read(landing.ORDERS.table).count() == 7
    assert facts(warehouse) == [(1, 1900, 90), (3, 1900, 20), (4, 2020, 20)]


def test_dashboard_refresh_overlaps_next_day_staging(
    shop_sources: Sources, warehouse: Warehouse, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    dashboard_datasets(warehouse.spark, shop_sources.folder)
    assert jobs_overlap_and_commit_in_order(
        warehouse, "refresh_dashboards", "stage_sales"
    )
    assert collect_sorted_rows(
        warehouse.audit.table().filter("job = 'refresh_dashboards'"), "row_count"
    ) == [(4,), (8,)]
    assert collect_total_sales(warehouse) == [(JUNE, 110), (JULY, 20)]


def test_fact_load_overlaps_next_day_landing(
    shop_sources: Sources, warehouse: Warehouse, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr("starmart.plans.refresh.work_folder", lambda _: warehouse.root)
    assert collect_sorted_rows(
        refresh_warehouse(warehouse.spark, shop_sources.folder)
    ) == [(2020, "Tools", 3, 7, 130)]
    assert jobs_overlap_and_commit_in_order(
        warehouse.reopened(), "load_fact_sales", "land_orders"
    )


def test_snapshot_dates_are_read_from_partition_names(
    shop_sources: Sources, tmp_path: Path
) -> None:
    shop_sources.table("src_shippers").write.parquet(
        f"{tmp_path}/src_shippers.parquet", partitionBy="snapshot_date"
    )
    for file in tmp_path.glob("*/*/*.parquet"):
        file.write_text("unreadable on purpose")
    assert Sources(shop_sources.spark, str(tmp_path)).snapshot_dates(
        "src_shippers"
    ) == [JUNE, JULY]


def test_uncommitted_landing_batch_is_not_staged(
    shop_sources: Sources, warehouse: Warehouse
) -> None:
    landing.land_sources(warehouse, shop_sources, [JUNE], [landing.CUSTOMERS])
    uncommitted_run = warehouse.start(landing.CUSTOMERS.job, JULY)
    landing.land_snapshot(uncommitted_run, shop_sources, landing.CUSTOMERS)

    staging.stage_tables(warehouse, JULY, [staging.CUSTOMERS])
    assert collect_sorted_rows(warehouse.read(staging.CUSTOMERS.table), "city") == [
        ("Rome",)
    ]
    assert landing.get_run_lineage(
        warehouse, landing.CUSTOMERS, uncommitted_run.record.run_id
    ).isEmpty()
    assert landing.get_run_lineage(warehouse, landing.CUSTOMERS, 99).isEmpty()


def test_staging_uses_latest_snapshot_regardless_of_landing_order(
    shop_sources: Sources, warehouse: Warehouse
) -> None:
    landing.land_sources(warehouse, shop_sources, [JULY, JUNE], staging.SALES.feeds)
    staging.stage_tables(warehouse, JULY, [staging.SALES])
    assert collect_sorted_rows(
        warehouse.read(staging.SALES.table).filter("order_number = 1"),
        "units",
        "amount",
    ) == [(6, 108)]


def test_late_arriving_snapshot_lands_exactly_once(
    shop_sources: Sources, warehouse: Warehouse
) -> None:
    for sources in (LiveSources(warehouse.spark, {}, JUNE), shop_sources, shop_sources):
        landing.land_sources(warehouse, sources, [JUNE, JUNE], [landing.SHIPPERS])
    assert collect_sorted_rows(warehouse.audit.table(), "run_id", "row_count") == [
        (1, 0),
        (2, 1),
    ]


def test_restaging_from_unknown_run_raises(warehouse: Warehouse) -> None:
    with pytest.raises(ValueError, match="Run 7 landed no batch"):
        staging.landed_run_reader(warehouse, {landing.ORDERS: 7})


def test_live_tables_land_as_daily_snapshot_and_fail_on_null_key(
    warehouse: Warehouse,
) -> None:
    def land_shipper(load_date: date, shipper_id: int | None) -> None:
        schema = "Company_Name STRING, phone STRING, shipper_id INT"
        shippers_df = make_df(warehouse.spark, schema, [("Swift", None, shipper_id)])
        landing.land_sources(
            warehouse,
            LiveSources(warehouse.spark, {"src_shippers": shippers_df}, load_date),
            [load_date],
        )

    land_shipper(JUNE, 1)
    with pytest.raises(PySparkException, match="shipper_id is null"):
        land_shipper(JULY, None)
    landed_df = warehouse.read(landing.SHIPPERS.table, stamped=True)
    assert collect_sorted_rows(
        landed_df, "shipper_id", "company_name", "phone", "to_date(etl_load)"
    ) == [(1, "Swift", None, JUNE)]


def test_ledger_merge_counts_inserts_and_updates_once(
    shop_sources: Sources, warehouse: Warehouse
) -> None:
    for load_date in (JUNE, JULY, JULY):
        orders_df, lines_df = (
            feed.snapshot(shop_sources, load_date) for feed in staging.SALES.feeds
        )
        with warehouse.run("merge", load_date) as run:
            merge_into_ledger(run, staging.build_valid_sales(orders_df, lines_df))
    assert collect_sorted_rows(
        warehouse.audit.table(), "run_id", "new_rows", "modified_rows"
    ) == [(1, 1, 0), (2, 6, 1), (3, 0, 0)]
    revised_df = warehouse.read(SALES_LEDGER).filter("revisions > 0")
    assert collect_sorted_rows(
        revised_df, "order_number", "first_loaded", "last_changed", "revisions"
    ) == [(1, JUNE, JULY, 1)]
    assert run.record.written == []

    corrected_df = (
        staging.build_valid_sales(orders_df, lines_df)
        .filter("order_number = 5")
        .replace(0, 1, "units")
    )
    with warehouse.run("merge", JULY) as run:
        merge_into_ledger(run, corrected_df)
    assert run.record.partitions == ["mart.sales_ledger/order_month=202007"]
    assert warehouse.reopened().read(SALES_LEDGER).count() == 7


def test_fact_files_are_clustered_by_order_date(
    spark: SparkSession, data_dir: Path
) -> None:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse = mart.build_full_load_warehouse(
            Sources(spark, str(data_dir / "sf0.001"))
        )
    by_file = (
        warehouse.read(FACT_SALES)
        .selectExpr("input_file_name() AS file", "order_date_key")
        .groupBy("file")
    )
    date_ranges = collect_sorted_rows(
        by_file.agg(F.min("order_date_key"), F.max("order_date_key")).drop("file")
    )
    assert len(date_ranges) >= 8
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(date_ranges)
    )


def test_loaded_star_schema_passes_all_integrity_checks(
    spark: SparkSession, awkward_dir: str
) -> None:
    assert (
        collect_sorted_rows(check_star(spark, awkward_dir), "violations") == [(0,)] * 40
    )
