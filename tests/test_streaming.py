"""Test streaming jobs with uneven micro-batches and a crash between writing a batch and checkpointing its progress."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.maintenance.tables import create_warehouse_with_table
from starmart.plans.dimensions import CUSTOMER, backfill_dimensions
from starmart.plans.facts import FACT_SALES, facts_with_natural_ids
from starmart.plans.staging import SALES
from starmart.sources.snapshots import Sources
from starmart.storage.summary import RunRecord
from starmart.storage.warehouse import Warehouse
from starmart.streaming.ingest import run_available_now, read_file_stream
from starmart.streaming.retail_calls import (
    DAILY_SALES,
    LIVE_CUSTOMERS,
    customer_calls_writer,
    daily_sales_writer,
    add_shard_column,
    upsert_customers,
)
from starmart.streaming.warehouse_loads import (
    STREAMED_ORDERS,
    dimension_writer,
    fact_writer,
    order_landing_writer,
)
from tests.support import assert_matches_spec, collect_sorted_rows, make_source_df

WriterFactory = Callable[[DataFrame, Warehouse], DataStreamWriter]


class StreamHarness:
    """Feeds batches to a streaming job and injects a single failure during the second batch."""

    def __init__(self, input_dir: Path, crash_after_storing: bool) -> None:
        self.inbox = str(input_dir)
        self.crash_after_storing = crash_after_storing

    def run(
        self,
        warehouse: Warehouse,
        source: str,
        batches: Sequence[list[dict]],
        writer_factory: WriterFactory,
    ) -> Warehouse:
        def run_query(target: Warehouse) -> None:
            run_available_now(
                writer_factory(
                    read_file_stream(target.spark, self.inbox, source), target
                )
            )

        for batch_index, rows in enumerate(batches):
            make_source_df(warehouse.spark, source, rows).coalesce(1).write.parquet(
                self.inbox, mode="append"
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="on purpose"):
                    run_query(self.doomed(warehouse.reopened()))
            run_query(warehouse.reopened())
        return warehouse.reopened()

    def doomed(self, warehouse: Warehouse) -> Warehouse:
        original_finish = warehouse.audit.finish

        def failing_finish(record: RunRecord) -> None:
            if self.crash_after_storing:
                original_finish(record)
            raise RuntimeError("crashed on purpose")

        warehouse.audit.finish = failing_finish
        return warehouse


@pytest.fixture(
    params=[True, False], ids=["crash after storing", "crash before storing"]
)
def stream(request: pytest.FixtureRequest, tmp_path: Path) -> StreamHarness:
    return StreamHarness(tmp_path / "inbox", request.param)


@pytest.fixture
def sources(spark: SparkSession, awkward_dir: str) -> Sources:
    return Sources(spark, awkward_dir)


def source_rows(sources: Sources, table_name: str) -> list[dict]:
    return sources.table(table_name).toArrow().to_pylist()


def split_into_three_deliveries(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three uneven batches, ignoring snapshot boundaries and duplicates."""
    first_split = len(rows) // 5
    second_split = len(rows) * 5 // 6
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


def assert_result_matches_spec(
    query_name: str, sources: Sources, result_df: DataFrame
) -> None:
    assert_matches_spec(
        query_name, sources.folder, result_df.columns, result_df.collect()
    )


def test_orders_land_exactly_once(
    stream: StreamHarness, sources: Sources, warehouse: Warehouse
) -> None:
    batches = split_into_three_deliveries(source_rows(sources, "src_orders"))
    warehouse = stream.run(warehouse, "src_orders", batches, order_landing_writer)
    assert_result_matches_spec(
        "stream_land_orders", sources, warehouse.read(STREAMED_ORDERS)
    )
    finished_runs_df = warehouse.audit.table().filter("finished_at IS NOT NULL")
    assert [
        count
        for _, count in collect_sorted_rows(finished_runs_df, "run_id", "row_count")
    ] == [len(rows) for rows in batches]


def test_dimension_load_is_independent_of_batch_boundaries(
    stream: StreamHarness, sources: Sources, warehouse: Warehouse
) -> None:
    batches = split_into_three_deliveries(
        sorted(
            source_rows(sources, "src_customers"), key=lambda row: row["snapshot_date"]
        )
    )
    warehouse = stream.run(
        warehouse,
        "src_customers",
        batches,
        partial(dimension_writer, dimension=CUSTOMER),
    )
    dimension_df = warehouse.read(CUSTOMER.table)
    assert_result_matches_spec("stream_dim_customer", sources, dimension_df)
    assert collect_sorted_rows(dimension_df, "customer_key") == [
        (key + 1,) for key in range(dimension_df.count())
    ]


def test_facts_load_once_per_snapshot(
    stream: StreamHarness, sources: Sources, warehouse: Warehouse
) -> None:
    backfill_dimensions(warehouse, sources, date.today())
    rows = source_rows(sources, "src_order_details")
    first_date = sources.snapshot_dates("src_order_details")[0]
    batches = [
        [row for row in rows if (row["snapshot_date"] == first_date) == is_first]
        for is_first in (True, False)
    ]
    warehouse = stream.run(
        warehouse,
        "src_order_details",
        batches,
        partial(fact_writer, source_dir=sources.folder),
    )
    assert_result_matches_spec(
        "stream_fact_sales", sources, facts_with_natural_ids(warehouse)
    )


def test_snapshot_split_across_batches_loses_no_order_lines(
    stream: StreamHarness, sources: Sources, warehouse: Warehouse
) -> None:
    backfill_dimensions(warehouse, sources, date.today())
    snapshot_date = max(
        {*sources.snapshot_dates("src_orders")}
        & {*sources.snapshot_dates("src_order_details")}
    )
    rows = (
        row
        for row in source_rows(sources, "src_order_details")
        if row["snapshot_date"] == snapshot_date
    )
    lines_by_key = {(row["order_id"], row["product_id"]): row for row in rows}
    batches = [list(lines_by_key.values())[start::2] for start in (0, 1)]
    warehouse = stream.run(
        warehouse,
        "src_order_details",
        batches,
        partial(fact_writer, source_dir=sources.folder),
    )
    output_dfs = (
        warehouse.read(FACT_SALES),
        warehouse.read_rejects(FACT_SALES),
        warehouse.read_rejects(SALES.table),
    )
    assert sorted(
        key
        for df in output_dfs
        for key in collect_sorted_rows(df, "order_number", "product_id")
    ) == sorted(lines_by_key)


def test_single_upsert_rewrites_one_shard_and_replay_is_noop(sources: Sources) -> None:
    warehouse = create_warehouse_with_table(
        LIVE_CUSTOMERS, add_shard_column(sources.table("retail_customers"))
    )
    call = {
        "call_id": 1,
        "called_at": datetime(2024, 1, 1),
        "procedure_name": "update_customer",
        "retail_id": 5,
    }
    for expected_tables in (["retail.decisive_calls", "retail.live_customers"], []):
        with warehouse.run("calls") as run:
            upsert_customers(
                run, make_source_df(warehouse.spark, "procedure_calls", [call])
            )
        assert (
            sorted(path.partition("/")[0] for path in run.record.partitions)
            == expected_tables
        )
    assert (
        warehouse.read(LIVE_CUSTOMERS).count()
        == sources.table("retail_customers").count()
    )


def test_customer_calls_are_applied_in_call_order(
    stream: StreamHarness, sources: Sources
) -> None:
    warehouse = create_warehouse_with_table(
        LIVE_CUSTOMERS, add_shard_column(sources.table("retail_customers"))
    )
    batches = split_into_three_deliveries(source_rows(sources, "procedure_calls"))
    warehouse = stream.run(warehouse, "procedure_calls", batches, customer_calls_writer)
    assert_result_matches_spec(
        "stream_customer_calls",
        sources,
        warehouse.read(LIVE_CUSTOMERS).drop("is_original", "shard"),
    )


def test_redelivered_sales_are_deduplicated(
    stream: StreamHarness, sources: Sources, warehouse: Warehouse
) -> None:
    batches = split_into_three_deliveries(source_rows(sources, "procedure_calls"))
    warehouse = stream.run(warehouse, "procedure_calls", batches, daily_sales_writer)
    assert_result_matches_spec(
        "stream_daily_posted_sales", sources, warehouse.read(DAILY_SALES)
    )
