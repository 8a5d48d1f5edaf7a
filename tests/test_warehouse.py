"""Tests for audited runs: which rows they make visible, and when."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from starmart.storage.table import Table
from starmart.storage.warehouse import Job, Run, Warehouse
from tests.support import collect_sorted_rows

DAY = date(2024, 1, 31)
NUMBERS_TABLE = Table(
    "test", "numbers", "n BIGINT NOT NULL, label STRING", {"label": "'none'"}
)
TABLE_WITH_REJECTS = Table(
    "test",
    "screened",
    "n BIGINT NOT NULL, parity INT",
    partition_by="parity",
    reject_columns="raw STRING, reason STRING",
)


def append(*numbers: int) -> Callable[[Run], None]:
    def append_numbers(run: Run) -> None:
        run.count(
            run.append(
                NUMBERS_TABLE,
                run.warehouse.spark.sql(
                    "SELECT explode(:n) AS n", {"n": list(numbers)}
                ),
            )
        )

    return append_numbers


def fail(_run: Run) -> None:
    raise RuntimeError("broken on purpose")


def test_batches_get_audit_columns_row_counts_and_defaults(
    warehouse: Warehouse,
) -> None:
    warehouse.run_jobs([Job("first", DAY, append(1, 2)), Job("second", DAY, append(3))])

    midnight = datetime(2024, 1, 31)
    stored_rows = collect_sorted_rows(
        warehouse.reopened().read(NUMBERS_TABLE, stamped=True)
    )
    assert stored_rows == [
        (1, "none", midnight, 1),
        (2, "none", midnight, 1),
        (3, "none", midnight, 2),
    ]
    audit_rows = collect_sorted_rows(
        warehouse.audit.table(),
        "run_id",
        "job",
        "row_count",
        "finished_at >= started_at",
    )
    assert audit_rows == [(1, "first", 2, True), (2, "second", 1, True)]


def test_uncommitted_run_is_audited_but_its_rows_are_not_visible(
    warehouse: Warehouse,
) -> None:
    append(1)(warehouse.start("stopped", DAY))

    restarted = warehouse.reopened()
    assert restarted.read(NUMBERS_TABLE).isEmpty()
    assert collect_sorted_rows(
        restarted.audit.table(), "job", "row_count", "finished_at"
    ) == [("stopped", None, None)]
    assert restarted.obsolete_folders(NUMBERS_TABLE) == [
        restarted.folder(NUMBERS_TABLE, 1)
    ]
    assert restarted.start("next").record.run_id == 2


def test_table_can_be_replaced_by_query_over_itself(warehouse: Warehouse) -> None:
    warehouse.run_jobs([Job("fill", DAY, append(1, 2))])
    original_df = warehouse.read(NUMBERS_TABLE)
    with warehouse.run("double") as run:
        run.replace(NUMBERS_TABLE, original_df.selectExpr("n * 2 AS n"))

    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE), "n") == [(2,), (4,)]
    assert collect_sorted_rows(original_df, "n") == [(1,), (2,)]
    assert warehouse.obsolete_folders(NUMBERS_TABLE) == [
        warehouse.folder(NUMBERS_TABLE, 1)
    ]


def test_null_in_required_column_fails_run(warehouse: Warehouse) -> None:
    with pytest.raises(
        PySparkException, match="Required column n is null"
    ), warehouse.run("bad") as run:
        run.append(
            NUMBERS_TABLE, warehouse.spark.range(3).selectExpr("nullif(id, 2) AS n")
        )
    assert warehouse.read(NUMBERS_TABLE).isEmpty()


@pytest.mark.parametrize(("workers", "started"), [(1, 2), (8, 3)])
def test_jobs_after_failed_job_are_not_committed(
    warehouse: Warehouse, workers: int, started: int
) -> None:
    warehouse.workers = workers
    jobs = [
        Job("first", DAY, append(1)),
        Job("second", DAY, fail),
        Job("third", DAY, append(3)),
    ]
    with pytest.raises(RuntimeError, match="on purpose"):
        warehouse.run_jobs(jobs)

    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE), "n") == [(1,)]
    assert warehouse.audit.table().count() == started
    assert [job.name for job in warehouse.reopened().pending(jobs)] == [
        "second",
        "third",
    ]


def test_concurrent_writer_cannot_reuse_run_id(warehouse: Warehouse) -> None:
    second_writer = warehouse.reopened()
    warehouse.start("first")
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.start("second")


def test_crash_during_run_start_does_not_block_next_run(warehouse: Warehouse) -> None:
    warehouse.start("died")
    (audit_file,) = Path(warehouse.root.removeprefix("file:")).glob("metadata/*/*.json")
    audit_file.write_text("")

    restarted = warehouse.reopened()
    restarted.run_jobs([Job("next", DAY, append(1))])
    assert collect_sorted_rows(restarted.audit.table(), "run_id", "job") == [
        (2, "next")
    ]


def screen(warehouse: Warehouse) -> None:
    raw_df = warehouse.spark.sql("SELECT explode(array('1', '2', 'x')) AS raw")
    parsed_df = raw_df.selectExpr("raw", "try_cast(raw AS BIGINT) AS n")
    flagged_df = parsed_df.selectExpr(
        "*", "n & 1 AS parity", "IF(n IS NULL, 'text', NULL) AS reason"
    )
    with warehouse.run("screen") as run:
        run.count(run.replace(TABLE_WITH_REJECTS, flagged_df))


def test_rejected_rows_are_stored_separately_from_valid_rows(
    warehouse: Warehouse,
) -> None:
    screen(warehouse)
    assert collect_sorted_rows(warehouse.read(TABLE_WITH_REJECTS)) == [(1, 1), (2, 0)]
    assert collect_sorted_rows(
        warehouse.read_rejects(TABLE_WITH_REJECTS), "raw", "reason"
    ) == [("x", "text")]
    assert collect_sorted_rows(
        warehouse.audit.table(), "row_count", "rejected_rows"
    ) == [(2, 1)]


def test_high_cardinality_column_has_bounded_dictionary_page(
    warehouse: Warehouse, tmp_path: Path
) -> None:
    df = warehouse.spark.range(150_000, numPartitions=1).selectExpr(
        "xxhash64(id DIV 3) AS n"
    )
    with warehouse.run("load", DAY) as run:
        run.append(NUMBERS_TABLE, df)
    (parquet_file,) = tmp_path.glob("warehouse/test/numbers/*/*.parquet")
    n_chunk, label_chunk = map(
        pq.read_metadata(parquet_file).row_group(0).column, (0, 1)
    )
    assert (
        not n_chunk.has_dictionary_page
        or n_chunk.data_page_offset - n_chunk.dictionary_page_offset < 140_000
    )
    assert label_chunk.has_dictionary_page
    assert warehouse.read(NUMBERS_TABLE).selectExpr(
        "count(*)", "count(DISTINCT n)"
    ).first() == (150_000, 50_000)
