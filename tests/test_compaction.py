"""Tests for batch and audit log compaction, including how much history is read when opening a warehouse."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from starmart.plans.compaction import compact_tables
from starmart.storage.audit import AUDIT, MAX_UNCOMPACTED_RUNS
from starmart.storage.files import HadoopFileSystem
from starmart.storage.summary import RunRecord
from starmart.storage.warehouse import Job, Warehouse
from tests.support import collect_sorted_rows
from tests.test_warehouse import DAY, NUMBERS_TABLE, append


def fill(warehouse: Warehouse) -> list[tuple]:
    warehouse.run_jobs(
        Job("fill", date(2024, 1, day), append(day, -day)) for day in (1, 2, 3)
    )
    return collect_sorted_rows(warehouse.read(NUMBERS_TABLE, stamped=True))


def test_obsolete_files_from_another_writer_are_listed_but_not_deleted(
    warehouse: Warehouse,
) -> None:
    fill(warehouse)
    other_writer = warehouse.reopened()
    compact_tables(other_writer, [NUMBERS_TABLE])
    assert other_writer.obsolete_folders(NUMBERS_TABLE) == [
        other_writer.folder(NUMBERS_TABLE, run_id) for run_id in (1, 2, 3)
    ]
    with pytest.raises(RuntimeError, match="Another writer"):
        warehouse.start("stale")


def test_failed_compaction_leaves_data_unchanged(
    warehouse: Warehouse, monkeypatch: pytest.MonkeyPatch
) -> None:
    def simulate_crash(*_args: str) -> None:
        raise OSError("crashed on purpose")

    expected_rows = fill(warehouse)
    monkeypatch.setattr(warehouse.files, "create_atomically", simulate_crash)
    for compact in (lambda: warehouse.compact(NUMBERS_TABLE), warehouse.audit.compact):
        with pytest.raises(OSError, match="on purpose"):
            compact()
    reopened = warehouse.reopened()
    for _ in range(2):
        assert (
            collect_sorted_rows(reopened.read(NUMBERS_TABLE, stamped=True))
            == expected_rows
        )
        assert reopened.audit.table().count() == 3
        compact_tables(reopened, [NUMBERS_TABLE])


def test_active_run_can_commit_after_audit_log_compaction(warehouse: Warehouse) -> None:
    with warehouse.run("slow", DAY) as run:
        append(1)(run)
        warehouse.audit.compact()
    assert collect_sorted_rows(
        warehouse.reopened().audit.table(), "run_id", "row_count"
    ) == [(1, 1)]
    assert warehouse.reopened().read(NUMBERS_TABLE).count() == 1


def test_warehouse_with_long_run_history_opens_from_summary(
    warehouse: Warehouse, monkeypatch: pytest.MonkeyPatch
) -> None:
    noon = datetime(2024, 1, 1, 12)
    for suffix in ("", "_started"):
        audit_dir = Path(warehouse.folder(AUDIT).removeprefix("file:") + suffix)
        audit_dir.mkdir(parents=True)
        for n in range(1, 2001):
            (audit_dir / f"run-{n:010}.json").write_text(
                RunRecord(n, "stream", noon, "", "", noon, noon, n, n).to_json()
            )
    with warehouse.reopened().run("stream", stream_batch=2001):
        pass

    file_contents = []
    original_read = HadoopFileSystem.read
    monkeypatch.setattr(
        HadoopFileSystem,
        "read",
        lambda fs, path: file_contents.append(original_read(fs, path))
        or file_contents[-1],
    )
    reopened = warehouse.reopened()
    assert len(file_contents) == 2 < MAX_UNCOMPACTED_RUNS
    assert sum(map(len, file_contents)) < 2000
    assert (
        reopened.audit.latest("stream").stream_batch
        == reopened.audit.table().count()
        == 2001
    )
