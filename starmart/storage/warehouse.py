"""Audited job runs over Parquet tables.

A run writes each output to a new partition named after its id, and readers see only the partitions of
committed runs. As a result, a failed run leaves no visible output, a run can replace a table that it is
reading, and several tables can be updated atomically. Stored data is never overwritten.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starmart.functions.dates import to_datetime, timestamp_literal
from starmart.operators.mutations import conform_to_schema, upsert
from starmart.operators.relational import empty_dataframe
from starmart.session import wrap_for_thread, observe_metrics, work_folder
from starmart.storage.audit import AUDIT, AuditTrail
from starmart.storage.buckets import BucketedTable
from starmart.storage.files import HadoopFileSystem
from starmart.storage.summary import Batch, RunRecord
from starmart.storage.table import RUN_ID_EXPR, AUDIT_COLUMN_EXPRS, WRITE_OPTIONS, Table

# Compaction merges batches smaller than this into files of about this size.
TARGET_FILE_BYTES = 128 << 20


class Job(NamedTuple):
    """A named unit of work for one load date, along with its input tables."""

    name: str
    load_date: date
    work: Callable[[Run], None]
    reads: Sequence[Table] = ()


def run_id_range(first: int, last: int = 2**62) -> range:
    """Return the range of run ids from ``first`` to ``last``, inclusive."""
    return range(first, last + 1)


class Warehouse:
    """The tables and audit trail stored under ``root``. Up to ``workers`` independent jobs run concurrently."""

    def __init__(self, spark: SparkSession, root: str, workers: int = 8) -> None:
        self.spark = spark
        self.workers = workers
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.audit = AuditTrail(spark, self.files, self.folder(AUDIT))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared work folder."""
        return cls(spark, work_folder(spark))

    def reopened(self) -> Warehouse:
        """Reopen the warehouse from persisted state only, as a new process would."""
        return Warehouse(self.spark, self.root, self.workers)

    def folder(self, table: Table, run_id: int | None = None) -> str:
        """Return the path of a table, or of one of its batches if ``run_id`` is given."""
        folder = f"{self.root}/{table.layer}/{table.name}"
        return folder if run_id is None else f"{folder}/etl_execution={run_id}"

    def batches(self, table: Table, runs: range | None = None) -> list[Batch]:
        """Return the table's live batches, optionally only those that may contain rows from ``runs``."""
        live_batches = self.audit.batches(table)
        return [
            b
            for b in live_batches
            if runs is None or (b.first_run < runs.stop and b.last_run >= runs.start)
        ]

    def read(
        self, table: Table, runs: range | None = None, stamped: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``runs``. Later runs do not affect the result.

        ``stamped`` adds the audit columns ``etl_load`` and ``etl_execution``.
        """
        return _select_accepted_rows(table, self.read_stored(table, runs), stamped)

    def read_rejects(self, table: Table) -> DataFrame:
        """Read the table's rejected rows, with their ``reason`` and audit columns."""
        return (
            self.read_stored(table)
            .filter("rejected")
            .selectExpr(*table.reject_schema.names, *AUDIT_COLUMN_EXPRS)
        )

    def read_stored(self, table: Table, runs: range | None = None) -> DataFrame:
        """Read accepted and rejected rows with all stored columns, pruning batches outside ``runs`` before listing."""
        df = self.scan(table, self._folders(table, self.batches(table, runs)))
        return (
            df
            if runs is None
            else df.filter(f"{RUN_ID_EXPR} BETWEEN {runs.start} AND {runs.stop - 1}")
        )

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read all stored rows and columns from the given folders of the table."""
        if not folders:
            return empty_dataframe(self.spark, table.stored_schema)
        return (
            self.spark.read.schema(table.stored_schema)
            .option("basePath", self.folder(table))
            .parquet(*folders)
        )

    def start(
        self,
        job: str,
        load_time: date | datetime | None = None,
        stream_batch: int | None = None,
    ) -> Run:
        """Start a run and open its audit record. Its output is not visible until :meth:`Run.finish`."""
        return Run(
            self,
            self.audit.open(
                job, to_datetime(load_time) if load_time else None, stream_batch
            ),
        )

    @contextmanager
    def run(
        self,
        job: str,
        load_time: date | datetime | None = None,
        stream_batch: int | None = None,
    ) -> Iterator[Run]:
        """Yield a run and commit it if the ``with`` block exits without an error."""
        run = self.start(job, load_time, stream_batch)
        yield run
        run.finish()

    @contextmanager
    def manual_change(self, action: str) -> Iterator[Run]:
        """Like :meth:`run`, for admin operations, which are recorded separately and do not consume a job run id."""
        run = Run(self, self.audit.open(action, None, manual=True))
        yield run
        run.finish()

    def pending(self, jobs: Iterable[Job]) -> list[Job]:
        """Return the jobs that have not completed for their load date, or whose input for it has since changed."""

        def is_pending(job: Job) -> bool:
            outcome = self.audit.latest(job.name, job.load_date)
            day = job.load_date.isoformat()
            input_batches = (
                batch
                for table in job.reads
                for batch in self.batches(table)
                if batch.last_day <= day
            )
            return not outcome or any(
                batch.last_run > outcome.last_run for batch in input_batches
            )

        return list(filter(is_pending, jobs))

    def run_jobs(self, jobs: Iterable[Job]) -> None:
        """Run jobs concurrently, stopping at the first failure. No job may read the output of an earlier one.

        Their Spark work overlaps, but they start and commit in the given order. After a failure, no further
        job starts and no in-flight job commits, which matches the result of running them sequentially.
        """
        in_flight: deque[tuple[Run, Future]] = deque()

        def commit_oldest() -> None:
            run, future = in_flight.popleft()
            future.result()
            run.finish()

        with ThreadPoolExecutor(self.workers) as pool:
            for job in jobs:
                if len(in_flight) == self.workers:
                    commit_oldest()
                run = self.start(job.name, job.load_date)
                in_flight.append(
                    (run, pool.submit(wrap_for_thread(self.spark, job.work), run))
                )
            while in_flight:
                commit_oldest()

    def compact(self, table: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Atomically merge the table's small batches into one, preserving each row's load time and run id."""
        sizes = {
            batch.run_id: self.files.size(self.folder(table, batch.run_id))
            for batch in self.batches(table)
        }
        small_batches = [
            batch for batch in self.batches(table) if sizes[batch.run_id] < file_bytes
        ]
        if len(small_batches) < 2:
            return
        df = self.scan(table, self._folders(table, small_batches)).withColumn(
            "loaded_by", expr(RUN_ID_EXPR)
        )
        num_partitions = math.ceil(
            max(sum(sizes[batch.run_id] for batch in small_batches), 1) / file_bytes
        )
        with self.manual_change("compact_table") as run:
            run.record.merged = [batch.run_id for batch in small_batches]
            run.store(table, df.drop("etl_execution").coalesce(num_partitions))

    def obsolete_folders(self, table: Table) -> list[str]:
        """List the superseded or uncommitted folders. They are safe to delete while no job is running."""
        if table is AUDIT:
            return self.audit.obsolete_folders()
        names = self.files.subfolders(self.folder(table))
        stored_ids = {
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"etl_execution=(-?\d+)", name))
        }
        live_partitions = {
            batch.run_id: batch.partitions for batch in self.batches(table)
        }
        folders = [
            self.folder(table, run_id)
            for run_id in sorted(stored_ids - live_partitions.keys())
        ]
        for run_id, partitions in live_partitions.items():
            batch_folder = self.folder(table, run_id)
            stored_partitions = (
                self.files.subfolders(batch_folder) if partitions else []
            )
            folders += (
                f"{batch_folder}/{name}"
                for name in stored_partitions
                if name not in partitions
            )
        return folders

    def remove_own_obsolete(self, table: Table) -> None:
        """Delete obsolete data written by this instance. DataFrames that were read earlier may then fail."""
        for folder in self.obsolete_folders(table):
            self.files.remove_made(folder)

    def _folders(self, table: Table, batches: Iterable[Batch]) -> list[str]:
        batch_partitions = (
            (batch.run_id, name)
            for batch in batches
            for name in batch.partitions or [""]
        )
        return [
            f"{self.folder(table, run_id)}/{name}".rstrip("/")
            for run_id, name in batch_partitions
        ]


class Run:
    """One execution of a job. A run can write to each table at most once."""

    def __init__(self, warehouse: Warehouse, record: RunRecord) -> None:
        self.warehouse = warehouse
        self.record = record

    @property
    def load_date(self) -> date:
        """The date that this run loads."""
        return self.record.etl_load.date()

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append ``rows`` as a new batch with audit columns and return the number of accepted rows."""
        reject_condition = (
            "reason IS NOT NULL"
            if table.reject_columns and "reason" in rows.columns
            else "false"
        )
        batch_df = conform_to_schema(
            rows, table.file_schema, table.defaults, exempt=reject_condition
        )
        batch_df = batch_df.withColumn(
            "etl_load", timestamp_literal(self.record.etl_load)
        )
        if table.reject_columns:
            batch_df = batch_df.withColumn("rejected", expr(reject_condition))
        metrics = self.store(table, batch_df)
        if table.reject_columns:
            self.record.rejected_rows = metrics["rejects"]
        return metrics["rows"] - metrics["rejects"]

    def store(self, table: Table, df: DataFrame) -> dict[str, int]:
        """Write already conformed rows as this run's batch and return the ``rows`` and ``rejects`` counts."""
        fs = self.warehouse.files
        folder = self.warehouse.folder(table, self.record.run_id)
        partition_cols = [
            name
            for name in (table.reject_columns and "rejected", table.partition_by)
            if name
        ]
        buckets = self._buckets(table) if table.bucket_by else None
        # Observe metrics after any shuffle, because Spark prunes an empty shuffle along with everything upstream of it.
        rejects_expr = f"count_if({'rejected' if table.reject_columns else 'false'})"
        observed_df, observation = observe_metrics(
            buckets.dealt(df) if buckets else df, rows="count(*)", rejects=rejects_expr
        )
        if buckets:
            buckets.write(observed_df, folder)
        else:
            output_df = (
                observed_df.sortWithinPartitions(*partition_cols, table.sort_by)
                if table.sort_by
                else observed_df
            )
            output_df.write.options(**WRITE_OPTIONS).parquet(
                folder, partitionBy=partition_cols or None
            )
        fs.note_made(folder)
        self.record.written.append(table.full_name)
        if partition_cols == [table.partition_by]:
            self.record.partitions.extend(
                [f"{table.full_name}/{name}" for name in fs.subfolders(folder)]
            )
        return observation.get

    def truncate(self, table: Table) -> None:
        """Logically delete all batches that earlier runs wrote to the table."""
        self.record.emptied.append(table.full_name)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Replace the table's contents with ``rows`` and return the number of accepted rows."""
        self.truncate(table)
        return self.append(table, rows)

    def replace_partitions(
        self, table: Table, values: Iterable[int | bool], rows: DataFrame
    ) -> int:
        """Logically delete only the partitions with the given ``values``, then append ``rows``.

        Raises:
            ValueError: The table has an unpartitioned batch, which cannot be partially replaced.
        """
        if any(
            batch.has_rows and not batch.partitions
            for batch in self.warehouse.batches(table)
        ):
            raise ValueError(
                f"{table.full_name} was stored without partitions. Rebuild it first."
            )
        self.record.emptied.extend(
            [
                f"{table.full_name}/{table.partition_by}={str(value).lower()}"
                for value in values
            ]
        )
        return self.append(table, rows)

    def upsert(
        self,
        table: Table,
        partitions: Sequence[int],
        changes: DataFrame,
        key: Sequence[str],
    ) -> None:
        """Upsert rows by ``key``, rewriting only ``partitions``, which must cover their old and new versions."""
        if partitions:
            existing_df = self.warehouse.read(table).filter(
                col(table.partition_by).isin(*partitions)
            )
            merged_df = upsert(existing_df, changes.select(*existing_df.columns), key)
            self.replace_partitions(
                table, partitions, merged_df.hint("rebalance", table.partition_by)
            )

    def written(self, table: Table) -> DataFrame:
        """Read back the accepted rows that this run wrote to the table, for use in its later outputs."""
        return _select_accepted_rows(
            table,
            self.warehouse.scan(
                table, [self.warehouse.folder(table, self.record.run_id)]
            ),
        )

    def bucketed(self, table: Table) -> AbstractContextManager[DataFrame]:
        """Read a bucketed table, including this run's batch, for shuffle-free joins inside a ``with`` block."""
        batch_ids = [batch.run_id for batch in self.warehouse.batches(table)]
        if table.full_name in self.record.written:
            batch_ids.append(self.record.run_id)
        return (
            self._buckets(table).read(batch_ids)
            if batch_ids
            else nullcontext(self.warehouse.read(table))
        )

    def count(self, rows: int) -> None:
        """Record the number of rows that the run loaded."""
        self.record.row_count = rows

    def count_changes(self, new: int, modified: int = 0) -> None:
        """Record the number of inserted and updated rows, and set the row count to their sum."""
        self.record.new_rows, self.record.modified_rows = new, modified
        self.count(new + modified)

    def finish(self) -> None:
        """Commit the run by closing its audit record, which publishes all of its output."""
        self.warehouse.audit.finish(self.record)

    def _buckets(self, table: Table) -> BucketedTable:
        return BucketedTable(
            self.warehouse.spark,
            self.warehouse.files,
            table,
            self.warehouse.folder(table),
        )


def _select_accepted_rows(
    table: Table, stored_df: DataFrame, stamped: bool = False
) -> DataFrame:
    accepted_df = (
        stored_df.filter("NOT rejected") if table.reject_columns else stored_df
    )
    return accepted_df.selectExpr(
        *table.schema.names, *(AUDIT_COLUMN_EXPRS if stamped else ())
    )
