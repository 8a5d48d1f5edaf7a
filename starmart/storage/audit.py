"""The audit table, with one row per job run. A run's output is committed only once its row is marked finished."""

from __future__ import annotations

import json
import logging
import socket
import threading
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.relational import empty_dataframe
from starmart.storage.files import HadoopFileSystem
from starmart.storage.summary import Batch, JobOutcome, RunRecord, AuditSummary
from starmart.storage.table import Table

logger = logging.getLogger(__name__)

AUDIT = Table(
    "metadata",
    "etl_execution",
    """run_id BIGINT, job STRING, etl_load TIMESTAMP_NTZ, user_name STRING, machine_name STRING,
    started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, sequence BIGINT, stream_batch BIGINT, row_count BIGINT,
    new_rows BIGINT, modified_rows BIGINT, rejected_rows BIGINT, emptied ARRAY<STRING>, written ARRAY<STRING>,
    partitions ARRAY<STRING>, merged ARRAY<BIGINT>, undone ARRAY<STRING>""",
)

# Compact the audit trail once this many runs are stored as individual files.
MAX_UNCOMPACTED_RUNS = 200

# Directory suffixes for finished jobs, finished manual changes and started runs.
_JOBS = ""
_MANUAL = "_manual"
_STARTED = "_started"


class AuditTrail:
    """The audit table at ``root``. Each new run gets its own small JSON file, since rows must be written atomically.

    A run's row is first written to the started-runs directory, then written again with its row counts on commit.
    Manual changes, such as ad hoc inserts and compactions, are recorded the same way, but in a separate directory and
    with negative IDs. A warehouse supports one writer at a time; a concurrent writer fails when it tries to claim a
    run ID that is already in use.

    Compaction rewrites all rows into a few files in a new *generation* and stores their :class:`AuditSummary`. Opening
    the audit trail reads only that summary and the runs recorded since.
    """

    def __init__(self, spark: SparkSession, fs: HadoopFileSystem, root: str) -> None:
        self._spark = spark
        self._files = fs
        self._root = root
        self._lock = threading.RLock()
        self._generation = self._newest_generation()
        self._summary = AuditSummary()
        self._id_range = (0, 0)
        if self._generation:
            state = json.loads(fs.read(self._summary_file(self._generation)))
            self._summary = AuditSummary.from_values(**state["summary"])
            self._id_range = state["id_range"]

        paths = (
            self._file(kind, run_id)
            for kind in (_JOBS, _MANUAL)
            for run_id in self._loose_ids(kind)
        )
        finished_records = [RunRecord.from_json(fs.read(path)) for path in paths]
        for record in sorted(
            finished_records, key=lambda record: (record.sequence or 0, record.run_id)
        ):
            self._summary.add(record)
        # A process that crashed while starting a run can leave an empty file, which still reserves the run ID.
        self._loose = set(self._loose_ids(_STARTED))
        self._unfinished = self._loose - {record.run_id for record in finished_records}
        self._under_way: dict[int, str] = {}

    @property
    def folder(self) -> str:
        """The directory that currently holds the audit rows of all finished jobs."""
        return self._folder(_JOBS)

    def table(self) -> DataFrame:
        """Return one audit row per job run. Unfinished runs have null row counts and a null ``finished_at``."""
        return self._rows(_JOBS)

    def manual_changes(self) -> DataFrame:
        """Return one audit row per change made outside a job."""
        return self._rows(_MANUAL)

    def batches(self, table: Table) -> list[Batch]:
        """Return the batches that make up a table, in write order."""
        with self._lock:
            return self._summary.batches.get(table.full_name, [])

    def filled_tables(self) -> list[str]:
        """Return the fully qualified names of the tables that have at least one batch."""
        with self._lock:
            return [name for name, batches in self._summary.batches.items() if batches]

    def outcomes(self, job: str) -> dict[date, JobOutcome]:
        """Return the outcomes of a job's finished runs, keyed by load date."""
        with self._lock:
            return {
                date.fromisoformat(day): outcome
                for day, outcome in self._summary.outcomes.get(job, {}).items()
            }

    def latest(self, job: str, load_date: date | None = None) -> JobOutcome | None:
        """Return a job's outcome for ``load_date``, which defaults to the load date of its last finished run."""
        with self._lock:
            outcomes = self._summary.outcomes.get(job, {})
            return (
                outcomes.get(load_date.isoformat())
                if load_date
                else next(reversed(outcomes.values()), None)
            )

    def emptied_since(self, table: Table, outcome: JobOutcome) -> bool:
        """Return whether rows were removed from ``table`` after ``outcome`` was committed."""
        return self._summary.emptied.get(table.full_name, 0) > outcome.sequence

    def open(
        self,
        job: str,
        etl_load: datetime | None,
        stream_batch: int | None = None,
        manual: bool = False,
    ) -> RunRecord:
        """Start a run by writing an audit row without counts under the next run ID. ``etl_load`` defaults to now."""
        now = _utc_now()
        user = self._spark.sparkContext.sparkUser()
        hostname = socket.gethostname()
        with self._lock:
            self._require_current()
            if len(self._loose) - len(self._under_way) >= MAX_UNCOMPACTED_RUNS:
                self.compact()
            min_id, max_id = self._ids_in_use()
            run_id = min_id - 1 if manual else max_id + 1
            record = RunRecord(
                run_id,
                job,
                etl_load or now,
                user,
                hostname,
                now,
                stream_batch=stream_batch,
            )
            self._files.create(self._file(_STARTED, run_id), record.to_json())
            self._loose.add(run_id)
            self._unfinished.add(run_id)
            self._under_way[run_id] = record.to_json()
        return record

    def finish(self, record: RunRecord) -> None:
        """Commit a run by recording its row counts and outputs, which makes all of its writes visible atomically."""
        with self._lock:
            row_count = record.row_count or 0
            sequence = self._summary.sequence + 1
            finished = replace(
                record, finished_at=_utc_now(), sequence=sequence, row_count=row_count
            )
            self._files.create_atomically(
                self._file(_get_run_kind(record.run_id), record.run_id),
                finished.to_json(),
            )
            self._summary.add(finished)
            self._unfinished.remove(record.run_id)
            del self._under_way[record.run_id]
        logger.info(
            "Run %d, %s for %s: %d rows",
            record.run_id,
            record.job,
            record.etl_load.date(),
            row_count,
        )

    def compact(self) -> None:
        """Compact the audit trail into a new generation.

        The generation takes effect only once its summary is written, so an interrupted compaction is harmless.
        """
        with self._lock:
            self._require_current()
            if self._loose != set(self._loose_ids(_STARTED)):
                raise RuntimeError(
                    "Another writer has started runs. Open the warehouse again."
                )
            generation = max(self._generations(), default=0) + 1
            for kind in (_JOBS, _MANUAL):
                inactive_df = self._rows(kind).filter(
                    ~col("run_id").isin(*self._under_way)
                )
                writer = inactive_df.hint("rebalance").write.option(
                    "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
                )
                writer.json(self._folder(kind, generation))
            for run_id, record_json in self._under_way.items():
                self._files.create(
                    self._file(_STARTED, run_id, generation), record_json
                )
            state = {"summary": asdict(self._summary), "id_range": self._ids_in_use()}
            self._files.create_atomically(
                self._summary_file(generation), json.dumps(state)
            )
            self._files.note_made(self._generation_folder(generation))
            self._generation, self._id_range = generation, state["id_range"]
            self._loose, self._unfinished = set(self._under_way), set(self._under_way)

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded generations."""
        initial_dirs = (
            [self._folder(kind, 0) for kind in (_JOBS, _MANUAL, _STARTED)]
            if self._generation
            else []
        )
        compacted_dirs = [
            self._generation_folder(gen)
            for gen in self._generations()
            if gen < self._generation
        ]
        return [*filter(self._files.exists, initial_dirs), *compacted_dirs]

    def _rows(self, kind: str) -> DataFrame:
        with self._lock:
            paths = [
                self._file(_STARTED, run_id)
                for run_id in self._unfinished
                if _get_run_kind(run_id) == kind
            ]
            paths += filter(self._files.exists, [self._folder(kind)])
            reader = self._spark.read.schema(AUDIT.schema)
            return (
                reader.json(paths, mode="FAILFAST")
                if paths
                else empty_dataframe(self._spark, AUDIT.schema)
            )

    def _require_current(self) -> None:
        if self._newest_generation() != self._generation:
            raise RuntimeError(
                "Another writer has compacted the audit trail. Open the warehouse again."
            )

    def _ids_in_use(self) -> tuple[int, int]:
        return min(*self._id_range, *self._loose), max(*self._id_range, *self._loose)

    def _loose_ids(self, kind: str) -> list[int]:
        file_names = (
            name
            for name in self._files.names(self._folder(kind))
            if name.startswith("run-")
        )
        return [
            int(name.removeprefix("run-").removesuffix(".json")) for name in file_names
        ]

    def _generations(self) -> list[int]:
        return sorted(
            map(int, self._files.names(f"{self._root}_compacted")), reverse=True
        )

    def _newest_generation(self) -> int:
        return next(
            (
                gen
                for gen in self._generations()
                if self._files.exists(self._summary_file(gen))
            ),
            0,
        )

    def _generation_folder(self, generation: int) -> str:
        return f"{self._root}_compacted/{generation}"

    def _summary_file(self, generation: int) -> str:
        return f"{self._generation_folder(generation)}/summary.json"

    def _folder(self, kind: str, generation: int | None = None) -> str:
        generation = self._generation if generation is None else generation
        return (
            f"{self._generation_folder(generation)}/runs" if generation else self._root
        ) + kind

    def _file(self, kind: str, run_id: int, generation: int | None = None) -> str:
        return f"{self._folder(kind, generation)}/run-{run_id:010}.json"


def _get_run_kind(run_id: int) -> str:
    return _JOBS if run_id > 0 else _MANUAL


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
