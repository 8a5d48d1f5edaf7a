"""Aggregated state of committed runs: the live batches of each table and the completed load dates of each job.

This is the only history that a load needs. Its size depends on the number of load dates and live batches (which
compaction merges), not on the number of runs.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple


@dataclass
class RunRecord:
    """One row of the audit table. Wall-clock times are UTC.

    Attributes:
        sequence: The run's position in commit order.
        emptied: Tables, or ``table/partition`` entries, that the run logically truncated.
        written: Tables to which the run appended a batch.
        partitions: The ``table/partition`` folders of those batches, which later runs can replace individually.
        merged: Ids of the batches that the run compacted into its own.
        undone: Jobs whose output the run dropped, making them pending again.
    """

    run_id: int
    job: str
    etl_load: datetime
    user_name: str
    machine_name: str
    started_at: datetime
    finished_at: datetime | None = None
    sequence: int | None = None
    stream_batch: int | None = None
    row_count: int | None = None
    new_rows: int | None = None
    modified_rows: int | None = None
    rejected_rows: int | None = None
    emptied: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    partitions: list[str] = field(default_factory=list)
    merged: list[int] = field(default_factory=list)
    undone: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, text: str) -> RunRecord:
        """Deserialize the record of a committed run from JSON."""
        values = json.loads(text)
        timestamps = {
            name: datetime.fromisoformat(values[name])
            for name in ("etl_load", "started_at", "finished_at")
        }
        return cls(**values | timestamps)

    def to_json(self) -> str:
        """Serialize the record as one line of JSON."""
        return json.dumps(asdict(self), default=datetime.isoformat) + "\n"


class Batch(NamedTuple):
    """The data written by run ``run_id``. A compacted batch holds rows loaded by ``first_run`` through ``last_run``."""

    run_id: int
    first_run: int
    last_run: int
    last_day: str
    has_rows: bool
    partitions: list[str]


class JobOutcome(NamedTuple):
    """A job's committed runs for one load date. ``sequence`` and ``stream_batch`` come from the latest run."""

    first_run: int
    last_run: int
    sequence: int
    wrote: bool
    stream_batch: int | None


@dataclass
class AuditSummary:
    """Each table's live batches and latest truncation, and each job's outcomes by ISO date, in commit order."""

    sequence: int = 0
    batches: dict[str, list[Batch]] = field(default_factory=dict)
    emptied: dict[str, int] = field(default_factory=dict)
    outcomes: dict[str, dict[str, JobOutcome]] = field(default_factory=dict)

    @classmethod
    def from_values(
        cls, sequence: int, batches: dict, emptied: dict, outcomes: dict
    ) -> AuditSummary:
        """Build a summary from field values parsed from JSON."""
        return cls(
            sequence,
            {
                table: [Batch(*batch) for batch in live]
                for table, live in batches.items()
            },
            emptied,
            {
                job: {day: JobOutcome(*outcome) for day, outcome in days.items()}
                for job, days in outcomes.items()
            },
        )

    def add(self, record: RunRecord) -> None:
        """Apply the next committed run to the summary."""
        self.sequence += 1
        for name in record.emptied:
            self._retire(*name.split("/", 1))
        for table in record.written:
            self._add_batch(table, record)
        for job in record.undone:
            self.outcomes.pop(job, None)

        outcomes_by_day = self.outcomes.setdefault(record.job, {})
        day = record.etl_load.date().isoformat()
        outcome = JobOutcome(
            record.run_id,
            record.run_id,
            self.sequence,
            bool(record.written),
            record.stream_batch,
        )
        if previous := outcomes_by_day.pop(day, None):
            outcome = outcome._replace(
                first_run=previous.first_run, wrote=outcome.wrote or previous.wrote
            )
        outcomes_by_day[day] = outcome

    def _retire(self, table: str, partition: str | None = None) -> None:
        live = self.batches.get(table, []) if partition else []
        pruned = (
            batch._replace(
                partitions=[name for name in batch.partitions if name != partition]
            )
            for batch in live
        )
        self.batches[table] = [batch for batch in pruned if batch.partitions]
        self.emptied[table] = self.sequence

    def _add_batch(self, table: str, record: RunRecord) -> None:
        partitions = [
            name.partition("/")[2]
            for name in record.partitions
            if name.startswith(f"{table}/")
        ]
        run_id = record.run_id
        live = self.batches.get(table, [])
        merged_ids = set(record.merged)
        batch = Batch(
            run_id,
            run_id,
            run_id,
            record.etl_load.date().isoformat(),
            bool(record.row_count),
            partitions,
        )
        if source_batches := [source for source in live if source.run_id in merged_ids]:
            _, first_runs, last_runs, last_days, has_rows_flags, _ = zip(
                *source_batches
            )
            batch = Batch(
                run_id,
                min(first_runs),
                max(last_runs),
                max(last_days),
                any(has_rows_flags),
                partitions,
            )
        self.batches[table] = [
            *(other for other in live if other.run_id not in merged_ids),
            batch,
        ]
