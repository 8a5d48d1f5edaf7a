"""Schema and storage layout definition for warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType

# Every stored row has a load timestamp and the id of the run that loaded it. The id comes from the etl_execution
# partition folder, unless compaction has moved the row, in which case the original id is preserved in loaded_by.
AUDIT_COLUMNS = "etl_load TIMESTAMP_NTZ, loaded_by BIGINT, etl_execution BIGINT"
RUN_ID_EXPR = "coalesce(loaded_by, etl_execution)"
AUDIT_COLUMN_EXPRS = ("etl_load", f"{RUN_ID_EXPR} AS etl_execution")

# Dictionary encoding looks up every written value, which is slow once the dictionary outgrows the CPU cache.
# Columns whose dictionary exceeds this many bytes are written without dictionary encoding, at some cost in file size.
WRITE_OPTIONS = {"parquet.dictionary.page.size": 128 << 10}


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table in ``<root>/<layer>/<name>``, with one partition (batch) per run that wrote to it.

    Attributes:
        columns: Column definitions as a DDL string. ``NOT NULL`` is enforced on write.
        defaults: Default SQL expressions for columns that a writer omits.
        partition_by: Column by which each batch is further partitioned.
        sort_by: Column by which each file is sorted, so that filters on it can skip most pages.
        bucket_by: Columns by which rows are hash-bucketed, so that joins on them do not shuffle the table.
        reject_columns: DDL for rejected rows, set for tables that validate their input. Rows with a ``reason`` are
            stored with these columns in a separate partition of the batch, so that one pass writes both outputs.
    """

    layer: str
    name: str
    columns: str
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    reject_columns: str | None = None

    @property
    def full_name(self) -> str:
        """The qualified name that identifies the table in the audit trail."""
        return f"{self.layer}.{self.name}"

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, excluding audit columns."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def reject_schema(self) -> StructType:
        """The schema of rejected rows, excluding audit columns."""
        return (
            StructType.fromDDL(self.reject_columns)
            if self.reject_columns
            else StructType()
        )

    @cached_property
    def file_schema(self) -> StructType:
        """The write schema: the declared columns plus those that only rejected rows have."""
        reject_only_fields = [
            column
            for column in self.reject_schema
            if column.name not in self.schema.names
        ]
        return StructType([*self.schema, *reject_only_fields])

    @cached_property
    def stored_schema(self) -> StructType:
        """The read schema: the written columns, the audit columns and, if used, the ``rejected`` partition column."""
        metadata_ddl = AUDIT_COLUMNS + (
            ", rejected BOOLEAN" if self.reject_columns else ""
        )
        return StructType([*self.file_schema, *StructType.fromDDL(metadata_ddl)])
