"""Readers for source tables and their dated snapshots."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart.functions.dates import date_literal
from starmart.operators.mutations import conform_to_schema
from starmart.operators.relational import empty_dataframe, union_all
from starmart.sources.schemas import SCHEMAS
from starmart.storage.files import HadoopFileSystem

_SNAPSHOT_PARTITION_PATTERN = re.compile(r"snapshot_date=(\d{4}-\d\d-\d\d)")


class Sources:
    """Reader for the source tables in ``folder``, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}
        self._dates: dict[str, set[date]] = {}

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.folder)

    def before_arrival_of(self, name: str, day: date) -> Sources:
        """Return a copy of the sources without one table's snapshot for ``day``, simulating late-arriving data."""
        filtered = Sources(self.spark, self.folder)
        filtered._tables = self._tables | {
            name: self.table(name).filter(col("snapshot_date") != date_literal(day))
        }
        filtered._dates = self._dates | {name: set(self.snapshot_dates(name)) - {day}}
        return filtered

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. The DataFrame is reused, so its files are listed only once."""
        if name not in self._tables:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._tables[name]

    def snapshot_dates(self, *names: str) -> list[date]:
        """Return the distinct snapshot dates across the given tables, in ascending order.

        Tables partitioned by ``snapshot_date`` need only a directory listing. The rest are scanned in a single job.
        """
        for name in set(names) - self._dates.keys():
            results = map(
                _SNAPSHOT_PARTITION_PATTERN.fullmatch,
                self._files.subfolders(f"{self.folder}/{name}.parquet"),
            )
            if partition_dates := {
                date.fromisoformat(match[1]) for match in results if match
            }:
                self._dates[name] = partition_dates
        if unpartitioned := [name for name in names if name not in self._dates]:
            date_dfs = (
                self.table(name).selectExpr(f"{i} AS table_no", "snapshot_date")
                for i, name in enumerate(unpartitioned)
            )
            results = union_all(date_dfs).distinct().collect()
            for i, name in enumerate(unpartitioned):
                self._dates[name] = {
                    row.snapshot_date for row in results if row.table_no == i
                }
        return sorted(set().union(*(self._dates[name] for name in names)))

    def last_date(self, *names: str) -> date:
        """Return the latest snapshot date across the given tables, or today if they are all empty."""
        return max(self.snapshot_dates(*names), default=date.today())

    def newest_with_repeats(self, name: str) -> DataFrame:
        """Return the latest snapshot of a table, including duplicate rows."""
        df = self.table(name)
        return df.filter(
            col("snapshot_date") == df.select(F.max("snapshot_date")).scalar()
        )

    def newest(self, name: str, *columns: str) -> DataFrame:
        """Return the given columns of the latest snapshot, deduplicated.

        ``columns`` must include the table's primary key. Duplicate rows are identical, so ``distinct`` removes them.
        Unlike ``dropDuplicates``, it stays a hash aggregate and does not block skew handling in a downstream join.
        """
        return self.newest_with_repeats(name).select(*columns).distinct()


class LiveSources(Sources):
    """Source tables without history, such as ``spark.read.jdbc`` DataFrames, treated as the snapshot for ``day``.

    Each DataFrame must have all declared columns except ``snapshot_date``. Omitted tables have no snapshot for ``day``.
    """

    def __init__(
        self, spark: SparkSession, dataframes: Mapping[str, DataFrame], day: date
    ) -> None:
        super().__init__(spark, folder="")
        schemas = {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()}
        self._tables = {
            name: empty_dataframe(spark, schema) for name, schema in schemas.items()
        }
        self._dates = {name: {day} if name in dataframes else set() for name in schemas}
        for name, df in dataframes.items():
            snapshot_df = df.withColumn("snapshot_date", date_literal(day))
            self._tables[name] = conform_to_schema(
                snapshot_df.select(*schemas[name].names), schemas[name]
            )


def filter_snapshot(rows: DataFrame, day: date | None) -> DataFrame:
    """Filter ``rows`` to the snapshot for ``day``. The result is empty if ``day`` is ``None``."""
    return rows.filter(f"snapshot_date = DATE '{day}'" if day else "false")


def list_snapshot_dates(rows: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ``rows``, in ascending order."""
    return sorted(
        row.snapshot_date for row in rows.select("snapshot_date").distinct().collect()
    )
