"""Bucketed tables, which can be joined on their bucket columns without a shuffle.

Spark only supports bucketing through catalog tables, so each read and write registers a temporary external table.
Dropping that table does not delete the data files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import quote_sql_string
from starmart.session import generate_unique_name
from starmart.storage.files import HadoopFileSystem
from starmart.storage.table import WRITE_OPTIONS, Table


class BucketedTable:
    """A bucketed table in ``folder``. The bucket count is the session's shuffle partition count at the first write."""

    def __init__(
        self, spark: SparkSession, fs: HadoopFileSystem, table: Table, folder: str
    ) -> None:
        self._spark = spark
        self._table = table
        self._folder = folder
        if not fs.exists(metadata_path := f"{folder}/_buckets"):
            fs.create_atomically(
                metadata_path, spark.conf.get("spark.sql.shuffle.partitions")
            )
        self._count = int(fs.read(metadata_path))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket, so that a write produces one file per bucket.

        The rows are pre-sorted because the writer's own sort recomputes both bucket ids for every comparison.
        """
        return rows.repartition(
            self._count, *self._table.bucket_by
        ).sortWithinPartitions(*self._table.bucket_by)

    def write(self, rows: DataFrame, batch_folder: str) -> None:
        """Write a new batch of sorted bucket files."""
        writer = rows.write.bucketBy(self._count, *self._table.bucket_by).sortBy(
            *self._table.bucket_by
        )
        with self._registered() as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=batch_folder, **WRITE_OPTIONS
            )

    @contextmanager
    def read(self, batch_ids: Sequence[int]) -> Iterator[DataFrame]:
        """Yield the given batches as a DataFrame that is valid only inside the ``with`` block."""
        with self._registered() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({self._table.columns}, etl_execution BIGINT) USING parquet
                PARTITIONED BY (etl_execution) CLUSTERED BY ({", ".join(self._table.bucket_by)})
                INTO {self._count} BUCKETS LOCATION {quote_sql_string(self._folder)}"""
            )
            partition_specs = (
                f"PARTITION (etl_execution={batch_id})" for batch_id in batch_ids
            )
            self._spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield self._spark.table(table_name).select(*self._table.schema.names)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        table_name = generate_unique_name()
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
