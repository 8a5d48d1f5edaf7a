"""Helpers to read a source table as a Parquet file stream and to replay stored tables through streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import date_literal
from starmart.session import work_folder
from starmart.sources.schemas import SCHEMAS
from starmart.sources.snapshots import Sources
from starmart.storage.warehouse import Run, Warehouse


def read_file_stream(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``source``."""
    return spark.readStream.schema(SCHEMAS[source]).parquet(folder)


def build_foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints to the warehouse, so that a restart resumes the stream."""
    checkpoint_path = f"{warehouse.root}/metadata/streams/{job}"
    return stream.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint_path
    )


def build_audited_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    load_batch: Callable[[Run, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that processes each micro-batch exactly once, in its own audited run.

    After a failure, Spark replays the last micro-batch. It is skipped if its run was already committed;
    otherwise the first attempt left no visible output and the micro-batch is reprocessed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            last_outcome := warehouse.audit.latest(job)
        ) and last_outcome.stream_batch == batch_id:
            # Upstream stateful operators commit their state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.run(job, stream_batch=batch_id) as run:
            load_batch(run, batch_df)

    return build_foreach_batch_writer(stream, warehouse, job, process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_deliveries(
    source: str,
    deliveries: Sequence[DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay stored rows of ``source`` through a streaming job, restarting the query between deliveries."""
    spark = deliveries[0].sparkSession
    input_dir = work_folder(spark)
    for delivery in deliveries:
        delivery.write.parquet(input_dir, mode="append")
        run_available_now(build_writer(read_file_stream(spark, input_dir, source)))


def split_by_snapshot_date(sources: Sources, source: str) -> list[DataFrame]:
    """Split a table's snapshots into two deliveries in date order, or return one if there are no snapshots."""
    df = sources.table(source)
    snapshot_dates = sources.snapshot_dates(source)
    if not snapshot_dates:
        return [df]
    is_older = col("snapshot_date") < date_literal(
        snapshot_dates[len(snapshot_dates) // 2]
    )
    return [df.filter(is_older), df.filter(~is_older)]


def split_unordered(df: DataFrame) -> list[DataFrame]:
    """Hash-split a Parquet table into two deliveries that ignore time order and may separate duplicate rows."""
    is_first = xxhash64("_metadata.file_name", "_metadata.row_index") < 0
    return [df.filter(is_first), df.filter(~is_first)]
