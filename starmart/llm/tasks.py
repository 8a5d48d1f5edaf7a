"""Helpers for running vectorised code in Spark tasks and materialising intermediate results to durable storage."""

from __future__ import annotations

import gc
import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.relational import first_per_group
from starmart.session import observe_metrics, work_folder, write_and_reread
from starmart.storage.files import HadoopFileSystem

# Target text size per chunk, which bounds a task's working memory. A single longer text is never split.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048
BATCH_BYTES = 3 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")

_worker_cache: dict[tuple, object] = {}
_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_library_lock = threading.Lock()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices with about ``chunk_bytes`` in their ``text`` column."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (
            np.cumsum(np.maximum(text_sizes, chunk_bytes // CHUNK_ROWS), dtype=np.int64)
            // chunk_bytes
        )
        _, start_rows, row_counts = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_rows, row_counts)


def kept_for_stage(build: Callable[[str], T]) -> Callable[[str], T]:
    """Cache the result of ``build`` per worker for the tasks of one stage. The next stage evicts it."""

    @wraps(build)
    def wrapper(arg: str) -> T:
        key = (_stage_id(), build, arg)
        if key not in _worker_cache:
            _worker_cache[key] = build(arg)
        return _worker_cache[key]

    return wrapper


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists with one array per output column."""
    prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key in [key for key in _worker_cache if key[0] != _stage_id()]:
            del _worker_cache[key]
            # Caches of bound methods create reference cycles, which only the garbage collector can free.
            gc.collect()
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``, sized by ``text``. It must return one array per output column."""
    return map_batches(
        rows, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema_ddl
    )


def materialise(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared Parquet storage and read them back, letting Spark clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_and_reread(rows, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialise` and its row count, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, n_rows="count(1)")
    return materialise(observed_df), observation.get["n_rows"]


def materialise_distinct(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Materialise ``rows``, deduplicated on ``key_columns``: a few narrow columns that determine all the others.

    The wide columns are shuffled only if duplicates exist, and each task deduplicates locally before the shuffle.
    """
    materialised_df = materialise(rows)
    if materialised_df.groupBy(*key_columns).count().where(col("count") > 1).isEmpty():
        return materialised_df
    return materialise(first_per_group(materialised_df, key_columns, key_columns))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme to ``path`` so that Spark and :func:`resolve_file_system` resolve it identically in any task."""
    return HadoopFileSystem(spark, path).absolute(path)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified Hadoop path, and the path within that file system."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{location.lstrip('/')}"
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else path)


def prepare_session(spark: SparkSession) -> None:
    """Distribute this library to Python workers and limit the Arrow batch size, unless it is already configured.

    Each batch is buffered several times off-heap, and Spark's default lets each copy grow to tens of megabytes.
    """
    _distribute_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES))


def _stage_id() -> int | None:
    task_context = TaskContext.get()
    return task_context and task_context.stageId()


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable in tasks by zipping it to shared storage, once per application."""
    sc = spark.sparkContext
    with _library_lock:
        if sc in _contexts_with_library:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = qualify_path(spark, f"{work_folder(spark)}.zip")
        HadoopFileSystem(spark, zip_path).create(zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        # Artifact isolation hides added files from local workers, so let them import from the source directory.
        python_path = sc.environment.get("PYTHONPATH")
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [python_path, str(package_dir.parent)])
        )
        _contexts_with_library.add(sc)
