"""Spark session configuration, checkpointing to shared storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions, even if that adds a shuffle after the join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compress checkpoints, and let Spark clean them up once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs hundreds of stages and repeats them for each load date, so per-stage planning overhead matters.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Local mode only, where one JVM is both driver and executor. On a cluster, JVM tuning is left to the cluster config.
LOCAL_SETTINGS = {
    # Codegen for many small jobs needs a larger code cache, and batch loads do not benefit from a low-pause GC.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Every sort, join and aggregation in every task first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    return (
        SparkSession.builder.appName("starmart")
        .config(map=build_session_settings(master, settings))
        .getOrCreate()
    )


def build_session_settings(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the recommended settings for ``master``, with ``settings`` applied as overrides."""
    overrides = dict(settings or {}) | ({"spark.master": master} if master else {})
    is_local = overrides.get("spark.master", "").partition("[")[0] == "local"
    return RECOMMENDED_SETTINGS | (LOCAL_SETTINGS if is_local else {}) | overrides


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="starmart-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name() -> str:
    """Generate a unique name that is valid for both a directory and a database."""
    return f"starmart_{uuid.uuid4().hex}"


def work_folder(spark: SparkSession) -> str:
    """Return an unused path under the shared directory."""
    return f"{get_shared_folder(spark)}/{generate_unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, by default under the shared directory, and read it back.

    Use this instead of :func:`checkpoint` in loops. A checkpoint inherits its plan's size estimate, which every
    self-join squares until query planning alone takes hours, whereas a table's estimate comes from its file sizes.
    """
    folder = folder or work_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def observe_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        observation,
    )


def checkpoint_and_measure(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the given SQL aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **measures)
    return checkpoint(observed_df), observation.get


def wrap_for_thread(spark: SparkSession, action: Callable[..., T]) -> Callable[..., T]:
    """Wrap ``action`` so that it inherits the caller's job group, tags and scheduler pool in another thread."""
    return inheritable_thread_target(spark)(action)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_for_thread(spark, action)) for action in actions]
        return [future.result() for future in futures]
