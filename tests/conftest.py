from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from starmart.registry import find_queries
from starmart.session import build_session
from starmart.storage.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_sources

# The tests run thousands of tiny jobs, whose generated classes would overflow the default code cache.
JAVA_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms3g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone far from UTC with daylight saving time, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample source tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def folders(data_dir: Path, awkward_dir: str) -> dict[str, str]:
    return {"sample": str(data_dir / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures of the schema and rows for the selected ``prefetched`` tests, keyed by query name and dataset.

    A query on small tables leaves most cores idle, so the queries are submitted to a background thread pool up front.
    They use a separate SparkSession to isolate them from tests that change the configuration.
    """
    session = spark.newSession()
    queries = find_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("prefetched")
    ]
    source_dirs = request.getfixturevalue("folders") if cases else {}

    def run_query(query_name: str, dataset: str) -> tuple[StructType, list[Row]]:
        result_df = queries[query_name](session, source_dirs[dataset])
        return result_df.schema, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
