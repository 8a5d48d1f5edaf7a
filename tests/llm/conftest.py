from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    """Return a separate session with few shuffle partitions, since these operators start a Python worker per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")
