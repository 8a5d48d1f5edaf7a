"""Test the shared work directory, session settings and concurrent actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from starmart.session import (
    LOCAL_SETTINGS,
    run_concurrently,
    build_session_settings,
    get_shared_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_directory_is_used_for_checkpoints() -> None:
    session = make_mock_session("yarn", "hdfs:///work/")
    assert get_shared_folder(session) == "hdfs:///work"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work/")


def test_checkpoint_dir_is_required_outside_local_mode() -> None:
    assert get_shared_folder(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_local_settings_apply_only_in_local_mode_and_can_be_overridden() -> None:
    assert LOCAL_SETTINGS.items() <= build_session_settings("local[2]").items()
    assert (
        LOCAL_SETTINGS.items()
        <= build_session_settings(settings={"spark.master": "local"}).items()
    )
    assert (
        build_session_settings("local", {"spark.buffer.pageSize": "8m"})[
            "spark.buffer.pageSize"
        ]
        == "8m"
    )
    for master in (None, "yarn", "local-cluster[2,1,1024]"):
        assert LOCAL_SETTINGS.keys().isdisjoint(build_session_settings(master))


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(
    spark: SparkSession,
) -> None:
    sc = spark.sparkContext
    sc.setLocalProperty("starmart.test", "inherited")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("starmart.test"), lambda: 2
    ) == ["inherited", 2]
