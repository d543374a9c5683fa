"""Tests for the shared directory, caching and concurrent Spark actions."""

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from candlemill.session import (
    cached,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def test_scratch_paths_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "store").startswith(f"{checkpoint_dir}/store-")
    assert new_scratch_path(spark, "store") != new_scratch_path(spark, "store")
    checkpointed_df = checkpoint(spark.range(5))
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpointed_df.count() == 5


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_cached_coalesces_small_result_and_restores_session_state(spark):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with cached(spark.range(100).selectExpr("id % 9 AS key").distinct()) as keys_df:
        assert keys_df.selectExpr("spark_partition_id()").distinct().count() == 1
        assert spark.conf.get(conf_key) == "false"
    assert not keys_df.is_cached


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(4).count) == [3, 4]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_run_concurrently_isolates_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(name: str) -> str:
        spark.sparkContext.setLocalProperty("action", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("action")

    assert run_concurrently(
        spark,
        lambda: set_and_get_property("one"),
        lambda: set_and_get_property("other"),
    ) == ["one", "other"]
