"""Tests for shared scratch directories, checkpoints and session settings."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tillbook.session import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    session_settings,
    get_checkpoint_dir,
    new_scratch_path,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    mock_spark = Mock(conf={CHECKPOINT_SETTING: "hdfs://example/shared/"})
    assert new_scratch_path(mock_spark, "job").startswith(
        "hdfs://example/shared/tillbook-job-"
    )
    assert new_scratch_path(mock_spark, "job") != new_scratch_path(mock_spark, "job")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)


def test_materialized_df_survives_source_overwrite_and_cache_clear(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path), mode="overwrite")
    materialized_df = materialize(spark.read.parquet(str(tmp_path)))
    spark.range(1).write.parquet(str(tmp_path), mode="overwrite")
    spark.catalog.clearCache()
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()


def test_materialize_preserves_input_cache_state(spark):
    uncached_df = spark.range(5)
    cached_df = spark.range(6).cache()
    assert (materialize(uncached_df).count(), materialize(cached_df).count()) == (5, 6)
    assert (uncached_df.storageLevel.useMemory, cached_df.storageLevel.useMemory) == (
        False,
        True,
    )
    cached_df.unpersist()


def test_settings_are_restored_after_an_error(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tillbook.test": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("tillbook.test", None),
    ) == (before, None)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
