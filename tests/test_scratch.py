"""Tests for scratch storage of intermediate tables."""

from unittest.mock import Mock

import pytest

from tunetally import files
from tunetally.scratch import LoopCheckpointer, materialize, release, scratch_path


def mock_cluster_session(**settings: str) -> Mock:
    session = Mock(conf={"spark.master": "yarn", "spark.app.id": "app-1", **settings})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_shared_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch_path(session, "copy")
    second_path = scratch_path(session, "copy")
    assert (
        first_path.startswith("hdfs:///shared/tunetally-app-1/copy-")
        and first_path != second_path
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_cluster_session(), "copy")


def test_materialize_preserves_rows_and_reads_from_files(spark):
    materialized_df = materialize(spark.range(5).selectExpr("id", "uuid() AS drawn"))
    assert materialized_df.inputFiles() and materialized_df.count() == 5
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.where("id >= 0").collect()
    )


def test_loop_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = LoopCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    first_file = first_df.inputFiles()[0]
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert not files.exists(spark, first_file)
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def test_only_folders_created_by_this_process_can_be_removed(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "theirs")))
    with pytest.raises(ValueError, match="not created by this process"):
        files.remove_owned_folder(spark, str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "_SUCCESS").exists()
