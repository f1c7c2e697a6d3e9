"""Test the storage location and cleanup of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import scratch
from tallyhouse.session import session_settings
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import Store


def mock_session_without_shared_folder(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_sharing", [scratch.shared_folder, Database.embedded])
def test_cluster_does_not_fall_back_to_local_storage(master, needs_sharing):
    with pytest.raises(RuntimeError, match="every executor"):
        needs_sharing(mock_session_without_shared_folder(master))


def test_local_session_creates_checkpoint_dir_when_unset():
    session = mock_session_without_shared_folder("local[4]")
    checkpoint_dir = scratch.shared_folder(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Store(spark).path


def test_scratch_context_removes_only_tables_created_in_scope(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.passing_scratch(spark):
        scoped_files = scratch.materialize(spark.range(4)).inputFiles()
    after_df = scratch.materialize(spark.range(5))
    assert not any(Path(urlparse(path).path).exists() for path in scoped_files)
    assert (before_df.count(), after_df.count()) == (3, 5)


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.materialize(spark.range(4))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert scratch.materialize_with_cleanup(spark, build_result).count() == 3
    assert intermediate_files and not any(
        Path(urlparse(path).path).exists() for path in intermediate_files
    )


def test_small_table_is_coalesced_on_write(spark, as_if_large):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(11 * cores)}):
        df, metrics = scratch.materialize_with_metrics(
            spark.range(5000).repartition("id"), rows=F.count("*")
        )
    assert len(df.inputFiles()) <= cores and df.count() == metrics["rows"] == 5000
