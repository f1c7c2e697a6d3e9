"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.filesystem import Folder
from tallyhouse.session import is_local_mode, session_settings, get_shuffle_partitions

_RUN_FOLDER = f"scratch-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_INPUT_BYTES_PER_FILE = 8 << 20
_SMALL_PARTITIONS_PER_FILE = 10
_step_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a one-process session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return ``target`` if given, otherwise a unique path in the shared folder."""
    return (
        str(target).rstrip("/")
        if target
        else f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def get_run_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder. It is deleted when the application exits."""
    return Folder(spark, shared_folder(spark)).make(_RUN_FOLDER, remove_on_exit=True)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[str]:
    """Write the block's intermediate tables to a temporary folder that is deleted when the block exits.

    Use this for steps that publish all their results within the block. A streaming job would otherwise accumulate
    intermediate tables indefinitely.
    """
    run_folder = Folder(spark, get_run_folder(spark))
    with run_folder.passing_subfolder() as name:
        folder = run_folder.make(name)
        token = _step_scratch_folder.set(folder)
        try:
            yield folder
        finally:
            _step_scratch_folder.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, deleted when the step or the application ends."""
    return f"{_step_scratch_folder.get() or get_run_folder(spark)}/{uuid.uuid4().hex}"


def _compact_small_output(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to avoid small files when its input is small for the number of shuffle partitions."""
    spark = df.sparkSession
    num_files = spark.sparkContext.defaultParallelism
    num_partitions = get_shuffle_partitions(spark)
    if num_partitions > _SMALL_PARTITIONS_PER_FILE * num_files:
        inputs = df._jdf.queryExecution().analyzed().collectLeaves()
        input_bytes = sum(
            int(str(inputs.apply(index).stats().sizeInBytes()))
            for index in range(inputs.size())
        )
        num_files = max(num_files, input_bytes // _INPUT_BYTES_PER_FILE)
    return (
        df.repartition(num_files)
        if num_partitions > _SMALL_PARTITIONS_PER_FILE * num_files
        else df
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, lets later steps prune columns, and gives the planner accurate size statistics.
    """
    return _write_and_read(_compact_small_output(df), new_scratch_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``build_df``, :func:`materialize` its result and delete its intermediate files.

    Each intermediate table's shuffle files are deleted as soon as it is written, and the tables themselves at the end.
    """
    path = new_scratch_path(spark)
    with passing_scratch(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return _write_and_read(_compact_small_output(build_df()), path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``df`` that are computed during the write, without a second scan.

    Write the returned DataFrame directly. If another shuffle follows, retried tasks are counted twice and an empty
    stage reports no metrics.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_columns), observation


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the given metrics aggregated over all rows."""
    observed_df, observation = observe_metrics(_compact_small_output(df), **metrics)
    return (
        _write_and_read(observed_df, new_scratch_path(df.sparkSession)),
        observation.get,
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike :func:`materialize`, this preserves partitions and their row order.

    The files are deleted when the application exits, or sooner if checkpoint cleanup is enabled.
    """
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed_df = df.checkpoint()
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return checkpointed_df
