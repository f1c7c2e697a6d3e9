"""Publish files for downstream tools at a fixed path that contains only the latest complete export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.filesystem import Folder
from tallyhouse.scratch import observe_metrics, resolve_output_folder
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.layouts import PARQUET, Layout

# Spark pads the partition id in file names to five digits; beyond that, names no longer sort in partition order.
_MAX_SORTED_EXPORT_FILES = 100_000


def get_sorted_export_partitions(spark: SparkSession) -> int:
    """Return the partition count for a sorted export whose files will be read in name order."""
    return min(get_shuffle_partitions(spark), _MAX_SORTED_EXPORT_FILES)


def resolve_export_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return ``<target>/<name>``, or a unique path in the shared folder if no target is given."""
    return f"{resolve_output_folder(spark, target, 'export')}/{name}"


def publish_export(df: DataFrame, path: str, layout: Layout = PARQUET) -> DataFrame:
    """Overwrite the folder ``path`` with ``df`` and return a DataFrame that reads the published files.

    Files are staged in the sibling folder ``_<name>.versions`` and swapped in once their row count is verified, so a
    failed or interrupted run leaves the previous export intact. The previous export is archived in the same folder.

    The swap takes two renames. On object stores, where a rename is a copy, readers should use a ``Store`` instead.
    """
    spark = df.sparkSession
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    versions_dir = f"_{name}.versions"
    with parent.passing_subfolder(versions_dir) as staging_dir:
        observed_df, observation = observe_metrics(df, rows=F.count("*"))
        layout.write(observed_df, f"{parent_path}/{staging_dir}")
        actual_count = layout.read(
            spark, [f"{parent_path}/{staging_dir}"], df.schema
        ).count()
        if actual_count != observation.get["rows"]:
            raise VerificationError(
                f"{observation.get['rows']} rows were exported, but the files hold {actual_count}."
            )
        _swap_in_staged_folder(
            parent, staging_dir, name, f"{versions_dir}/{uuid.uuid4().hex}"
        )
    return layout.read(spark, [f"{parent_path}/{name}"], df.schema)


def _swap_in_staged_folder(
    parent: Folder, staging_dir: str, target_dir: str, backup_dir: str
) -> None:
    try:
        if parent.holds(target_dir):
            parent.rename(target_dir, backup_dir)
        parent.rename(staging_dir, target_dir)
    finally:
        if not parent.holds(target_dir) and parent.holds(backup_dir):
            parent.rename(backup_dir, target_dir)
