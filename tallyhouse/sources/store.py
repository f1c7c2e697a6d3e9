"""Publish a job's output atomically.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed run loses the data and
readers can see a partially written table. Files in a store are immutable. A run writes its tables to new
folders, validates them, and then commits a small manifest that lists the active folders.

Each run cleans up its own unused folders, so a stream does not fill the disk. It never deletes another run's data.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Collection, Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.filesystem import Folder
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.layouts import PARQUET, Layout, layout_from_json

log = logging.getLogger(__name__)

_PART = "part"
_UUID_GLOB = "[0-9a-f]" * 32


def _release_manifest_path(version: int) -> str:
    return f"_releases/{version:012d}.json"


def _parent_folder(folder: str) -> str:
    return folder.rpartition("/")[0]


def _parse_part_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Store:
    """A folder of named tables that are versioned together in atomic releases."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, keep_releases: int = 3
    ):
        """Open the store at ``path``, or create a new one in the cluster's shared folder if no path is given.

        Data written through this instance is deleted once none of the last ``keep_releases`` releases references it.
        """
        self.spark = spark
        self.folder = Folder(spark, resolve_output_folder(spark, path, "store"))
        self._keep_releases = keep_releases
        self._last_seen = 0
        self._written: set[str] = set()

    @property
    def path(self) -> str:
        """The store's full path."""
        return self.folder.path

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search from the last one seen.

        Release numbers have no gaps, so a few existence checks replace a directory listing.
        """
        version, step = self._last_seen, 1
        while self.folder.holds(_release_manifest_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self.folder.holds(_release_manifest_path(version + step)):
                version += step
        self._last_seen = version
        return version

    def _manifest(self, version: int) -> dict[str, Any]:
        if not version:
            return {"number": 0, "tables": {}, "notes": {}}
        return json.loads(self.folder.read_text(_release_manifest_path(version)))

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self, self._manifest(self._latest_number()))

    def draft(self) -> Draft:
        """Start the next release as a copy of the current one. Use the result as a context manager."""
        return Draft(self, self._manifest(self._latest_number()))

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List the folders that none of the last ``keep`` releases references, for a retention policy to delete.

        This includes replaced exports and the drafts of killed runs, so only call it while no run is writing.
        """
        in_use = self._folders_in_use(keep)
        parts = [
            name
            for name in self.folder.matches(f"*/{_UUID_GLOB}/{_PART}=*")
            if _parent_folder(name) in in_use
        ]
        candidates = {*self.folder.matches(f"*/{_UUID_GLOB}"), *parts}
        return [f"{self.path}/{name}" for name in sorted(candidates - in_use)]

    def _folders_in_use(self, keep: int) -> set[str]:
        if keep < 1:
            raise ValueError("The current release must be kept.")
        latest = self._latest_number()
        manifests = map(self._manifest, range(max(latest - keep, 0) + 1, latest + 1))
        in_use = {
            name
            for manifest in manifests
            for table in manifest["tables"].values()
            for name in table["folders"]
        }
        return in_use | set(map(_parent_folder, in_use))

    def clear_up(self, written_folders: Collection[str]) -> None:
        """Track a finished draft's folders, then delete any tracked folder that no retained release references."""
        self._written.update(written_folders)
        for name in sorted(
            self._written - self._folders_in_use(self._keep_releases), reverse=True
        ):
            self.folder.remove_own(name)
            self._written.remove(name)


class Release(Mapping[str, DataFrame]):
    """A snapshot of a store's tables, keyed by name. Any job accepts it as its source."""

    def __init__(self, store: Store, manifest: dict[str, Any]):
        self.store = store
        self.number: int = manifest["number"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        entry = self._tables[name]
        return layout_from_json(entry["layout"]).read(
            self.store.spark, folders, StructType.fromJson(entry["schema"])
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def columns(self, name: str) -> list[str]:
        """Return a table's column names without listing its files."""
        return StructType.fromJson(self._tables[name]["schema"]).fieldNames()

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for tools that read the files directly."""
        return [
            f"{self.store.path}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def parts(self, name: str, part_ids: Collection[int]) -> DataFrame:
        """Read the given partitions of a table written by :meth:`Draft.write_parts`."""
        return self._read(
            name,
            [
                folder
                for folder in self.folders(name)
                if _parse_part_number(folder) in part_ids
            ],
        )


class Draft(Release):
    """An uncommitted release. Its tables can be read and validated, but are not yet visible to other readers.

    Any unpublished data that it wrote is deleted when its ``with`` block exits.
    """

    def __init__(self, store: Store, manifest: dict[str, Any]):
        super().__init__(store, manifest)
        self._written: list[str] = []

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.store.clear_up(self._written)

    def write(self, name: str, df: DataFrame, layout: Layout = PARQUET) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as written."""
        self.drop(name)
        return self.append(name, df, layout)

    def append(self, name: str, df: DataFrame, layout: Layout = PARQUET) -> DataFrame:
        """Append ``df`` to a table and return the appended rows as written."""
        folder = self._new_folder(name)
        path = f"{self.store.path}/{folder}"
        layout.write(df, path)
        self._register(name, folder, df.schema, layout)
        return layout.read(self.store.spark, [path], df.schema)

    def write_split(
        self, df: DataFrame, routing_column: str, schemas: Mapping[str, StructType]
    ) -> None:
        """Write several tables in one pass. ``routing_column`` holds the name of each row's target table."""
        for name, folder in self._write_by(
            "-".join(schemas), df, routing_column, schemas
        ).items():
            self.drop(name)
            self._register(name, folder, schemas[name], PARQUET)

    def write_parts(
        self, name: str, df: DataFrame, part_expr: Column, part_ids: Collection[int]
    ) -> None:
        """Overwrite the given partitions with ``df``. ``part_expr`` must map every row to one of ``part_ids``."""
        new_folders = self._write_by(
            name,
            df.withColumn(_PART, part_expr).hint("rebalance", _PART),
            _PART,
            part_ids,
        )
        if name in self:
            entry = self._tables[name]
            entry["folders"] = [
                folder
                for folder in entry["folders"]
                if _parse_part_number(folder) not in part_ids
            ]
        for folder in new_folders.values():
            self._register(name, folder, df.schema, PARQUET)

    def _write_by(
        self, label: str, df: DataFrame, column: str, values: Collection
    ) -> dict[Any, str]:
        """Write ``df`` partitioned by ``column`` and return a folder per value, including values with no rows."""
        parent = self._new_folder(label)
        df.write.partitionBy(column).parquet(f"{self.store.path}/{parent}")
        folders = {value: f"{parent}/{column}={value}" for value in values}
        for folder in folders.values():
            self.store.folder.make(folder)
        self._written += folders.values()
        return folders

    def _new_folder(self, label: str) -> str:
        self._written.append(self.store.folder.new_name(label))
        return self._written[-1]

    def drop(self, name: str) -> None:
        """Drop a table from this release. Its files are kept for readers of earlier releases."""
        self._tables.pop(name, None)

    def _register(
        self, name: str, folder: str, schema: StructType, layout: Layout
    ) -> None:
        default_entry = {
            "folders": [],
            "schema": schema.jsonValue(),
            "layout": layout.to_json(),
        }
        self._tables.setdefault(name, default_entry)["folders"].append(folder)

    def publish(self) -> Release:
        """Commit the draft as the current release. Fails if another run has published since the draft started."""
        manifest = {
            "number": self.number + 1,
            "tables": self._tables,
            "notes": self.notes,
        }
        try:
            self.store.folder.create_text(
                _release_manifest_path(self.number + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another run has published to {self.store.path}."
            ) from error
        log.info("Published release %d of %s.", manifest["number"], self.store.path)
        return Release(self.store, copy.deepcopy(manifest))


def publish(
    store: Store, name: str, df: DataFrame, layout: Layout = PARQUET
) -> DataFrame:
    """Overwrite one table in a store and return the stored rows."""
    with store.draft() as draft:
        stored_df = draft.write(name, df, layout)
        draft.publish()
    return stored_df
