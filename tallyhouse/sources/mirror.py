"""Maintain an analytical replica of a table from its change data capture (CDC) feed."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import DELETE, latest_per_key
from tallyhouse.operators.summary import Summary
from tallyhouse.scratch import (
    materialize_with_metrics,
    observe_metrics,
    passing_scratch,
)
from tallyhouse.session import get_broadcast_threshold, session_settings
from tallyhouse.sources.layouts import Bucketed
from tallyhouse.sources.store import Draft, Release, Store

PART = "summary_part"

_BROADCAST_BYTES_PER_ID = 16
_MAX_LISTED_IDS = 256
_MAX_ID_RANGES = 32
# Above this threshold, only the min and max of an IN list are checked against Parquet statistics.
_PUSH_LISTED_IDS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_LISTED_IDS)
}
_MIN_PART_ROWS = 2_000
_MAX_PART_ROWS = 1_000_000
_USUAL_PARTS = 32


@dataclass(frozen=True)
class IncrementalReport:
    """A report that is refreshed incrementally as the partitions of a summary change.

    ``condense`` reduces the summary to a small partial result for each value of the ``PART`` column, which it must
    keep. ``finish`` combines the partial results into the report. ``settings`` identifies any other configuration
    that the two depend on.
    """

    condense: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    settings: str = ""


@dataclass(frozen=True)
class Mirror:
    """Merges changes into a stored table without rewriting or shuffling unchanged rows.

    The replica is merge-on-read: a base table bucketed by id, plus the updates accepted since it was written. A
    merge appends to the updates, which are compacted into the base once they exceed ``fold_share`` of its row
    count. Every row carries its ``last_change_id`` and deleted rows are kept as tombstones, so stale or duplicate
    changes have no effect. This makes merges idempotent and independent of delivery order.

    A batch's ids are pushed down to the scan to prune buckets and pages. Only a large batch spread across the
    whole id range requires a full scan of the base.

    The optional ``summary`` is partitioned by its first key, and a merge updates only the affected partitions. The
    ``report`` is derived from it, and both are published atomically with the rows. All backing tables are prefixed
    with ``name``, and the report table is called ``name`` itself.
    """

    store: Store
    name: str
    summary: Summary | None = None
    report: IncrementalReport | None = None
    fold_share: float = 0.5
    max_update_folders: int = 32

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot. If already seeded, only rebuild the report when its settings have changed."""
        with self.store.draft() as draft, passing_scratch(self.store.spark):
            if self._base not in draft:
                cdc_defaults = {
                    "last_change_id": F.lit(None).cast("long"),
                    "deleted": F.lit(False),
                }
                self._write_base(draft, rows.withColumns(cdc_defaults), rows.count())
                if self.summary:
                    self._write_summary(draft, self.summary.of(draft[self._base]))
                draft.publish()
            elif (
                self.summary
                and draft.notes[self.name].get("report") != self._report_settings
            ):
                self._write_summary(draft, draft[self._summary])
                draft.publish()

    def merge(self, changes_df: DataFrame, bookmark: Any = None) -> None:
        """Apply a batch of changes atomically, publishing ``bookmark`` in the same release."""
        with self.store.draft() as draft, passing_scratch(self.store.spark):
            metric_exprs = {"rows": F.count("*")}
            if self.summary:
                key = self.summary.keys[0]
                old_parts = F.collect_set(
                    F.when(~F.col("before.deleted"), self._part(draft, f"before.{key}"))
                )
                metric_exprs["parts"] = F.array_union(
                    old_parts,
                    F.collect_set(F.when(~F.col("deleted"), self._part(draft, key))),
                )
            with session_settings(self.store.spark, _PUSH_LISTED_IDS):
                updates_df, metrics = observe_metrics(
                    self._superseding(draft, changes_df), **metric_exprs
                )
                applied_df = draft.append(self._updates, updates_df)
            if not metrics.get["rows"]:
                return

            draft.notes[self.name]["update_rows"] += metrics.get["rows"]
            draft.notes[self.name]["bookmark"] = bookmark
            if parts := set(metrics.get.get("parts", ())):
                old_df = _drop_deleted_rows(applied_df.select("before.*"))
                new_df = _drop_deleted_rows(applied_df)
                self._write_parts(
                    draft,
                    self.summary.updated(
                        draft.parts(self._summary, parts), old_df, new_df
                    ),
                    parts,
                )
            self._tidy(draft)
            draft.publish()

    def is_seeded(self) -> bool:
        """Return whether this mirror exists in the store."""
        return self._base in self.store.current()

    def bookmark(self) -> Any:
        """Return the bookmark of the last merge that applied any changes."""
        return self.store.current().notes[self.name].get("bookmark")

    def current_rows(self) -> DataFrame:
        """Return the latest published rows with their ``last_change_id``, which is null if a row never changed."""
        return _drop_deleted_rows(self._latest_rows(self.store.current()))

    def current_summary(self) -> DataFrame:
        """Return the latest published summary."""
        return self.store.current()[self._summary]

    def current_report(self) -> DataFrame:
        """Return the latest published report."""
        return self.store.current()[self.name]

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _updates(self) -> str:
        return f"{self.name}_updates"

    @property
    def _summary(self) -> str:
        return f"{self.name}_summary"

    @property
    def _condensed(self) -> str:
        return f"{self.name}_condensed"

    @property
    def _report_settings(self) -> list[str]:
        return [self.report.settings] if self.report else []

    def _part(self, release: Release, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(release.notes[self.name]["summary_parts"]))

    def _superseding(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        """Return the latest change per id if it is newer than the stored row, with that row as ``before``."""
        columns = draft.columns(self._base)
        updates_df = changes_df.withColumns(
            {"last_change_id": F.col("change_id"), "deleted": F.col("op") == DELETE}
        )
        batch_df, id_stats = materialize_with_metrics(
            _latest(updates_df.select(*columns)),
            count=F.count("*"),
            low=F.min("id"),
            high=F.max("id"),
        )
        # These predicates are pushed down for data skipping. Without a summary, only previously changed rows matter.
        predicate = _build_id_filter(batch_df, **id_stats)
        if not self.summary:
            predicate &= F.col("last_change_id").isNotNull()
        read_cols = columns if self.summary else ["id", "last_change_id"]
        base_df = self._base_to_join(draft, id_stats["count"])
        matched_dfs = [
            df.filter(predicate)
            .select(*read_cols)
            .join(_prepare_ids_for_join(batch_df, id_stats["count"]), "id", "semi")
            for df in (
                [base_df, draft[self._updates]] if self._updates in draft else [base_df]
            )
        ]
        # Wrapping last_change_id in a struct makes null (a row that never changed) sort below every change id.
        before = F.max_by(F.struct(*read_cols), F.struct("last_change_id")).alias(
            "before"
        )
        stored_df = reduce(DataFrame.union, matched_dfs).groupBy("id").agg(before)
        applied_id = F.col("before.last_change_id")
        return batch_df.join(stored_df, "id", "left").filter(
            applied_id.isNull() | (applied_id < F.col("last_change_id"))
        )

    def _latest_rows(self, release: Release) -> DataFrame:
        if self._updates not in release:
            return release[self._base]
        updates_df = release[self._updates].drop("before")
        count = release.notes[self.name]["update_rows"]
        unchanged_df = self._base_to_join(release, count).join(
            _prepare_ids_for_join(updates_df, count), "id", "anti"
        )
        return unchanged_df.unionByName(_latest(updates_df))

    def _base_to_join(self, release: Release, other_row_count: int) -> DataFrame:
        """Return the base, repartitioned if it is the smaller join side, as its buckets would limit parallelism."""
        base_df = release[self._base]
        return (
            base_df.repartition("id")
            if other_row_count > release.notes[self.name]["base_rows"]
            else base_df
        )

    def _tidy(self, draft: Draft) -> None:
        stats = draft.notes[self.name]
        if stats["update_rows"] > self.fold_share * stats["base_rows"]:
            self._write_base(
                draft,
                self._latest_rows(draft),
                stats["base_rows"] + stats["update_rows"],
            )
            if self.summary:
                self._write_summary(draft, draft[self._summary])
        elif len(draft.folders(self._updates)) > self.max_update_folders:
            stats["update_rows"] = draft.write(
                self._updates, _latest(draft[self._updates])
            ).count()

    def _write_base(self, draft: Draft, rows: DataFrame, max_rows: int) -> None:
        stored_df = draft.write(
            self._base, rows, Bucketed.sized_for(self.store.spark, "id", max_rows)
        )
        draft.drop(self._updates)
        draft.notes.setdefault(self.name, {}).update(
            base_rows=stored_df.count(), update_rows=0
        )

    def _write_summary(self, draft: Draft, summary_df: DataFrame) -> None:
        """Rewrite the full summary, choosing the partition count from its current size."""
        summary_df, metrics = materialize_with_metrics(summary_df, rows=F.count("*"))
        num_parts = max(
            min(metrics["rows"] // _MIN_PART_ROWS, _USUAL_PARTS),
            metrics["rows"] // _MAX_PART_ROWS + 1,
        )
        draft.notes[self.name].update(
            summary_parts=num_parts, report=self._report_settings
        )
        draft.drop(self._summary)
        draft.drop(self._condensed)
        self._write_parts(draft, summary_df, range(num_parts))

    def _write_parts(
        self, draft: Draft, summary_df: DataFrame, parts: Collection[int]
    ) -> None:
        part_expr = self._part(draft, self.summary.keys[0])
        draft.write_parts(self._summary, summary_df, part_expr, parts)
        if self.report:
            partial_df = self.report.condense(
                draft.parts(self._summary, parts).withColumn(PART, part_expr)
            )
            if self._condensed in draft:
                partial_df = partial_df.unionByName(
                    draft[self._condensed].filter(~F.col(PART).isin(*parts))
                )
            draft.write(
                self.name,
                self.report.finish(draft.write(self._condensed, partial_df).drop(PART)),
            )


def _build_id_filter(
    batch_df: DataFrame, count: int, low: int | None, high: int | None
) -> Column:
    """Build a compact predicate covering all ids in the batch: an IN list if it is small, otherwise id ranges."""
    if count <= _MAX_LISTED_IDS:
        return F.col("id").isin([row.id for row in batch_df.select("id").collect()])
    bin_index = F.floor(
        (F.col("id").cast("double") - low) / ((high - low + 1) / _MAX_ID_RANGES)
    )
    ranges = (
        batch_df.groupBy(bin_index)
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .collect()
    )
    if 2 * sum(id_range.high - id_range.low for id_range in ranges) > high - low:
        return F.col("id").between(low, high)
    return reduce(
        operator.or_,
        [F.col("id").between(id_range.low, id_range.high) for id_range in ranges],
    )


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "id", "last_change_id")


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("deleted")).drop("deleted")


def _prepare_ids_for_join(rows: DataFrame, count: int) -> DataFrame:
    """Select the ids, hinting a broadcast if ``count`` ids fit, or else a sort-merge join with the bucketed base."""
    can_broadcast = count * _BROADCAST_BYTES_PER_ID <= get_broadcast_threshold(
        rows.sparkSession
    )
    return rows.select("id").hint("broadcast" if can_broadcast else "merge")
