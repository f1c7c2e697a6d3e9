"""Partition the suffixes of a corpus so that suffixes with the same prefix are sorted together.

The first ``length`` bytes of a suffix are its *window*. A window's *anchor* is a substring selected only by the window's
content (a mod-minimizer; Groot Koerkamp and Pibiri, WABI 2024), so equal windows have equal anchors. Adjacent
windows usually share an anchor, so a single record can represent a whole run of suffixes.

If an anchor occurs in only one document, so do its windows, and they do not need sorting. Every other anchor gets a
partition key (``home``) that identifies a block of one of the documents containing it. The anchors of a duplicated
passage tend to get the same key, so the passage is shuffled as a unit. A very frequent anchor is its own partition key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    byte_lengths,
    sliding_uint64_view,
    flatten_bytes,
    chunk_by_size,
    find_run_starts,
)
from tallyhouse.session import get_shuffle_partitions

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)

_WINDOWS_AT_ONCE = 1 << 15
_TEXT_AT_ONCE = 8 << 20
_TEXT_PER_BUCKET = 16 << 20
_HOME_BYTES = 8 << 10
_COMMON_ANCHOR_RUNS = 64
_BALANCING_SAMPLE = 1 / 2048
_RUN_FIELDS = {"anchor": "long", "row": "long", "start": "int", "windows": "int"}


def partition_shared_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return ``row``, ``start``, ``windows`` and ``home`` for each suffix run whose anchor also occurs in another row.

    ``texts`` has the columns ``text`` and ``row``, a 64-bit hash that identifies the document.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // _TEXT_PER_BUCKET, 4 * get_shuffle_partitions(texts.sparkSession)
    )
    texts = texts.select("row", "text")
    hot_anchors = _find_hot_anchors(texts, length, most=8 * num_buckets)

    def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_anchored_runs(batches, length):
            salt = np.where(
                np.isin(runs["anchor"], hot_anchors), runs["row"] + runs["start"], 0
            )
            bucket = (runs["anchor"] ^ salt) % num_buckets
            order = np.argsort(bucket, kind="stable")
            bucket_starts = find_run_starts(bucket[order])
            offsets = pa.array(np.append(bucket_starts, len(order)), pa.int32())
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, column[order])
                for name, column in runs.items()
            }
            yield pa.record_batch(
                {"bucket": bucket[order[bucket_starts]], **list_columns}
            )

    def assign_keys(bucket: pa.Table) -> pa.Table:
        return _assign_partition_keys(
            {name: pc.list_flatten(bucket[name]).to_numpy() for name in _RUN_FIELDS},
            hot_anchors,
        )

    runs_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _RUN_FIELDS.items()
    )
    bucketed = texts.mapInArrow(bucket_runs, f"bucket long, {runs_schema}")
    return bucketed.groupBy("bucket").applyInArrow(
        assign_keys, "row long, start int, windows int, home long"
    )


def _find_hot_anchors(texts: DataFrame, length: int, most: int) -> np.ndarray:
    """Find anchors frequent enough to skew a bucket. Salting them balances the load without changing the result."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"anchor": runs["anchor"]})
            for runs in _iter_anchored_runs(batches, length)
        )

    counts = (
        texts.sample(_BALANCING_SAMPLE, seed=0)
        .mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    top_anchors = (
        counts.filter(F.col("count") > _COMMON_ANCHOR_RUNS)
        .orderBy(F.desc("count"))
        .limit(most)
    )
    return np.array([row.anchor for row in top_anchors.collect()], np.int64)


def _assign_partition_keys(
    runs: dict[str, np.ndarray], hot_anchors: np.ndarray
) -> pa.Table:
    order = np.argsort(runs["anchor"])
    anchor, row, start, windows = (runs[name][order] for name in _RUN_FIELDS)
    group_starts = find_run_starts(anchor)
    counts = np.diff(group_starts, append=len(anchor))
    is_hot = np.isin(anchor[group_starts], hot_anchors)

    min_row = np.minimum.reduceat(row, group_starts)
    min_row_offset = np.maximum.reduceat(
        np.where(row == np.repeat(min_row, counts), start, 0), group_starts
    )
    keys = np.where(
        is_hot | (counts > _COMMON_ANCHOR_RUNS),
        anchor[group_starts],
        min_row + min_row_offset // _HOME_BYTES,
    )
    is_shared = np.repeat(
        is_hot | (min_row != np.maximum.reduceat(row, group_starts)), counts
    )
    return pa.table(
        {
            "row": row,
            "start": start,
            "windows": windows,
            "home": np.repeat(keys, counts),
        }
    ).filter(is_shared)


def _iter_anchored_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _TEXT_AT_ONCE):
            data, offsets = flatten_bytes(batch["text"][chunk])
            if len(data) >= length:
                yield _find_anchored_runs(
                    data, offsets, batch["row"][chunk].to_numpy(), length
                )


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Find runs of consecutive windows that lie within one document and share an anchor position."""
    choices = (length - 7) // 2
    changes, anchor_positions = _find_anchor_changes(
        data, len(data) - length + 1, choices
    )
    ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    boundaries = np.sort(np.concatenate([changes, offsets, ends]))
    run_starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    doc_index = np.searchsorted(offsets[:-1], run_starts, "right") - 1
    is_valid = (sizes > 0) & (run_starts < ends[doc_index])
    run_starts = run_starts[is_valid]
    sizes = sizes[is_valid]
    doc_index = doc_index[is_valid]
    anchors = _hash_substrings(
        data,
        anchor_positions[np.searchsorted(changes, run_starts, "right") - 1],
        length - choices + 1,
    )
    starts_in_doc = (run_starts - offsets[doc_index]).astype(np.int32)
    return {
        "anchor": anchors,
        "row": rows[doc_index],
        "start": starts_in_doc,
        "windows": sizes.astype(np.int32),
    }


def _find_anchor_changes(
    data: np.ndarray, windows: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices at which the anchor position changes, and the new anchor positions.

    Among the first ``2 * choices`` eight-byte words of a window, take the one with the smallest hash. Its offset
    modulo ``choices`` is the anchor's offset.
    """
    words = sliding_uint64_view(data)
    num_candidates = 2 * choices
    changes = []
    anchor_positions = []
    previous_pos = -1
    for start in range(0, windows, _WINDOWS_AT_ONCE):
        positions = np.arange(
            start, min(start + _WINDOWS_AT_ONCE, windows) + num_candidates - 1
        )
        rolling_min = (
            words[start : start + len(positions)] * _MULTIPLIER & ~_LOW_HALF
        ) | positions.view(np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor_pos = (rolling_min & _LOW_HALF).view(np.int64)
        anchor_pos -= choices * (anchor_pos - positions[: len(anchor_pos)] >= choices)
        changed = np.flatnonzero(np.diff(anchor_pos, prepend=previous_pos) != 0)
        changes.append(start + changed)
        anchor_positions.append(anchor_pos[changed])
        previous_pos = anchor_pos[-1]
    return np.concatenate(changes), np.concatenate(anchor_positions)


def _hash_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes = (hashes ^ words[starts + offset]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
