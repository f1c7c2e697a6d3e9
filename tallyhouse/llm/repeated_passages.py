"""Exact substring deduplication: remove passages found in an earlier document, using a sharded suffix array.

:mod:`~tallyhouse.llm.suffix_shards` assigns suffixes that may share a prefix to the same shard. Each shard is sorted
with the difference-cover algorithm in :mod:`~tallyhouse.llm.suffix_array`, which makes equal prefixes adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    sizes_to_offsets,
    chunk_by_size,
    find_run_starts,
)
from tallyhouse.llm.documents import build_corpus_lookup
from tallyhouse.llm.suffix_array import shares_prefix_with_previous, suffix_array
from tallyhouse.llm.suffix_shards import partition_shared_suffixes
from tallyhouse.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)
from tallyhouse.session import get_shuffle_partitions

_MIN_LENGTH = 9
_CHUNK_BYTES = 8 << 20
_SPAN_COLUMNS = ["doc_id", "row", "start", "size"]
_SPAN_SCHEMA = "doc_id long, row long, start long, size long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, *, length: int = 50, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove passages that also occur in an earlier document of ``docs`` (integer ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each row. A byte of the UTF-8 text is removed if it is
    part of a ``length``-byte substring that also occurs in a document with a smaller ID. ``removed`` lists the maximal
    spans of such bytes, with exclusive ends. ``kept`` holds the remaining bytes; it is binary because a span may end
    mid-character. Each task sorts about ``shard_bytes`` suffixes at a time.

    Null text is treated as empty. Repeats within a document or between rows with the same ID are kept. Rows with a
    null ID are kept intact and excluded from matching. Empty input gives empty output; other columns are ignored.
    """
    if length < _MIN_LENGTH:
        raise ValueError(f"Passages must be at least {_MIN_LENGTH} bytes long.")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text"
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts_with_id, length, shard_bytes),
    )
    return texts.join(spans.hint("merge"), ["doc_id", "row"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` to remove from each affected document."""
    runs = materialize(partition_shared_suffixes(texts, length))
    runs_by_row = runs.groupBy("row").agg(
        F.collect_set(F.struct("start", "windows", "home")).alias("runs")
    )
    extracted_df = texts.join(runs_by_row.hint("merge"), "row").mapInArrow(
        partial(_extract_pieces, length=length),
        f"{_SPAN_SCHEMA}, home long, piece binary",
    )
    pieces, metrics = materialize_with_metrics(
        extracted_df, size=F.sum(F.length("piece"))
    )
    duplicates = pieces.filter(F.col("piece").isNull())
    candidates = pieces.filter(F.col("piece").isNotNull())
    spans = duplicates.select(_SPAN_COLUMNS)

    key_sizes = candidates.groupBy("home").agg(
        F.sum("size").alias("home_bytes"), F.count("*").alias("pieces")
    )
    skewed_keys = build_corpus_lookup(
        key_sizes.filter(F.col("home_bytes") > 2 * shard_bytes),
        ["home"],
        weight="pieces",
    )
    if skewed_keys.size_in_bytes:
        spans = spans.union(
            _find_repeats_by_window(skewed_keys.attach(candidates, "semi"), length)
        )
        candidates = skewed_keys.attach(candidates, "anti")

    n_shards = max(
        (metrics["size"] or 0) // shard_bytes,
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    shard_groups = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(n_shards))
    ).groupBy("shard")
    spans = spans.union(
        shard_groups.applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, length), _SPAN_SCHEMA
        )
    )
    return spans.groupBy("doc_id", "row").agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans")
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by adjacent runs with the same shard key (``home``).

    ``piece`` is null if it duplicates a piece from an earlier document in the same chunk.
    """
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _CHUNK_BYTES):
            docs = batch[chunk]
            doc_idx, fields = _unnest(docs["runs"])
            order = np.argsort(doc_idx << 32 | fields[0])
            start, n_windows, shard_key = (
                field[order].astype(np.int64) for field in fields
            )
            group_starts = find_run_starts(
                doc_idx, shard_key, start - sizes_to_offsets(n_windows)[:-1]
            )
            doc_idx = doc_idx[group_starts]
            start = start[group_starts]
            size = np.add.reduceat(n_windows, group_starts) + length - 1

            texts = docs["text"].cast(pa.large_binary()).to_pylist()
            bounds = zip(doc_idx.tolist(), start.tolist(), (start + size).tolist())
            pieces = pa.array(
                [texts[index][begin:end] for index, begin, end in bounds], pa.binary()
            )
            doc_id = docs["doc_id"].take(doc_idx)
            row_hash = docs["row"].take(doc_idx)
            candidates = pc.if_else(
                _is_later_copy(pieces, doc_id.to_numpy()), None, pieces
            )
            yield pa.record_batch(
                [doc_id, row_hash, start, size, shard_key[group_starts], candidates],
                [*_SPAN_COLUMNS, "home", "piece"],
            )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into each element's parent list index and one array per field."""
    parent_idx = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return parent_idx, [field.to_numpy() for field in lists.flatten().flatten()]


def _is_later_copy(pieces: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    codes = pieces.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans in a shard's pieces that also occur in an earlier document.

    Exact duplicates of an earlier document's piece are reported in full and skip the suffix sort.
    """
    is_duplicate = _is_later_copy(
        shard["piece"].combine_chunks(), shard["doc_id"].to_numpy()
    )
    pieces = shard.filter(~is_duplicate)
    data, offsets = flatten_bytes(pieces["piece"].combine_chunks())
    byte_to_piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(offsets))

    suffixes = suffix_array(data)
    suffixes = suffixes[suffixes + length <= offsets[1:][byte_to_piece[suffixes]]]
    group_starts = np.flatnonzero(~shares_prefix_with_previous(data, suffixes, length))
    doc_ids = pieces["doc_id"].to_numpy()[byte_to_piece[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )

    repeat_positions = np.sort(suffixes[doc_ids > min_doc_ids])
    run_starts = find_run_starts(repeat_positions - np.arange(len(repeat_positions)))
    piece_idx = byte_to_piece[repeat_positions[run_starts]]
    start = (
        pieces["start"].to_numpy()[piece_idx]
        + repeat_positions[run_starts]
        - offsets[piece_idx]
    )
    size = np.diff(run_starts, append=len(repeat_positions)) + length - 1
    spans = pa.table(
        [pieces["doc_id"].take(piece_idx), pieces["row"].take(piece_idx), start, size],
        _SPAN_COLUMNS,
    )
    return pa.concat_tables(
        [spans, shard.select(_SPAN_COLUMNS).filter(is_duplicate).cast(spans.schema)]
    )


def _find_repeats_by_window(pieces: DataFrame, length: int) -> DataFrame:
    """Find repeated spans for skewed shard keys that are too large for one task.

    Skew arises when, for example, a third of all documents share a line but continue it differently. Each suffix is
    shuffled by its full ``length``-byte window, so every group contains only exact matches.
    """
    windows = (
        pieces.repartition("row", "start")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("size") - length)))
        .withColumn("window", F.col("piece").substr(F.col("shift") + 1, F.lit(length)))
    )
    window_stats = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("holders")
    )
    repeated_windows = build_corpus_lookup(
        window_stats.filter(F.col("holders") > 1), ["window"], weight="holders"
    ).attach(windows, "inner")
    return repeated_windows.filter(F.col("doc_id") > F.col("earliest")).select(
        "doc_id",
        "row",
        (F.col("start") + F.col("shift")).alias("start"),
        F.lit(length).cast("long").alias("size"),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _CHUNK_BYTES):
            docs = batch[chunk]
            data, offsets = flatten_bytes(docs["text"])
            doc_idx, start, end = _merge_spans(docs["spans"])
            span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
            removed = pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            )

            boundaries = np.column_stack(
                [offsets[doc_idx] + start, offsets[doc_idx] + end]
            ).ravel()
            keep_mask = np.repeat(
                np.arange(len(boundaries) + 1) % 2 == 0,
                np.diff(boundaries, prepend=0, append=len(data)),
            )
            kept_offsets = (
                offsets - sizes_to_offsets(end - start)[span_offsets]
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[keep_mask])]
            kept_bytes = pa.Array.from_buffers(pa.binary(), len(docs), buffers)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": removed,
                    "kept": kept_bytes,
                }
            )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each document's overlapping or adjacent sorted spans, returning document indices, starts and ends."""
    doc_idx, (start, size) = _unnest(spans)
    running_max_end = np.maximum.accumulate(np.append(-1, doc_idx << 32 | start + size))
    group_starts = np.flatnonzero(doc_idx << 32 | start > running_max_end[:-1])
    return (
        doc_idx[group_starts],
        start[group_starts],
        np.maximum.reduceat(start + size, group_starts),
    )
