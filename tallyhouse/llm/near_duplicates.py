"""Near-duplicate detection using an inverted index over bottom-k sketches.

1. Deduplicate identical texts into a single *node* with one sketch.
2. Index nodes by their sketch values. Similar nodes share many values, so each can omit its most frequent ones and
   still share a posting list with the other (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). This keeps
   boilerplate out of the index without losing any edges.
3. Merge posting lists with the same minimum node into a *cell*, so that a group of duplicates is compared a few times
   rather than once per value.
4. Split cells into *tiles* of bounded size. For each tile, a task filters pairs by estimated similarity, verifies them
   on the full shingle sets, and emits a spanning forest. Candidate pairs are never materialized as rows.
5. If a cell is too large for one tile, first partition it randomly twice, which connects a large cluster of
   near-duplicates in linear time. Then compare only the nodes outside its largest component with the rest of the cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import as_bytes
from tallyhouse.llm.bottom_k import BottomK
from tallyhouse.llm.documents import build_corpus_lookup, text_key, wrap_rows_in_struct
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)
from tallyhouse.session import get_shuffle_partitions

_NODES_PER_BLOCK = 400


def find_near_duplicate_groups(
    docs: DataFrame, method: BottomK | None = None, *, block_shingles: int = 200_000
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are connected if the Jaccard similarity of their shingle sets reaches the threshold of ``method``: by
    default 0.8 on five-word shingles. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true if that is the document's own id. A task holds about two blocks of ``block_shingles`` shingles at a time.

    A text that is null or has no words has no shingles and no edges. Rows that share an id are each grouped by their
    own text, and duplicate rows get the same result. Null ids sort last, so one is kept only if its group has no
    non-null id. An empty input gives an empty result, and other columns are ignored.
    """
    group_lookup = Lookup(
        _group_distinct_texts(docs, method or BottomK(), block_shingles),
        ["text_key"],
        weight="copies",
    )
    joined = group_lookup.attach(
        docs.select("doc_id", text_key("text").alias("text_key"))
    )
    component = F.when(F.col("n_shingles").isNull(), F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return joined.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: BottomK | None = None, *, block_shingles: int = 200_000
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from :func:`find_near_duplicate_groups`, plus all rows without words.

    The row with the smallest id is kept. Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    groups = _group_distinct_texts(docs, method or BottomK(), block_shingles)
    duplicate_texts = groups.filter(~F.col("leads") | (F.col("copies") > 1)).drop(
        "n_shingles"
    )
    keyed_docs = wrap_rows_in_struct(
        docs, doc_id=F.col("doc_id"), text_key=text_key("text")
    )
    joined = build_corpus_lookup(duplicate_texts, ["text_key"], weight="copies").attach(
        keyed_docs
    )
    representatives = (
        joined.filter(
            F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        .groupBy("text_key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return (
        joined.filter(F.col("leads").isNull())
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )


def _group_distinct_texts(
    docs: DataFrame, method: BottomK, block_shingles: int
) -> DataFrame:
    """Return the shingle count, copy count, group and representative flag of each distinct text that has words."""
    keyed_docs = docs.select("doc_id", "text", text_key("text").alias("text_key"))

    def compute_groups() -> DataFrame:
        nodes = _build_node_sketches(keyed_docs, method)
        members = materialize(_assign_candidate_cells(nodes, method))
        candidates = nodes.join(members, "node", "semi").select(
            "text_key", "node", "copies"
        )
        candidate_lookup = build_corpus_lookup(
            candidates, ["text_key"], weight="copies"
        )
        texts = materialize(
            candidate_lookup.attach(keyed_docs, "inner")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        components = _find_components(members, texts, method, block_shingles)

        sort_key = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
        node_components = materialize(
            nodes.drop("sketch").join(components, "node", "left")
        )
        representatives = (
            node_components.filter(F.col("component").isNotNull())
            .groupBy("component")
            .agg(F.min(sort_key).alias("best"), F.count("*").alias("nodes"))
            .selectExpr(
                "component",
                "nodes",
                "best.first_id AS leader_id",
                "best.text_key AS leader_key",
            )
        )
        joined = Lookup(representatives, ["component"], "nodes").attach(
            _with_default_component(node_components)
        )
        return joined.select(
            "text_key",
            "n_shingles",
            "copies",
            F.coalesce("leader_id", "first_id").alias("component_id"),
            (F.coalesce("leader_key", "text_key") == F.col("text_key")).alias("leads"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute_groups)


def _with_default_component(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("component", F.coalesce("component", "node"))


def _build_node_sketches(keyed_docs: DataFrame, method: BottomK) -> DataFrame:
    @F.arrow_udf("n_shingles long, sketch array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = (method.shingles(text.as_py()) for text in as_bytes(texts))
        result_type = pa.struct(
            {"n_shingles": pa.int64(), "sketch": pa.list_(pa.int64())}
        )
        return pa.array(
            [(len(shingles), method.sketch(shingles)) for shingles in shingle_sets],
            result_type,
        )

    return materialize(
        keyed_docs.withColumn("summary", compute_sketches("text"))
        .groupBy("text_key")
        .agg(
            F.first("summary").alias("summary"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("summary.n_shingles") > 0)
        # Sort so that node ids are deterministic across task retries.
        .sortWithinPartitions("text_key")
        .select(
            F.monotonically_increasing_id().alias("node"),
            "text_key",
            "first_id",
            "copies",
            "summary.*",
        )
    )


def _assign_candidate_cells(nodes: DataFrame, method: BottomK) -> DataFrame:
    """Return ``cell``, ``node`` and ``n_shingles``, such that any pair passing the sketch filter shares a cell."""
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared_values = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    numerator, denominator = method.threshold.as_integer_ratio()
    min_overlap = F.least(
        F.lit(method.min_agreement),
        F.ceil(F.col("n_shingles") * numerator / denominator),
    )
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("holders"), "value")
    prefix_postings = materialize(
        Lookup(shared_values, ["value"], weight="holders")
        .attach(postings, "inner")
        .withColumn("rank", F.row_number().over(most_frequent_first))
        .filter(F.col("rank") >= min_overlap)
        .select("value", "node", "n_shingles")
    )
    posting_stats = prefix_postings.groupBy("value").agg(
        F.min("node").alias("cell"), F.count("*").alias("length")
    )
    cell_lookup = Lookup(
        posting_stats.filter(F.col("length") > 1), ["value"], weight="length"
    )
    return (
        cell_lookup.attach(prefix_postings, "inner")
        .select("cell", "node", "n_shingles")
        .distinct()
    )


def _find_components(
    members: DataFrame, texts: DataFrame, method: BottomK, block_shingles: int
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for the nodes that have at least one edge."""
    members = members.withColumn(
        "load", F.greatest("n_shingles", F.lit(block_shingles // _NODES_PER_BLOCK))
    )
    cell_sizes = members.groupBy("cell").agg(
        F.ceil(F.sum("load") / block_shingles).alias("blocks"),
        F.count("*").alias("members"),
    )
    large_cells = Lookup(
        cell_sizes.filter(F.col("blocks") > 1), ["cell"], weight="members"
    )
    initial_components = materialize(
        connected_components(
            _find_edges(
                _assign_random_tiles(large_cells.attach(members)), texts, method
            )
        )
    )
    if not large_cells.size_in_bytes:
        return initial_components

    large_cell_members = materialize(
        _with_default_component(
            large_cells.attach(members, "semi").join(initial_components, "node", "left")
        )
    )
    cross_edges, metrics = materialize_with_metrics(
        _find_edges(
            _assign_remaining_tiles(large_cell_members, block_shingles), texts, method
        ),
        links=F.count("*"),
    )
    if not metrics["links"]:
        return initial_components
    merged_components = connected_components(cross_edges).toDF("component", "merged")
    all_nodes = (
        initial_components.union(large_cell_members.select("node", "component"))
        .distinct()
        .join(merged_components, "component", "left")
    )
    return all_nodes.select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each small cell one tile. Hash large cells into blocks twice, so that each block overlaps many others."""
    hashed_tiles = [
        F.array(F.lit(salt), F.pmod(F.xxhash64("cell", "node", F.lit(salt)), "blocks"))
        for salt in (0, 1)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array(F.array())).otherwise(
        F.array(*hashed_tiles)
    )
    return members.withColumns(
        {"component": F.col("node"), "side": F.col("node"), "tiles": tiles}
    )


def _assign_remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a tile to each pair of blocks in a cell, unless both blocks are in the cell's largest component."""
    largest_component = F.max(F.struct("load", "component"))
    cell_layout = (
        members.groupBy("cell", "component")
        .agg(F.sum("load").alias("load"), F.count("*").alias("members"))
        .groupBy("cell")
        .agg(
            largest_component["component"].alias("core"),
            F.ceil(largest_component["load"] / block_shingles).alias("inner"),
            F.ceil((F.sum("load") - largest_component["load"]) / block_shingles).alias(
                "outer"
            ),
            F.sum("members").alias("members"),
        )
        .filter(F.col("outer") > 0)
    )
    in_core = F.col("component") == F.col("core")
    node_hash = F.xxhash64("node")
    n_outer_blocks = F.col("outer")
    block = F.when(in_core, n_outer_blocks + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, n_outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_blocks).otherwise(n_outer_blocks + F.col("inner")) - 1,
    )
    tiles = F.transform(
        paired_blocks, lambda paired_block: F.sort_array(F.array(block, paired_block))
    )
    joined = Lookup(cell_layout, ["cell"], weight="members").attach(members, "inner")
    return joined.select(
        "cell", "node", "component", block.alias("side"), tiles.alias("tiles")
    )


def _find_edges(
    tile_assignments: DataFrame, texts: DataFrame, method: BottomK
) -> DataFrame:
    """Compare the nodes within each tile and return edges (``a``, ``b``) between the components of matching nodes."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        if sides.min() == sides.max():
            sides = np.arange(len(sides))
        pairs = list(
            method.links(as_bytes(tile["text"]).to_pylist(), components, sides)
        )
        endpoints = components[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    tiled = tile_assignments.join(texts, "node").select(
        "cell", F.explode("tiles").alias("tile"), "component", "side", "text"
    )
    # Use a fixed partition count: duplicates compress so well that AQE would coalesce many tiles into one task.
    repartitioned = tiled.repartition(
        get_shuffle_partitions(texts.sparkSession), "cell", "tile"
    )
    return repartitioned.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
