"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize_with_metrics


def _relabel(df: DataFrame, node_col: str, representatives: Lookup) -> DataFrame:
    joined_df = representatives.attach(df.withColumn("_node", F.col(node_col)))
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge between the 64-bit columns ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", ICDE
    2020). Each iteration draws a new random order and replaces every node with its representative: the first among
    itself and its neighbours. The graph shrinks by a constant factor each time, so even a chain takes a logarithmic
    number of iterations. Neighbours are aggregated without building adjacency lists, so high-degree nodes are safe.
    """
    levels: list[Lookup] = []
    while True:
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges, metrics = materialize_with_metrics(
            non_loop_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            edges=F.count("*"),
        )
        if levels and not metrics["edges"]:
            break
        seed = F.lit(len(levels))
        min_hash_node = F.when(
            F.xxhash64(seed, "a") <= F.xxhash64(seed, "b"), F.col("a")
        ).otherwise(F.col("b"))
        representatives = (
            edges.select(
                F.explode(F.array("a", "b")).alias("_node"),
                min_hash_node.alias("candidate"),
            )
            .groupBy("_node")
            .agg(
                F.min_by("candidate", F.xxhash64(seed, "candidate")).alias("_leader"),
                F.count("*").alias("_degree"),
            )
        )
        levels.append(Lookup(representatives, ["_node"], weight="_degree"))
        edges = _relabel(_relabel(edges, "a", levels[-1]), "b", levels[-1])

    # Propagate labels back from the most contracted level: each node inherits its representative's component.
    components = levels.pop().table.selectExpr("_node AS node", "_leader AS component")
    for level in reversed(levels):
        joined_df = level.table.join(
            components, F.col("_leader") == F.col("node"), "left"
        )
        components = joined_df.selectExpr(
            "_node AS node", "coalesce(component, _leader) AS component"
        )
    return components
