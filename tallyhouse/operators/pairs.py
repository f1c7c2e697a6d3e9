"""Generate pairs of rows that share a key, for jobs that need the pairs themselves.

To count pairs or compare a row with its group, use ``join_size`` or ``histograms``, which avoid enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.join_size import key_counts
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize, materialize_with_metrics
from tallyhouse.session import get_shuffle_partitions


def find_matching_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, tile_rows: int = 1_000
) -> DataFrame:
    """Return all row pairs with equal non-null ``keys`` as structs ``a`` and ``b``; ``a`` has the smaller ``id_col``.

    Single-row groups are filtered out before the self-join. Large groups are hashed into tiles of about
    ``tile_rows`` rows, and each pair of tiles gets its own join key, so a group's pairs are generated across the
    cluster instead of in a single task.
    """
    group_sizes = key_counts(df, keys, "_size").filter(F.col("_size") > 1)
    candidates = materialize(
        Lookup(group_sizes, keys, weight="_size").attach(
            df.filter(all_not_null(*keys)), "inner"
        )
    )
    row = F.struct(
        id_col, *[name for name in df.columns if name != id_col and name not in keys]
    )
    num_tiles = F.ceil(F.col("_size") / tile_rows)
    tile = F.pmod(F.xxhash64(id_col), num_tiles)
    join_keys = [*keys, "_low", "_high"]
    left = candidates.select(
        *keys,
        tile.alias("_low"),
        F.explode(F.sequence(tile, num_tiles - 1)).alias("_high"),
        row,
    )
    right = candidates.select(
        *keys,
        F.explode(F.sequence(F.lit(0), tile)).alias("_low"),
        tile.alias("_high"),
        row,
    )
    # Use a fixed partition count, since AQE would coalesce partitions by input size rather than join output size.
    left, right = (
        side.toDF(*join_keys, name).repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )
        for side, name in ((left, "x"), (right, "y"))
    )
    is_ordered = F.col("x")[id_col] < F.col("y")[id_col]
    return (
        left.join(right.hint("merge"), join_keys)
        .filter((F.col("_low") < F.col("_high")) | is_ordered)
        .select(
            *keys,
            F.when(is_ordered, F.col("x")).otherwise(F.col("y")).alias("a"),
            F.when(is_ordered, F.col("y")).otherwise(F.col("x")).alias("b"),
        )
    )


def co_occurrence(
    df: DataFrame, owner_col: str, item_col: str, tile_rows: int = 1_000
) -> DataFrame:
    """Return ``owners`` and ``lift`` for each item pair (``item_a`` < ``item_b``) with at least one common owner.

    Each owner's items are deduplicated before the shuffle, and owners with the same item set are merged into one
    weighted basket. The cost therefore depends on the number of distinct baskets, not on rows per owner. A
    basket of k items produces k(k-1)/2 output rows, so a basket can only be large if the output is much larger.
    Baskets with more than ``tile_rows`` items are distributed across tasks by :func:`find_matching_pairs`.
    """
    baskets, metrics = materialize_with_metrics(
        df.filter(all_not_null(owner_col, item_col))
        .select(owner_col, item_col)
        .distinct()
        .groupBy(owner_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("owners")),
        owners=F.sum("owners"),
        widest=F.max(F.size("items")),
    )
    is_large_basket = F.size("items") > tile_rows
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    pairs = (
        baskets.filter(~is_large_basket)
        .select("items", "owners", F.posexplode("items").alias("position", "item_a"))
        .select("item_a", F.explode(remaining_items).alias("item_b"), "owners")
    )
    if (metrics["widest"] or 0) > tile_rows:
        basket_id = F.sha2(F.to_json("items"), 256).alias("basket")
        basket_items = baskets.filter(is_large_basket).select(
            basket_id, "owners", F.explode("items").alias("item")
        )
        tiled_pairs = find_matching_pairs(
            basket_items, ["basket", "owners"], "item", tile_rows
        )
        pairs = pairs.union(tiled_pairs.select("a.item", "b.item", "owners"))

    pair_counts = pairs.groupBy("item_a", "item_b").agg(F.sum("owners").alias("owners"))
    item_counts = (
        baskets.select(F.explode("items").alias("item"), "owners")
        .groupBy("item")
        .sum("owners")
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            item_counts.toDF(f"item_{side}", f"owners_{side}"), f"item_{side}"
        )
    expected_count = (
        F.col("owners_a").cast("double")
        * F.col("owners_b")
        / float(metrics["owners"] or 1)
    )
    return pair_counts.select(
        "item_a", "item_b", "owners", (F.col("owners") / expected_count).alias("lift")
    )
