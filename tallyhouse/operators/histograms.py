"""Exact order statistics of a 32-bit integer column, computed from counts per group and value.

Counts are pre-aggregated before any shuffle, so skewed groups and frequent values add no extra cost. Windows run
over blocks of 65,536 consecutive values, and a group has at most 65,536 blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup, join_null_safe
from tallyhouse.scratch import materialize

_BLOCK_BITS = 16


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each value in each group, including nulls."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a :func:`histogram` with cumulative counts and group totals.

    ``at_most`` counts the group's non-null values up to and including the current one. ``group_rows`` is the
    group's row count; ``group_count`` and ``group_sum`` are the count and sum of its non-null values.
    """
    counts = materialize(histogram(df, keys, value_col)).withColumn(
        "_block", F.shiftright(value_col, _BLOCK_BITS)
    )
    non_null_frequency = F.when(
        F.col(value_col).isNotNull(), F.col("frequency")
    ).otherwise(0)
    group_window = Window.partitionBy(*keys)
    block_stats = (
        counts.groupBy(*keys, "_block")
        .agg(
            F.sum("frequency").alias("_rows"),
            F.sum(non_null_frequency).alias("_count"),
            F.sum(F.col("frequency") * F.col(value_col)).alias("_sum"),
        )
        .select(
            *keys,
            "_block",
            (
                F.sum("_count").over(group_window.orderBy("_block")) - F.col("_count")
            ).alias("_below_block"),
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.sum("_count").over(group_window).alias("group_count"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
    block_running_count = F.sum(non_null_frequency).over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    return (
        join_null_safe(
            counts.withColumn("at_most", block_running_count),
            block_stats,
            [*keys, "_block"],
        )
        .withColumn("at_most", F.col("at_most") + F.col("_below_block"))
        .drop("_block", "_below_block")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count`` and nearest-rank percentiles, named ``p10``, ``p50`` and so on."""
    reaches_rank = {
        p: F.col("at_most") * 100 >= F.col("group_count") * p for p in percentiles
    }
    return (
        cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("group_count").alias("value_count"),
            *[
                F.min(F.when(reaches_rank[p], F.col(value_col))).alias(f"p{p}")
                for p in percentiles
            ],
        )
    )


def with_peer_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compare each row with the other rows that share its non-null ``key``, without a self-join.

    Adds ``peer_count``, ``peers_above`` (the number of peers with a strictly greater value; null if the row's own
    value is null) and ``peer_mean``.
    """
    has_key = F.col(key).isNotNull()
    has_value = F.col(value_col).isNotNull()
    peers_above = F.when(has_key, F.col("group_count") - F.col("at_most")).otherwise(0)
    peer_mean = F.try_divide(
        F.col("group_sum") - F.coalesce(value_col, F.lit(0)),
        F.col("group_count") - has_value.cast("int"),
    )
    peer_stats = cumulative_histogram(df, [key], value_col).select(
        key,
        value_col,
        "frequency",
        F.when(has_key, F.col("group_rows") - 1).otherwise(0).alias("peer_count"),
        F.when(has_value, peers_above).alias("peers_above"),
        F.when(has_key, peer_mean).alias("peer_mean"),
    )
    return (
        Lookup(peer_stats, [key, value_col], weight="frequency")
        .attach(df)
        .drop("frequency")
    )


def close_pair_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, max_gap: int
) -> DataFrame:
    """Return each group's ``value_count`` and ``close_pairs``, the count of unordered row pairs within ``max_gap``.

    Each pair is counted at its lower value. Values near the lower boundary of a block are replicated to the
    previous block, so every block can count its pairs locally.
    """
    if max_gap < 0:
        raise ValueError("max_gap must not be negative.")
    block_bits = max(_BLOCK_BITS, max_gap.bit_length())
    long_value = F.col(value_col).cast("long")
    primary_block = F.shiftright(long_value, block_bits)
    blocks = F.array_distinct(
        F.array(primary_block, F.shiftright(long_value - max_gap, block_bits))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(long_value)
    # Subtracting two cumulative sums takes one pass, whereas a sliding frame is recomputed for every row.
    count_through_gap, count_through_value = (
        F.sum("frequency").over(
            block_window.rangeBetween(Window.unboundedPreceding, end)
        )
        for end in (max_gap, 0)
    )
    return (
        histogram(df.filter(F.col(value_col).isNotNull()), keys, value_col)
        .withColumn("_block", F.explode(blocks))
        .withColumn("_above", count_through_gap - count_through_value)
        .filter(F.col("_block") == primary_block)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.sum(
                F.expr("frequency * (frequency - 1) div 2 + frequency * _above")
            ).alias("close_pairs"),
        )
    )
