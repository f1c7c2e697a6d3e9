"""Single-pass sketch estimates whose shuffle size is bounded regardless of key cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null

# Three independent rows of 2**16 signed counters. Each row uses a separate 21-bit slice of one 64-bit hash.
_SKETCH_ROWS = 3
_COUNTER_BITS = 16
_HASH_BITS_PER_ROW = 21

_MERGE_FAN_IN = 256
_DISTINCT_SKETCH_BITS = 14


def estimate_self_join_size(
    df: DataFrame, keys: Sequence[str], result_type: str = "long"
) -> DataFrame:
    """Return one row with ``key_rows``, the exact non-null key count, and ``estimated_pairs``, the self-join size.

    Each key adds its random sign to one counter per sketch row. A row's sum of squared counters is an unbiased
    estimate with a standard error of at most 0.6% (Cormode and Garofalakis, "Sketching Streams Through the
    Net", VLDB 2005). Taking the median across rows guards against hash collisions between hot keys.

    A key with 3.04 billion rows overflows a long. Pass ``decimal(38,0)`` for tables that may contain one.
    """
    hashed = df.filter(all_not_null(*keys)).select(F.xxhash64(*keys).alias("hash"))
    hash_slices = F.array(
        *[
            F.shiftrightunsigned("hash", row * _HASH_BITS_PER_ROW)
            for row in range(_SKETCH_ROWS)
        ]
    )
    sign = F.shiftright("bits", _COUNTER_BITS).bitwiseAND(1) * 2 - 1
    key_rows = F.coalesce(F.max("rows"), F.lit(0))
    return (
        hashed.select(F.posexplode(hash_slices).alias("sketch_row", "bits"))
        .groupBy("sketch_row", F.col("bits").bitwiseAND(2**_COUNTER_BITS - 1))
        .agg(F.sum(sign).cast("double").alias("counter"), F.count("*").alias("rows"))
        .groupBy("sketch_row")
        .agg(
            F.sum((F.col("counter") ** 2).cast("decimal(38,0)")).alias("pairs"),
            F.sum("rows").alias("rows"),
        )
        .agg(
            key_rows.alias("key_rows"),
            F.greatest(
                F.median("pairs").cast(result_type), key_rows.cast(result_type)
            ).alias("estimated_pairs"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return ``key_value`` and ``estimated_rows`` for each value found in at least ``share`` of the non-null rows.

    The estimation error is less than ``tolerance`` of those rows, and no value below ``share - tolerance`` is
    reported. These bounds are deterministic: a frequent-items sketch that tracks m items has an error below
    3.5 / m of the rows. Partial sketches are merged in two stages, so no single task receives them all.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("Expected 0 < tolerance < share <= 1.")
    threshold = share - tolerance / 2
    max_items = math.ceil(3.5 / (tolerance / 2))
    merge_sql = f"approx_top_k_combine(sketch, {max_items})"
    return (
        df.select(F.col(column).alias("value"))
        .filter(all_not_null("value"))
        .withColumn("merger", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merge_sql}, {math.ceil(1 / (share - tolerance))})"
            ).alias("items"),
            F.sum("rows").alias("rows"),
        )
        .select(F.inline("items"), "rows")
        .filter(F.col("count") >= F.col("rows") * threshold)
        .select(
            F.col("item").alias("key_value"), F.col("count").alias("estimated_rows")
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch (at most 16 KB, 0.8% standard error).

    The values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate its distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
