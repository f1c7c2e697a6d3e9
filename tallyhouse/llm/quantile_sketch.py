"""Mergeable quantile sketches of non-negative values, stored as tables of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, VLDB 2019). Merging sums the bucket counts, so sketches are independent of
partitioning and row order and can be combined across runs. A sketch has about 115 buckets per order of magnitude
spanned by its values, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, returning the key columns, ``bucket`` and ``n``. Null values are ignored."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and the named quantiles for each key, accurate to :data:`RELATIVE_ERROR`."""
    key_window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= prob, bucket_value)).alias(name)
        for name, prob in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
