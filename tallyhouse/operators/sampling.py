"""Stratified sampling: a fixed-size uniform sample from each group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import RandomDraws
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.top_k import top_k_per_group

# Keeps the probability that a group has too few candidates below e**-100.
_SAFETY_MARGIN = 100


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, draws: RandomDraws, eligible: Column
) -> tuple[DataFrame, DataFrame]:
    """Sample ``size`` of each group's ``eligible`` rows, or all of them if it has fewer.

    Returns the sample and a table of all groups. Both include the eligible row count as ``group_rows``.

    The sample consists of the rows with the smallest random draws, so it depends only on the seed and the ids.
    Draws far above ``size / group_rows`` are filtered out first, so even the largest group sorts only about
    ``size`` candidates (Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013).
    """
    oversample_size = (
        size + _SAFETY_MARGIN + math.sqrt(_SAFETY_MARGIN**2 + 2 * _SAFETY_MARGIN * size)
    )
    group_sizes = Lookup(
        df.groupBy(*keys).agg(F.count_if(eligible).alias("group_rows")),
        keys,
        weight="group_rows",
    )
    draw = draws.fraction("sample")
    candidates = group_sizes.attach(df.filter(eligible), "inner").filter(
        draw * F.col("group_rows") <= oversample_size
    )
    return (
        top_k_per_group(candidates, keys, [draw, F.col(draws.key)], size).drop("place"),
        group_sizes.table,
    )
