"""Iterative sigma clipping of an integer column using exact arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.schemas import LARGE_COUNT
from tallyhouse.scratch import materialize, materialize_with_metrics


def _moments(value_col: str) -> list[Column]:
    decimal_value = F.col(value_col).cast(LARGE_COUNT)
    return [
        F.sum(F.when(decimal_value.isNotNull(), F.col("frequency")).otherwise(0)).alias(
            "kept_count"
        ),
        F.sum(decimal_value * F.col("frequency")).alias("_sum"),
        F.sum(decimal_value * decimal_value * F.col("frequency")).alias("_squares"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]


def _with_outlier_threshold(moments: DataFrame, n_sigma: int) -> DataFrame:
    """Add the threshold for "more than k standard deviations from the mean", using integers of at most 38 digits.

    With n values of sum n*m + r, Q the sum of their squared distances from m, and d = x - m, the test
    (n*d - r)**2 > k**2 * (n*Q - r**2) is equivalent to n*d**2 - 2*d*r > k**2*Q - ceil((k**2 + 1) * r**2 / n).
    Doubles are not precise enough: a value that differs from nine equal ones lies exactly three standard deviations
    from the mean and must be kept.
    """
    n = F.nullif(F.col("kept_count"), F.lit(0)).cast(LARGE_COUNT)
    total = F.col("_sum")
    m = F.col("_center")
    r = F.col("_rest")

    def floor_divide_by_n(dividend: Column) -> Column:
        return ((dividend - F.pmod(dividend, n)) / n).cast(LARGE_COUNT)

    sum_squared_deviations = F.col("_squares") - m * total * 2 + n * m * m
    threshold = sum_squared_deviations * n_sigma**2 + floor_divide_by_n(
        r * r * -(n_sigma**2 + 1)
    )
    return (
        moments.withColumns(
            {"_center": floor_divide_by_n(total), "_rest": F.pmod(total, n)}
        )
        .withColumn("_limit", threshold)
        .withColumn(
            "_unsettled",
            F.coalesce(_is_outlier("_low") | _is_outlier("_high"), F.lit(False)),
        )
    )


def _is_outlier(value_col: str) -> Column:
    d = F.col(value_col) - F.col("_center")
    return d * (d * F.col("kept_count") - F.col("_rest") * 2) > F.col("_limit")


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, n_sigma: int = 3
) -> DataFrame:
    """Iteratively drop values more than ``n_sigma`` standard deviations from their group's mean until convergence.

    Returns ``kept_count``, ``dropped_count``, ``passes`` (iterations that dropped a value) and ``mean`` per group.
    The input is scanned once to build a histogram. The retained values always form a contiguous range, so each
    iteration needs only one row of state per group. A group has converged once neither its min nor max is an outlier.
    """
    counts = materialize(histogram(df, keys, value_col))
    moments = counts.groupBy(*keys).agg(*_moments(value_col))
    state = _with_outlier_threshold(
        moments.withColumns({"_all": F.col("kept_count"), "passes": F.lit(0)}), n_sigma
    )
    while True:
        state, metrics = materialize_with_metrics(
            state, unsettled=F.count_if("_unsettled")
        )
        if not metrics["unsettled"]:
            break
        moments = (
            join_null_safe(counts, state.filter("_unsettled"), keys)
            .filter(
                F.col(value_col).between(F.col("_low"), F.col("_high"))
                & ~_is_outlier(value_col)
            )
            .groupBy(*keys, "_all", (F.col("passes") + 1).alias("passes"))
            .agg(*_moments(value_col))
        )
        state = state.filter(~F.col("_unsettled")).unionByName(
            _with_outlier_threshold(moments, n_sigma)
        )
    return state.select(
        *keys,
        "kept_count",
        (F.col("_all") - F.col("kept_count")).alias("dropped_count"),
        "passes",
        F.try_divide(F.col("_sum").cast("double"), "kept_count").alias("mean"),
    )
