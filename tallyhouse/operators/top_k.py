"""Global and per-group top-k selection without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the sort order used by all rankings: measure descending, tie-breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a heap of size ``k``, and only the heaps are merged."""
    return df.orderBy(*order).limit(k)


def top_k_with_rank(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return :func:`top_k_rows` with a 1-based row number in ``place``. The window covers only those ``k`` rows."""
    return top_k_rows(df, order, k).withColumn(
        "place", F.row_number().over(Window.orderBy(*order))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark also applies the
    limit before the shuffle, so each task emits at most ``k`` rows for even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_k_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], measure: str, k: int, rank_column: str
) -> DataFrame:
    """Return each group's rows that rank in the top ``k`` by descending ``measure``, including ties, with their rank.

    Ties can make the result as large as the group, so a ranking window could not bound its input. Instead, ranks
    are computed from the counts of each group's ``k`` highest values and joined back to the rows.
    """
    non_null = df.filter(F.col(measure).isNotNull())
    top_values = top_k_per_group(
        non_null.groupBy(*keys, measure).agg(F.count("*").alias("_ties")),
        keys,
        [F.desc(measure)],
        k,
    )
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(F.desc(measure))
    )
    ranks = (
        top_values.select(
            *keys,
            measure,
            "_ties",
            (cumulative_count - F.col("_ties") + 1).alias(rank_column),
        )
        .filter(F.col(rank_column) <= k)
        .withColumn(rank_column, F.col(rank_column).cast("int"))
    )
    return (
        Lookup(ranks, [*keys, measure], weight="_ties")
        .attach(non_null, "inner")
        .drop("_ties")
    )
