"""Distribution drift between the columns of two tables, computed from exact value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import create_label_df
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import sort_into_partitions, with_running_sum
from tallyhouse.operators.stacking import stack
from tallyhouse.scratch import materialize

_SIDES = ("stored", "new")


def column_drift(
    stored_df: DataFrame,
    new_df: DataFrame,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return ``stored_null_share``, ``new_null_share`` and a ``distance`` from 0 to 1 for each column.

    The distance compares non-null values, using total variation distance for ``text_cols`` and Kolmogorov-Smirnov
    distance for ``numeric_cols``. Each table is scanned once.
    """
    value_exprs = {name: (F.col(name), F.lit(None)) for name in text_cols}
    value_exprs |= {name: (F.lit(None), F.col(name)) for name in numeric_cols}
    cells = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                text.cast("string").alias("text"),
                number.cast("double").alias("number"),
            )
            for name, (text, number) in value_exprs.items()
        )
    )
    counts = materialize(
        stack(
            "side",
            {
                "stored": stored_df.select(F.inline(cells)),
                "new": new_df.select(F.inline(cells)),
            },
        )
        .groupBy("column_name", "text", "number")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    )
    column_names_df = create_label_df(
        new_df.sparkSession, "column_name", list(value_exprs)
    )
    by_column = counts.unionByName(column_names_df, allowMissingColumns=True).groupBy(
        "column_name"
    )
    totals = Lookup(
        by_column.agg(*(stat for side in _SIDES for stat in _null_stats(side))),
        ["column_name"],
    )

    share_diff = F.try_divide("stored", "stored_values") - F.try_divide(
        "new", "new_values"
    )
    diffs = totals.attach(counts).select(
        "column_name", "text", "number", share_diff.alias("excess")
    )
    tv_distances = (
        diffs.filter(F.col("text").isNotNull())
        .groupBy("column_name")
        .agg(F.sum(F.abs("excess")) / 2)
    )
    sorted_diffs = sort_into_partitions(
        diffs.filter(F.col("number").isNotNull()), ["column_name", "number"]
    )
    cdf_diffs = with_running_sum(sorted_diffs, "gap", F.col("excess"), ["column_name"])
    ks_distances = cdf_diffs.groupBy("column_name").agg(F.max(F.abs("gap")))
    distance = (
        F.when(F.col("distance") > 1, 1.0)
        .otherwise(F.col("distance"))
        .alias("distance")
    )
    return totals.table.join(
        tv_distances.union(ks_distances).toDF("column_name", "distance"),
        "column_name",
        "left",
    ).select("column_name", "stored_null_share", "new_null_share", distance)


def _null_stats(side: str) -> list[Column]:
    non_null_count = F.sum(
        F.when(F.col("text").isNull() & F.col("number").isNull(), 0).otherwise(
            F.col(side)
        )
    )
    return [
        non_null_count.alias(f"{side}_values"),
        F.try_divide(F.sum(side) - non_null_count, F.sum(side)).alias(
            f"{side}_null_share"
        ),
    ]
