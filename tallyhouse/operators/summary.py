"""Additive aggregates: per-group counts and sums that support rollups and incremental updates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Summary:
    """An aggregation by ``keys`` that produces ``row_count`` and, for each measure ``m``, ``m_count`` and ``m_sum``.

    ``measures`` maps a name to a SQL expression. Storing the non-null count with each sum allows computing
    means, and distinguishes a true zero from a sum whose values have all been removed.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, str]

    def _figures(self) -> list[Column]:
        aggregates = [F.count("*").alias("row_count")]
        for name, expression in self.measures.items():
            value = F.expr(expression)
            aggregates += [
                F.count(value).alias(f"{name}_count"),
                F.sum(value).alias(f"{name}_sum"),
            ]
        return aggregates

    def of(self, df: DataFrame, *extra_aggregates: Column) -> DataFrame:
        """Compute the summary of ``df``, including any ``extra_aggregates``."""
        return df.groupBy(*self.keys).agg(*self._figures(), *extra_aggregates)

    def by_each_key(self, df: DataFrame) -> DataFrame:
        """Aggregate by each key separately in one scan; ``key`` is its name and ``label`` its value as a string."""
        labels = F.posexplode(
            F.array(*[F.col(key).cast("string") for key in self.keys])
        ).alias("key", "label")
        aggregated = (
            df.select("*", labels).groupBy("key", "label").agg(*self._figures())
        )
        return aggregated.withColumn("key", F.get(F.lit(list(self.keys)), "key"))

    def roll_up(self, summary: DataFrame, *keys: str) -> DataFrame:
        """Roll ``summary`` up to the coarser grain of ``keys``, preserving column types."""

        def sum_column(column: str) -> Column:
            return F.sum(column).cast(summary.schema[column].dataType)

        aggregates = [sum_column("row_count").alias("row_count")]
        for name in self.measures:
            count = sum_column(f"{name}_count")
            aggregates.append(count.alias(f"{name}_count"))
            aggregates.append(
                F.when(count > 0, sum_column(f"{name}_sum")).alias(f"{name}_sum")
            )
        return summary.groupBy(*keys).agg(*aggregates)

    def updated(
        self, summary: DataFrame, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Return ``summary`` incrementally updated for the ``removed`` and ``added`` rows, dropping empty groups."""
        negated = {
            column: -F.col(column)
            for column in summary.columns
            if column not in self.keys
        }
        combined = summary.unionByName(self.of(added)).unionByName(
            self.of(removed).withColumns(negated)
        )
        return self.roll_up(combined, *self.keys).filter(F.col("row_count") > 0)
