"""Dimension tables that assign a stable, sequential surrogate key to each value of a string column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.operators.ordering import sort_into_partitions, with_running_sum
from tallyhouse.operators.quality import compute_key_stats
from tallyhouse.operators.stacking import stack
from tallyhouse.scratch import materialize, materialize_with_metrics, passing_scratch
from tallyhouse.sources.store import Store


def _table(column: str) -> str:
    return f"{column}_dimension"


@dataclass(frozen=True)
class Dimensions:
    """A store's ``<column>_dimension`` tables. ``keys`` maps each string column to its surrogate key column.

    The tables are append-only, and new keys are verified to be consecutive before they are published. Every key from
    1 to a table's row count therefore identifies exactly one row.
    """

    store: Store
    keys: Mapping[str, str]

    def extend(self, df: DataFrame, order_by: Column) -> None:
        """Assign the next surrogate keys to new values in ``df``, ordered by each value's minimum ``order_by``."""
        with self.store.draft() as draft, passing_scratch(self.store.spark):
            values_df = (
                df.select(order_by.alias("appearance"), *self.keys)
                .unpivot("appearance", list(self.keys), "column", "value")
                .filter(F.col("value").isNotNull())
                .groupBy("column", "value")
                .agg(F.min("appearance").alias("appearance"))
            )
            existing = {
                name: draft[_table(name)].toDF("key", "value")
                for name in self.keys
                if _table(name) in draft
            }
            if existing:
                values_df = values_df.join(
                    stack("column", existing), ["column", "value"], "anti"
                )
            values_df, counts = materialize_with_metrics(
                values_df,
                **{name: F.count_if(F.col("column") == name) for name in self.keys},
            )
            if not (
                dimensions_to_update := [
                    name for name in self.keys if counts[name] or name not in existing
                ]
            ):
                return

            sorted_df = sort_into_partitions(values_df, ["column", "appearance"])
            keyed_df = materialize(
                with_running_sum(sorted_df, "number", F.lit(1), ["column"])
            )
            for name in dimensions_to_update:
                size, key = draft.notes.get(_table(name), 0), self.keys[name]
                new_df = (
                    keyed_df.filter(F.col("column") == name)
                    .select(F.col("number") + size, "value")
                    .toDF(key, name)
                )
                if not compute_key_stats(
                    draft.append(_table(name), new_df), key
                ).is_run_of(counts[name], first=size + 1):
                    raise VerificationError(
                        f"The new values of {name} did not get consecutive keys."
                    )
                draft.notes[_table(name)] = size + counts[name]
            draft.publish()

    def to_keys(self, df: DataFrame) -> DataFrame:
        """Replace the dimension values in ``df`` with their surrogate keys. Null values get null keys."""
        release = self.store.current()
        for name in self.keys:
            df = df.join(release[_table(name)], name, "left").drop(name)
        return df

    def with_values(self, df: DataFrame) -> DataFrame:
        """Check referential integrity, then join the dimension values to ``df`` on their surrogate keys."""
        release = self.store.current()
        orphans = [
            F.count_if(~F.col(key).between(1, release.notes[_table(name)]))
            for name, key in self.keys.items()
        ]
        if any(df.agg(*orphans).first()):
            raise VerificationError("Some keys name no dimension row.")
        for name, key in self.keys.items():
            df = df.join(release[_table(name)], key, "left")
        return df
