"""Data quality checks: key validation, column profiling, duplicate detection and replica reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.literals import create_label_df
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize


class KeyStats(NamedTuple):
    """A table's row count, and the distinct count, minimum and maximum of its non-null keys."""

    rows: int
    distinct: int
    low: int | None
    high: int | None

    def is_run_of(self, count: int, first: int) -> bool:
        """Return whether the keys are exactly ``count`` unique, consecutive integers starting at ``first``."""
        return self == (
            (count, count, first, first + count - 1) if count else (0, 0, None, None)
        )


def compute_key_stats(df: DataFrame, key: str) -> KeyStats:
    """Compute exact statistics for an integer key. Each block of 64 consecutive values is shuffled as one bitmap."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )
    block_stats = df.groupBy(F.shiftright(key, 6)).agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(bit)).alias("keys"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    )
    rows, distinct, low, high = block_stats.agg(
        F.sum("rows"), F.sum("keys"), F.min("low"), F.max("high")
    ).first()
    return KeyStats(rows or 0, distinct or 0, low, high)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 'null' and 'duplicate' keys with their total and distinct row counts.

    Violations are detected from the key columns alone, so only the affected rows are compared on all columns.
    """
    is_null = ~all_not_null(*keys)
    invalid_keys = df.groupBy(*keys).count().filter(is_null | (F.col("count") > 1))
    distinct_rows = (
        Lookup(invalid_keys, keys, weight="count")
        .attach(df, "semi")
        .groupBy(*df.columns)
        .count()
    )
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(
            *keys,
            F.when(is_null, "null").otherwise("duplicate").alias("problem"),
            "row_count",
            "distinct_rows",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: row, null and exact distinct counts, top value count and max string length."""
    # Each group is one value of one column; the other columns are null in it.
    column_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in df.columns]
    )
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value_counts = (
        df.groupingSets([[name] for name in df.columns], *df.columns)
        .agg(column_name.alias("_column"), F.count("*").alias("_rows"))
        .select(
            F.col("_column").alias("column_name"),
            "_rows",
            F.coalesce(
                *[
                    F.when(F.col(name).isNotNull(), F.col("_rows"))
                    for name in df.columns
                ]
            ).alias("_filled"),
            F.length(F.coalesce(*string_columns, F.lit(None).cast("string"))).alias(
                "_length"
            ),
        )
    )

    def zero_if_null(metric: Column) -> Column:
        return F.coalesce(metric, F.lit(0))

    return (
        value_counts.unionByName(
            create_label_df(df.sparkSession, "column_name", df.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("_rows")).alias("row_count"),
            (zero_if_null(F.sum("_rows")) - zero_if_null(F.sum("_filled"))).alias(
                "null_count"
            ),
            F.count("_filled").alias("distinct_count"),
            zero_if_null(F.max("_filled")).alias("top_count"),
            F.max("_length").alias("max_length"),
        )
    )


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows that match a row with a smaller ``key`` on all other columns, with the minimum as ``first_id``.

    The full table is grouped by row hash only. Rows that share a hash are then compared on their actual values
    to rule out collisions.
    """
    columns = [name for name in df.columns if name != key]
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates = materialize(
        Lookup(duplicate_hashes, ["_hash"], weight="count")
        .attach(hashed, "semi")
        .drop("_hash")
    )
    first_ids = candidates.groupBy(*columns).agg(
        F.min(key).alias("first_id"), F.count("*").alias("_alike")
    )
    matched = Lookup(first_ids, columns, weight="_alike").attach(candidates, "inner")
    return matched.filter(F.col(key) > F.col("first_id")).drop("_alike")


def reconcile(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the keys on which a replica differs from its source. ``key`` must be unique and non-null in the source.

    ``problem`` is 'missing', 'extra', 'changed' (see ``changed_columns``) or 'repeated'. The replica is first
    aggregated to one row per key: its values in a column all equal a non-null source value if and only if the
    min and max do and none is null. This keeps the join one-to-one however many duplicates a key has.
    """
    columns = [name for name in source.columns if name != key]
    column_stats = [
        F.struct(
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.count(name).alias("filled"),
        ).alias(f"_replica_{name}")
        for name in columns
    ]
    replica_stats = replica.groupBy(key).agg(
        F.count("*").alias("replica_rows"), *column_stats
    )
    replica_rows = F.col("replica_rows")

    def name_if_changed(name: str) -> Column:
        value = F.col(name)
        stats = F.col(f"_replica_{name}")
        all_equal = (
            (stats["filled"] == replica_rows)
            & (stats["low"] == value)
            & (stats["high"] == value)
        )
        return F.when(
            ~F.when(value.isNull(), stats["filled"] == 0).otherwise(all_equal), name
        )

    problem = (
        F.when(replica_rows.isNull(), "missing")
        .when(F.col("_in_source").isNull(), "extra")
        .when(F.col("_changed") != "", "changed")
        .when(replica_rows > 1, "repeated")
    )
    return (
        source.withColumn("_in_source", F.lit(True))
        .join(replica_stats, key, "full")
        .withColumn("_changed", F.concat_ws(",", *map(name_if_changed, columns)))
        .select(
            key,
            problem.alias("problem"),
            F.coalesce(replica_rows, F.lit(0)).alias("replica_rows"),
            F.when(problem == "changed", F.col("_changed")).alias("changed_columns"),
        )
        .filter(F.col("problem").isNotNull())
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables; ``surplus`` is positive where ``left`` has more."""
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
    )
