"""Helpers for literals that are too large to build one element at a time."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. It is sent to the JVM as one JSON string, which the optimizer constant-folds."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def create_label_df(
    spark: SparkSession, column: str, labels: Sequence[str | int]
) -> DataFrame:
    """Create a DataFrame with one row per label. Union it with data before grouping to retain empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{schema_ddl}>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, with all fields nullable."""
    return create_literal_df(spark, [], schema.toNullable().toDDL())
