"""Row numbers, running sums and lag/lead over ordered data that is too large for a single task.

Spark processes each window partition in one task. This module instead splits the sorted rows into evenly sized
range partitions, regardless of group size. Each partition is processed independently, and one or two values per
partition carry state across the boundaries.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallyhouse.functions.literals import array_literal
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.scratch import checkpoint

_PARTITION_COL = "_slice"
_POSITION_COL = "_position"
_CARRY_COL = "_carried"


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` for this module's functions; :func:`drop_ordering_columns` drops added columns.

    Partition boundaries come from a random sample, so the result is checkpointed to keep them stable across later
    stages and task retries. Rows that tie on ``order_by`` stay in one partition, so end it with a unique key.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    ordering_cols = {
        _PARTITION_COL: F.spark_partition_id(),
        _POSITION_COL: F.monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(ordering_cols)
    )


def drop_ordering_columns(sorted_df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`sort_into_partitions`."""
    return sorted_df.drop(_PARTITION_COL, _POSITION_COL)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Sort ``df`` and add consecutive 64-bit row numbers in ``output_col``, starting at ``first``."""
    return drop_ordering_columns(
        with_row_number(sort_into_partitions(df, order_by), output_col, first)
    )


def with_row_number(sorted_df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add consecutive row numbers to a :func:`sort_into_partitions` result, preserving its partitioning and order."""
    # monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
    index_in_partition = F.col(_POSITION_COL).bitwiseAND(2**33 - 1)
    partition_offset = F.coalesce(
        _sum_of_earlier_partitions(sorted_df, F.lit(1)), F.lit(0)
    )
    return sorted_df.withColumn(
        output_col, partition_offset + index_in_partition + first
    )


def with_running_sum(
    sorted_df: DataFrame, output_col: str, value: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a running sum of non-null values, including the current row. It is null until the first non-null value.

    The sum resets for each group of ``keys``, which must be the leading columns of the sort order.
    """
    if keys:
        df_with_carry = _with_group_sum_of_earlier_partitions(sorted_df, value, keys)
    else:
        df_with_carry = sorted_df.withColumn(
            _CARRY_COL, _sum_of_earlier_partitions(sorted_df, value)
        )
    running_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sum, carry = (
        F.col(name).cast(_partial_sum_type(sorted_df, value))
        for name in (output_col, _CARRY_COL)
    )
    return (
        df_with_carry.withColumn(output_col, F.sum(value).over(running_window))
        .withColumn(output_col, F.coalesce(local_sum + carry, local_sum, carry))
        .drop(_CARRY_COL)
    )


def with_previous(
    sorted_df: DataFrame, output_col: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``lag(value_col)`` within each group of ``keys``, which must be the leading columns of the sort order."""
    return _with_shifted_value(sorted_df, output_col, value_col, keys, F.lag)


def with_next(
    sorted_df: DataFrame, output_col: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``lead(value_col)`` within each group of ``keys``, which must be the leading columns of the sort order."""
    return _with_shifted_value(sorted_df, output_col, value_col, keys, F.lead)


def _partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_PARTITION_COL, *keys).orderBy(_POSITION_COL)


def _partial_sum_type(sorted_df: DataFrame, value: Column) -> DataType:
    """Return the type of a partial sum. Spark loses a digit of scale when adding two decimals of precision 38."""
    sum_type = sorted_df.agg(F.sum(value)).schema[0].dataType
    return (
        DecimalType(37, sum_type.scale)
        if isinstance(sum_type, DecimalType)
        else sum_type
    )


def _sum_of_earlier_partitions(sorted_df: DataFrame, value: Column) -> Column:
    """Collect one total per partition and return their exclusive prefix sums as a literal indexed by partition."""
    totals = dict(
        sorted_df.filter(value.isNotNull())
        .groupBy(_PARTITION_COL)
        .agg(F.sum(value))
        .collect()
    )
    prefix_sums = [None]
    with decimal.localcontext(decimal.Context(prec=decimal.MAX_PREC)):
        for index in range(max(totals, default=-1) + 1):
            prefix_sums.append(
                (prefix_sums[-1] or 0) + totals[index]
                if index in totals
                else prefix_sums[-1]
            )
    offsets = array_literal(
        prefix_sums, _partial_sum_type(sorted_df, value).simpleString()
    )
    return F.get(offsets, F.least(_PARTITION_COL, F.lit(len(prefix_sums) - 1)))


def _with_group_sum_of_earlier_partitions(
    sorted_df: DataFrame, value: Column, keys: Sequence[str]
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_PARTITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        sorted_df.groupBy(_PARTITION_COL, *keys)
        .agg(F.sum(value).alias(_CARRY_COL))
        .withColumn(_CARRY_COL, F.sum(_CARRY_COL).over(preceding_window))
        .filter(F.col(_CARRY_COL).isNotNull())
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    return join_null_safe(
        sorted_df, F.broadcast(carry_df), [_PARTITION_COL, *keys], "left"
    )


def _with_shifted_value(
    sorted_df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    shift_fn: Callable[[str], Column],
) -> DataFrame:
    bounds = sorted_df.groupBy(_PARTITION_COL).agg(
        F.array(F.min(_POSITION_COL), F.max(_POSITION_COL)).alias("ends")
    )
    # Both broadcast tables hold at most the first and last row of each partition.
    boundary_df = sorted_df.join(
        F.broadcast(bounds.select(F.explode("ends").alias(_POSITION_COL))),
        _POSITION_COL,
        "semi",
    )
    boundary_value = shift_fn(value_col).over(
        Window.partitionBy(*keys).orderBy(_POSITION_COL)
    )
    carry_df = F.broadcast(
        boundary_df.select(_POSITION_COL, boundary_value.alias(_CARRY_COL))
    )

    window = _partition_window(keys)
    shifted = F.when(
        shift_fn(_POSITION_COL).over(window).isNull(), F.col(_CARRY_COL)
    ).otherwise(shift_fn(value_col).over(window))
    return (
        sorted_df.join(carry_df, _POSITION_COL, "left")
        .withColumn(output_col, shifted)
        .drop(_CARRY_COL)
    )
