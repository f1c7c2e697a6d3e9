"""Amount and mean expressions that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY_TOTAL

AMOUNT_SQL = "price_per_unit * quantity"


def amount() -> Column:
    """Return an order's unit price times its quantity, exact to the cent, or null if either is null."""
    return F.expr(AMOUNT_SQL)


def total_amount() -> Column:
    """Return the exact sum of a group's order amounts."""
    return F.sum(amount())


def sum_of_totals(column: str) -> Column:
    """Sum a column of monetary totals and cast the result back to ``MONEY_TOTAL``."""
    return F.sum(column).cast(MONEY_TOTAL)


def mean(column: Column | str) -> Column:
    """Return the mean of an integer column. Unlike ``avg``, this sums as integers and divides once."""
    return F.try_divide(F.sum(column), F.count(column))


def _decimal_quotient(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)"))


def rounded_mean(total: Column, count: Column, decimals: int = 2) -> Column:
    """Round ``total / count`` half away from zero, using decimal rather than floating-point arithmetic."""
    return F.round(_decimal_quotient(total, count), decimals).cast("double")


def mean_of_means(total: Column, count: Column) -> Column:
    """Aggregate ``total / count`` into an unweighted mean per group, skipping rows with no values.

    The means are summed as decimals with scale 18. Floating-point sums depend on row order, which could change
    the ranking of tied groups between runs.
    """
    means = _decimal_quotient(total, count).cast("decimal(28,18)")
    return F.try_divide(F.sum(means), F.count(means)).cast("double")
