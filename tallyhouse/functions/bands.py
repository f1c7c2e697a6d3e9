"""Expected salary and price bands, and range checks against them."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import PRICE


class SalaryBand(NamedTuple):
    """Inclusive annual salary range for departments whose name contains one of the keywords."""

    keywords: tuple[str, ...]
    low: int
    high: int


# Salary bands in order of precedence, followed by the defaults for unlisted departments and categories.
SALARY_BANDS = (
    SalaryBand(("Engineering", "Platform"), 80_000, 150_000),
    SalaryBand(("Data", "Analytics"), 85_000, 160_000),
    SalaryBand(("Support", "Customer"), 50_000, 90_000),
)
DEFAULT_SALARY_RANGE = (60_000, 110_000)
DEFAULT_PRICE_RANGE = (Decimal("10.00"), Decimal("500.00"))


def _band_struct(low: Column, high: Column) -> Column:
    return F.struct(low.alias("band_low"), high.alias("band_high"))


def salary_band(
    department: Column,
    bands: Sequence[SalaryBand] = SALARY_BANDS,
    default: tuple[int, int] = DEFAULT_SALARY_RANGE,
) -> Column:
    """Return ``(band_low, band_high)`` for the first band with a keyword in ``department`` (case-sensitive)."""
    matches = [
        F.when(
            department.contains(keyword),
            _band_struct(F.lit(band.low), F.lit(band.high)),
        )
        for band in bands
        for keyword in band.keywords
    ]
    return F.coalesce(*matches, _band_struct(*map(F.lit, default)))


def price_band(
    low: Column, high: Column, default: tuple[Decimal, Decimal] = DEFAULT_PRICE_RANGE
) -> Column:
    """Return ``(band_low, band_high)`` from a category's price bounds, filling null bounds from ``default``."""
    default_low, default_high = (F.lit(bound).cast(PRICE) for bound in default)
    return _band_struct(F.coalesce(low, default_low), F.coalesce(high, default_high))


def verdict(value: Column, band: Column) -> Column:
    """Classify a value as 'below', 'above' or 'inside' the band. Null input returns null."""
    return (
        F.when(value < band["band_low"], "below")
        .when(value > band["band_high"], "above")
        .when(value.isNotNull(), "inside")
    )
