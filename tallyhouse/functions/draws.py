"""Deterministic pseudorandom values derived from a seed and a row ID.

Unlike ``rand(seed)``, these do not depend on partitioning, so they are reproducible across task retries and
cluster sizes.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import PRICE

_DOUBLE_BITS = 52


@dataclass(frozen=True)
class RandomDraws:
    """Per-row random value generator based on the ``key`` column. Different tags produce independent values."""

    seed: int
    key: str = "id"

    def bits(self, tag: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}:{tag}"), self.key)

    def fraction(self, tag: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.bits(tag), 64 - _DOUBLE_BITS) + 0.5) / float(
            2**_DOUBLE_BITS
        )

    def integer(self, tag: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(tag), F.lit(high - low + 1)) + low

    def price(self, tag: str, bound_a: Column, bound_b: Column) -> Column:
        """Sample a price in whole cents uniformly between two inclusive bounds, given in either order."""
        bounds = [(bound * 100).cast("long") for bound in (bound_a, bound_b)]
        cents = self.integer(tag, F.least(*bounds), F.greatest(*bounds))
        return (cents.cast("decimal(12,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
            PRICE
        )

    def date(self, tag: str, start: datetime.date, end: datetime.date) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(tag, 0, (end - start).days).cast("int")
        )
