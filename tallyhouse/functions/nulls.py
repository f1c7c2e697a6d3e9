"""Null-check predicates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, [F.col(column).isNotNull() for column in columns])
