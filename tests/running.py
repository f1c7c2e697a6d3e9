"""Helpers for running Spark jobs on small test tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from tallyhouse.models import effects
from tallyhouse.session import session_settings
from tallyhouse.sources import generators


def run_concurrently(check: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``check`` on the cases concurrently, since a single small job leaves most cores idle.

    Return one future per case. Each test calls ``result()`` on its future to re-raise any failure.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(check, case) for case in cases}


@contextmanager
def routes_of_large_tables(spark):
    """Force large-table code paths.

    Disable automatic broadcast joins, partition coalescing, in-memory processing and inlining.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, settings),
        mock.patch.object(effects, "MAX_IN_MEMORY_BYTES", -1),
        mock.patch.object(generators, "MAX_INLINE_BYTES", -1),
    ):
        yield
