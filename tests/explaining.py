"""Helpers for inspecting the physical plan of a DataFrame."""

from __future__ import annotations

import contextlib
import io
import threading
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

_STDOUT_LOCK = threading.Lock()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    buffer = io.StringIO()
    with _STDOUT_LOCK, contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


@contextlib.contextmanager
def noting_written_plans(mode: str = "simple") -> Iterator[dict[str, str]]:
    """Capture the query plan of each Parquet write inside the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **options):
        plans[path] = get_query_plan(writer._df, mode)
        original_write(writer, path, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
