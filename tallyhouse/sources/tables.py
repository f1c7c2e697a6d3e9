"""Locate and read a job's input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import Folder
from tallyhouse.schemas import ORDERS, ORDERS_CSV, PEOPLE, PEOPLE_CSV, Table
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import Dialect, read_csv_lines
from tallyhouse.sources.database import Database

Source = str | os.PathLike | Database | Mapping[str, DataFrame]

_CSV_LINE_TABLES = {PEOPLE.name: PEOPLE_CSV, ORDERS.name: ORDERS_CSV}


def table_path(folder: str | os.PathLike, table: Table) -> str:
    """Return a table's path in a source folder: ``<name>.parquet``, either a single file or a directory."""
    return f"{os.fspath(folder).rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, source: Source, table: Table) -> bool:
    """Return whether the table exists in the source."""
    if isinstance(source, Database):
        return source.has_table(spark, table.name)
    if isinstance(source, Mapping):
        return table.name in source
    return Folder(spark, os.fspath(source)).holds(f"{table.name}.parquet")


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table from a folder, a :class:`Database`, or a mapping of names to DataFrames such as a release."""
    if isinstance(source, Database):
        return source.read(spark, table.name)
    if isinstance(source, Mapping):
        return source[table.name]
    return spark.read.schema(table.schema).parquet(table_path(source, table))


def read_with_source_schema(
    spark: SparkSession, source: Source, table: Table
) -> DataFrame:
    """Like :func:`read_table`, but use the source's own schema instead of the declared one."""
    if isinstance(source, (Database, Mapping)):
        return read_table(spark, source, table)
    return spark.read.parquet(table_path(source, table))


def read_table_snapshot(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Like :func:`read_with_source_schema`, but materialize database reads so all scans see the same snapshot."""
    df = read_with_source_schema(spark, source, table)
    return materialize(df) if isinstance(source, Database) else df


def read_input_lines(
    spark: SparkSession,
    source: Source,
    table: Table,
    path: str | None,
    dialect: Dialect,
) -> DataFrame:
    """Read a table's raw CSV lines from the files at ``path`` if given, otherwise from the source."""
    if path:
        return read_csv_lines(spark, path, table.record, dialect)
    return read_table(spark, source, _CSV_LINE_TABLES[table.name])
