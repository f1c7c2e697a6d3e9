"""Read and replace relational database tables over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tallyhouse.errors import VerificationError
from tallyhouse.scratch import get_run_folder
from tallyhouse.session import is_local_mode

log = logging.getLogger(__name__)

_DENSITY_THRESHOLD = 0.8
_BINS_PER_SPLIT = 64
_MAX_WRITE_ATTEMPTS = 3
_DERBY_CHUNK_SIZE = 3999


class Grouping(NamedTuple):
    """One level of aggregation: the grouping keys and a mapping of measure names to standard SQL expressions."""

    keys: Sequence[str]
    measures: Mapping[str, str]


def compute_totals(df: DataFrame, *groupings: Grouping) -> DataFrame:
    """Apply each aggregation to ``df`` in sequence. This is the Spark equivalent of :meth:`Database.totals`."""
    for keys, measures in groupings:
        df = df.groupBy(*keys).agg(
            *(F.expr(sql).alias(name) for name, sql in measures.items())
        )
    return df


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def _is_integral_column(column: StructField) -> bool:
    return (
        isinstance(column.dataType, IntegralType)
        or getattr(column.dataType, "scale", None) == 0
    )


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    ``properties`` are the usual JDBC options, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return an empty schema in Spark's bundled Derby database, for trying out jobs locally.

        The database runs in-process, opens no port and is deleted when the application exits. Executors in other
        processes cannot access it, so a cluster needs an external database.
        """
        if not is_local_mode(spark):
            raise RuntimeError("Name a database that every executor can reach.")
        folder = urlparse(get_run_folder(spark))
        location = "memory:tallyhouse"
        if folder.scheme == "file":
            location = f"{folder.path}/derby"
            spark._jvm.java.lang.System.getProperties().putIfAbsent(
                "derby.stream.error.file", f"{location}.log"
            )
        # Derby gives each user a separate default schema.
        return cls(
            f"jdbc:derby:{location};create=true", {"user": f"run_{uuid.uuid4().hex}"}
        )

    def read(self, spark: SparkSession, table: str, key: str = "id") -> DataFrame:
        """Read the full table with its stored types, range-partitioned on the integer column ``key``.

        Partitions have similar row counts even if the keys are skewed. The first and last ranges are unbounded, so
        each row belongs to exactly one. A table without such a column is read over a single connection.
        The connections do not share a transaction, so rows that change during the read may be seen in either state.
        """
        options = {**self.properties, "fetchsize": str(self.batch_rows)}
        if self._is_derby:
            # Derby stores unbounded strings as CLOBs, which it cannot compare.
            options["pushDownPredicate"] = "false"
        df = spark.read.jdbc(self.url, table, properties=options)
        resolved_key = {
            col.name.lower(): col.name for col in df.schema if _is_integral_column(col)
        }.get(key.lower())
        if resolved_key is None or self.connections == 1:
            return df
        column = self._dialect(spark).quoteIdentifier(resolved_key)
        boundaries = self._even_cuts(spark, table, column)
        if not boundaries:
            return df
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *[
                f"{column} >= {low} AND {column} < {high}"
                for low, high in zip(boundaries, boundaries[1:])
            ],
            f"{column} >= {boundaries[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def replace(self, df: DataFrame, table: str, key: str | None = "id") -> None:
        """Overwrite ``table`` with ``df`` and create a unique index on ``key``.

        Rows are written to a staging table, which replaces the old table once its row count is verified. A task
        that fails just after committing is retried and writes duplicates; the row count check detects this, and
        the staging table is rewritten.
        """
        spark = df.sparkSession
        schema, dot, name = table.rpartition(".")
        suffix = uuid.uuid4().hex[:16]
        staging_table = f"{schema}{dot}staging_{suffix}"
        try:
            self._fill(df, staging_table)
            if key is not None:
                column = self._dialect(spark).quoteIdentifier(key)
                self._execute(
                    spark,
                    [f"CREATE UNIQUE INDEX key_{suffix} ON {staging_table} ({column})"],
                )
            drop_statements = (
                [f"DROP TABLE {table}"] if self.has_table(spark, table) else []
            )
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._execute(
                spark, [*drop_statements, rename_sql.format(staging_table, name)]
            )
        except Exception:
            if self.has_table(spark, staging_table):
                self._execute(spark, [f"DROP TABLE {staging_table}"])
            raise

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and is readable."""
        try:
            self._execute(spark, [self._dialect(spark).getTableExistsQuery(table)])
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers unknown identifiers; anything else is a real failure.
            if not (error.java_exception.getSQLState() or "").startswith("42"):
                raise
            return False
        return True

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._select(spark, f"SELECT COUNT(*) AS n FROM {table}")[0][0])

    def totals(
        self, spark: SparkSession, table: str, *groupings: Grouping
    ) -> DataFrame:
        """Apply each aggregation in sequence, pushed down to the database so that only the final result is fetched."""
        schema = self._schema(spark, table)
        expressions = {
            col.name.lower(): self._dialect(spark).quoteIdentifier(col.name)
            for col in schema
        }
        string_columns = {
            col.name.lower() for col in schema if isinstance(col.dataType, StringType)
        }
        key_chunks = {key: [key] for key in groupings[0].keys}
        for key in string_columns & key_chunks.keys() if self._is_derby else ():
            chunk_exprs = self._comparable_pieces(spark, table, expressions.pop(key))
            key_chunks[key] = [f"{key}_{index}" for index in range(len(chunk_exprs))]
            expressions.update(zip(key_chunks[key], chunk_exprs))

        statement = f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in expressions.items())} FROM {table}"
        for keys, measures in groupings:
            group_by = [chunk for key in keys for chunk in key_chunks[key]]
            cols = ", ".join(
                [*group_by, *(f"{sql} AS {name}" for name, sql in measures.items())]
            )
            statement = f"SELECT {cols} FROM ({statement}) t" + (
                f" GROUP BY {', '.join(group_by)}" if group_by else ""
            )

        def reassemble_key(key: str) -> Column:
            if key_chunks[key] == [key]:
                return F.col(key)
            return F.concat(
                *(F.left(chunk, F.length(chunk) - 1) for chunk in key_chunks[key])
            ).alias(key)

        return (
            self._query(spark, statement)
            .toDF(*group_by, *measures)
            .select(*map(reassemble_key, keys), *measures)
        )

    def largest(
        self, spark: SparkSession, table: str, column: str, limit: int
    ) -> DataFrame:
        """Return the top ``limit`` non-null values of a column, including duplicates, computed in the database."""
        resolved_column = {
            name.lower(): name for name in self._schema(spark, table).names
        }[column]
        name = self._dialect(spark).quoteIdentifier(resolved_column)
        query = (
            f"SELECT {name} FROM {table} WHERE {name} IS NOT NULL ORDER BY {name} DESC"
        )
        return self._query(spark, f"{query} FETCH FIRST {limit:d} ROWS ONLY").toDF(
            column
        )

    def _comparable_pieces(
        self, spark: SparkSession, table: str, column: str
    ) -> list[str]:
        """Return SQL expressions that split a string column into chunks short enough for Derby to compare.

        Each chunk ends with a sentinel character because Derby ignores trailing spaces in comparisons.
        """
        max_length = (
            self._select(spark, f"SELECT MAX(LENGTH({column})) AS n FROM {table}")[0][0]
            or 1
        )
        return [
            f"CASE WHEN LENGTH({column}) <= {start} THEN '.'"
            f" ELSE CAST(SUBSTR({column}, {start + 1}) AS VARCHAR({_DERBY_CHUNK_SIZE})) || '.' END"
            for start in range(0, max_length, _DERBY_CHUNK_SIZE)
        ]

    def _schema(self, spark: SparkSession, table: str) -> StructType:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties)).schema

    def _query(self, spark: SparkSession, statement: str) -> DataFrame:
        options = {**self.properties, "pushDownPredicate": "false"}
        return spark.read.jdbc(self.url, f"({statement}) answer", properties=options)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _fill(self, df: DataFrame, table: str) -> None:
        expected_count = df.count()
        options = {
            **self.properties,
            "createTableColumnTypes": df.schema.toNullable().toDDL(),
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
        }
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.jdbc(self.url, table, mode="overwrite", properties=options)
            actual_count = self.row_count(df.sparkSession, table)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d.", table, actual_count, expected_count
            )
        raise VerificationError(
            f"The database stored {actual_count} rows instead of {expected_count}."
        )

    def _even_cuts(self, spark: SparkSession, table: str, column: str) -> list[int]:
        """Return key boundaries that split the table into partitions of similar size, one per connection.

        Dense keys are split into equal-width ranges. Otherwise the database builds an equal-width histogram, and
        bins with too many rows are split recursively. Only the bounds and row count of each bin are fetched.
        """
        bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {table}"
        low, high, num_rows = (
            int(value or 0) for value in self._select(spark, bounds_query)[0]
        )
        if not num_rows:
            return []
        if num_rows >= _DENSITY_THRESHOLD * (high - low + 1):
            return sorted(
                {
                    low + (high - low + 1) * index // self.connections
                    for index in range(1, self.connections)
                }
            )

        pending = [_KeyRange(low, high, num_rows)]
        bins = []
        rows_per_partition = num_rows / self.connections
        while pending:
            key_range = pending.pop()
            if key_range.low == key_range.high or key_range.rows <= max(
                rows_per_partition / 4, _BINS_PER_SPLIT
            ):
                bins.append(key_range)
            else:
                pending += self._split(spark, table, column, key_range)

        boundaries, cumulative_rows = [], 0
        for key_range in sorted(bins):
            if len(
                boundaries
            ) + 1 < self.connections and cumulative_rows >= rows_per_partition * (
                len(boundaries) + 1
            ):
                boundaries.append(key_range.low)
            cumulative_rows += key_range.rows
        return boundaries

    def _split(
        self, spark: SparkSession, table: str, column: str, key_range: _KeyRange
    ) -> list[_KeyRange]:
        bin_width = (key_range.high - key_range.low) // _BINS_PER_SPLIT + 1
        # Compute offsets from the midpoint so that subtracting 64-bit keys cannot overflow.
        midpoint = (key_range.low + key_range.high + 1) // 2
        bins_query = (
            f"SELECT {column} AS k, FLOOR(({column} - ({midpoint})) / {bin_width}) AS cell FROM {table}"
            f" WHERE {column} BETWEEN {key_range.low} AND {key_range.high}"
        )
        histogram_query = f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({bins_query}) cells GROUP BY cell"
        return [
            _KeyRange(*map(int, row)) for row in self._select(spark, histogram_query)
        ]

    def _select(self, spark: SparkSession, query: str) -> list[Row]:
        return self._query(spark, query).collect()

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
