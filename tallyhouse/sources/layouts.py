"""Storage layouts for writing a table to a folder. All layouts round-trip values without loss."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_MIN_BUCKET_ROWS = 20_000
_MAX_BUCKET_ROWS = 4_000_000


@dataclass(frozen=True)
class Layout(ABC):
    """Base class for writing a table to a new folder and reading it back."""

    @abstractmethod
    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a folder that does not exist yet."""

    @abstractmethod
    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read folders written by :meth:`write` from tables with the given schema."""

    def to_json(self) -> dict[str, Any]:
        """Serialize the layout to a dict that :func:`layout_from_json` can restore."""
        return {"kind": type(self).__name__, "settings": asdict(self)}


@dataclass(frozen=True)
class Parquet(Layout):
    """One Parquet file per task, written without a shuffle."""

    def write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*folders)


PARQUET = Parquet()


@dataclass(frozen=True)
class Csv(Layout):
    """UTF-8 RFC 4180 files, each with a header. Nulls are unquoted empty fields; empty strings are quoted.

    Most readers cannot split multiline CSV files, so the number of rows per file is capped.
    """

    rows_per_file: int = 2_000_000
    delimiter: str = ","

    _DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

    def write(self, df: DataFrame, folder: str) -> None:
        df.write.options(
            **self._DIALECT,
            sep=self.delimiter,
            nullValue="",
            emptyValue='""',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=self.rows_per_file,
        ).csv(folder)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **self._DIALECT,
            sep=self.delimiter,
            multiLine=True,
            mode="FAILFAST",
            # By default "" would be read as null, and a NUL character inside quotes as an escape.
            nullValue=uuid.uuid4().hex,
            charToEscapeQuoteEscaping='"',
        )
        return reader.csv(list(folders))


@dataclass(frozen=True)
class SplitBy(Layout):
    """Parquet partitioned by a string column, so reads of a single value benefit from partition pruning.

    Spark's default partition names are lossy: an empty string is read back as null and '007' as 7, case is lost
    on some file systems, and long values fail. The original column is therefore kept in the data files, and the
    partition key is the value's first alphanumeric characters plus a hash of the full value. That key is read
    back as an extra column.
    """

    column: str

    @property
    def _folder_column(self) -> str:
        return f"{self.column}_folder"

    @staticmethod
    def _folder_name(value: Column) -> Column:
        return F.concat_ws(
            "-",
            F.regexp_extract(value, "[A-Za-z0-9]{1,24}", 0),
            F.hex(F.xxhash64(value)),
        )

    def write(self, df: DataFrame, folder: str) -> None:
        # Rebalance so that small partitions get one file each and skewed ones are split across tasks.
        (
            df.withColumn(self._folder_column, self._folder_name(F.col(self.column)))
            .hint("rebalance", self._folder_column)
            .write.partitionBy(self._folder_column)
            .parquet(folder)
        )

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        read_schema = StructType(
            [*schema, StructField(self._folder_column, StringType())]
        )
        return reduce(
            DataFrame.union,
            [spark.read.schema(read_schema).parquet(path) for path in folders],
        )

    def all_rows(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored table without the derived partition column."""
        return stored_df.drop(self._folder_column)

    def rows_of(self, stored_df: DataFrame, value: str | None) -> DataFrame:
        """Return the rows matching ``value``, scanning only that value's partition."""
        target = F.lit(value).cast("string")
        partition_filter = F.col(self._folder_column) == self._folder_name(target)
        return self.all_rows(
            stored_df.filter(partition_filter & F.col(self.column).eqNullSafe(target))
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the files.
    """
    name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class Bucketed(Layout):
    """Parquet bucketed and sorted by one column, so joins on that column avoid shuffling the table."""

    column: str
    buckets: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, column: str, rows: int, keys: int | None = None
    ) -> Bucketed:
        """Create a layout whose buckets each fit in one task, with enough to use all cores unless the table is tiny.

        ``keys`` is the column's distinct count. It caps the bucket count, since extra buckets would be empty.
        """
        parallelism = min(
            spark.sparkContext.defaultParallelism, rows // _MIN_BUCKET_ROWS
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            column,
            min(
                max(parallelism, rows // _MAX_BUCKET_ROWS + 1),
                keys or max_buckets,
                max_buckets,
            ),
        )

    @classmethod
    def measured_for(cls, df: DataFrame, column: str) -> Bucketed:
        """Call :meth:`sized_for` with the row count and approximate distinct count, computed in one scan."""
        return cls.sized_for(
            df.sparkSession,
            column,
            *df.agg(F.count("*"), F.approx_count_distinct(column)).first(),
        )

    def write(self, df: DataFrame, folder: str) -> None:
        # This matches the bucket id that the writer will assign. Rebalancing on it gives a typical bucket
        # one file and splits a skewed bucket across tasks.
        bucket_id = F.pmod(F.hash(self.column), F.lit(self.buckets))
        rebalanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced_df.write.bucketBy(self.buckets, self.column).sortBy(
            self.column
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=folder)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        dfs = []
        for folder in folders:
            with _temporary_table_name(spark) as name:
                self.name_in_catalog(spark, name, folder, schema)
                dfs.append(spark.table(name))
        return reduce(DataFrame.union, dfs)

    def name_in_catalog(
        self, spark: SparkSession, name: str, folder: str, schema: StructType
    ) -> None:
        """Register a written folder as the external table ``name``, replacing any existing table of that name."""
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'",
            {"name": name},
        )


def layout_from_json(spec: dict[str, Any]) -> Layout:
    """Deserialize a layout from the output of :meth:`Layout.to_json`."""
    layout_classes = {cls.__name__: cls for cls in (Parquet, Csv, SplitBy, Bucketed)}
    return layout_classes[spec["kind"]](**spec["settings"])
