"""Test JDBC table reads and replacement using a database embedded in the Spark process."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.plans import runs
from tallyhouse.schemas import ORDERS, PEOPLE
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.mark.parametrize(
    "ids",
    [
        list(range(4000)),
        [-(2**63), 2**63 - 1, None, *range(2**62, 2**62 + 2000), *range(-2000, 0)],
        [number**5 for number in range(4000)],
    ],
    ids=["dense", "clustered", "ever sparser"],
)
def test_read_partitions_are_balanced_for_any_id_distribution(spark, database, ids):
    database.replace(spark.createDataFrame([(id,) for id in ids], "id long"), "numbers")
    df = database.read(spark, "numbers")
    assert_same_rows(df, [(id,) for id in ids])
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == database.connections and max(
        partition_sizes
    ) < 1.5 * len(ids) / len(partition_sizes)


@pytest.mark.parametrize(
    ("column", "readers"),
    [("id AS slot", 1), ("'x' || id AS id", 1), ("cast(id AS decimal(19,0)) AS ID", 8)],
)
def test_read_is_partitioned_only_on_integral_key(spark, database, column, readers):
    database.replace(spark.range(2000).selectExpr(column), "slots", key=None)
    df = database.read(spark, "slots")
    assert (df.count(), df.select(F.spark_partition_id()).distinct().count()) == (
        2000,
        readers,
    )


def test_replace_with_duplicate_keys_preserves_existing_table(spark, database):
    database.replace(spark.range(3), "numbers")
    with pytest.raises(Py4JJavaError):
        database.replace(spark.range(5).union(spark.range(1)), "numbers")
    assert database.row_count(spark, "numbers") == 3


@pytest.mark.parametrize("faulty_attempts", [1, 99])
def test_duplicates_from_task_retries_are_never_published(
    spark, database, monkeypatch, faulty_attempts
):
    database.replace(spark.range(3), "numbers")
    original_jdbc = DataFrameWriter.jdbc
    attempts = iter(range(100))

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if next(attempts) < faulty_attempts:
            original_jdbc(spark.range(2).write, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    if faulty_attempts == 1:
        database.replace(spark.range(10), "numbers")
        assert database.row_count(spark, "numbers") == 10
    else:
        with pytest.raises(VerificationError):
            database.replace(spark.range(10), "numbers")
        assert database.row_count(spark, "numbers") == 3


def test_repr_hides_credentials():
    # This is a fake password.
    assert "opensesame" not in repr(
        Database("jdbc:x://host?password=opensesame", {"password": "opensesame"})
    )
