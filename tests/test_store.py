"""Test table publishing and storage layouts."""

from __future__ import annotations

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.schemas import ORDERS, PEOPLE
from tallyhouse.session import session_settings
from tallyhouse.sources.layouts import Bucketed, Csv, Parquet, SplitBy
from tallyhouse.sources.store import Store, publish
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_same_rows


def list_table_files(store: Store, table: str) -> list[Path]:
    (folder,) = store.current().folders(table)
    return sorted(Path(urlparse(folder).path).rglob("part-*"))


def test_draft_is_not_visible_until_published(spark, tmp_path):
    store = Store(spark, tmp_path)
    previous_df = publish(store, "numbers", spark.range(3))
    draft = store.draft()
    draft.write("numbers", spark.range(5))
    draft.append("numbers", spark.range(2))
    assert (store.current()["numbers"].count(), draft["numbers"].count()) == (3, 7)
    draft.publish()
    assert (store.current()["numbers"].count(), previous_df.count()) == (7, 3)


def test_superseded_folders_are_unreferenced_by_retained_releases(spark, tmp_path):
    store = Store(spark, tmp_path)
    publish(store, "constant", spark.range(1))
    folders = []
    for count in range(3):
        publish(store, "numbers", spark.range(count))
        folders += store.current().folders("numbers")
    assert store.superseded_folders(keep=1) == sorted(folders[:2])
    assert store.superseded_folders(keep=2) == folders[:1]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    publish(store, "numbers", spark.range(3))
    with pytest.raises(PySparkException):
        publish(
            store,
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
        )
    assert (
        store.current()["numbers"].count() == 3
        and len(list((tmp_path / "numbers").iterdir())) == 1
    )


def test_run_removes_own_superseded_folders_and_lists_those_of_other_runs(
    spark, tmp_path
):
    previous_store = Store(spark, tmp_path)
    publish(previous_store, "numbers", spark.range(1))
    abandoned_draft = previous_store.draft()
    abandoned_draft.write("numbers", spark.range(1))
    orphaned_folders = sorted(
        previous_store.current().folders("numbers") + abandoned_draft.folders("numbers")
    )

    store = Store(spark, tmp_path, keep_releases=2)
    for count in range(6):
        publish(store, "numbers", spark.range(count))
    assert (
        store.superseded_folders() == orphaned_folders
        and len(list((tmp_path / "numbers").iterdir())) == 4
    )
    assert (
        previous_store.current().number == Store(spark, tmp_path).current().number == 7
    )
    with pytest.raises(PermissionError):
        store.folder.remove_own("numbers")


def test_bucket_count_is_capped_at_key_cardinality(spark):
    assert Bucketed.sized_for(spark, "country", rows=10**12, keys=100).buckets == 100


def test_stale_draft_is_rejected_after_concurrent_write(spark, tmp_path):
    store = Store(spark, tmp_path)
    stale_draft = store.draft()
    stale_draft.write("numbers", spark.range(1))
    publish(store, "numbers", spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert store.current()["numbers"].count() == 2


@pytest.mark.parametrize(
    "layout", [Parquet(), Csv(), SplitBy("key"), Bucketed("key", 4)], ids=repr
)
def test_table_overwrite_preserves_unrelated_files(spark, tmp_path, layout):
    target = tmp_path / "the team's 100% folder"
    target.mkdir()
    (target / "notes.txt").write_text("keep me")
    store = Store(spark, target)
    for count in (5, 2):
        publish(
            store,
            "keys",
            spark.range(count).withColumn("key", F.col("id").cast("string")),
            layout,
        )
    assert_same_rows(store.current()["keys"].select("id", "key"), [(0, "0"), (1, "1")])
    assert (target / "notes.txt").read_text() == "keep me"


def test_csv_round_trips_random_text_with_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(4)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "﻿",
        "\U0001f33f",
        " ",
    ]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = [(rng.choice(texts), text) for text in texts] + [(None, None), ("", "")]
    store = Store(spark, tmp_path)
    published_df = publish(
        store,
        "texts",
        spark.createDataFrame(rows, "a string, b string"),
        Csv(rows_per_file=200),
    )
    assert_same_rows(published_df, rows)

    records = []
    for path in list_table_files(store, "texts"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, strict=True)
        assert header == ["a", "b"] and len(data_rows) <= 200
        records += data_rows
    assert_same_rows(records, [(a or "", b or "") for a, b in rows])


@pytest.mark.parametrize("layout", [SplitBy("key"), Bucketed("key", 4)], ids=repr)
def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, layout):
    df = spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id < 0, 'cold', 'hot')")
    )
    store = Store(spark, tmp_path)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    ):
        assert publish(store, "rows", df, layout).count() == 50_000
    assert len(list_table_files(store, "rows")) >= 4
