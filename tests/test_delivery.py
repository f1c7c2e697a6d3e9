"""Exports at a fixed path, as a tool that knows nothing of this library finds them."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.filesystem import Folder
from tallyhouse.plans import runs
from tallyhouse.sources.delivery import publish_export
from tallyhouse.sources.layouts import Parquet
from tests.comparing import assert_same_rows
from tests.datasets import make_person, source
from tests.failures import SimulatedCrash


def read_csv_records(folder) -> list[str]:
    return [
        line
        for file in sorted(folder.rglob("*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]


def test_a_failed_incomplete_or_stopped_export_leaves_the_earlier_one_and_no_litter(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    rename = Folder.rename
    publish_export(spark.range(3), path)

    with pytest.raises(PySparkException):
        publish_export(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), path
        )
    losing_a_row = mock.patch.object(
        Parquet,
        "write",
        lambda _, df, folder: df.filter("id > 0").write.parquet(folder),
    )
    with losing_a_row, pytest.raises(VerificationError):
        publish_export(spark.range(9), path)
    steps = iter([rename, mock.Mock(side_effect=SimulatedCrash), rename])
    with mock.patch.object(
        Folder, "rename", lambda *names: next(steps)(*names)
    ), pytest.raises(SimulatedCrash):
        publish_export(spark.range(9), path)

    assert spark.read.parquet(path).count() == 3 and not list(
        (tmp_path / "_numbers.versions").iterdir()
    )


@pytest.mark.parametrize("delimiter", ["|", "\t"])
def test_a_handover_with_another_delimiter_and_order(spark, tmp_path, delimiter):
    odd = f'a{delimiter}"b"\n,; '
    path = str(tmp_path / "staff")
    runs.people_csv_handover(
        spark, source(spark, people_big=[make_person(1)]), path=path
    )
    people = source(
        spark,
        people_big=[make_person(9, 1, "left out", odd), make_person(4, None, None, "")],
    )
    loaded = runs.people_csv_handover(
        spark, people, path=path, columns=["salary", "country"], delimiter=delimiter
    )
    assert_same_rows(
        loaded, [make_person(1, None, None, ""), make_person(2, 1, None, odd)]
    )
