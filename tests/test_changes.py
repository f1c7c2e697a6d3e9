"""Test change data capture (CDC) merges against a reference that applies changes sequentially."""

from __future__ import annotations

import itertools
import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.summary import Summary
from tallyhouse.plans.staff import SALARY_SUMMARY
from tallyhouse.schemas import PEOPLE, PEOPLE_CHANGES
from tallyhouse.sources.mirror import Mirror
from tallyhouse.sources.store import Store
from tests.comparing import assert_same_rows
from tests.datasets import make_edge_case_tables, make_change, make_df, make_person
from tests.explaining import noting_written_plans, get_query_plan
from tests.running import run_concurrently

BASE, CHANGES = (make_edge_case_tables()[table] for table in (PEOPLE, PEOPLE_CHANGES))


def deduplicate_and_sort(changes) -> list[tuple]:
    return sorted(set(changes), key=lambda row: row[0])


def apply_changes_reference(changes) -> list[tuple]:
    rows_by_id = {row[0]: (*row, None) for row in BASE}
    for change_id, op, _, _, *row in deduplicate_and_sort(changes):
        rows_by_id[row[0]] = None if op == "D" else (*row, change_id)
    return [row for row in rows_by_id.values() if row]


COMPACTION_OPTIONS = {
    "appending": {"fold_share": 99},
    "folding into the base": {"fold_share": 0.1},
    "merging updates": {"fold_share": 99, "max_update_folders": 1},
}
MIRROR_CASES = list(itertools.product(COMPACTION_OPTIONS, ["rows", "rows and summary"]))


@pytest.fixture(scope="module")
def merged_in_random_order(spark):
    def check(case):
        compaction, outputs = case
        mirror = Mirror(
            Store(spark),
            "people",
            SALARY_SUMMARY if "summary" in outputs else None,
            **COMPACTION_OPTIONS[compaction],
        )
        mirror.seed(make_df(spark, PEOPLE, BASE))
        shuffled = random.Random(5).sample(CHANGES, len(CHANGES))
        for end in (90, 180, 270, 360):
            mirror.merge(
                make_df(spark, PEOPLE_CHANGES, shuffled[end - 90 : end] + shuffled[:20])
            )
            assert_same_rows(
                mirror.current_rows(), apply_changes_reference(shuffled[:end])
            )
        if mirror.summary:
            assert_same_rows(
                mirror.current_summary(),
                mirror.summary.of(mirror.current_rows()).collect(),
            )

    return run_concurrently(check, MIRROR_CASES)


@pytest.mark.parametrize("case", MIRROR_CASES, ids=", ".join)
def test_mirror_matches_reference_after_each_out_of_order_batch(
    merged_in_random_order, case
):
    merged_in_random_order[case].result()


def test_late_update_does_not_restore_deleted_row_after_compaction(spark, tmp_path):
    mirror = Mirror(Store(spark, tmp_path), "people", fold_share=0)
    mirror.seed(make_df(spark, PEOPLE, [make_person(1, 10)]))
    mirror.merge(
        make_df(
            spark,
            PEOPLE_CHANGES,
            [make_change(9, "D", make_person(1)), make_change(8, "D", make_person(2))],
        )
    )
    mirror.merge(
        make_df(
            spark,
            PEOPLE_CHANGES,
            [
                make_change(5, "U", make_person(1, 20)),
                make_change(4, "I", make_person(2, 30)),
            ],
        )
    )
    assert mirror.current_rows().count() == 0


def test_merge_does_not_rewrite_or_shuffle_base_table(spark, tmp_path, as_if_large):
    mirror = Mirror(Store(spark, tmp_path), "people")
    mirror.seed(make_df(spark, PEOPLE, BASE))
    initial_folders = mirror.store.current().folders("people_base")
    mirror.merge(make_df(spark, PEOPLE_CHANGES, CHANGES))
    assert mirror.store.current().folders("people_base") == initial_folders
    assert "Bucketed: true" in get_query_plan(mirror.current_rows(), "formatted")


def test_large_batch_is_not_limited_to_base_bucket_count(spark, tmp_path, as_if_large):
    mirror = Mirror(Store(spark, tmp_path), "people", fold_share=99)
    mirror.seed(make_df(spark, PEOPLE, BASE[:1]))
    mirror.merge(make_df(spark, PEOPLE_CHANGES, CHANGES))
    assert len(mirror.store.current()["people_updates"].inputFiles()) > 4


def test_merge_touches_only_affected_buckets_and_summary_partitions(spark, tmp_path):
    mirror = Mirror(
        Store(spark, tmp_path), "people", Summary(("last_name",), {"salary": "salary"})
    )
    with mock.patch("tallyhouse.sources.layouts._MAX_BUCKET_ROWS", 2_000):
        mirror.seed(
            spark.range(24_000).selectExpr(
                "id", "string(id) AS last_name", "1 AS salary"
            )
        )
    initial_release = mirror.store.current()
    changed_ids = {0, 23_999}
    # Corrupt the buckets that contain no changed IDs so the merge fails if it reads any of them.
    buckets = list(
        Path(urlparse(initial_release.folders("people_base")[0]).path).glob("part-*")
    )
    for file in buckets:
        if not changed_ids & set(pq.read_table(file)["id"].to_pylist()):
            file.write_bytes(b"spoiled for the test")

    mirror.merge(
        make_df(
            spark,
            PEOPLE_CHANGES,
            [
                make_change(id, "U", make_person(id, 5, last_name=str(id)))
                for id in changed_ids
            ],
        )
    )
    before, after = (
        set(release.folders("people_summary"))
        for release in (initial_release, mirror.store.current())
    )
    assert (
        len(buckets) > 10
        and len(before) == len(after) == 12
        and len(after - before) <= 2
    )
    assert_same_rows(
        mirror.current_summary().groupBy("salary_sum").count(), [(1, 23_998), (5, 2)]
    )


def test_clustered_change_keys_are_pushed_down_as_range_filters(spark, tmp_path):
    mirror = Mirror(Store(spark, tmp_path), "people", SALARY_SUMMARY)
    mirror.seed(
        spark.range(20_000).selectExpr(
            "id", "'' AS country", "'' AS department", "1 AS salary"
        )
    )
    with noting_written_plans("formatted") as plans:
        mirror.merge(
            make_df(
                spark,
                PEOPLE_CHANGES,
                [
                    make_change(id, "D", make_person(id % 20_000))
                    for id in range(-200, 200)
                ],
            )
        )
    (plan,) = [plan for path, plan in plans.items() if "people_updates" in path]
    assert "LessThanOrEqual(id,199)" in plan and "GreaterThanOrEqual(id,19800)" in plan
    assert mirror.current_summary().first().row_count == 19_600


def test_folder_count_stays_bounded_across_batches_and_replays(spark, tmp_path):
    mirror = Mirror(
        Store(spark, tmp_path), "people", fold_share=99, max_update_folders=2
    )
    mirror.seed(make_df(spark, PEOPLE, [make_person(1)]))
    for change_id in [*range(20), 3, 3]:
        mirror.merge(
            make_df(
                spark,
                PEOPLE_CHANGES,
                [make_change(change_id, "U", make_person(1, change_id))],
            )
        )
    assert (
        len(list(tmp_path.glob("people_*/*"))) <= 5
        and mirror.current_rows().first().salary == 19
    )
