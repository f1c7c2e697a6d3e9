"""Test the generic operators against brute-force references on skewed inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.histograms import close_pair_counts
from tallyhouse.operators.lookup import Lookup, join_null_safe
from tallyhouse.operators.pairs import co_occurrence, find_matching_pairs
from tallyhouse.operators.quality import (
    diff_rows,
    compute_key_stats,
    find_key_violations,
)
from tallyhouse.operators.summary import Summary
from tallyhouse.session import get_broadcast_threshold, session_settings
from tests.comparing import assert_same_rows
from tests.datasets import INT_MAX, INT_MIN
from tests.explaining import get_final_plan, get_query_plan


@pytest.fixture
def skewed(spark):
    """A 600-row DataFrame where over half the rows have the key 'hot'. Keys and values may be null."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    rows = [
        (id, rng.choice(keys), rng.choice([None, *range(-5, 6)])) for id in range(600)
    ]
    return spark.createDataFrame(rows, "id long, key string, value int")


def test_row_numbers_are_contiguous_across_partitions(skewed, as_if_large):
    order_by = [F.desc("value"), F.asc("id")]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*order_by)) + F.lit(2**40)
    )
    assert_same_rows(
        ordering.number_rows(skewed, order_by, "n", first=2**40 + 1),
        expected.collect(),
        ordered=True,
    )


def test_partitioned_scans_match_window_functions_with_split_hot_key(
    skewed, as_if_large
):
    partitioned_df = ordering.sort_into_partitions(skewed, ["key", "id"])
    assert (
        partitioned_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 4
    )

    # Filtering out the middle of the hot key's range leaves some partitions empty.
    predicate = F.expr("NOT (key <=> 'hot' AND id BETWEEN 100 AND 450)")
    actual = ordering.with_previous(
        partitioned_df.filter(predicate), "previous", "value", ["key"]
    )
    actual = ordering.with_next(actual, "next", "value", ["key"])
    actual = ordering.with_running_sum(actual, "sum", F.col("value"), ["key"])
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.filter(predicate).select(
        "*", *[func("value").over(window) for func in (F.lag, F.lead, F.sum)]
    )
    assert_same_rows(ordering.drop_ordering_columns(actual), expected.collect())


def test_running_sum_preserves_decimal_scale(spark, as_if_large):
    df = spark.range(40).withColumn(
        "value", F.lit(Decimal("1e-12")).cast("decimal(30,12)")
    )
    actual = ordering.with_running_sum(
        ordering.sort_into_partitions(df, ["id"]), "sum", F.col("value")
    )
    assert_same_rows(
        actual.select("id", "sum"),
        [(id, Decimal("1e-12") * (id + 1)) for id in range(40)],
    )


def test_running_sum_is_null_until_first_value_then_carries_forward(spark, as_if_large):
    df = spark.range(80).withColumn(
        "value", F.expr("if(id IN (30, 31, 50), id - 31, null)")
    )
    actual = ordering.with_running_sum(
        ordering.sort_into_partitions(df, ["id"]), "sum", F.col("value")
    )
    assert_same_rows(
        actual.select("id", "sum"), enumerate([None] * 30 + [-1] * 20 + [18] * 30)
    )


def test_lookup_broadcast_depends_on_uncompressed_size(spark):
    df = spark.range(10)
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    for threshold, join_strategy in (
        ("2MB", "BroadcastHashJoin"),
        ("500KB", "SortMergeJoin"),
    ):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert join_strategy in get_query_plan(Lookup(lookup_df, ["id"]).attach(df))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_weighted_lookup_salts_hot_keys(spark, as_if_large, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id END"
    df = spark.range(0, 9_000, numPartitions=24).withColumn("key", F.expr(key_expr))
    lookup_df = df.groupBy("key").count().filter("key IS NULL OR key < 4500")
    joined = (
        Lookup(lookup_df, ["key"], weight="count")
        .attach(df, how)
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined],
        join_null_safe(df, lookup_df, ["key"], how).collect(),
    )
    assert max(Counter(row[-1] for row in joined).values()) < 2_500


def test_unweighted_lookup_allows_aqe_skew_join(spark, as_if_large):
    df = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id)")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with session_settings(spark, skew_conf):
        joined = Lookup(df.groupBy("key").count(), ["key"]).attach(df)
        assert "skew=true" in get_final_plan(
            joined.agg(F.sum(F.col("count") * F.col("id")))
        )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("64m", 64 << 20), ("1GB", 1 << 30)],
)
def test_broadcast_threshold_is_parsed_and_restored(spark, setting, limit):
    original_threshold = get_broadcast_threshold(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
    assert get_broadcast_threshold(spark) == original_threshold


@pytest.mark.parametrize("max_gap", [0, 1000, 65_536, 3_000_000_000])
def test_close_pairs_are_counted_across_block_boundaries(spark, max_gap):
    rng = random.Random(2)
    values = [
        boundary + rng.randrange(-1500, 1500, 250)
        for boundary in (-65_536, 0, 131_072)
        for _ in range(40)
    ]
    values += [INT_MIN, INT_MIN + 1000, INT_MAX]
    expected = sum(abs(a - b) <= max_gap for a, b in itertools.combinations(values, 2))
    df = spark.createDataFrame(
        [("k", value) for value in values], "key string, value int"
    )
    assert_same_rows(
        close_pair_counts(df, ["key"], "value", max_gap), [("k", len(values), expected)]
    )


def test_hot_key_pairs_are_complete_and_distributed_across_tasks(skewed, at_both_sizes):
    rows = skewed.collect()
    expected = [
        (a.id, b.id, b.value)
        for a, b in itertools.combinations(rows, 2)
        if a.key and a.key == b.key
    ]
    pairs = find_matching_pairs(skewed, ["key"], "id", tile_rows=30)
    actual = pairs.select("a.id", "b.id", "b.value", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_co_occurrence_counts_are_independent_of_tile_size(skewed):
    df = skewed.withColumn(
        "owner", F.when(F.col("key") == "hot", -1).otherwise(F.col("id") % 60)
    )
    expected = co_occurrence(df, "owner", "value").collect()
    assert len(expected) == 55
    assert_same_rows(co_occurrence(df, "owner", "value", tile_rows=3), expected)


def test_connected_components_of_path_star_and_pair(spark, at_both_sizes):
    path = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(5001, 5500)],
        (-1, -2),
        (-2, -1),
        (-1, -1),
    ]
    components = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-2, -1],
        list(range(1000)),
        list(range(5000, 5500)),
    ]


def test_key_stats_detect_duplicates_and_nulls(spark):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 64, 2**63 - 1, None]
    stats = compute_key_stats(
        spark.createDataFrame([(key,) for key in keys], "id long"), "id"
    )
    assert stats == (10, 8, -(2**63), 2**63 - 1)
    assert compute_key_stats(spark.range(5, 205), "id").is_run_of(200, first=5)
    assert not compute_key_stats(spark.range(5, 205).replace(7, 8), "id").is_run_of(
        200, first=5
    )


def test_null_in_any_composite_key_column_is_a_violation(spark):
    df = spark.createDataFrame(
        [(1, 1, "x"), (1, 1, "y"), (1, 2, "x"), (1, None, "x")],
        "a int, b int, c string",
    )
    assert_same_rows(
        find_key_violations(df, ["a", "b"]),
        [(1, 1, "duplicate", 2, 2), (1, None, "null", 1, 1)],
    )


def test_diff_rows_counts_duplicates(spark):
    left, right = (
        spark.createDataFrame(rows, "a int")
        for rows in ([(1,), (1,), (None,)], [(1,), (2,), (None,)])
    )
    assert_same_rows(diff_rows(left, right), [(1, 1), (2, -1)])


def test_incremental_summary_update_matches_full_recompute(skewed):
    summary = Summary(("key",), {"value": "value"})
    is_deleted = F.expr(
        "id < 400 AND (key <=> 'a' OR key <=> 'b' AND value IS NOT NULL OR id % 7 = 0)"
    )
    inserted_df = skewed.filter("id >= 400 AND key = 'hot'")
    base_df = skewed.filter("id < 400")
    updated_df = summary.updated(
        summary.of(base_df), base_df.filter(is_deleted), inserted_df
    )
    assert_same_rows(
        updated_df, summary.of(base_df.filter(~is_deleted).union(inserted_df)).collect()
    )
