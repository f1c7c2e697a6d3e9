"""Test that approximate queries stay within their documented error bounds of the exact results."""

from __future__ import annotations

import bisect
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.draws import RandomDraws
from tallyhouse.plans import estimates
from tallyhouse.schemas import ORDERS, PEOPLE, TABLES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def many_keys(spark):
    """Build skewed tables whose key cardinality far exceeds the capacity of any sketch.

    One hot key accounts for a third of the rows, and some others are close to the hot key thresholds.
    """
    key_expr = """
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 900 THEN 'just enough' WHEN id < 1618 THEN 'just too few'
             WHEN id < 3000 THEN '' WHEN id < 120000 THEN string(id) END
    """
    base_df = spark.range(0, 120_000, numPartitions=5).withColumn(
        "key", F.expr(key_expr)
    )
    people_df = base_df.selectExpr(
        "id",
        "key country",
        "string(id) last_name",
        "string(id % 3) department",
        "int(id) salary",
    )
    orders_df = base_df.selectExpr(
        "key customer_name",
        "string(id % 7) country",
        "string(id % 4) product_category",
        "cast(hash(id) / 100 AS decimal(10,2)) price_per_unit",
    )
    return {"people_big": people_df, "orders_big": orders_df}


@pytest.fixture(params=["medium", "many_keys", "awkward", "blank", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def count_keys(spark, tables, qualified_name: str) -> Counter:
    table, column = qualified_name.split(".")
    return Counter(
        row[0]
        for row in read_table(spark, tables, TABLES[table])
        .select(column)
        .dropna()
        .collect()
    )


def collect_values_by_group(df, group_expr: str, value_expr: str) -> dict:
    groups = defaultdict(list)
    for key, value in df.selectExpr(group_expr, value_expr).collect():
        groups[key].append(value)
    return groups


def test_self_join_sizes_are_within_three_percent(spark, tables):
    rows = estimates.approx_self_join_size(spark, tables).collect()
    assert len(rows) == 3
    for row in rows:
        counts = count_keys(spark, tables, row.join_key)
        assert row.key_rows == counts.total()
        assert row.estimated_pairs == pytest.approx(
            sum(count**2 for count in counts.values()), rel=0.03
        )


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, tables):
    rows = estimates.approx_hot_keys(spark, tables).collect()
    for key in (
        "people_big.country",
        "people_big.department",
        "orders_big.customer_name",
    ):
        counts = count_keys(spark, tables, key)
        total = counts.total()
        estimated_counts = {
            row.key_value: row.estimated_rows for row in rows if row.join_key == key
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= estimated_counts.keys()
        for value, estimate in estimated_counts.items():
            assert (
                counts[value] >= 0.004 * total
                and abs(estimate - counts[value]) <= 0.001 * total
            )


def test_distinct_customers_are_within_three_percent(spark, tables):
    orders_df = read_table(spark, tables, ORDERS)
    expected = {("all", None): []}
    for grain, group_expr in (
        ("category", "product_category"),
        ("country", "country"),
        ("all", "null"),
    ):
        expected |= {
            (grain, key): names
            for key, names in collect_values_by_group(
                orders_df, group_expr, "customer_name"
            ).items()
        }
    rows = estimates.approx_distinct_customers(spark, tables).collect()
    assert Counter((row.grain, row.label) for row in rows) == Counter(expected.keys())
    for row in rows:
        names = expected[row.grain, row.label]
        assert row.order_count == len(names)
        assert row.estimated_customers == pytest.approx(
            len(set(names) - {None}), rel=0.03
        )


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = collect_values_by_group(
        read_table(spark, tables, ORDERS), "product_category", "price_per_unit"
    )
    rows = estimates.approx_price_quantiles(spark, tables).collect()
    assert len(rows) == len(groups)
    for category, count, *quantiles in rows:
        prices = sorted(price for price in groups[category] if price is not None)
        assert count == len(prices)
        if not prices:
            assert quantiles == [None] * 3
            continue
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(prices, price) + 1
            max_rank = bisect.bisect_right(prices, price)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_sample_means_are_close_to_population_means(spark, tables):
    groups = collect_values_by_group(
        read_table(spark, tables, PEOPLE), "department", "salary"
    )
    rows = estimates.sampled_salary_report(spark, tables).collect()
    assert len(rows) == len(groups)
    for department, count, sample_size, estimate in rows:
        salaries = [salary for salary in groups[department] if salary is not None]
        assert (count, sample_size) == (len(salaries), min(len(salaries), 1000))
        if not salaries:
            assert estimate is None
            continue
        tolerance = (
            0
            if sample_size == count
            else 4 * statistics.pstdev(salaries) / math.sqrt(sample_size)
        )
        assert estimate == pytest.approx(
            statistics.fmean(salaries), rel=1e-12, abs=tolerance
        )


def test_stored_sample_contains_bottom_k_random_draws_per_group(
    spark, many_keys, at_both_sizes, tmp_path
):
    people_df = many_keys["people_big"]
    estimates.sampled_salary_report(
        spark,
        {"people_big": people_df.repartition(3)},
        size=50,
        seed=9,
        target=tmp_path,
    )
    ids_by_department = collect_values_by_group(
        people_df.orderBy(RandomDraws(9).fraction("sample")), "department", "id"
    )
    expected = [(id,) for ids in ids_by_department.values() for id in ids[:50]]
    assert_same_rows(
        Store(spark, tmp_path).current()["salary_sample"].select("id"), expected
    )


def test_sketching_preserves_session_config(spark, blank):
    original_conf = spark.conf.getAll
    estimates.approx_distinct_customers(spark, blank)
    assert spark.conf.getAll == original_conf


def test_estimated_pairs_supports_result_type_wider_than_64_bits(spark):
    source = {"people_big": spark.range(1000).selectExpr("'A' AS country")}
    result_df = estimates.approx_self_join_size(
        spark, source, keys=["people_big.country"], result_type="decimal(38,0)"
    )
    assert (
        dict(result_df.dtypes)["estimated_pairs"] == "decimal(38,0)"
        and result_df.first().estimated_pairs == 10**6
    )
