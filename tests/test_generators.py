"""Test that synthetic tables have the expected distributions and are deterministic for a given seed."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import sales, staff
from tallyhouse.schemas import ORDERS, PEOPLE, PRICE_RANGES, WORD_LISTS
from tallyhouse.sources import generators
from tallyhouse.sources.generators import (
    generate_synthetic_orders,
    generate_synthetic_people,
)
from tallyhouse.sources.tables import read_table
from tests.datasets import make_df

ROW_COUNT = 200_000


@pytest.fixture(scope="module")
def word_lists(spark, small):
    return read_table(spark, small, WORD_LISTS)


@pytest.fixture(scope="module")
def price_ranges(spark, small):
    return read_table(spark, small, PRICE_RANGES)


def get_word_list_entries(word_lists, name: str) -> list[str]:
    return [
        row.entry for row in word_lists.filter(F.col("list_name") == name).collect()
    ]


def assert_uniformly_sampled(df, expression: str, population) -> None:
    counts = dict(df.groupBy(F.expr(expression)).count().collect())
    weights = Counter(population)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        expected = sum(counts.values()) * weight / weights.total()
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), (
            expression,
            value,
        )


def test_people_are_uniform_over_word_lists_and_salary_bands(spark, word_lists):
    people_df = generate_synthetic_people(word_lists, ROW_COUNT, seed=42)
    assert_uniformly_sampled(people_df, "gender", ["Male", "Female"])
    for gender in ("Male", "Female"):
        names = get_word_list_entries(word_lists, f"{gender.lower()}_name")
        assert_uniformly_sampled(
            people_df.filter(F.col("gender") == gender), "first_name", names
        )
    for column in ("last_name", "department", "country"):
        assert_uniformly_sampled(
            people_df, column, get_word_list_entries(word_lists, column)
        )
    combinations = [
        gender + country
        for gender in ("Male", "Female")
        for country in get_word_list_entries(word_lists, "country")
    ]
    assert_uniformly_sampled(people_df, "gender || country", combinations)
    banded_df = staff.salary_bands(spark, {"people_big": people_df})
    assert_uniformly_sampled(
        banded_df,
        "floor((salary - band_low) * 4 / (band_high - band_low + 1))",
        range(4),
    )


def test_orders_are_uniform_over_word_lists_and_ranges(spark, word_lists, price_ranges):
    orders_df = generate_synthetic_orders(word_lists, price_ranges, ROW_COUNT, seed=42)
    first_names = get_word_list_entries(word_lists, "customer_first")
    last_names = get_word_list_entries(word_lists, "customer_last")
    assert_uniformly_sampled(
        orders_df,
        "customer_name",
        [f"{first} {last}" for first in first_names for last in last_names],
    )
    assert_uniformly_sampled(
        orders_df, "product_category", get_word_list_entries(word_lists, "category")
    )
    assert_uniformly_sampled(
        orders_df, "country", get_word_list_entries(word_lists, "order_country")
    )
    assert_uniformly_sampled(orders_df, "quantity", range(1, 6))
    assert_uniformly_sampled(
        orders_df,
        "order_date",
        [date(2024, 1, 1) + timedelta(days) for days in range(731)],
    )
    banded_df = sales.price_bands(
        spark, {"orders_big": orders_df, "price_ranges": price_ranges}
    )
    assert_uniformly_sampled(
        banded_df,
        "floor((price_per_unit - band_low) * 4 / (band_high - band_low + 0.01))",
        range(4),
    )


def test_edge_case_word_lists_and_price_ranges(spark, at_both_sizes):
    word_rows = [
        ("category", -3, "Tea"),
        ("category", 7, "Tea"),
        ("category", 90, "tea"),
        ("customer_first", 1, "Ann"),
    ]
    ranges_df = make_df(
        spark, PRICE_RANGES, [("Tea", Decimal("0.02"), Decimal("-0.01"))]
    )
    orders_df = generate_synthetic_orders(
        make_df(spark, WORD_LISTS, word_rows), ranges_df, 3000, seed=1
    )
    assert_uniformly_sampled(orders_df, "product_category", ["Tea", "Tea", "tea"])
    assert_uniformly_sampled(
        orders_df.filter("product_category = 'Tea'"),
        "price_per_unit * 100",
        range(-1, 3),
    )
    assert_uniformly_sampled(
        orders_df.filter("product_category = 'tea'"),
        "price_per_unit BETWEEN 10 AND 500",
        [True],
    )
    assert_uniformly_sampled(orders_df, "coalesce(customer_name, country)", [None])


def test_generation_is_deterministic_for_given_seed(
    word_lists, price_ranges, monkeypatch, request
):
    def generate_rows(seed):
        tables = generate_synthetic_people(
            word_lists, 500, seed
        ), generate_synthetic_orders(word_lists, price_ranges, 500, seed)
        return [sorted(table.collect()) for table in tables]

    expected = generate_rows(42)
    assert generate_rows(43)[0] != expected[0]
    monkeypatch.setattr(generators, "_ROWS_PER_TASK", 23)
    request.getfixturevalue("as_if_large")
    assert generate_rows(42) == expected
