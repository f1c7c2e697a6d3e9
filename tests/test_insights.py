"""Test name grouping against a brute-force reference and evaluate the models on held-out rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.segments import segment_by_item_distribution
from tallyhouse.plans import insights
from tallyhouse.schemas import ORDERS, PEOPLE, PRICE_RANGES, WORD_LISTS
from tallyhouse.sources.generators import (
    generate_synthetic_orders,
    generate_synthetic_people,
)
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.datasets import make_order, source


@pytest.fixture(scope="module")
def patternless(spark, small):
    """Synthetic tables where salary depends only on department and customers have no purchase patterns."""
    word_lists, price_ranges = (
        read_table(spark, small, table) for table in (WORD_LISTS, PRICE_RANGES)
    )
    return {
        "people_big": generate_synthetic_people(word_lists, 8_000, seed=1),
        "orders_big": generate_synthetic_orders(
            word_lists, price_ranges, 8_000, seed=1
        ),
    }


@pytest.fixture(scope="module")
def typos(spark):
    """Orders with synthetic names: many near-duplicates, a long edit chain, and long shared prefixes."""
    rng = random.Random(6)
    names = [
        "".join(rng.choices("abB é\U0001f33f", k=rng.randrange(5, 9)))
        for _ in range(400)
    ]
    names += ["x" * length + "yz" for length in range(5, 90)] + [
        "",
        " ",
        "q",
        "kl",
        "lk",
    ]
    base = "".join(rng.choices("mnop", k=3000))
    names += [
        base,
        base[:-1],
        "!" + base,
        base[:1500] + "!" + base[1501:],
        base + "!!",
        "?" + base[1:-1] + "??",
    ]
    for length, pos in itertools.product((64, 65, 66, 81), (0, 7, 8, 9, 62, 63)):
        name = "".join(rng.choices("stuv", k=length))
        names += [
            name,
            name[:pos] + rng.choice(["", "!"]) + name[pos + 1 :],
            name[:-1] + "?",
        ]
    return source(
        spark,
        orders_big=[
            make_order(id, name, "Tea", 1, "1.50") for id, name in enumerate(names)
        ],
    )


def within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(
        list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


@pytest.mark.parametrize("tables", ["small", "typos", "awkward", "blank", "empty"])
def test_name_groups_match_brute_force(spark, request, tables):
    tables = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    for row in (
        read_table(spark, tables, ORDERS).dropna(subset="customer_name").collect()
    ):
        amounts[row.customer_name] += (
            [] if None in row[3:5] else [row.quantity * row.price_per_unit]
        )
    normalized = {name: name.lower().replace(" ", "") for name in amounts}
    groups = {name: {name} for name in amounts}
    for a, b in itertools.combinations(amounts, 2):
        if within_one_edit(normalized[a], normalized[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = []
    for name, group in groups.items():
        group_amounts = [amount for member in group for amount in amounts[member]]
        expected.append(
            (
                name,
                min(group),
                len(group),
                sum(group_amounts) if group_amounts else None,
            )
        )
    assert_same_rows(insights.customer_name_groups(spark, tables), expected)


def assert_converged(assignments, orders, segments: int = 6) -> None:
    counts = defaultdict(Counter)
    for name, category in (
        orders.select("customer_name", "product_category").dropna().collect()
    ):
        counts[name][category] += 1
    assignments = assignments.collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (name, counter.total()) for name, counter in counts.items()
    )
    if not assignments:
        return
    categories = sorted(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[row[0]][category] / row[1] for category in categories]
            for row in assignments
        ]
    )
    labels = np.array([row.segment for row in assignments])
    distinct_profiles = {tuple(profile) for profile in profiles}
    assert set(labels) == set(range(1, min(segments, len(distinct_profiles)) + 1))
    assert len({(*profile, label) for profile, label in zip(profiles, labels)}) == len(
        distinct_profiles
    )

    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels - 1]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99


@pytest.mark.parametrize(
    "tables", ["medium", "patternless", "typos", "awkward", "blank", "empty"]
)
def test_kmeans_segmentation_converges(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_converged(
        insights.customer_segments(spark, tables), read_table(spark, tables, ORDERS)
    )


def test_join_based_segmentation_for_high_cardinality_converges(spark, small):
    orders = read_table(spark, small, ORDERS)
    assert_converged(
        segment_by_item_distribution(
            orders, "customer_name", "product_category", 6, few_items=0
        ),
        orders,
    )


def make_orders_with_category_counts(spark, category_counts):
    """Build a source with one customer per pair of order counts for categories "a" and "b"."""
    items = [
        (f"c{index}", item)
        for index, (a, b) in enumerate(category_counts)
        for item in "a" * a + "b" * b
    ]
    return source(
        spark, orders_big=[make_order(id, *item) for id, item in enumerate(items)]
    )


def test_each_profile_gets_own_segment_when_fewer_than_k(spark):
    tables = make_orders_with_category_counts(
        spark, [(1, 2), (2, 4), (3, 6), (1, 0), (7, 0), (10, 19)]
    )
    assert_converged(insights.customer_segments(spark, tables), tables["orders_big"])


def test_empty_segment_is_reinitialized(spark):
    # With initial centroids at 0, 4 and 40, the middle segment is assigned 4 and 21, then loses both.
    category_a_counts = [0, 4, 40] * 5 + [21, 23, 24, 25, 26] * 4
    tables = make_orders_with_category_counts(
        spark, [(count, 40 - count) for count in category_a_counts]
    )
    assert_converged(
        insights.customer_segments(spark, tables, segments=3),
        tables["orders_big"],
        segments=3,
    )


def split(spark, tables, table, label: str):
    rows = read_table(spark, tables, table).collect()
    training = [row for row in rows if row[label] is not None and row.id % 5]
    return training, {
        row.id: row for row in rows if row[label] is None or not row.id % 5
    }


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("medium", 0.95), ("patternless", 1 + 1e-9)]
)
def test_salary_model_meets_department_mean_baseline(
    spark, request, tables, error_ratio
):
    tables = request.getfixturevalue(tables)
    training, held_out = split(spark, tables, PEOPLE, "salary")
    salaries = defaultdict(list)
    for row in training:
        salaries[row.department].append(row.salary)
    means = {name: fmean(pay) for name, pay in salaries.items()}
    global_mean = fmean(row.salary for row in training)
    labeled = [
        row
        for row in insights.salary_model(spark, tables).collect()
        if row.salary is not None
    ]
    baseline_mae = fmean(
        abs(row.salary - means.get(held_out[row.id].department, global_mean))
        for row in labeled
    )
    assert (
        fmean(abs(row.salary - row.predicted_salary) for row in labeled)
        <= baseline_mae * error_ratio
    )


@pytest.mark.parametrize(
    ("tables", "hit_ratio"), [("medium", 1.15), ("patternless", 0.97)]
)
def test_category_model_meets_price_bucket_baseline(spark, request, tables, hit_ratio):
    tables = request.getfixturevalue(tables)
    training, held_out = split(spark, tables, ORDERS, "product_category")
    counts_by_bucket = defaultdict(Counter)
    for row in training:
        counts_by_bucket[row.price_per_unit and row.price_per_unit // 50][
            row.product_category
        ] += 1
    mode_by_bucket = {
        bucket: counts.most_common(1)[0][0]
        for bucket, counts in counts_by_bucket.items()
    }
    baseline_hits = sum(
        row.product_category
        == mode_by_bucket.get(row.price_per_unit and row.price_per_unit // 50, "")
        for row in held_out.values()
    )
    predictions = insights.missing_category_model(spark, tables).collect()
    assert (
        sum(row.product_category == row.predicted_category for row in predictions)
        >= baseline_hits * hit_ratio
    )


MODELS = [
    (insights.salary_model, PEOPLE, "salary"),
    (insights.missing_category_model, ORDERS, "product_category"),
]


@pytest.mark.parametrize("tables", ["awkward", "blank", "empty"])
@pytest.mark.parametrize(("job", "table", "label"), MODELS)
def test_every_held_out_row_gets_a_prediction(
    spark, request, as_if_large, tables, job, table, label
):
    tables = request.getfixturevalue(tables)
    training, held_out = split(spark, tables, table, label)
    rows = job(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(row.id, row[label]) for row in held_out.values()]
    )
    for _, _, prediction in rows:
        if not training:
            assert prediction is None
        elif label == "salary":
            assert np.isfinite(prediction)
        else:
            assert prediction in {row[label] for row in training}


@pytest.mark.parametrize(("job", "table", "label"), MODELS)
def test_held_out_labels_do_not_leak_into_predictions(spark, medium, job, table, label):
    source_df = read_table(spark, medium, table)
    masked_df = source_df.withColumn(
        label, F.when(F.col("id") % 5 != 0, F.col(label))
    ).repartition(3)
    expected, actual = (
        sorted(job(spark, {table.name: df}).drop(label).collect())
        for df in (source_df, masked_df)
    )
    assert expected == actual


@pytest.mark.parametrize("history_days", [13, 14, 45])
def test_forecast_matches_least_squares_fit(spark, history_days):
    rng, start = random.Random(8), date(2024, 2, 20)
    units = [7, *[rng.choice([0, 0, -2, 5, 40]) for _ in range(history_days - 2)], 3]
    orders = [
        make_order(day, "Ann", None, qty, day=start + timedelta(day))
        for day, qty in enumerate(units)
        if qty
    ]
    days = np.arange(history_days + 28)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[:history_days], units, rcond=None)[0]
    )
    expected = [
        (None, start + timedelta(day), float(fitted[day]))
        for day in range(history_days, len(days))
    ]
    forecast = insights.demand_forecast(spark, source(spark, orders_big=orders))
    assert_same_rows(forecast, expected if history_days >= 14 else [])
