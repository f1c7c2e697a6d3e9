"""Test the physical plan properties that jobs need to scale to large datasets."""

from __future__ import annotations

import re

import pytest

from tallyhouse.catalog import JOBS
from tests.explaining import get_query_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("department_salary_report", "department salary"),
        ("top_countries_by_salary", "department salary country"),
        ("top_categories_by_quantity", "product_category quantity"),
        ("revenue_by_category", "product_category quantity price_per_unit"),
        ("top_customers_by_spending", "customer_name quantity price_per_unit"),
    ],
)
def test_reports_prune_unused_columns(spark, small, name, columns):
    (schema,) = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_query_plan(JOBS[name](spark, small), "formatted"),
        )
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("gender_pay_ratio", "GreaterThan(salary,0)"),
        ("customer_cohorts", "IsNotNull(order_date)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small, name, pushed):
    assert (
        pushed
        in re.search(
            r"PushedFilters: .*", get_query_plan(JOBS[name](spark, small), "formatted")
        ).group()
    )


@pytest.mark.parametrize(
    "name", ["top_salaries", "highest_priced_order", "top_customers_by_spending"]
)
def test_top_n_avoids_global_sort(spark, small, name):
    plan = get_query_plan(JOBS[name](spark, small))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_orders_report_run_filters_by_max_price_without_global_sort(spark, small):
    plan = get_query_plan(JOBS["orders_report_run"](spark, small), "formatted")
    assert "EqualNullSafe(price_per_unit," in plan and not re.search(
        "ExistingRDD|rangepartitioning", plan
    )


def test_group_limit_is_applied_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(JOBS["top_customers_per_country"](spark, small)),
    )
