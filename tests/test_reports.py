"""Test the reports on small tables against manually computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tallyhouse.plans import runs, sales, staff
from tallyhouse.schemas import PEOPLE
from tests.comparing import assert_same_rows
from tests.datasets import make_df, make_order, make_person, source


def make_staff_source(spark, *rows):
    """Build a source with a people table from (salary, department, country) tuples."""
    return source(
        spark, people_big=[make_person(id, *row) for id, row in enumerate(rows)]
    )


def test_country_mean_weights_departments_equally(spark):
    tables = make_staff_source(
        spark,
        (10, "x", "A"),
        (10, "x", "A"),
        (10, "x", "A"),
        (50, "y", "A"),
        (None, "z", "A"),
    )
    assert_same_rows(staff.nested_avg_salary(spark, tables), [("A", 30.0)])


def test_countries_with_equal_means_tie_exactly(spark):
    # As doubles, 0.1 + 0.2 + 0.3 and 0.3 + 0.2 + 0.1 differ.
    rows = [
        (total if index == 0 else 0, department, country)
        for country, salary_totals in (
            ("B", (1, 2, 3)),
            ("A", (3, 2, 1)),
            ("C", (2, 2, 2)),
        )
        for department, total in zip("xyz", salary_totals)
        for index in range(10)
    ]
    ranking = staff.top_countries_by_salary(
        spark, make_staff_source(spark, *rows)
    ).collect()
    assert [tuple(row) for row in ranking] == [("A", 0.2), ("B", 0.2), ("C", 0.2)]


def test_department_means_round_half_away_from_zero(spark):
    rows = [
        (sign * 201 if index == 0 else 0, name)
        for name, sign in (("a", 1), ("b", -1))
        for index in range(200)
    ]
    report = staff.department_salary_report(spark, make_staff_source(spark, *rows))
    assert_same_rows(report, [("b", -1.01), ("a", 1.01)], ordered=True)


@pytest.mark.parametrize(
    ("collation", "expected"),
    [
        ("UTF8_BINARY", ["Audit", "Analytics", "API", None]),
        ("UNICODE", ["Audit", "API", "Analytics", None]),
    ],
)
def test_departments_are_ordered_by_specified_collation(spark, collation, expected):
    tables = make_staff_source(
        spark, (1, "API"), (2, None), (3, "Audit"), (4, "Analytics")
    )
    report = staff.department_salary_report(spark, tables, collation=collation)
    assert [row.department for row in report.collect()] == expected


def test_top_salaries_breaks_ties_by_lowest_id_and_sorts_nulls_last(spark):
    tables = source(
        spark, people_big=[make_person(3, 9), make_person(2, None), make_person(1, 9)]
    )
    assert [row.id for row in staff.top_salaries(spark, tables).collect()] == [1, 3, 2]


def test_first_matching_salary_band_takes_precedence(spark):
    names = [
        "Data Platform",
        "Customer Analytics",
        "Support",
        "data",
        "Executive",
        None,
    ]
    bands_df = staff.salary_bands(
        spark, make_staff_source(spark, *[(80_000, name) for name in names])
    ).orderBy("id")
    assert [(row.band_low, row.verdict) for row in bands_df.collect()] == [
        (80_000, "inside"),
        (85_000, "below"),
        (50_000, "inside"),
        *[(60_000, "inside")] * 3,
    ]


def test_revenue_is_exact_to_the_cent(spark):
    tables = source(
        spark,
        orders_big=[
            make_order(1, "Ann", "Tea", 3, "0.10"),
            make_order(2, "Bo", "Tea", 2, "19.99"),
        ],
    )
    assert_same_rows(
        sales.revenue_by_category(spark, tables), [("Tea", Decimal("40.28"))]
    )


def test_customer_spending_is_aggregated_across_countries(spark):
    orders = [
        make_order(1, "Ann", "Tea", 1, "1.00", country="A"),
        make_order(2, "Ann", "Tea", 1, "2.00", country="B"),
    ]
    assert_same_rows(
        sales.top_customers_by_spending(spark, source(spark, orders_big=orders)),
        [("Ann", 3)],
    )


def test_sigma_clipping_keeps_value_at_exactly_three_sigma(spark):
    at_threshold = [(70_001, "stays")] * 9 + [(2_000_000_003, "stays")]
    above_threshold = [(70_001, "goes")] * 10 + [(70_002, "goes")]
    clipped = staff.clipped_department_salary(
        spark, make_staff_source(spark, *at_threshold, *above_threshold)
    )
    assert_same_rows(
        clipped, [("stays", 10, 0, 0, 200_063_001.2), ("goes", 10, 1, 1, 70_001.0)]
    )


def test_sigma_clipping_removes_masked_outliers_in_later_iterations(spark):
    salaries = [0] * 30 + [-(10**power) for power in range(1, 10, 2)]
    clipped = staff.clipped_department_salary(
        spark, make_staff_source(spark, *[(salary, "x") for salary in salaries])
    )
    assert_same_rows(clipped, [("x", 30, 5, 5, 0.0)])


def test_sql_resolves_all_referenced_tables_from_latest_source(spark):
    statement = (
        "SELECT (SELECT count(*) FROM People_Big), (SELECT count(*) FROM orders_big)"
    )
    for count in (1, 2):
        tables = source(
            spark, people_big=[make_person(id) for id in range(count)], orders_big=[]
        )
        assert_same_rows(
            runs.sql_over_view(spark, tables, statement=statement), [(count, 0)]
        )


@pytest.mark.parametrize(
    ("run", "view"),
    [(runs.people_report_run, "people_big"), (runs.orders_report_run, "orders_big")],
)
def test_run_returns_ordered_reports_and_registers_view(
    spark, small, at_both_sizes, run, view
):
    ranks_by_report = {}
    rows = run(spark, small).collect()
    for row in rows:
        ranks_by_report.setdefault(row.report, []).append(row.place)
    assert len(ranks_by_report) == 5
    assert all(
        ranks == list(range(1, len(ranks) + 1)) for ranks in ranks_by_report.values()
    )
    assert spark.table(view).count() == rows[0][3]


def test_reports_accept_tables_with_extra_columns(spark):
    people = make_df(spark, PEOPLE, [make_person(1, 10, "x")]).withColumn(
        "note", F.lit("kept")
    )
    assert staff.top_salaries(spark, {"people_big": people}).first().note == "kept"


def test_sql_fails_on_missing_table_only_when_queried(spark):
    runs.sql_over_view(
        spark, source(spark, orders_big=[]), statement="SELECT * FROM orders_big"
    )
    people = source(spark, people_big=[make_person(1)])
    assert (
        runs.sql_over_view(
            spark, people, statement="SELECT count(*) FROM people_big -- not orders_big"
        ).first()[0]
        == 1
    )
    with pytest.raises(AnalysisException):
        runs.sql_over_view(spark, people, statement="SELECT * FROM orders_big")
