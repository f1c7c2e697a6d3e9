"""Test CSV parsing and loading. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallyhouse.errors import VerificationError
from tallyhouse.plans import runs
from tallyhouse.schemas import ORDERS, ORDERS_CSV, PEOPLE, PEOPLE_CSV
from tallyhouse.sources import loads
from tallyhouse.sources.csv_files import parse_lines
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tests.datasets import GOOD_ORDER_LINES, make_csv_lines, make_df


def make_person_line(salary) -> str:
    return f"Ann,Lee,Female,Sales,{salary},Aland"


def collect_salaries(people) -> list[tuple]:
    return [(row.id, row.salary) for row in people.orderBy("id").collect()]


def parse_csv_line_reference(line: str) -> list | None:
    """Parse an RFC 4180 line character by character, returning None if it is malformed."""
    fields, field, state = [], None, "start"
    for char in line + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field]
            field = None
            state = "start"
        elif char == '"' and state != "plain":
            field = "" if state == "start" else field + char
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = (field or "") + char, "plain"
    return fields if state == "start" else None


def test_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a," ', repeat=length)
    ]
    schema = StructType().add("x", "string").add("y", "string")
    parsed = parse_lines(
        make_df(spark, PEOPLE_CSV, [("f", 2, line) for line in lines]), schema
    ).collect()
    assert len(parsed) == len(lines)
    for row in parsed:
        fields = parse_csv_line_reference(row.line_text)
        expected = fields if fields and len(fields) == 2 else None
        assert (None if row.reason else [row.x, row.y]) == expected, row.line_text


def test_numbers_and_dates_are_parsed_exactly(spark):
    lines = make_df(spark, ORDERS_CSV, make_csv_lines("f", GOOD_ORDER_LINES[2:6])[1:])
    parsed = (
        parse_lines(lines, ORDERS.record)
        .orderBy("line_no")
        .select("quantity", "price_per_unit", "order_date")
    )
    assert [tuple(row) for row in parsed.collect()] == [
        (-3, Decimal("0.01"), date(2025, 12, 31)),
        (1, Decimal("-0.01"), date(1, 1, 1)),
        (1, Decimal("12.00"), date(1582, 10, 10)),
        (2**31 - 1, Decimal("99999999.99"), date(9999, 12, 31)),
    ]


def test_load_with_fewer_rows_than_expected_is_not_published(spark, tmp_path):
    store = Store(spark, tmp_path)
    lines = make_df(spark, PEOPLE_CSV, make_csv_lines("f", [make_person_line(1)]))
    with pytest.raises(VerificationError):
        loads.replace_from_csv(store, PEOPLE, lines, expected_rows=2)
    assert len(store.current()) == 0


def test_highest_priced_order_is_labeled_by_file_and_line(spark, tmp_path):
    (tmp_path / "shop 1.csv").write_text("header\na,b,1,1,,c\na,b,1,2,,c\n")
    reports = runs.orders_files_to_reports(spark, {}, files=str(tmp_path))
    assert reports.filter("report = 'price'").first().label == "shop 1.csv:3"
