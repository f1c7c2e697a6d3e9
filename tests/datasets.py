"""Builders for small test tables. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tallyhouse.schemas import Table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    " a",
    "NULL",
    "\\N",
    "\\",
    "007",
    "7",
    "1e3",
    'say "hi"',
    '"',
    '""',
    "x,y",
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    "\n",
    "é",
    "é",
    "～",
    "\U0001f33f",
    "a/b=c%20",
    "__HIVE_DEFAULT_PARTITION__",
    "#note",
    'nul\0"',
    "long, " * 7_000,
]
DEPARTMENTS = [
    "Data Platform",
    "Customer Analytics",
    "Metadata",
    "Support",
    "Sales",
    "sales",
    "",
    None,
]
SALARIES = [
    None,
    0,
    -1,
    50_000,
    50_000,
    51_000,
    51_001,
    65_535,
    65_536,
    66_536,
    85_000,
    INT_MIN,
    INT_MAX,
]
QUANTITIES = [None, 0, -3, 1, 1, 2, 5, INT_MIN, INT_MAX]
PRICES = [
    None,
    *map(
        Decimal, ["0.00", "0.10", "19.99", "-4.50", "500.00", "500.01", "99999999.99"]
    ),
]

GOOD_PEOPLE_LINES = [
    "Ann,Lee,Female,Sales,50000,Aland",
    ",,,,,",
    '"","",NULL,\\N," +7 ",""',
    '"Lee, Jr.","x""y",  pad  ,back\\,-2147483648,"\U0001f33f"',
    '"""",b,c,d,0002147483647,f',
    '"' + 'a"",' * 20_000 + '",b,c,d,1,f',
]
BAD_PEOPLE_LINES = [
    "",
    "a,b,c,d,1",
    "a,b,c,d,1,f,",
    'a,b,c,d,1,"f',
    'a,b"c,c,d,1,f',
    '"a"x,b,c,d,1,f',
    ' "a",b,c,d,1,f',
    'a,b,c,d,1,f,"g',
    'a,b,c,d,"",f',
    "a,b,c,d, ,f",
    "a,b,c,d,2147483648,f",
    "a,b,c,d,1.0,f",
    "a,b,c,d,1e3,f",
    "a,b,c,d,\t1,f",
    "a,b,c,d,١,f",
    "a,b,c,d,+,f",
    "first_name,last_name,gender,department,salary,country",
]
GOOD_ORDER_LINES = [
    "Ann Lee,Toys,2,19.99,2024-02-29,Aland",
    ",,,,,",
    '"Lee, Ann","", -3 ," +.005 "," 2025-12-31 ",NULL',
    "Bo,Toys,+1,-0.005,0001-01-01,Aland",
    "Bo,Toys,1,12.,1582-10-10,Aland",
    "Cy,Tea,2147483647,99999999.994,9999-12-31,",
    "Di,Tea,1,99999999.99,2024-01-01,",
    "Cy,Tea,1,0.004" + "9" * 50 + ",2024-01-01,",
]
BAD_ORDER_LINES = {
    "": "fields",
    "a,b,x,y,z": "fields",
    'a,"b,1,1,2024-01-01,c': "fields",
    "a,b,3.5,x,y,c": "quantity",
    'a,b,"",1,2024-01-01,c': "quantity",
    "a,b,1,99999999.995,x,c": "price_per_unit",
    'a,b,1,"12,50",2024-01-01,c': "price_per_unit",
    "a,b,1,1e2,2024-01-01,c": "price_per_unit",
    "a,b,1,.,2024-01-01,c": "price_per_unit",
    "a,b,1,1.2.3,2024-01-01,c": "price_per_unit",
    "a,b,1," + "9" * 50 + ",2024-01-01,c": "price_per_unit",
    "a,b,1,1,2023-02-29,c": "order_date",
    "a,b,1,1,2024-1-5,c": "order_date",
    "a,b,1,1,0000-01-01,c": "order_date",
    "a,b,1,1,2024-01-01 10:00,c": "order_date",
    'a,b,1,1,"",c': "order_date",
}


def make_person(
    id,
    salary=None,
    department=None,
    country=None,
    first_name=None,
    last_name=None,
    gender=None,
):
    return (id, first_name, last_name, gender, department, salary, country)


def make_order(
    id, customer=None, category=None, quantity=None, price=None, day=None, country=None
):
    return (
        id,
        customer,
        category,
        quantity,
        None if price is None else Decimal(price),
        day,
        country,
    )


def make_change(change_id, op, row, batch_no=1, changed_at=datetime(2026, 1, 1)):
    return (change_id, op, changed_at, batch_no, *row)


def make_csv_lines(file_name, records):
    return [
        (file_name, line_no, text)
        for line_no, text in enumerate(["a header", *records], start=1)
    ]


def make_arrow_table(table: Table, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.schema)
    )


def make_df(spark, table: Table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def source(spark, **rows_by_table):
    return {
        name: make_df(spark, schemas.TABLES[name], rows)
        for name, rows in rows_by_table.items()
    }


def add_file(folder, table: Table, rows) -> Path:
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{file_name}")
    return (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_source_folder(folder, tables: dict[Table, list], files: int = 1) -> str:
    for table in schemas.TABLES.values():
        for file_index in range(files):
            add_file(folder, table, tables.get(table, [])[file_index::files])
    return str(folder)


def _generate_changes(
    rng: random.Random, base_rows: list[tuple], row_factory
) -> list[tuple]:
    """Generate a change feed with late and duplicate events, about a third of them for one hot key."""
    ids = [row[0] for row in base_rows[:40]] + list(range(-20, -10))
    changes = []
    for change_id in rng.sample(range(-(2**40), 2**40), 300):
        id = ids[0] if rng.random() < 1 / 3 else rng.choice(ids)
        op = rng.choice("IUUD")
        values = (
            (None,) * 6
            if op == "D"
            else rng.choice([base_rows[0], row_factory(id)])[1:]
        )
        # This range includes the hour skipped when US daylight saving time starts.
        changed_at = datetime(2026, 3, 8) + timedelta(minutes=rng.randrange(300))
        changes.append(
            make_change(
                change_id, op, (id, *values), rng.choice([1, 2, 3, 90]), changed_at
            )
        )
    return changes + rng.sample(changes, 40)


def _generate_csv_lines(
    rng: random.Random, valid: list[str], invalid: list[str]
) -> list[tuple]:
    lines = (
        make_csv_lines("b.csv", valid * 3)
        + make_csv_lines("B.csv", valid)
        + make_csv_lines("header only.csv", [])
    )
    lines += make_csv_lines("\U0001f33f.csv", valid[:2]) + make_csv_lines(
        "～.csv", valid[:1]
    )
    lines += [
        ("gaps.csv", line_no, valid[0])
        for line_no in (2, 3, 9, 2**20 - 1, 2**20, 2**40)
    ]
    for index, line in enumerate(invalid):
        lines += make_csv_lines(f"bad {index}.csv", [valid[0], line, valid[1]])
    return rng.sample(lines, len(lines))


def make_edge_case_tables() -> dict[Table, list]:
    """Build tables with boundary values, edge-case strings, ties, duplicates and hot keys in a third of the rows."""
    rng = random.Random(7)

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def generate_person(id):
        gender = rng.choice(["Female", "Male", "Male", "female", None])
        salary = sample_skewed(rng.randrange(40_000, 140_000), SALARIES)
        names = sample_skewed(
            ("Ann", "Lee"),
            [(rng.choice(EDGE_CASE_STRINGS), rng.choice(EDGE_CASE_STRINGS[:5]))],
        )
        return (
            id,
            *names,
            gender,
            sample_skewed("Sales", DEPARTMENTS + EDGE_CASE_STRINGS[3:9]),
            salary,
            sample_skewed("Aland", EDGE_CASE_STRINGS),
        )

    def generate_order(id):
        order_date = rng.choice(
            [
                None,
                date(1969, 12, 31),
                *[date(2024, 1, 1) + timedelta(rng.randrange(731))] * 6,
            ]
        )
        values = (
            sample_skewed("Ann Lee", EDGE_CASE_STRINGS),
            sample_skewed("Toys", EDGE_CASE_STRINGS[:9]),
            rng.choice(QUANTITIES),
            rng.choice(PRICES),
        )
        return (id, *values, order_date, sample_skewed("Aland", EDGE_CASE_STRINGS[:22]))

    ids = [-(2**63), -5, 0, 2**62, *range(1, 200), *range(2**40, 2**40 + 300, 3)]
    people = [generate_person(id) for id in ids]
    orders = [generate_order(id) for id in ids]
    orders += [(1000 + index, *orders[index % 4][1:]) for index in range(100)]

    replica = rng.sample(people, 280) + rng.sample(people, 30) + [people[0]] * 100
    replica += [
        generate_person(id) for id in [None, None, -77, -77, *rng.sample(ids, 30)]
    ]
    replica += [(*row[:6], None) for row in people[10:20]]
    return {
        schemas.PEOPLE: people,
        schemas.ORDERS: orders,
        schemas.PEOPLE_REPLICA: replica,
        schemas.PEOPLE_CHANGES: _generate_changes(rng, people, generate_person),
        schemas.ORDER_CHANGES: _generate_changes(rng, orders, generate_order),
        schemas.PEOPLE_CSV: _generate_csv_lines(
            rng, GOOD_PEOPLE_LINES, BAD_PEOPLE_LINES
        ),
        schemas.ORDERS_CSV: _generate_csv_lines(
            rng, GOOD_ORDER_LINES, list(BAD_ORDER_LINES)
        ),
        schemas.PRICE_RANGES: [
            ("Toys", Decimal("0.10"), Decimal("19.99")),
            ("", Decimal(600), Decimal(5)),
        ],
        schemas.WORD_LISTS: [
            (name, index * 3, entry)
            for name in (
                "category",
                "customer_first",
                "customer_last",
                "department",
                "male_name",
            )
            for index, entry in enumerate(["Toys", *EDGE_CASE_STRINGS[1:]])
        ],
    }


def make_null_tables() -> dict[Table, list]:
    """Build tables with nulls in every nullable column."""
    rows = [(id, *[None] * 6) for id in (1, 2, 5)]
    changes = [
        make_change(1, "U", rows[0]),
        make_change(2, "D", rows[1]),
        make_change(3, "I", (9, *[None] * 6)),
    ]
    lines = make_csv_lines("blank.csv", [",,,,,"])
    return {
        schemas.PEOPLE: rows,
        schemas.ORDERS: rows,
        schemas.PEOPLE_REPLICA: [(None,) * 7, rows[0]],
        schemas.PEOPLE_CHANGES: changes,
        schemas.ORDER_CHANGES: changes,
        schemas.PEOPLE_CSV: lines,
        schemas.ORDERS_CSV: lines,
    }
