"""Default word lists and price ranges for synthetic data generation."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.schemas import PRICE_RANGES, WORD_LISTS, Table

# Product categories with their minimum and maximum unit prices.
CATEGORY_PRICES = (
    ("Automotive", 50, 2000),
    ("Books", 5, 80),
    ("Electronics", 100, 1500),
    ("Fashion", 10, 200),
    ("Grocery", 2, 100),
    ("Health & Beauty", 10, 300),
    ("Home & Garden", 20, 500),
    ("Office Supplies", 5, 250),
    ("Sports", 15, 400),
    ("Toys", 5, 150),
)

# Departments that have their own salary band.
_BANDED_DEPARTMENTS = (
    "Engineering",
    "Platform",
    "Analytics",
    "Data Governance",
    "Data Science",
    "Web Analytics",
    "Customer Care",
    "Support",
)
_STEMS = (
    "Al",
    "Ber",
    "Cal",
    "Dor",
    "El",
    "Fen",
    "Gal",
    "Hel",
    "Is",
    "Jor",
    "Kel",
    "Lor",
    "Mar",
    "Nor",
    "Or",
    "Per",
)


def _generate_words(count: int, suffixes: str) -> list[str]:
    words = (
        stem + suffix for suffix, stem in itertools.product(suffixes.split(), _STEMS)
    )
    return list(itertools.islice(words, count))


def _build_word_lists() -> dict[str, list[str]]:
    female_names = _generate_words(88, "a ina issa etta ia ora")
    male_names = _generate_words(83, "o an ius ik win ald")
    surnames = _generate_words(92, "son berg wood ski ton ez")
    countries = _generate_words(92, "land onia mark istan avia esia")
    return {
        # A duplicated entry is sampled twice as often, which gives the data a mild skew.
        "female_name": [*female_names, female_names[0]],
        "male_name": male_names,
        "last_name": surnames,
        "department": [
            *_BANDED_DEPARTMENTS,
            *(f"Branch {number:02d}" for number in range(1, 78)),
        ],
        "country": [*countries, countries[0]],
        "customer_first": female_names[:16] + male_names[:16],
        "customer_last": surnames[:33],
        "category": [category for category, _, _ in CATEGORY_PRICES],
        "order_country": countries[:15],
    }


def build_default_vocabulary(spark: SparkSession) -> dict[str, DataFrame]:
    """Build a source with ``word_lists`` and ``price_ranges``. Personal names and countries are fictional."""

    def create_df(table: Table, rows) -> DataFrame:
        return create_literal_df(
            spark, [dict(zip(table.columns, row)) for row in rows], table.schema.toDDL()
        )

    slots = [
        (name, slot, entry)
        for name, entries in _build_word_lists().items()
        for slot, entry in enumerate(entries, 1)
    ]
    return {
        WORD_LISTS.name: create_df(WORD_LISTS, slots),
        PRICE_RANGES.name: create_df(PRICE_RANGES, CATEGORY_PRICES),
    }
