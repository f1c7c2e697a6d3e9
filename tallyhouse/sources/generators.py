"""Generate synthetic employee and order tables of any size. Each row is determined by the seed and its id."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bands import SALARY_BANDS, SalaryBand, price_band, salary_band
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.functions.literals import array_literal
from tallyhouse.operators.ordering import number_rows

# Inclusive value ranges for generated orders.
QUANTITY_RANGE = (1, 5)
ORDER_DATE_RANGE = (datetime.date(2024, 1, 1), datetime.date(2025, 12, 31))

MAX_INLINE_BYTES = 4 << 20
_ROWS_PER_TASK = 2_000_000
_BYTES_PER_ENTRY = 32


class _WordLists:
    """Samples entries uniformly from the named lists in a ``word_lists`` table.

    Lists totalling at most ``MAX_INLINE_BYTES`` are inlined into the query plan as an array literal. Larger ones
    are indexed and joined.
    """

    def __init__(self, word_lists: DataFrame, names: Sequence[str], draws: RandomDraws):
        self._draws = draws
        word_lists = word_lists.filter(F.col("list_name").isin(*names))
        size_bytes = F.sum(F.octet_length("entry") + _BYTES_PER_ENTRY).alias("size")
        list_stats = (
            word_lists.groupBy("list_name")
            .agg(F.count("*").alias("slots"), size_bytes)
            .collect()
        )
        self._slots = {row.list_name: row.slots for row in list_stats}
        self._inline = sum(row.size for row in list_stats) <= MAX_INLINE_BYTES
        if self._inline:
            sorted_rows = sorted(
                word_lists.select("list_name", "slot", "entry").collect()
            )
            self._entries = array_literal([row.entry for row in sorted_rows], "string")
        else:
            self._numbered = number_rows(
                word_lists, ["list_name", "slot"], "_index", first=0
            )

    def _index(self, name: str) -> Column:
        """Return the global index of a random entry in the named list, with entries sorted by list and slot."""
        if name not in self._slots:
            return F.lit(None).cast("long")
        offset = sum(
            num_entries
            for list_name, num_entries in self._slots.items()
            if list_name < name
        )
        return self._draws.integer(name, offset, offset + self._slots[name] - 1)

    def with_entries(self, rows: DataFrame, *names: str) -> DataFrame:
        """Add a column named after each list, containing a random entry, or null if the list does not exist."""
        if self._inline:
            return rows.withColumns(
                {
                    name: F.get(self._entries, self._index(name).cast("int"))
                    for name in names
                }
            )
        for name in names:
            entries_df = self._numbered.select("_index", F.col("entry").alias(name))
            rows = (
                rows.withColumn("_index", self._index(name))
                .join(entries_df, "_index", "left")
                .drop("_index")
            )
        return rows


def _generate_rows_with_words(
    spark: SparkSession,
    count: int,
    word_lists: DataFrame,
    names: Sequence[str],
    draws: RandomDraws,
) -> DataFrame:
    if count < 0:
        raise ValueError("The number of rows must not be negative.")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-count // _ROWS_PER_TASK)
    )
    return _WordLists(word_lists, names, draws).with_entries(
        spark.range(1, count + 1, 1, num_partitions), *names
    )


def generate_synthetic_people(
    word_lists: DataFrame,
    count: int,
    seed: int,
    bands: Sequence[SalaryBand] = SALARY_BANDS,
) -> DataFrame:
    """Generate ``count`` people with ids starting at 1. First name depends on gender, and salary on department."""
    draws = RandomDraws(seed)
    list_names = ["male_name", "female_name", "last_name", "department", "country"]
    is_male = draws.integer("gender", 0, 1) == 0
    return (
        _generate_rows_with_words(
            word_lists.sparkSession, count, word_lists, list_names, draws
        )
        .withColumn("band", salary_band(F.col("department"), bands))
        .select(
            "id",
            F.when(is_male, F.col("male_name"))
            .otherwise(F.col("female_name"))
            .alias("first_name"),
            "last_name",
            F.when(is_male, "Male").otherwise("Female").alias("gender"),
            "department",
            draws.integer("salary", F.col("band.band_low"), F.col("band.band_high"))
            .cast("int")
            .alias("salary"),
            "country",
        )
    )


def generate_synthetic_orders(
    word_lists: DataFrame,
    price_ranges: DataFrame,
    count: int,
    seed: int,
    date_range: tuple[datetime.date, datetime.date] = ORDER_DATE_RANGE,
) -> DataFrame:
    """Generate ``count`` orders with ids starting at 1. Price depends on category; other columns are independent."""
    draws = RandomDraws(seed)
    list_names = ["customer_first", "customer_last", "category", "order_country"]
    return (
        _generate_rows_with_words(
            word_lists.sparkSession, count, word_lists, list_names, draws
        )
        .withColumnRenamed("category", "product_category")
        .join(price_ranges, "product_category", "left")
        .withColumn("band", price_band(F.col("low_price"), F.col("high_price")))
        .select(
            "id",
            F.concat("customer_first", F.lit(" "), "customer_last").alias(
                "customer_name"
            ),
            "product_category",
            draws.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
            draws.price("price", F.col("band.band_low"), F.col("band.band_high")).alias(
                "price_per_unit"
            ),
            draws.date("order_date", *date_range).alias("order_date"),
            F.col("order_country").alias("country"),
        )
    )
