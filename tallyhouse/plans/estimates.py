"""Low-cost approximate queries with documented error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.draws import RandomDraws
from tallyhouse.functions.measures import mean
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    estimate_self_join_size,
    find_heavy_hitters,
)
from tallyhouse.operators.stacking import stack
from tallyhouse.schemas import ORDERS, PEOPLE, TABLES
from tallyhouse.session import session_settings
from tallyhouse.sources.store import Store, publish
from tallyhouse.sources.tables import Source, read_table

# Maximum number of 16 KB sketches per task before Spark falls back to sort-based aggregation (default: 128).
_SKETCHES_IN_MEMORY = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def _read_key_column(
    spark: SparkSession, source: Source, qualified_name: str
) -> DataFrame:
    table, column = qualified_name.split(".")
    return read_table(spark, source, TABLES[table]).select(
        F.col(column).cast("string").alias("key")
    )


def approx_self_join_size(
    spark: SparkSession,
    source: Source,
    *,
    keys: Sequence[str] = (
        "people_big.country",
        "people_big.last_name",
        "orders_big.customer_name",
    ),
    result_type: str = "long",
) -> DataFrame:
    """Estimate the size of a self-join on each ``table.column``, even for high-cardinality columns."""
    estimates = {
        key: estimate_self_join_size(
            _read_key_column(spark, source, key), ["key"], result_type
        )
        for key in keys
    }
    return stack("join_key", estimates)


def approx_hot_keys(
    spark: SparkSession,
    source: Source,
    *,
    keys: Sequence[str] = (
        "people_big.country",
        "people_big.department",
        "orders_big.customer_name",
    ),
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the values of each ``table.column`` that are frequent enough to skew a join or an aggregation."""
    hot_keys = {
        key: find_heavy_hitters(
            _read_key_column(spark, source, key), "key", share, tolerance
        )
        for key in keys
    }
    return stack("join_key", hot_keys)


def approx_distinct_customers(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Store one customer sketch per country and category, and estimate distinct customers from the sketches."""
    sketches = (
        read_table(spark, source, ORDERS)
        .groupBy("country", "product_category")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch("customer_name").alias("customers"),
        )
    )
    with session_settings(spark, _SKETCHES_IN_MEMORY):
        stored_sketches = publish(Store(spark, target), "customer_sketches", sketches)
    aggregates = [
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        distinct_estimate("customers").alias("estimated_customers"),
    ]
    grains = {
        "category": stored_sketches.groupBy(F.col("product_category").alias("label")),
        "country": stored_sketches.groupBy(F.col("country").alias("label")),
        "all": stored_sketches.groupBy(),
    }
    return stack(
        "grain", {grain: groups.agg(*aggregates) for grain, groups in grains.items()}
    )


def approx_price_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate unit price percentiles per category; each is an observed price with rank error <= ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "price_per_unit", [percent / 100 for percent in percents], accuracy
    )
    return (
        read_table(spark, source, ORDERS)
        .groupBy("product_category")
        .agg(
            F.count("price_per_unit").alias("price_count"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def sampled_salary_report(
    spark: SparkSession,
    source: Source,
    *,
    size: int = 1000,
    seed: int = 42,
    target: str | None = None,
) -> DataFrame:
    """Store a random sample of each department's staff with non-null salaries, and estimate mean salaries from it."""
    people = read_table(spark, source, PEOPLE)
    sample, group_sizes = sample_per_group(
        people, ["department"], size, RandomDraws(seed), F.col("salary").isNotNull()
    )
    estimates = (
        publish(Store(spark, target), "salary_sample", sample)
        .groupBy("department")
        .agg(F.count("*").alias("drawn"), mean("salary").alias("estimated_avg_salary"))
    )
    return join_null_safe(group_sizes, estimates, ["department"], "left").select(
        "department",
        F.col("group_rows").alias("salary_count"),
        F.coalesce("drawn", F.lit(0)).alias("sample_size"),
        "estimated_avg_salary",
    )
