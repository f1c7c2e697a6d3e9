"""Reports on the orders table. Customers are identified by name, and monetary amounts use exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bands import price_band, verdict
from tallyhouse.functions.literals import create_label_df
from tallyhouse.functions.measures import (
    AMOUNT_SQL,
    amount,
    sum_of_totals,
    total_amount,
)
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.ordering import (
    sort_into_partitions,
    drop_ordering_columns,
    with_row_number,
    with_running_sum,
)
from tallyhouse.operators.summary import Summary
from tallyhouse.operators.top_k import descending_order, top_k_rows, top_k_per_group
from tallyhouse.schemas import ORDERS, PRICE_RANGES
from tallyhouse.sources.tables import Source, read_table


def sales_summary(*keys: str) -> Summary:
    """Define a summary of order count, quantity and revenue per group."""
    return Summary(keys, {"quantity": "quantity", "revenue": AMOUNT_SQL})


def sales_metrics() -> list[Column]:
    """Return the metric columns of a :func:`sales_summary`, aliased to their report names."""
    return [
        F.col("row_count").alias("order_count"),
        F.col("quantity_sum").alias("total_quantity"),
        F.col("revenue_sum").alias("total_revenue"),
    ]


def spending(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_spending`` per group."""
    return orders.groupBy(*keys).agg(total_amount().alias("total_spending"))


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def line_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Add ``revenue`` to each order: price times quantity, exact to the cent."""
    return read_table(spark, source, ORDERS).withColumn("revenue", amount())


def highest_priced_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order with the highest unit price, breaking ties by lowest id."""
    return top_k_rows(
        read_table(spark, source, ORDERS), descending_order("price_per_unit", "id"), 1
    )


def top_categories_by_quantity(
    spark: SparkSession, source: Source, *, limit: int = 3
) -> DataFrame:
    """Return the top product categories by units sold, net of returns."""
    orders = read_table(spark, source, ORDERS)
    category_totals = orders.groupBy("product_category").agg(
        F.sum("quantity").alias("total_quantity")
    )
    return top_k_rows(
        category_totals, descending_order("total_quantity", "product_category"), limit
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per product category, in descending order."""
    return (
        read_table(spark, source, ORDERS)
        .groupBy("product_category")
        .agg(total_amount().alias("total_revenue"))
        .orderBy(*descending_order("total_revenue", "product_category"))
    )


def top_customers_by_spending(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top customers by total spending across all countries."""
    customers = spending(read_table(spark, source, ORDERS), "customer_name")
    return top_k_rows(
        customers, descending_order("total_spending", "customer_name"), limit
    )


def top_customers_per_country(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top customers by total spending in each country."""
    customers = spending(read_table(spark, source, ORDERS), "country", "customer_name")
    top_customers = top_k_per_group(
        customers,
        ["country"],
        descending_order("total_spending", "customer_name"),
        limit,
    )
    return top_customers.select("country", "place", "customer_name", "total_spending")


def customer_spending_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by spending, with a running total to show revenue concentration."""
    customers = spending(read_table(spark, source, ORDERS), "customer_name")
    sorted_df = sort_into_partitions(
        customers, descending_order("total_spending", "customer_name")
    )
    return drop_ordering_columns(
        with_running_sum(
            with_row_number(sorted_df, "place"),
            "running_spending",
            F.col("total_spending"),
        )
    )


def price_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order's price with its category's price range and flag out-of-range prices."""
    price = F.col("price_per_unit")
    return (
        read_table(spark, source, ORDERS)
        .join(read_table(spark, source, PRICE_RANGES), "product_category", "left")
        .withColumn("band", price_band(F.col("low_price"), F.col("high_price")))
        .select(
            "id",
            "product_category",
            price,
            "band.*",
            verdict(price, F.col("band")).alias("verdict"),
        )
    )


def revenue_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by country and category, with subtotals and a grand total."""
    # Indexed by grouping_id(), in which a set bit marks a rolled-up column.
    grains = ["country_category", "country", "category", "all"]
    dimensions = ["country", "product_category"]
    # Pre-aggregate per customer so that the cube expands the aggregated rows instead of every order.
    customer_totals = (
        read_table(spark, source, ORDERS)
        .groupBy(*dimensions, "customer_name")
        .agg(F.count("*").alias("orders"), total_amount().alias("revenue"))
        .groupingSets(
            [
                ["customer_name", *grain]
                for grain in (dimensions, dimensions[:1], dimensions[1:], [])
            ],
            "customer_name",
            *dimensions,
        )
        .agg(
            F.get(F.lit(grains), F.grouping_id().cast("int")).alias("grain"),
            F.sum("orders").alias("orders"),
            sum_of_totals("revenue").alias("revenue"),
        )
    )
    return (
        customer_totals.unionByName(
            create_label_df(spark, "grain", ["all"]), allowMissingColumns=True
        )
        .groupBy("grain", *dimensions)
        .agg(
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
            F.count("customer_name").alias("customer_count"),
            sum_of_totals("revenue").alias("total_revenue"),
        )
    )


def monthly_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category, with values for the previous month and the same month a year earlier."""
    # A category has at most one row per calendar month, which bounds the window partition size.
    month_window = Window.partitionBy("product_category").orderBy(
        _month_number("month_start")
    )
    offsets = {"previous_month_revenue": -1, "previous_year_revenue": -12}
    return (
        read_table(spark, source, ORDERS)
        .filter(F.col("order_date").isNotNull())
        .groupBy(
            "product_category", F.trunc("order_date", "month").alias("month_start")
        )
        .agg(total_amount().alias("total_revenue"))
        .withColumns(
            {
                name: F.max("total_revenue").over(month_window.rangeBetween(n, n))
                for name, n in offsets.items()
            }
        )
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into cohorts by first order month and return monthly active customers and spending."""
    orders = read_table(spark, source, ORDERS).filter(
        all_not_null("customer_name", "order_date")
    )
    # In both windows a partition holds one row per calendar month, even if orders are skewed toward one customer.
    return (
        spending(
            orders.withColumn("month", F.trunc("order_date", "month")),
            "customer_name",
            "month",
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("customer_count"),
            sum_of_totals("total_spending").alias("total_spending"),
        )
        .select(
            "cohort_month",
            (_month_number("month") - _month_number("cohort_month")).alias(
                "months_since"
            ),
            "customer_count",
            F.max("customer_count")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            "total_spending",
        )
    )
