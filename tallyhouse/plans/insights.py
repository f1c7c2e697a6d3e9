"""Jobs for entity resolution, customer segmentation, missing value imputation and demand forecasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_of_totals, total_amount
from tallyhouse.models.category import CategoryModel
from tallyhouse.models.forecast import weekday_trend_forecast
from tallyhouse.models.salary import fit_salary_model
from tallyhouse.models.segments import segment_by_item_distribution
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.spellings import with_spelling_group
from tallyhouse.schemas import ORDERS, PEOPLE
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Source, read_table


def _is_training(label_column: str, holdout_every: int) -> Column:
    """Return the training set filter. All other rows get predictions, including a labeled holdout for evaluation."""
    return F.col(label_column).isNotNull() & (F.col("id") % holdout_every != 0)


def customer_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the spelling variants and typos of each customer name, and compute total spending per group.

    Names are in the same group if a chain of single edits connects them, ignoring case and spaces. The
    lexicographically smallest name is the group's canonical name.
    """
    orders = read_table(spark, source, ORDERS).filter(
        F.col("customer_name").isNotNull()
    )
    names = orders.groupBy("customer_name").agg(total_amount().alias("spending"))
    names = materialize(with_spelling_group(names, "customer_name"))
    groups = names.groupBy("spelling_group").agg(
        F.min("customer_name").alias("group_name"),
        F.count("*").alias("group_size"),
        sum_of_totals("spending").alias("group_spending"),
    )
    return (
        Lookup(groups, ["spelling_group"], weight="group_size")
        .attach(names)
        .drop("spending", "spelling_group")
    )


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 6
) -> DataFrame:
    """Segment customers by the distribution of product categories in their orders."""
    assignments = segment_by_item_distribution(
        read_table(spark, source, ORDERS), "customer_name", "product_category", segments
    )
    return assignments.withColumnRenamed("row_count", "order_count")


def salary_model(
    spark: SparkSession, source: Source, *, holdout_every: int = 5
) -> DataFrame:
    """Predict missing and holdout salaries (every fifth id by default) from department, country and gender."""
    people = read_table(spark, source, PEOPLE)
    is_training = _is_training("salary", holdout_every)
    model = fit_salary_model(people.filter(is_training))
    if model is None:
        return people.select(
            "id", "salary", F.lit(None).cast("double").alias("predicted_salary")
        )
    return model.with_prediction(
        people.filter(~is_training), "predicted_salary"
    ).select("id", "salary", "predicted_salary")


def missing_category_model(
    spark: SparkSession, source: Source, *, holdout_every: int = 5
) -> DataFrame:
    """Predict missing and holdout product categories (every fifth id by default) from price and customer."""
    orders = read_table(spark, source, ORDERS)
    is_training = _is_training("product_category", holdout_every)
    predictions = CategoryModel.fit(orders.filter(is_training)).with_prediction(
        orders.filter(~is_training), "predicted_category"
    )
    return predictions.select("id", "product_category", "predicted_category")


def demand_forecast(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Forecast daily units per category using a linear trend and day-of-week seasonality."""
    orders = read_table(spark, source, ORDERS)
    forecast = weekday_trend_forecast(
        orders, ["product_category"], "order_date", "quantity", days
    )
    return forecast.withColumnRenamed("predicted", "predicted_units")
