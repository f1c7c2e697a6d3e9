"""Reports on the staff table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bands import salary_band, verdict
from tallyhouse.functions.measures import mean, mean_of_means, rounded_mean
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.models.effects import backfit
from tallyhouse.operators.histograms import exact_percentiles
from tallyhouse.operators.join_size import ordered_pairs
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.outliers import sigma_clipped_means
from tallyhouse.operators.summary import Summary
from tallyhouse.operators.top_k import (
    descending_order,
    top_k_rows,
    top_k_per_group_with_ties,
)
from tallyhouse.schemas import PEOPLE
from tallyhouse.sources.tables import Source, read_table

# All headcount, payroll and mean salary reports by country or department can be derived from this summary.
SALARY_SUMMARY = Summary(("country", "department"), {"salary": "salary"})


def mean_of_department_means() -> Column:
    """Return an aggregate expression that averages the department means in ``SALARY_SUMMARY`` as ``avg_salary``."""
    return mean_of_means(F.col("salary_sum"), F.col("salary_count")).alias("avg_salary")


def same_country_pairs(summary: DataFrame) -> DataFrame:
    """Count ordered same-country pairs from a ``SALARY_SUMMARY``, returning one row with the ``total``."""
    countries = SALARY_SUMMARY.roll_up(
        summary.filter(F.col("country").isNotNull()), "country"
    )
    return countries.agg(ordered_pairs("row_count").cast("long").alias("total"))


def avg_salary_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unrounded mean salary per department."""
    return (
        read_table(spark, source, PEOPLE)
        .groupBy("department")
        .agg(mean("salary").alias("avg_salary"))
    )


def department_salary_report(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = 10,
    collation: str = "UTF8_BINARY",
) -> DataFrame:
    """Return mean salaries, rounded to the cent, for the first ``limit`` departments in descending name order.

    The ``UNICODE`` collation sorts names in dictionary order, as most databases do by default.
    """
    department_means = (
        read_table(spark, source, PEOPLE)
        .groupBy("department")
        .agg(rounded_mean(F.sum("salary"), F.count("salary")).alias("avg_salary"))
    )
    return top_k_rows(
        department_means,
        [F.collate("department", collation).desc_nulls_last(), F.desc("department")],
        limit,
    )


def total_salary_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total salary per department."""
    return (
        read_table(spark, source, PEOPLE)
        .groupBy("department")
        .agg(F.sum("salary").alias("total_salary"))
    )


def count_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headcount per country."""
    return (
        read_table(spark, source, PEOPLE)
        .groupBy("country")
        .agg(F.count("*").alias("cnt"))
    )


def nested_avg_salary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean of department mean salaries per country, weighting each department equally."""
    summary = SALARY_SUMMARY.of(read_table(spark, source, PEOPLE))
    return summary.groupBy("country").agg(mean_of_department_means())


def top_countries_by_salary(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the countries with the highest mean of department mean salaries."""
    return top_k_rows(
        nested_avg_salary(spark, source),
        descending_order("avg_salary", "country"),
        limit,
    )


def top_salaries(spark: SparkSession, source: Source, *, limit: int = 10) -> DataFrame:
    """Return the top earners, breaking ties by lowest id."""
    return top_k_rows(
        read_table(spark, source, PEOPLE), descending_order("salary", "id"), limit
    )


def top_salaries_per_department(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top earners in each department. Ties share a rank and are all included."""
    people = read_table(spark, source, PEOPLE)
    return top_k_per_group_with_ties(
        people, ["department"], "salary", limit, "salary_rank"
    )


def salary_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each person's salary with their department's salary band and flag out-of-range salaries."""
    band = F.col("band")
    return (
        read_table(spark, source, PEOPLE)
        .withColumn("band", salary_band(F.col("department")))
        .select(
            "id",
            "department",
            "salary",
            "band.*",
            verdict(F.col("salary"), band).alias("verdict"),
        )
    )


def salary_percentiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact salary percentiles per department, which are more robust to bad values than the mean."""
    percentiles = exact_percentiles(
        read_table(spark, source, PEOPLE), ["department"], "salary", percents
    )
    return percentiles.withColumnRenamed("value_count", "salary_count")


def clipped_department_salary(
    spark: SparkSession, source: Source, *, deviations: int = 3
) -> DataFrame:
    """Compute mean salary per department after sigma clipping outliers, such as mistyped amounts, until none remain."""
    clipped_means = sigma_clipped_means(
        read_table(spark, source, PEOPLE), ["department"], "salary", deviations
    )
    return clipped_means.withColumnsRenamed({"passes": "rounds", "mean": "avg_salary"})


def gender_pay_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the female-to-male mean salary ratio per country, both overall and within departments.

    Only positive salaries are included. The within-department ratio is the unweighted mean over departments
    that employ both, which controls for women and men working in departments with different pay levels.
    """
    pay_summary = Summary(
        ("country", "department"),
        {
            "female": "if(gender = 'Female', salary, null)",
            "male": "if(gender = 'Male', salary, null)",
        },
    )
    people = read_table(spark, source, PEOPLE).filter(
        "salary > 0 AND gender IN ('Female', 'Male')"
    )
    department_ratio = F.try_divide("female_sum", "female_count") / F.try_divide(
        "male_sum", "male_count"
    )
    female_mean, male_mean = (
        F.try_divide(F.sum(f"{gender}_sum"), F.sum(f"{gender}_count"))
        for gender in pay_summary.measures
    )
    return (
        pay_summary.of(people)
        .groupBy("country")
        .agg(
            F.sum("female_count").alias("female_count"),
            F.sum("male_count").alias("male_count"),
            (female_mean / male_mean).alias("raw_ratio"),
            F.count(department_ratio).alias("shared_departments"),
            F.avg(department_ratio).alias("department_ratio"),
        )
    )


def adjusted_country_salary(
    spark: SparkSession, source: Source, *, sweeps: int = 20
) -> DataFrame:
    """Return each country's salary level adjusted for department mix, along with its unadjusted mean salary.

    Salary is modelled as a country effect plus a department effect. Unlike the mean of department means, this
    stays comparable between countries that lack some departments.
    """
    factors = ["country", "department"]
    people = read_table(spark, source, PEOPLE).filter(all_not_null(*factors, "salary"))
    group_totals = Lookup(
        people.groupBy(*factors).agg(
            F.count("*").alias("weight"), F.sum("salary").alias("total")
        ),
        factors,
    )
    countries = group_totals.table.groupBy("country").agg(
        F.sum("weight").alias("people_count"),
        (F.sum("total") / F.sum("weight")).alias("avg_salary"),
    )
    return (
        backfit(group_totals, sweeps)
        .only("country")
        .with_prediction(countries, "adjusted_salary")
    )
