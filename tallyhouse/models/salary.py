"""Predict salary from department, country and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import RandomDraws
from tallyhouse.models.effects import AdditiveModel, backfit
from tallyhouse.operators.histograms import exact_percentiles
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize_with_metrics

_FACTORS = ["department", "country", "gender"]
_SWEEPS = 5
_RIDGE = 2.0
_VALIDATION_FRACTION = 0.1
_REQUIRED_STANDARD_ERRORS = 3


def fit_salary_model(train_df: DataFrame, seed: int = 42) -> AdditiveModel | None:
    """Fit a salary model, or return None if ``train_df`` is empty. Every row must have a non-null salary.

    Salaries are winsorized at their department's 10th and 90th percentiles so that data entry errors cannot
    skew an effect. The full model is selected only if it significantly outperforms the department-mean baseline
    on a 10% validation split held out from its fit. If country and gender are not predictive, they only add noise.
    """
    train_df = train_df.withColumn(
        "validates", RandomDraws(seed).fraction("validation") < _VALIDATION_FRACTION
    )
    percentiles = exact_percentiles(train_df, ["department"], "salary", [10, 90])
    salary_bounds = Lookup(percentiles, ["department"], weight="value_count")
    cells, metrics = materialize_with_metrics(
        salary_bounds.attach(train_df)
        .groupBy(*_FACTORS, "validates")
        .agg(
            F.count("*").alias("weight"),
            F.sum("salary").alias("paid"),
            F.sum(F.least(F.greatest("salary", "p10"), "p90")).alias("total"),
        ),
        mean=F.try_divide(F.sum("paid"), F.sum("weight")),
    )
    if metrics["mean"] is None:
        return None

    department_totals = cells.groupBy("department").agg(
        F.sum("weight").alias("weight"), F.sum("paid").alias("total")
    )
    baseline = backfit(Lookup(department_totals, ["department"]), 1, metrics["mean"])
    full_model = backfit(
        Lookup(cells.filter(~F.col("validates")), _FACTORS),
        _SWEEPS,
        metrics["mean"],
        _RIDGE,
    )
    return (
        full_model
        if _is_significantly_better(full_model, baseline, train_df.filter("validates"))
        else baseline
    )


def _is_significantly_better(
    challenger: AdditiveModel, baseline: AdditiveModel, validation_df: DataFrame
) -> bool:
    scored = baseline.with_prediction(
        challenger.with_prediction(validation_df, "challenger"), "holder"
    )
    error_reduction = F.abs(F.col("salary") - F.col("holder")) - F.abs(
        F.col("salary") - F.col("challenger")
    )
    is_significant = (
        F.avg(error_reduction) * F.sqrt(F.count("*"))
        > F.stddev(error_reduction) * _REQUIRED_STANDARD_ERRORS
    )
    return bool(scored.agg(is_significant).first()[0])
