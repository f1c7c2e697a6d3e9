"""Daily forecasts from a linear trend and day-of-week seasonality, fitted for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.scratch import materialize_with_metrics

_DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 2 * _DAYS_PER_WEEK


def weekday_trend_forecast(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, horizon: int
) -> DataFrame:
    """Return ``forecast_date`` and the ``predicted`` daily sum per group for ``horizon`` days after the history ends.

    The history spans the earliest to the latest date across all groups, and missing days count as 0. The result
    is empty if there is less than two weeks of history.

    The least-squares fit of one slope and seven weekday levels has a closed form in which zero-sum days contribute
    only through the date range. Missing days therefore need no gap filling, and one aggregation fits all groups.
    """
    daily_totals, day_bounds = materialize_with_metrics(
        df.filter(all_not_null(date_col, value_col))
        .groupBy(*keys, F.unix_date(date_col).alias("day"))
        .agg(F.sum(value_col).alias("y")),
        first=F.min("day"),
        last=F.max("day"),
    )
    if (
        day_bounds["first"] is None
        or day_bounds["last"] - day_bounds["first"] + 1 < MIN_HISTORY_DAYS
    ):
        null_columns = {
            "forecast_date": F.lit(None).cast("date"),
            "predicted": F.lit(None).cast("double"),
        }
        return daily_totals.limit(0).select(*keys).withColumns(null_columns)

    days = range(day_bounds["first"], day_bounds["last"] + 1)
    days_by_weekday = [days[offset::_DAYS_PER_WEEK] for offset in range(_DAYS_PER_WEEK)]
    # Sum of squared deviations of each day from the mean day of its weekday group.
    sum_of_squares = sum(
        _DAYS_PER_WEEK**2 * len(group) * (len(group) ** 2 - 1) / 12
        for group in days_by_weekday
    )
    weekday = (F.col("day") - days[0]) % _DAYS_PER_WEEK
    centered_day = F.col("day") - F.get(
        F.lit([fmean((group[0], group[-1])) for group in days_by_weekday]), weekday
    )

    levels = [
        F.sum(F.when(weekday == k, F.col("y")).otherwise(0)) / len(group)
        for k, group in enumerate(days_by_weekday)
    ]
    return (
        daily_totals.groupBy(*keys)
        .agg(
            (F.sum(centered_day * F.col("y")) / sum_of_squares).alias("slope"),
            F.array(*levels).alias("levels"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(days[-1] + 1), F.lit(days[-1] + horizon), F.lit(1))
            ),
        )
        .select(
            *keys,
            F.date_from_unix_date("day").alias("forecast_date"),
            (F.get("levels", weekday) + F.col("slope") * centered_day).alias(
                "predicted"
            ),
        )
    )
