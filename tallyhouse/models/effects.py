"""Additive models with a numeric target and categorical features, fitted by backfitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.operators.lookup import Lookup, join_null_safe

MAX_IN_MEMORY_BYTES = 8 << 20


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one effect per factor. ``effects`` maps each factor to a DataFrame of per-level effects."""

    intercept: float
    effects: Mapping[str, DataFrame]

    def with_prediction(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the fitted value as column ``name``. Null is treated as its own level; unseen levels contribute zero."""
        rows = rows.withColumn(name, F.lit(self.intercept))
        for factor, level_effects in self.effects.items():
            rows = join_null_safe(rows, level_effects, [factor], "left")
            rows = rows.withColumn(
                name, F.col(name) + F.coalesce("effect", F.lit(0.0))
            ).drop("effect")
        return rows

    def only(self, factor: str) -> AdditiveModel:
        """Return a model with only the intercept and the effects of ``factor``."""
        return AdditiveModel(self.intercept, {factor: self.effects[factor]})


def backfit(
    cells: Lookup, sweeps: int, intercept: float = 0.0, ridge: float = 0.0
) -> AdditiveModel:
    """Fit effects to ``cells``: one row per combination of levels, with row count ``weight`` and target sum ``total``.

    The lookup keys are the factors. Effects start at zero. Each sweep iterates over the factors and sets each
    level's effect to the mean residual of its rows, adding ``ridge`` pseudo-observations with zero residual to
    shrink rare levels towards zero.

    The cells are sufficient statistics, regardless of how many rows they aggregate. Up to ``MAX_IN_MEMORY_BYTES``,
    they are collected and fitted with NumPy on the driver. Above that, each step is a join and an aggregation.
    """
    solve = (
        _backfit_in_memory
        if cells.size_in_bytes <= MAX_IN_MEMORY_BYTES
        else _backfit_by_joins
    )
    return AdditiveModel(
        intercept, solve(cells.table, cells.keys, sweeps, intercept, ridge)
    )


def _backfit_by_joins(
    cells: DataFrame,
    factors: Sequence[str],
    sweeps: int,
    intercept: float,
    ridge: float,
) -> dict[str, DataFrame]:
    effect = F.sum(F.col("total") - F.col("weight") * F.col("fitted")) / (
        F.sum("weight") + ridge
    )
    effects: dict[str, DataFrame] = {}
    for factor in list(factors) * sweeps:
        effects.pop(factor, None)
        fitted = AdditiveModel(intercept, effects).with_prediction(cells, "fitted")
        effects[factor] = Lookup(
            fitted.groupBy(factor).agg(effect.alias("effect")), [factor]
        ).join_side
    return effects


def _backfit_in_memory(
    cells: DataFrame,
    factors: Sequence[str],
    sweeps: int,
    intercept: float,
    ridge: float,
) -> dict[str, DataFrame]:
    # Sort so that floating-point sums are deterministic across runs.
    rows = sorted(
        map(tuple, cells.select("weight", "total", *factors).collect()), key=repr
    )
    weight, total = (
        np.array([row[index] for row in rows], dtype=float) for index in (0, 1)
    )
    levels: dict[str, dict] = {factor: {} for factor in factors}
    codes = {
        factor: np.array(
            [level_to_code.setdefault(row[index], len(level_to_code)) for row in rows],
            dtype=int,
        )
        for index, (factor, level_to_code) in enumerate(levels.items(), start=2)
    }

    effects = {factor: np.zeros(len(levels[factor])) for factor in factors}
    for factor in list(factors) * sweeps:
        fitted = intercept + sum(
            effects[other][codes[other]] for other in factors if other != factor
        )
        residuals = np.bincount(codes[factor], total - weight * fitted)
        effects[factor] = residuals / (np.bincount(codes[factor], weight) + ridge)

    def build_effects_df(factor: str) -> DataFrame:
        records = [
            {factor: level, "effect": value}
            for level, value in zip(levels[factor], effects[factor])
        ]
        schema = (
            f"`{factor}` {cells.schema[factor].dataType.simpleString()}, effect double"
        )
        return F.broadcast(create_literal_df(cells.sparkSession, records, schema))

    return {factor: build_effects_df(factor) for factor in factors}
