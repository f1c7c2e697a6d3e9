"""Predict an order's product category from its price and the customer's purchase history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize

_CATEGORY = "product_category"
_CUSTOMER = "customer_name"
_PRICE_BIN_WIDTH = 50
_MAX_LOYALTY = 0.99


def _price_bin() -> Column:
    return F.floor(F.col("price_per_unit").cast("double") / _PRICE_BIN_WIDTH).alias(
        "price_bin"
    )


def _argmax_category(score: Column) -> Column:
    """Aggregate to the ``(minus_score, category)`` with the highest score, breaking ties by the smallest category."""
    return F.min(
        F.struct((-score).alias("minus_score"), F.col(_CATEGORY).alias("category"))
    )


def _build_best_category_lookup(
    scored: DataFrame, keys: list[str], score: Column, weight: Column, name: str
) -> Lookup:
    best = scored.groupBy(*keys).agg(
        _argmax_category(score).alias("best"), weight.alias(f"{name}_weight")
    )
    columns = [
        (-F.col("best.minus_score")).alias(f"{name}_score"),
        F.col("best.category").alias(name),
    ]
    return Lookup(
        best.select(*keys, *columns, f"{name}_weight"), keys, weight=f"{name}_weight"
    )


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier. A category's score is its ``orders`` in the price bin times the customer's ``boost``."""

    price_counts: Lookup
    customer_boosts: DataFrame
    most_frequent: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> CategoryModel:
        """Fit the model. Every training order must have a non-null category."""
        price_counts = Lookup(
            train_df.groupBy(_price_bin(), _CATEGORY).agg(F.count("*").alias("orders")),
            ["price_bin", _CATEGORY],
        )
        total = F.col("total").cast("double")
        category_totals = price_counts.table.groupBy(_CATEGORY).agg(
            F.sum("orders").alias("total")
        )
        category_lookup = Lookup(category_totals, [_CATEGORY], weight="total")
        num_orders, chance_agreement, most_frequent = category_lookup.table.agg(
            F.sum(total),
            F.sum(total**2) / F.sum(total) ** 2,
            _argmax_category(total)["category"],
        ).first()

        purchase_counts = materialize(
            train_df.filter(all_not_null(_CUSTOMER))
            .groupBy(_CUSTOMER, _CATEGORY)
            .count()
        )
        loyalty = (
            _estimate_loyalty(purchase_counts, chance_agreement) if num_orders else 0.0
        )
        # A category's lift from the customer's purchase history, relative to a new customer.
        boost = 1 + F.col("count") * (loyalty / (1 - loyalty)) / (
            total / F.lit(num_orders)
        )
        boosts = category_lookup.attach(purchase_counts).select(
            _CUSTOMER, _CATEGORY, boost.alias("boost")
        )
        return cls(price_counts, boosts, most_frequent)

    def with_prediction(self, orders: DataFrame, name: str) -> DataFrame:
        """Add the highest-scoring category as column ``name``.

        Categories the customer never bought have no boost, so the only candidates are the price bin's top category
        and the customer's past categories. These are scored once per customer and bin rather than once per order.
        """
        binned = orders.select("*", _price_bin())
        keys = [_CUSTOMER, "price_bin"]
        candidates = binned.groupBy(*keys).count().join(self.customer_boosts, _CUSTOMER)
        candidates = self.price_counts.attach(candidates, "inner")
        history_lookup = _build_best_category_lookup(
            candidates,
            keys,
            F.col("orders") * F.col("boost"),
            F.max("count"),
            "by_habit",
        )
        price_lookup = _build_best_category_lookup(
            self.price_counts.table,
            ["price_bin"],
            F.col("orders"),
            F.sum("orders"),
            "by_price",
        )
        prediction = F.coalesce(
            F.when(
                F.col("by_habit_score") > F.col("by_price_score"), F.col("by_habit")
            ),
            "by_price",
            F.lit(self.most_frequent).cast("string"),
        )
        return history_lookup.attach(price_lookup.attach(binned)).select(
            *orders.columns, prediction.alias(name)
        )


def _estimate_loyalty(purchase_counts: DataFrame, chance_agreement: float) -> float:
    """Estimate the chance-corrected rate, from 0 to 1, at which two orders by one customer share a category.

    This is the method-of-moments estimate of the Dirichlet-multinomial correlation. It sets the weight of purchase
    history and is 0 when that history is uninformative. Customers are weighted equally, regardless of order count.
    """
    count = F.col("count").cast("double")
    pair_agreement = F.try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    mean_agreement = (
        purchase_counts.groupBy(_CUSTOMER)
        .agg(pair_agreement.alias("same"))
        .agg(F.avg("same"))
        .first()[0]
    )
    if mean_agreement is None or chance_agreement >= 1:
        return 0.0
    return round(
        min(
            max((mean_agreement - chance_agreement) / (1 - chance_agreement), 0.0),
            _MAX_LOYALTY,
        ),
        6,
    )
