"""K-means clustering of owners by item distribution, such as the categories that each customer orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import array_literal
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.top_k import top_k_rows, top_k_with_rank
from tallyhouse.scratch import materialize, materialize_with_metrics

_MAX_ITERATIONS = 200
_ROUNDING_TOLERANCE = 1e-14
_SUM_TOLERANCE = 1e-9


class _Centroids:
    """The mean profile of each segment, computed from weighted profiles with a 1-based ``segment``.

    The same pass computes the fraction of the weight flagged as ``moved``. With few distinct items, the centroids
    are inlined as literals, so computing distances needs no shuffle. Otherwise they are stored in a table and
    joined to the exploded profiles.
    """

    def __init__(self, assigned_df: DataFrame, count: int, few_items: bool):
        masks = [F.col("segment") == k + 1 for k in range(count)] + [F.col("moved")]
        sums = [
            F.sum(F.when(mask, F.col("weight") * F.col("share")).otherwise(0.0))
            for mask in masks
        ]
        item_sums = (
            assigned_df.select("*", F.inline("profile"))
            .groupBy("item")
            .agg(F.array(*sums).alias("sums"))
        )
        self._constant = None
        if few_items:
            rows = sorted(item_sums.collect())
            totals, squares = (
                np.power([row.sums for row in rows], power).sum(axis=0).tolist()
                for power in (1, 2)
            )
            entries = array_literal(
                [row.asDict() for row in rows],
                "struct<item string, sums array<double>>",
            )
            self._constant = F.map_from_entries(entries)
            self._mass = np.array([row.sums[:count] for row in rows])
        else:
            columns = [F.col("sums")[k] for k in range(len(sums))]
            self._table, metrics = materialize_with_metrics(
                item_sums,
                totals=F.array(*map(F.sum, columns)),
                squares=F.array(*[F.sum(column * column) for column in columns]),
            )
            totals, squares = metrics["totals"], metrics["squares"]
            self._mass = np.array(totals[:count])

        # Each profile's shares sum to 1, so summing over all items gives owner counts.
        *sizes, moved_weight = totals
        self.moved_share = moved_weight / sum(sizes)
        self.empty_segments = [k + 1 for k, size in enumerate(sizes) if not size]
        self._scales = [1 / size if size else 0.0 for size in sizes]
        self._norms = [
            square * scale**2 for square, scale in zip(squares, self._scales)
        ]

    def least_moved_share(self, previous: _Centroids) -> float:
        """Return a lower bound on the fraction of weight reassigned since ``previous``, using only the sums."""
        return np.abs(self._mass - previous._mass).sum() / (2 * self._mass.sum())

    def with_distances(self, profiles: DataFrame) -> DataFrame:
        """Add ``distances``: the squared distance from each distinct row's ``profile`` to every centroid."""
        if self._constant is not None:
            entries = F.transform(
                "profile", lambda e: e.withField("sums", self._constant[e["item"]])
            )
            enriched_df = profiles.withColumn("entries", entries)
        else:
            enriched_df = (
                profiles.select("*", F.inline("profile"))
                .join(self._table, "item")
                .groupBy(*profiles.columns)
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("item", "share", "sums"))
                    ).alias("entries")
                )
            )
        distances = [
            f"norm + {norm!r}d - {2 * scale!r}d * aggregate(entries, 0d, (dot, e) -> dot + e.share * e.sums[{k}])"
            for k, (norm, scale) in enumerate(zip(self._norms, self._scales))
        ]
        return enriched_df.select(
            *profiles.columns, F.expr(f"array({', '.join(distances)}) AS distances")
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Set ``segment`` to the nearest centroid and ``gap`` to its squared distance.

        ``moved`` is true if that centroid is strictly closer than the previously assigned one.
        """
        min_dist = F.array_min("distances")
        assignment = {
            "segment": F.array_position("distances", min_dist),
            "gap": min_dist,
            "moved": min_dist < _distance_to_assigned_centroid(),
        }
        return self.with_distances(profiles).withColumns(assignment).drop("distances")


def _distance_to_assigned_centroid() -> Column:
    return F.get("distances", F.col("segment").cast("int") - 1)


def _build_owner_profiles(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return each owner's ``row_count``, sparse ``profile``, squared ``norm`` and a null ``segment``."""
    counts = (
        df.filter(all_not_null(owner_col, item_col))
        .groupBy(owner_col, F.col(item_col).cast("string").alias("item"))
        .count()
    )
    return (
        counts.groupBy(owner_col)
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list(F.struct("item", "count"))).alias("mix"),
        )
        .selectExpr(
            owner_col,
            "row_count",
            "transform(mix, m -> struct(m.item, m.count / row_count AS share)) AS profile",
        )
        .withColumn(
            "norm",
            F.expr("aggregate(profile, 0d, (norm, e) -> norm + e.share * e.share)"),
        )
        .withColumn("segment", F.lit(None).cast("int"))
    )


def _reseed_empty_segments(
    assigned_df: DataFrame, empty_segments: list[int]
) -> DataFrame:
    """Reseed each empty segment with one of the profiles farthest from their assigned centroid."""
    profile_hash = F.xxhash64("profile")
    farthest = (
        top_k_rows(assigned_df, [F.desc("gap"), profile_hash], len(empty_segments))
        .select(profile_hash)
        .collect()
    )
    reassignments = [
        F.when(profile_hash == row[0], segment)
        for row, segment in zip(farthest, empty_segments)
    ]
    return assigned_df.withColumn("segment", F.coalesce(*reassignments, "segment"))


def _run_kmeans(
    profiles: DataFrame, count: int, tolerance: float, few_items: bool
) -> tuple[_Centroids, _Centroids]:
    """Run Lloyd's algorithm. Return the centroids that define the segments, and the means of those segments."""

    def compute_centroids(assigned_df: DataFrame) -> _Centroids:
        return _Centroids(assigned_df, count, few_items)

    seeds = top_k_with_rank(
        profiles, [F.desc("weight"), F.xxhash64("profile")], count
    ).select("profile", "place")
    centroids = compute_centroids(
        profiles.join(seeds, "profile", "left").withColumns(
            {"segment": F.col("place"), "moved": F.lit(False)}
        )
    )
    means = compute_centroids(centroids.assign(profiles))
    for _ in range(_MAX_ITERATIONS):
        if means.empty_segments:
            centroids = compute_centroids(
                _reseed_empty_segments(centroids.assign(profiles), means.empty_segments)
            )
            means = compute_centroids(centroids.assign(profiles))
            continue
        # Counting reassignments requires a second distance computation, so only do it near convergence.
        near_convergence = (
            means.least_moved_share(centroids) <= 2 * tolerance + _SUM_TOLERANCE
        )
        next_means = compute_centroids(
            means.assign(centroids.assign(profiles) if near_convergence else profiles)
        )
        if near_convergence and next_means.moved_share <= tolerance:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(
        f"The segments did not settle within {_MAX_ITERATIONS} iterations."
    )


def segment_by_item_distribution(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    num_segments: int,
    tolerance: float = 0.01,
    few_items: int = 256,
) -> DataFrame:
    """Return each owner's ``row_count``, 1-based ``segment`` and ``distance`` to that segment's mean profile.

    An owner's profile is the fraction of their rows for each item. It is built from counts, so its size is bounded
    by the number of items regardless of the owner's row count. Owners with identical profiles are clustered as one
    weighted point, and the most common profiles seed the centroids. Iteration stops once no segment is empty and
    the fraction of owners closer to another centroid than their own is at most ``tolerance``.
    """
    owners = materialize(_build_owner_profiles(df, owner_col, item_col))
    profiles, metrics = materialize_with_metrics(
        owners.groupBy("profile", "norm", "segment").agg(F.count("*").alias("weight")),
        profiles=F.count("*"),
    )
    if not metrics["profiles"]:
        return owners.select(
            owner_col, "row_count", "segment", F.lit(0.0).alias("distance")
        )

    num_items = profiles.select(F.explode("profile.item")).distinct().count()
    centroids, means = _run_kmeans(
        profiles,
        min(num_segments, metrics["profiles"]),
        tolerance,
        num_items <= few_items,
    )
    distance = F.when(
        _distance_to_assigned_centroid() > _ROUNDING_TOLERANCE,
        F.sqrt(_distance_to_assigned_centroid()),
    ).otherwise(0.0)
    assigned_df = means.with_distances(centroids.assign(owners))
    return assigned_df.select(
        owner_col, "row_count", F.col("segment").cast("int"), distance.alias("distance")
    )
