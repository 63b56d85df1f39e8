"""Batched k-means that shares each data scan across all restarts and all values of k.

MLlib fits one restart at a time, so ten restarts of thirty iterations scan the data three hundred
times. Here a single grouped aggregation samples the next k-means++ centre, or runs one Lloyd
iteration, for all restarts. Only the centres and their statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant
from orderlens.operators.descent import ConvergenceError
from orderlens.session import cached

MAX_ITERATIONS = 1000
# A run has converged when no centre would move by more than this fraction of its cluster's radius.
TOLERANCE = 0.005
# Over-relaxation factor for the step towards the cluster mean. Below 2 it still lowers the cost.
_OVERSHOOT = 1.95


@dataclass(frozen=True)
class Clustering:
    """The result of assigning every point to the nearest of `centres`."""

    centres: np.ndarray
    means: np.ndarray
    """Each cluster's mean; an empty cluster keeps its centre."""
    sizes: np.ndarray
    costs: np.ndarray
    """Each cluster's sum of squared distances to its mean."""

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def cost(self) -> float:
        """The total within-cluster sum of squares."""
        return float(self.costs.sum())


def _with_nearest_centre(
    df: DataFrame, features: Sequence[str], centres_by_run: Sequence[np.ndarray]
) -> DataFrame:
    """Return one row per point and `_run`, with the nearest `_centre` and squared `_distance`."""
    centre_ids = range(max(map(len, centres_by_run)))
    dimensions = range(len(features))
    records = [
        {
            "_run": run_id,
            **{f"_c{j}_{i}": value for (j, i), value in np.ndenumerate(centres)},
        }
        for run_id, centres in enumerate(centres_by_run)
    ]
    fields = ", ".join(f"_c{j}_{i}: double" for j in centre_ids for i in dimensions)
    distance_exprs = [
        " + ".join(
            f"(`{x}` - _c{j}_{i}) * (`{x}` - _c{j}_{i})" for i, x in enumerate(features)
        )
        + f" AS _d{j}"
        for j in centre_ids
    ]
    min_distance_expr = (
        f"least(NULL, {', '.join(f'_d{j}' for j in centre_ids)}) AS _distance"
    )
    when_clauses = " ".join(f"WHEN _d{j} THEN {j}" for j in centre_ids)
    return (
        df.select(
            "*", F.inline(constant(records, f"array<struct<_run: int, {fields}>>"))
        )
        .selectExpr("*", *distance_exprs)
        .selectExpr("*", min_distance_expr)
        .selectExpr("*", f"CASE _distance {when_clauses} END AS _centre")
    )


def assign_nearest(
    df: DataFrame, features: Sequence[str], centres: np.ndarray, name: str
) -> DataFrame:
    """Add the index of the nearest centre (lowest on ties), or null if there are no centres."""
    if not len(centres):
        return df.withColumn(name, F.lit(None).cast("int"))
    return _with_nearest_centre(df, features, [centres]).select(
        *df.columns, F.col("_centre").alias(name)
    )


class Points:
    """A table's distinct points, each with its `count`, cached for repeated scans.

    Coordinates are summed as fixed-point integers. These sums are exact, so the means and the
    resulting clusters do not depend on row order or on the number of executors.
    """

    def __init__(self, counts_df: DataFrame, features: Sequence[str]) -> None:
        self.rows = counts_df
        self.features = list(features)
        count = F.col("count")
        magnitude = count * sum(F.ceil(F.abs(name)) for name in features)
        self.distinct, self.count, sum_bound = counts_df.agg(
            F.count("*"), F.coalesce(F.sum(count), F.lit(0)), F.sum(magnitude)
        ).first()
        self._unit = 2.0 ** ((sum_bound or 1).bit_length() - 62)
        fixed_point_cols = [
            F.rint(F.col(name) / self._unit).cast("long") for name in features
        ]
        self._sums = [
            F.sum(count),
            *(F.sum(count * column) for column in fixed_point_cols),
        ]

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame, features: Sequence[str]) -> Iterator[Points]:
        """Yield the distinct points of `df`, cached for the duration of the `with` block."""
        with cached(df.groupBy(*features).count()) as counts_df:
            yield cls(counts_df, features)

    def group_means(self, df: DataFrame, group: Column) -> np.ndarray:
        """Return each group's mean point, sorted by group. `df` must hold the same points."""
        sums_df = df.withColumn("count", F.lit(1)).groupBy(group).agg(*self._sums)
        return np.array(
            [self._mean(sums, size) for _, size, *sums in sorted(sums_df.collect())]
        )

    def assign(self, centres_by_run: Sequence[np.ndarray]) -> list[Clustering]:
        """Assign the points to the nearest centre of each run in a single pass."""
        clusters = _with_nearest_centre(
            self.rows, self.features, centres_by_run
        ).groupBy("_run", "_centre")
        totals_df = clusters.agg(F.expr("sum(count * _distance)"), *self._sums)
        clusterings = [
            Clustering(
                centres,
                centres.copy(),
                np.zeros(len(centres), dtype=int),
                np.zeros(len(centres)),
            )
            for centres in centres_by_run
        ]
        for run_id, centre_id, squared_distance_sum, size, *sums in totals_df.collect():
            clustering = clusterings[run_id]
            clustering.means[centre_id], clustering.sizes[centre_id] = (
                self._mean(sums, size),
                size,
            )
            squared_shift = np.square(
                clustering.means[centre_id] - clustering.centres[centre_id]
            ).sum()
            clustering.costs[centre_id] = max(
                0.0, squared_distance_sum - size * squared_shift
            )
        return clusterings

    def iterate(self, centres: np.ndarray, iterations: int) -> Clustering:
        """Run up to `iterations` standard Lloyd iterations, stopping once no centre changes."""
        for _ in range(iterations):
            (clustering,) = self.assign([centres])
            if np.array_equal(clustering.means, centres):
                break
            centres = clustering.means
        return clustering

    def seeds(self, k: int, restarts: int, seed: int) -> np.ndarray:
        """Sample `k` distinct centres per restart with k-means++. Requires `k` distinct points.

        Weighted sampling uses exponential keys: each point gets a hash-derived exponential
        variate whose rate is its count times its squared distance to the nearest chosen centre.
        Taking the smallest key selects a point with probability proportional to that rate.
        """
        centres = np.empty((restarts, 0, len(self.features)))
        point = F.array(*self.features)
        for step in range(k):
            current_centres = (
                centres if step else np.zeros((restarts, 1, len(self.features)))
            )
            rate = F.col("count") * (F.col("_distance") if step else 1)
            uniform = F.xxhash64(F.lit(f"{seed}:{step}"), "_run", point) / 2.0**64 + 0.5
            sampled_point = F.min_by(point, F.try_divide(-F.log(uniform), rate))
            samples_df = (
                _with_nearest_centre(self.rows, self.features, current_centres)
                .groupBy("_run")
                .agg(sampled_point)
            )
            centres = np.hstack(
                [centres, [[sample] for _, sample in sorted(samples_df.collect())]]
            )
        return centres

    def settle(self, initial_centres: Sequence[np.ndarray]) -> list[Clustering]:
        """Iterate all runs in shared passes until each converges with no empty cluster."""
        clusterings = self.assign(initial_centres)
        previous_centres = list(initial_centres)
        for _ in range(MAX_ITERATIONS):
            active_run_ids = [
                run_id
                for run_id, run in enumerate(clusterings)
                if not self._has_settled(run)
            ]
            if not active_run_ids:
                return clusterings
            updated = self.assign(
                [
                    self._next_centres(clusterings[i], previous_centres[i])
                    for i in active_run_ids
                ]
            )
            for run_id, clustering in zip(active_run_ids, updated, strict=True):
                previous_centres[run_id], clusterings[run_id] = (
                    clusterings[run_id].centres,
                    clustering,
                )
        raise ConvergenceError(f"k-means needs more than {MAX_ITERATIONS} iterations.")

    def best_clusterings(
        self, k_values: Sequence[int], restarts: int, seed: int
    ) -> dict[int, Clustering]:
        """For each k, run all restarts to convergence on all points and return the lowest-cost one.

        Each k is capped at the number of distinct points. The cost never increases
        with k.
        """
        if not self.count:
            return {}
        k_values = sorted({min(k, self.distinct) for k in k_values})
        initial_centres = self.seeds(k_values[-1], restarts, seed)
        clusterings = self.settle(
            [centres[:k] for k in k_values for centres in initial_centres]
        )
        best_by_k = {
            k: min((c for c in clusterings if c.k == k), key=lambda c: c.cost)
            for k in k_values
        }
        for previous_k, k in pairwise(k_values):
            if best_by_k[k].cost > best_by_k[previous_k].cost:
                (best_by_k[k],) = self.settle(
                    [np.resize(best_by_k[previous_k].means, (k, len(self.features)))]
                )
        return best_by_k

    def _mean(self, sums: Sequence[int], size: int) -> list[float]:
        return [total / size * self._unit for total in sums]

    def _has_settled(self, clustering: Clustering) -> bool:
        if not clustering.sizes.all():
            return False
        shifts = np.linalg.norm(clustering.means - clustering.centres, axis=1)
        radii = np.sqrt(clustering.costs / clustering.sizes)
        return bool(np.all(shifts <= TOLERANCE * radii + self._unit))

    def _next_centres(
        self, clustering: Clustering, previous_centres: np.ndarray
    ) -> np.ndarray:
        """Move centres to their means, over-relaxing those that keep direction to save passes.

        If a cluster is empty, reinitialise it at the point farthest from any non-empty centre.
        """
        centres = clustering.means.copy()
        is_non_empty = clustering.sizes > 0
        if is_non_empty.all():
            shifts = centres - clustering.centres
            keeps_direction = (shifts * (clustering.centres - previous_centres)).sum(
                axis=1
            ) > 0
            centres[keeps_direction] += (_OVERSHOOT - 1) * shifts[keeps_direction]
        else:
            nearest_df = _with_nearest_centre(
                self.rows, self.features, [centres[is_non_empty]]
            )
            farthest_df = nearest_df.orderBy(
                F.desc("_distance"), *self.features
            ).select(*self.features)
            centres[is_non_empty.argmin()] = farthest_df.first()
        return centres
