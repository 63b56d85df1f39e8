"""k-means finds well-separated clusters, handles degenerate input and is row-order independent."""

import numpy as np
import pytest

from orderlens.operators import kmeans
from orderlens.operators.descent import ConvergenceError
from orderlens.operators.kmeans import Points, assign_nearest
from orderlens.session import create_local_df
from tests import brute_force
from tests.support import collect_sorted_rows

FEATURES = ["x", "y"]


def _create_points_df(spark, points):
    return create_local_df(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )


def _make_blobs() -> np.ndarray:
    rng = np.random.default_rng(4)
    blobs = [centre + rng.normal(size=(150, 2)) for centre in ([0, 0], [9, 0], [0, 9])]
    return np.vstack([*blobs, [[1e6, 0]]])


def test_separates_blobs_and_single_outlier(spark):
    with Points.of(_create_points_df(spark, _make_blobs()), FEATURES) as points:
        best = points.best_clusterings([4], restarts=10, seed=1)[4]
    assert sorted(best.sizes) == [1, 150, 150, 150]
    labels = brute_force.assign_clusters(_make_blobs(), best.centres)
    assert best.cost == pytest.approx(
        brute_force.clustering_cost(_make_blobs(), labels)
    )


def test_all_restarts_converge_on_full_data_and_lowest_cost_is_selected(spark):
    samples = np.random.default_rng(5).random((200, 2))
    with Points.of(_create_points_df(spark, samples), FEATURES) as points:
        converged_runs = points.settle(points.seeds(5, restarts=10, seed=1))
        best = points.best_clusterings([5], restarts=10, seed=1)[5]
    for run in converged_runs:
        labels = brute_force.assign_clusters(samples, run.centres)
        assert np.array_equal(labels, brute_force.assign_clusters(samples, run.means))
        assert run.cost == pytest.approx(brute_force.clustering_cost(samples, labels))
    costs = sorted(run.cost for run in converged_runs)
    assert (
        len(costs) == 10
        and best.cost == pytest.approx(costs[0])
        and costs[0] < costs[-1]
    )


def test_initial_centroids_are_sampled_by_count_then_squared_distance(spark):
    with Points.of(
        _create_points_df(spark, [[0, 0]] * 8 + [[1, 0], [3, 0]]), FEATURES
    ) as points:
        first_x, second_x = points.seeds(2, restarts=1000, seed=1)[:, :, 0].T
    assert (
        np.mean(first_x == 0) == pytest.approx(0.8, abs=0.05)
        and (first_x != second_x).all()
    )
    assert np.mean(second_x[first_x == 0] == 3) == pytest.approx(0.9, abs=0.05)


def test_raises_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with Points.of(
        _create_points_df(spark, _make_blobs()), FEATURES
    ) as points, pytest.raises(ConvergenceError):
        points.settle([_make_blobs()[:3]])


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    with Points.of(
        _create_points_df(spark, [[0, 0]] * 5 + [[0.1, 3]] * 2), FEATURES
    ) as points:
        clusterings = points.best_clusterings([4], restarts=3, seed=1)
    assert {k: sorted(best.sizes) for k, best in clusterings.items()} == {2: [2, 5]}


def test_separates_nearly_identical_points(spark):
    close_points = [[0.01 + step * 1e-7, 0.01] for step in (0, 0, 1, 5)]
    with Points.of(_create_points_df(spark, close_points), FEATURES) as points:
        assert sorted(points.best_clusterings([3], restarts=2, seed=1)[3].sizes) == [
            1,
            1,
            2,
        ]


def test_means_are_independent_of_row_order_and_partitioning(spark):
    results = []
    for direction, num_partitions in ((1, 1), (-1, 7)):
        df = _create_points_df(spark, _make_blobs()[::direction]).repartition(
            num_partitions
        )
        with Points.of(df, FEATURES) as points:
            results.append(points.iterate(_make_blobs()[:3], iterations=3).means)
    assert np.array_equal(*results)


def test_ties_are_broken_by_lowest_centroid_index(spark):
    centroids = np.array([[5.0, 5.0], [1.0, 0.0], [-1.0, 0.0]])
    assert collect_sorted_rows(
        assign_nearest(_create_points_df(spark, [[0, 0]]), FEATURES, centroids, "c"),
        "c",
    ) == [(1,)]
