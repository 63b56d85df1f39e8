"""Test customer segmentation against a single-machine k-means reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from orderlens.analytics.rfm import SCALED
from orderlens.analytics.segments import FEATURES
from orderlens.jobs import segments as jobs
from orderlens.plans import segments as plans
from orderlens.plans.inputs_sql import VALID_ROWS
from orderlens.plans.segments_sql import CUSTOMER_RFM, RFM_SCALED
from orderlens.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import connect_duckdb, collect_sorted_rows


def _query_to_pandas(conn, sql: str) -> pd.DataFrame:
    result = conn.sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


@pytest.fixture(scope="module")
def customers(sample_dir) -> pd.DataFrame:
    """Return scaled RFM features by descending spend, with deterministic k-means labels."""
    pdf = _query_to_pandas(
        connect_duckdb(sample_dir),
        f"{RFM_SCALED} ORDER BY monetary_value DESC, customer_id",
    )
    initial_labels = 4 * np.arange(len(pdf)) // len(pdf)
    labels = brute_force.run_lloyd_iterations(
        pdf[list(FEATURES)].values, initial_labels, 30
    )
    return pdf.assign(fixed_start=labels).set_index("customer_id")


def test_segments_converge_near_best_cost_and_are_ordered_by_spend(
    spark, sample_dir, customers, tmp_path
):
    assignments = jobs.customer_segmentation_job(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    points = customers.loc[assignments["customer_id"], list(FEATURES)].values
    labels = assignments["cluster"].values
    by_cluster = assignments.groupby("cluster")
    assert sorted(assignments["customer_id"]) == sorted(customers.index)
    assert list(by_cluster.groups) == [0, 1, 2, 3]
    assert by_cluster["monetary_value"].mean().is_monotonic_decreasing
    nearest_centroid = brute_force.assign_clusters(
        points, brute_force.cluster_means(points, labels)
    )
    assert np.mean(nearest_centroid == labels) > 0.99
    best_cost = brute_force.best_kmeans_cost(points, 4)
    assert brute_force.clustering_cost(points, labels) < 1.02 * best_cost

    profile = np.array(collect_sorted_rows(plans.segment_profile(spark, sample_dir)))
    spend_shares = (
        by_cluster["monetary_value"].sum() / assignments["monetary_value"].sum()
    )
    expected = np.c_[by_cluster.size(), by_cluster[list(SCALED)].mean(), spend_shares]
    assert profile[:, 1:] == pytest.approx(expected)
    out = OutputFolder(spark, str(tmp_path))
    sizes = out.read("cluster_sizes", "csv", "cluster int, customers int")
    assert dict(sizes.collect()) == by_cluster.size().to_dict()


def test_sweep_is_near_best_cost_for_every_k(spark, sample_dir, customers):
    points = customers[list(FEATURES)].values
    sweep = plans.segment_count_sweep(spark, sample_dir).toPandas().sort_values("k")
    assert sweep["k"].tolist() == list(range(2, 9))
    assert sweep["cost"].is_monotonic_decreasing
    for row in sweep.itertuples():
        assert row.total_cost == pytest.approx(points.var(axis=0).sum() * len(points))
        assert row.cost == pytest.approx(
            brute_force.best_kmeans_cost(points, row.k), rel=0.1
        )
        assert 1 <= row.smallest_cluster <= row.customers / row.k <= row.largest_cluster


def test_deterministic_segments_match_lloyd_reference(spark, sample_dir, customers):
    actual = dict(plans.reproducible_segments(spark, sample_dir).collect())
    assert actual == customers["fixed_start"].to_dict()


def test_migration_assigns_past_and_current_segments_with_same_model(
    spark, sample_dir, customers
):
    conn = connect_duckdb(sample_dir)
    current_rfm = _query_to_pandas(conn, CUSTOMER_RFM).set_index("customer_id")
    latest_purchase_sql = (
        f"(WITH {VALID_ROWS} SELECT max(order_purchase_timestamp) FROM valid)"
    )
    conn.sql(
        f"""
        CREATE TABLE earlier AS
        FROM shop_orders WHERE order_purchase_timestamp <= {latest_purchase_sql} - INTERVAL 90 DAYS"""
    )
    conn.sql("CREATE OR REPLACE VIEW shop_orders AS FROM earlier")
    past_rfm = _query_to_pandas(conn, CUSTOMER_RFM).set_index("customer_id")

    quartiles = customers[list(SCALED)].quantile([0.25, 0.5, 0.75]).values
    iqr = np.where(quartiles[2] > quartiles[0], quartiles[2] - quartiles[0], 1)
    centroids = brute_force.cluster_means(
        customers[list(FEATURES)].values, customers["fixed_start"]
    )

    def assign_segments(rfm: pd.DataFrame) -> dict[int, int]:
        spend = rfm["monetary_value"].clip(
            *current_rfm["monetary_value"].quantile([0.01, 0.99])
        )
        points = (
            rfm.assign(monetary_value=spend)[list(SCALED)].values - quartiles[1]
        ) / iqr
        cluster_ids = np.unique(customers["fixed_start"])
        return dict(
            zip(rfm.index, cluster_ids[brute_force.assign_clusters(points, centroids)])
        )

    past_segments = assign_segments(past_rfm)
    expected = Counter(
        (past_segments.get(customer), to_segment)
        for customer, to_segment in assign_segments(current_rfm).items()
    )
    actual = jobs.segment_migration(spark, sample_dir).collect()
    assert {
        (from_segment, to_segment): count for from_segment, to_segment, count in actual
    } == expected


def test_segmentation_with_only_three_customers(spark, seven_orders_dir):
    assert collect_sorted_rows(
        plans.reproducible_segments(spark, seven_orders_dir)
    ) == [(1, 0), (2, 1), (3, 2)]
    assert collect_sorted_rows(
        plans.segment_profile(spark, seven_orders_dir), "cluster"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        plans.segment_count_sweep(spark, seven_orders_dir), "k"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(
    "report",
    [jobs.customer_segmentation_job, jobs.segment_migration, plans.segment_count_sweep],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
