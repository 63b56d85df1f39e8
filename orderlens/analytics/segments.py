"""Customer segmentation on scaled RFM features: training, profiling, persistence and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.analytics.rfm import RFM_COLUMNS, SCALED, RfmScaler
from orderlens.analytics.selection import days_before, latest_purchase
from orderlens.functions.numbers import constant, safe_ratio
from orderlens.operators.kmeans import Points, assign_nearest
from orderlens.operators.ordering import with_position
from orderlens.operators.preprocessing import Scaling
from orderlens.schema import PURCHASE_TS_COL
from orderlens.session import create_local_df
from orderlens.settings import SegmentSettings

FEATURES = tuple(SCALED.values())


def _relabel(df: DataFrame, cluster_col: str, labels: Sequence[int]) -> DataFrame:
    return df.withColumn(
        cluster_col, F.get(constant(list(labels), "array<int>"), cluster_col)
    )


def kmeans_segments(
    scaled_df: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Assign each customer a `cluster` using the lowest-cost of several k-means restarts.

    Cluster 0 has the highest mean spend.
    """
    with Points.of(scaled_df, FEATURES) as points:
        best_by_k = points.best_clusterings(
            [settings.clusters], settings.restarts, settings.seed
        )
    centroids = next(
        (clustering.centres for clustering in best_by_k.values()), np.empty(0)
    )
    labelled_df = assign_nearest(scaled_df, FEATURES, centroids, "cluster")
    ranking = labelled_df.groupBy("cluster").agg(
        -F.avg("monetary_value"), F.min("customer_id")
    )
    ids_by_spend = [
        cluster for cluster, *_ in sorted(ranking.collect(), key=lambda row: row[1:])
    ]
    relabelled_df = _relabel(labelled_df, "cluster", np.argsort(ids_by_spend).tolist())
    return relabelled_df.select(*RFM_COLUMNS, "cluster")


def segment_count_sweep(
    scaled_df: DataFrame,
    k_values: Sequence[int],
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return the cost and min/max cluster size of the best clustering for each feasible k."""
    with Points.of(scaled_df, FEATURES) as points:
        best_by_k = points.best_clusterings(
            [1, *k_values], settings.restarts, settings.seed
        )
    rows = [
        (
            k,
            points.count,
            best_by_k[1].cost,
            best.cost,
            int(best.sizes.min()),
            int(best.sizes.max()),
        )
        for k, best in sorted(best_by_k.items())
        if k in k_values
    ]
    schema = """k int, customers bigint, total_cost double, cost double, smallest_cluster bigint,
        largest_cluster bigint"""
    return create_local_df(scaled_df.sparkSession, rows, schema)


def deterministic_segments(
    scaled_df: DataFrame, num_clusters: int, iterations: int = 30
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Run deterministic k-means, initialized from equal-sized buckets of descending spend.

    Returns each customer's `cluster` and the centroid of every non-empty cluster.
    """
    ranked_df, row_count = with_position(
        scaled_df, [F.desc("monetary_value"), "customer_id"]
    )
    initial_cluster = F.expr(
        f"CAST({num_clusters} * position DIV {max(row_count, 1)} AS INT)"
    )
    with Points.of(ranked_df, FEATURES) as points:
        initial_centroids = points.group_means(ranked_df, initial_cluster)
        if row_count < num_clusters:
            cluster_ids = [
                num_clusters * position // row_count for position in range(row_count)
            ]
            assignments = ranked_df.select(
                "customer_id", initial_cluster.alias("cluster")
            )
            return assignments, dict(
                zip(cluster_ids, initial_centroids.tolist(), strict=True)
            )
        result = points.iterate(initial_centroids, iterations)
    assignments = assign_nearest(ranked_df, FEATURES, result.centres, "cluster")
    centroids = {
        int(cluster): result.means[cluster].tolist()
        for cluster in np.flatnonzero(result.sizes)
    }
    return assignments.select("customer_id", "cluster"), centroids


def segment_profile(labelled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute size, feature means and revenue share per segment. Assumes few segments."""
    segments = labelled_df.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        *(F.avg(name).alias(f"mean_{name}") for name in SCALED),
        F.sum("monetary_value").alias("spend"),
    )
    share = safe_ratio("spend", F.sum("spend").over(Window.partitionBy()))
    return segments.withColumn("revenue_share", share).drop("spend")


def median_tiers(scaled_df: DataFrame) -> DataFrame:
    """Profile the tiers formed by splitting each feature at its median.

    The scaled features are median-centred, so the sign indicates the side of the split.
    """
    flags = {
        "is_recent": F.col("recency_scaled") <= 0,
        "is_frequent": F.col("frequency_scaled") > 0,
        "is_big_spender": F.col("monetary_scaled") > 0,
    }
    return segment_profile(scaled_df.withColumns(flags), list(flags))


@dataclass(frozen=True)
class SegmentModel:
    """The fitted scaler and cluster centroids used to assign customers to segments."""

    scaler: RfmScaler
    centres: Mapping[int, Sequence[float]]

    SCHEMA = """spend_low double, spend_high double,
        scalings array<struct<feature: string, fill: double, center: double, scale: double>>,
        centres array<struct<cluster: int, point: array<double>>>"""

    def place(self, rfm: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Return each customer's ID and nearest cluster, breaking ties by lowest cluster ID."""
        cluster_ids = sorted(self.centres)
        centroids = np.array([self.centres[cluster] for cluster in cluster_ids])
        assignments = assign_nearest(
            self.scaler.transform(rfm), FEATURES, centroids, output_col
        )
        return _relabel(assignments, output_col, cluster_ids).select(
            "customer_id", output_col
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        scalings = [
            (name, *astuple(scaling)) for name, scaling in self.scaler.scalings.items()
        ]
        row = (
            self.scaler.spend_low,
            self.scaler.spend_high,
            scalings,
            list(self.centres.items()),
        )
        return create_local_df(spark, [row], self.SCHEMA)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> SegmentModel:
        """Deserialize a model from the output of `to_table`."""
        row = model_df.first()
        scalings = {name: Scaling(*params) for name, *params in row.scalings}
        return cls(
            RfmScaler(row.spend_low, row.spend_high, scalings), dict(row.centres)
        )


def as_of_days_ago(df: DataFrame, days: int) -> DataFrame:
    """Filter materialized rows to purchases at least `days` days before the latest purchase."""
    return df.where(F.col(PURCHASE_TS_COL) <= days_before(latest_purchase(df), days))


def segment_migration(
    model: SegmentModel, previous_rfm: DataFrame, current_rfm: DataFrame
) -> DataFrame:
    """Count customers by previous and current segment. New customers have a null `from_cluster`."""
    current_df = model.place(current_rfm, "to_cluster").dropna(subset="to_cluster")
    return (
        current_df.join(
            model.place(previous_rfm, "from_cluster"), "customer_id", "left"
        )
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count("*").alias("customers"))
    )
