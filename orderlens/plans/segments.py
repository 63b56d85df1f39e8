"""RFM (recency, frequency, monetary value) and customer segmentation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import rfm, segments
from orderlens.plans.inputs import fact_view
from orderlens.settings import SegmentSettings

_DEFAULTS = SegmentSettings()


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value for each customer."""
    return rfm.customer_rfm(fact_view(spark, data_dir, contents=False))


def rfm_scaled(
    spark: SparkSession, data_dir: str, settings: SegmentSettings = _DEFAULTS
) -> DataFrame:
    """Winsorize monetary value and scale the RFM features for clustering."""
    return rfm.rfm_scaled(fact_view(spark, data_dir, contents=False), settings)


def segment_profile(
    spark: SparkSession, data_dir: str, settings: SegmentSettings = _DEFAULTS
) -> DataFrame:
    """Return the size, feature means and revenue share of each k-means segment."""
    assignments_df = segments.kmeans_segments(
        rfm_scaled(spark, data_dir, settings), settings
    )
    return segments.segment_profile(assignments_df, ["cluster"])


def rfm_tier_profile(
    spark: SparkSession, data_dir: str, settings: SegmentSettings = _DEFAULTS
) -> DataFrame:
    """Profile median-split RFM tiers as an interpretable baseline for the k-means segments."""
    return segments.median_tiers(rfm_scaled(spark, data_dir, settings))


def reproducible_segments(
    spark: SparkSession, data_dir: str, settings: SegmentSettings = _DEFAULTS
) -> DataFrame:
    """Cluster customers with a fixed initialization, reproducible across runs and node counts."""
    scaled_df = rfm_scaled(spark, data_dir, settings)
    assignments_df, _ = segments.deterministic_segments(scaled_df, settings.clusters)
    return assignments_df


def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: SegmentSettings = _DEFAULTS,
    counts: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Return the lowest clustering cost for each cluster count, to validate the choice of k."""
    return segments.segment_count_sweep(
        rfm_scaled(spark, data_dir, settings), counts, settings
    )
