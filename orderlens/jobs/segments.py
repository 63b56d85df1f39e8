"""Publish customer segments, segment migration, and customer tables for marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import rfm, scorecards, segments
from orderlens.analytics.kpis import SalesTotals
from orderlens.analytics.repeat_purchase import repeat_probabilities
from orderlens.functions.numbers import safe_ratio
from orderlens.operators import evaluation
from orderlens.plans.inputs import fact_view, valid_rows
from orderlens.session import (
    run_in_parallel,
    materialize_summary,
    materialize,
    scratch_scope,
)
from orderlens.settings import MiningSettings, RepeatPurchaseSettings, SegmentSettings
from orderlens.sources.outputs import OutputFolder

_MODEL_PATH = "models/segments"


def save_model(model: segments.SegmentModel, out: OutputFolder) -> None:
    """Save the clipping bounds, scaling parameters and cluster centroids as JSON."""
    out.write(_MODEL_PATH, model.to_table(out.spark), "json")


def load_model(out: OutputFolder) -> segments.SegmentModel:
    """Load the model that `save_model` wrote to the output folder."""
    return segments.SegmentModel.from_table(
        out.read(_MODEL_PATH, "json", segments.SegmentModel.SCHEMA)
    )


@scratch_scope()
def run(
    fact: DataFrame,
    out: OutputFolder,
    settings: SegmentSettings = SegmentSettings(),
    totals: SalesTotals | None = None,
) -> DataFrame:
    """Write cluster assignments, profiles, sizes and revenue shares; return the assignments."""
    assignments = segments.kmeans_segments(
        rfm.rfm_scaled(fact, settings, totals), settings
    )
    profile, stored_assignments = run_in_parallel(
        out.spark,
        lambda: materialize_summary(
            segments.segment_profile(assignments, ["cluster"])
        ).coalesce(1),
        lambda: out.store("customers_with_cluster", assignments, "csv"),
    )
    sorted_by_cluster = profile.sortWithinPartitions("cluster")
    sorted_by_revenue = profile.sortWithinPartitions(F.desc("revenue_share"), "cluster")
    mean_cols = [F.col(f"mean_{name}").alias(name) for name in rfm.SCALED]
    out.publish(
        {
            "cluster_profile": sorted_by_cluster.select("cluster", *mean_cols),
            "cluster_sizes": sorted_by_cluster.select("cluster", "customers"),
            "cluster_revenue_share": sorted_by_revenue.select(
                "cluster", "revenue_share"
            ),
        }
    )
    return stored_assignments


def customer_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Run segmentation on the shop tables and return each customer's features and segment."""
    fact = fact_view(spark, data_dir, contents=False)
    return run(fact, OutputFolder.at(spark, output_dir), settings)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SegmentSettings = SegmentSettings(),
    days: int = 90,
) -> DataFrame:
    """Fit and save a segment model, then count segment transitions over the last `days` days."""
    out = OutputFolder.at(spark, output_dir)
    orders = materialize(
        valid_rows(spark, data_dir, contents=False).select(*rfm.REQUIRED_COLUMNS)
    )
    current_rfm, previous_rfm = run_in_parallel(
        spark,
        lambda: rfm.customer_rfm(orders),
        lambda: rfm.customer_rfm(segments.as_of_days_ago(orders, days)),
    )
    scaler = rfm.RfmScaler.fit(current_rfm, settings)
    _, centroids = segments.deterministic_segments(
        scaler.points(current_rfm), settings.clusters
    )
    save_model(segments.SegmentModel(scaler, centroids), out)
    return segments.segment_migration(load_model(out), previous_rfm, current_rfm)


def customer_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Write and return one row per customer with RFM, cohort, ABC class and delivery metrics."""
    overview = scorecards.customer_overview(
        valid_rows(spark, data_dir), settings.abc_cuts
    )
    return OutputFolder.at(spark, output_dir).store("customer_overview", overview)


@scratch_scope()
def repeat_purchase_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RepeatPurchaseSettings = RepeatPurchaseSettings(),
) -> DataFrame:
    """Write and return each customer's near-term repeat purchase probability.

    Also writes `repeat_purchase_metrics`, which evaluates the model on the last (holdout) period.
    """
    out = OutputFolder.at(spark, output_dir)
    fact = fact_view(spark, data_dir, contents=False)
    scores = out.store("repeat_purchase_scores", repeat_probabilities(fact, settings))
    holdout = evaluation.labelled_scores(scores, "holdout_label", "holdout_prob")
    metrics = evaluation.ranking_quality(evaluation.curve_points(holdout))
    repeat_share = safe_ratio("positives", "scored_rows")
    out.write(
        "repeat_purchase_metrics",
        metrics.withColumn("repeat_share", repeat_share),
        "csv",
    )
    return scores
