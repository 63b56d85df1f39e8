"""Cross-validate the late-delivery model, save it, and score open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics.delay import (
    DelayModel,
    delay_features,
    out_of_fold_scores,
    materialize_source_columns,
)
from orderlens.analytics.delay_quality import DelayReport, fold_metrics, with_fold_mean
from orderlens.analytics.selection import open_orders
from orderlens.operators.evaluation import CURVE_COLUMNS
from orderlens.plans.inputs import fact_view
from orderlens.schema import PURCHASE_TS_COL
from orderlens.session import (
    run_in_parallel,
    materialize_summary,
    materialize,
    scratch_scope,
)
from orderlens.settings import DelaySettings
from orderlens.sources.outputs import OutputFolder

_MODEL_PATH = "models/late_delivery"


def has_model(out: OutputFolder) -> bool:
    """Check whether the output folder contains a fully written delay model."""
    return out.is_complete(_MODEL_PATH, "json")


def save_model(model: DelayModel, out: OutputFolder) -> DataFrame:
    """Save weights, fill values, scales and levels as JSON, and return the saved terms."""
    return out.store(_MODEL_PATH, model.terms, "json")


def load_model(out: OutputFolder) -> DelayModel:
    """Load the model written by `save_model`."""
    return DelayModel(out.read(_MODEL_PATH, "json", DelayModel.SCHEMA))


def _write_curves(report: DelayReport, out: OutputFolder) -> DataFrame:
    """Write the pooled ROC/PR curves; return per-fold metrics and a pooled row with null `fold`."""
    curves = report.curves(pooled=True)
    has_rows = F.col("positives") + F.col("negatives") > 0
    pooled_curves = curves.where(F.isnull("fold") & has_rows).select(*CURVE_COLUMNS)
    cv_metrics, _ = run_in_parallel(
        out.spark,
        lambda: materialize_summary(fold_metrics(curves)),
        lambda: out.write("charts/roc_pr_curves", pooled_curves, "csv"),
    )
    return cv_metrics.coalesce(1)


@scratch_scope()
def run(
    fact: DataFrame, out: OutputFolder, settings: DelaySettings = DelaySettings()
) -> DataFrame:
    """Write out-of-fold predictions, metrics, curves and confusion matrices; return `metrics`."""
    scores = materialize(out_of_fold_scores(fact, settings).drop("position"))
    report = DelayReport(scores, settings)
    prediction_cols = ["order_id", "month", "prob_late", "fold"]
    cv_metrics, policies, (order_count, late_rate), _ = run_in_parallel(
        out.spark,
        lambda: _write_curves(report, out),
        lambda: materialize_summary(report.policies()),
        scores.agg(F.count("*"), F.avg("late")).first,
        lambda: out.write("predictions_oof", scores.select(prediction_cols), "csv"),
    )
    pooled_metrics = cv_metrics.where(F.isnull("fold")).select(
        F.lit(order_count).cast("long").alias("orders"),
        F.lit(late_rate).cast("double").alias("late_rate"),
        "roc_auc",
        "avg_precision",
        F.lit(policies.where(F.col("policy") == "best").first().threshold).alias(
            "best_thr"
        ),
    )
    per_fold_metrics = cv_metrics.where(F.isnotnull("fold"))
    out.publish(
        {
            "metrics": pooled_metrics,
            "cv_folds": per_fold_metrics.sortWithinPartitions("fold"),
            "cv_mean": with_fold_mean(per_fold_metrics).where(F.col("fold") == "mean"),
            "confusion_matrices": policies.coalesce(1),
        }
    )
    return out.read("metrics", "csv", pooled_metrics.schema)


def delay_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DelaySettings = DelaySettings(),
) -> DataFrame:
    """Cross-validate the delay model on the shop tables and return pooled out-of-fold metrics."""
    return run(fact_view(spark, data_dir), OutputFolder.at(spark, output_dir), settings)


@scratch_scope()
def delay_model_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DelaySettings = DelaySettings(),
) -> DataFrame:
    """Fit the model on all delivered orders, save it, and return its terms for inspection."""
    model = DelayModel.fit(delay_features(fact_view(spark, data_dir)), settings)
    terms = save_model(model, OutputFolder.at(spark, output_dir))
    return terms.select("term", "fill_value", "center", "scale", "weight")


@scratch_scope()
def open_order_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DelaySettings = DelaySettings(),
) -> DataFrame:
    """Fit and save the model, then score open orders so logistics can act before they are late."""
    out = OutputFolder.at(spark, output_dir)
    fact = materialize_source_columns(fact_view(spark, data_dir))
    save_model(DelayModel.fit(delay_features(fact), settings), out)
    scores = load_model(out).score(
        open_orders(fact), ["order_id", PURCHASE_TS_COL, "customer_state"]
    )
    return out.store("open_order_risk", scores)
