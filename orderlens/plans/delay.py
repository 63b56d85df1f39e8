"""Late-delivery reports: model features, folds and scores, and carrier risk score evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import delay
from orderlens.analytics.delay_quality import DelayReport, fold_metrics, with_fold_mean
from orderlens.operators import evaluation
from orderlens.plans.inputs import fact_view
from orderlens.session import create_local_df
from orderlens.settings import DelaySettings
from orderlens.sources.tables import CARRIER_QUOTES, ORDERS, read_tables

_DEFAULTS = DelaySettings()


def _build_folds(
    spark: SparkSession, data_dir: str, settings: DelaySettings
) -> delay.ExpandingFolds:
    return delay.ExpandingFolds.of(delay_features(spark, data_dir), settings.folds)


def _quoted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay.carrier_risk_score_counts(
        *read_tables(spark, data_dir, CARRIER_QUOTES, ORDERS)
    )


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with the `late` label and the delay model's eight features."""
    return delay.delay_features(fact_view(spark, data_dir))


def delay_time_folds(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Return the chronological position and validation fold of each delivered order."""
    folds_df = _build_folds(spark, data_dir, settings).rows
    return folds_df.select(
        "position", "order_id", "order_purchase_timestamp", "late", "fold"
    )


def delay_scaled_features(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Impute and standardise the numeric features, fitting on each fold's training rows only."""
    return _build_folds(spark, data_dir, settings).scaled_features()


def delay_one_hot(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """One-hot encode category and state, learning levels from each fold's training rows only."""
    return _build_folds(spark, data_dir, settings).indicators()


def delay_oof_scores(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Predict each delivered order's late probability with a model trained on earlier orders."""
    return delay.out_of_fold_scores(fact_view(spark, data_dir), settings)


def delay_cv_folds(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Return the delay model's cross-validation metrics per fold and averaged across folds."""
    report = DelayReport(delay_oof_scores(spark, data_dir, settings), settings)
    return with_fold_mean(fold_metrics(report.curves(pooled=False)))


def delay_model_confusion(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Return the model's confusion matrices at 0.5, at its best threshold and with no alerts."""
    return DelayReport(delay_oof_scores(spark, data_dir, settings), settings).policies()


def delay_calibration(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Compare out-of-fold probabilities with observed late rates.

    Balanced class weights inflate the predicted probabilities.
    """
    return DelayReport(
        delay_oof_scores(spark, data_dir, settings), settings
    ).calibration()


def delay_feature_drift(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Measure each feature's drift between the training orders and the scored orders."""
    return delay.input_drift(fact_view(spark, data_dir), settings)


def late_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rates by category, state, weekday, hour and promised lead time in days."""
    return delay.late_rate_by_level(delay_features(spark, data_dir))


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Evaluate carrier risk scores at each alert threshold and flag the one with the best F1."""
    return evaluation.threshold_sweep(
        _quoted_risk(spark, data_dir), settings.threshold_steps
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, settings: DelaySettings = _DEFAULTS
) -> DataFrame:
    """Return each carrier's confusion matrices at 0.5, at its best threshold and with no alerts."""
    counts = _quoted_risk(spark, data_dir)
    return evaluation.alert_policies(counts, settings.threshold_steps, by=["carrier"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for carrier risk scores."""
    return evaluation.curve_points(_quoted_risk(spark, data_dir)).select(
        *evaluation.CURVE_COLUMNS
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision of the risk scores, per carrier and overall."""
    overall = create_local_df(spark, [(True, None)], "is_total boolean, carrier string")
    counts = evaluation.with_total_group(_quoted_risk(spark, data_dir), "carrier")
    points = evaluation.curve_points(
        evaluation.include_empty_groups(counts, overall), overall.columns
    )
    return evaluation.ranking_quality(points, overall.columns)
