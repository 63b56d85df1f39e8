"""Evaluation metrics for the out-of-fold predictions of the late-delivery classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.operators import evaluation
from orderlens.session import create_local_df
from orderlens.settings import DelaySettings

_FOLD_METRICS = (
    "roc_auc",
    "avg_precision",
    "precision_at_50",
    "recall_at_50",
    "f1_at_50",
)


@dataclass(frozen=True)
class DelayReport:
    """Evaluation report for out-of-fold scores. The unscored first block is always excluded."""

    scores: DataFrame
    settings: DelaySettings

    def counts(self) -> DataFrame:
        """Return the scored rows as score counts, keeping the `fold` column."""
        scored = self.scores.where(F.col("fold") >= 0)
        return evaluation.labelled_scores(scored, "late", "prob_late", by=["fold"])

    def curves(self, pooled: bool) -> DataFrame:
        """Return ROC and precision-recall curve points for each fold.

        If `pooled` is set, also include the curve over all folds, with a null `fold`.
        """
        counts = self.counts()
        folds = [(fold,) for fold in range(self.settings.folds)]
        if pooled:
            counts = evaluation.with_total_group(counts, "fold")
            folds = [*folds, (None,)]
        groups = create_local_df(self.scores.sparkSession, folds, "fold int")
        return evaluation.curve_points(
            evaluation.include_empty_groups(counts, groups), ["fold"]
        )

    def policies(self) -> DataFrame:
        """Return the never-late baseline and confusion matrices at 0.5 and the best threshold."""
        return evaluation.alert_policies(self.counts(), self.settings.threshold_steps)

    def calibration(self) -> DataFrame:
        """Compare the mean predicted probability with the observed late rate in each score bin.

        `gap` is the amount by which the model overestimates the risk.
        """
        column_mapping = {
            "positives": "late_rows",
            "mean_score": "mean_prob_late",
            "positive_rate": "late_rate",
            "total_positives": "total_late_rows",
        }
        bins = evaluation.calibration(self.counts(), self.settings.threshold_steps)
        return bins.withColumnsRenamed(column_mapping)


def fold_metrics(curves: DataFrame) -> DataFrame:
    """Compute ROC AUC, average precision, and precision, recall and F1 at 0.5 for each fold."""
    metrics = evaluation.quality_at(curves, 0.5, ["fold"])
    renamed = metrics.withColumnsRenamed(
        {name: f"{name}_at_50" for name in evaluation.METRICS}
    )
    return renamed.select("fold", *_FOLD_METRICS)


def with_fold_mean(metrics: DataFrame) -> DataFrame:
    """Cast `fold` to string and add a 'mean' row with the unweighted mean of each metric."""
    means = metrics.rollup("fold").agg(
        *(F.avg(name).alias(name) for name in _FOLD_METRICS)
    )
    return means.withColumn("fold", fill_null(F.col("fold").cast("string"), "mean"))
