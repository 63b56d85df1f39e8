"""Binary classifier evaluation: thresholds, confusion matrices, curves and ranking metrics.

All metrics derive from a counts DataFrame with the columns `score`, `positives` and `negatives`,
plus any grouping columns in `by`. A score may occur in several rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, clip, fill_null, safe_ratio
from orderlens.operators.ordering import running_totals

OUTCOMES = ("tn", "fp", "fn", "tp")
METRICS = ("precision", "recall", "f1")
CURVE_COLUMNS = ("score", "tp", "fp", "fpr", "recall", "precision")
_CLASSES = ("positives", "negatives")


def labelled_scores(
    df: DataFrame, label_column: str, score_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert 0/1 labels and scores to counts, dropping rows with a null or NaN score."""
    return df.where(F.isnotnull(score_column) & ~F.isnan(score_column)).select(
        *by,
        F.col(score_column).alias("score"),
        F.col(label_column).cast("long").alias("positives"),
        (1 - F.col(label_column)).cast("long").alias("negatives"),
    )


def with_total_group(counts: DataFrame, group_column: str) -> DataFrame:
    """Duplicate every row into a grand total group, flagged by `is_total`."""
    duplicated = counts.withColumn("is_total", F.explode(F.lit([False, True])))
    return duplicated.withColumn(
        group_column, F.when(~F.col("is_total"), F.col(group_column))
    )


def include_empty_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add zero-count rows so that `groups` appear in the results even without scored rows."""
    zero_counts = {"score": F.lit(0.0), "positives": F.lit(0), "negatives": F.lit(0)}
    return counts.unionByName(groups.withColumns(zero_counts), allowMissingColumns=True)


def _sum_class_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _CLASSES))


def _confusion_aggregates(predicted_positive: Column) -> list[Column]:
    cases = {
        "tn": (~predicted_positive, "negatives"),
        "fp": (predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
        "tp": (predicted_positive, "positives"),
    }
    return [
        fill_null(F.sum(F.when(condition, F.col(count_column))), 0).alias(name)
        for name, (condition, count_column) in cases.items()
    ]


def classification_metrics(outcomes: DataFrame) -> DataFrame:
    """Add precision, recall and f1 to counts of tn, fp, fn and tp; 0/0 gives 0."""
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    ratios = {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }
    return outcomes.withColumns(
        {name: fill_null(ratio, 0.0) for name, ratio in ratios.items()}
    )


def confusion_matrix(
    counts: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and metrics, predicting positive for scores >= `threshold`."""
    outcomes = counts.groupBy(*by).agg(
        *_confusion_aggregates(F.col("score") >= threshold)
    )
    return classification_metrics(outcomes)


def _threshold_bucket(steps: int) -> Column:
    """Return the highest step with `step / steps` <= score, correcting for floating-point error."""
    score = clip(F.col("score"), 0.0, 1.0)
    nearest_step = F.floor(score * steps + 0.5)
    return nearest_step - (score < nearest_step / steps).cast("int")


def threshold_sweep(
    counts: DataFrame, steps: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and metrics at each threshold `step / steps`, excluding 0 and 1.

    `is_best` flags each group's highest f1, with ties going to the lowest threshold. Counts are
    pre-aggregated into buckets between thresholds, so the sweep processes `steps` rows per group.
    """
    if not by:
        counts = include_empty_groups(
            counts, counts.sparkSession.range(1, numPartitions=1).select()
        )
    bucket_counts = _sum_class_counts(
        counts, *by, _threshold_bucket(steps).alias("band")
    )
    outcomes = (
        (bucket_counts.repartition(*by) if by else bucket_counts.coalesce(1))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))))
        .groupBy(*by, "step")
        .agg(
            (F.col("step") / steps).alias("threshold"),
            *_confusion_aggregates(F.col("band") >= F.col("step")),
        )
    )
    f1_window = Window.partitionBy(*by).orderBy(F.desc("f1"), "step")
    is_best = F.row_number().over(f1_window) == 1
    return classification_metrics(outcomes).withColumn("is_best", is_best)


def alert_policies(
    counts: DataFrame, steps: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Compare never alerting ('never_late'), alerting at 0.5 ('at_50') and at max f1 ('best')."""
    if steps % 2:
        raise ValueError(
            "The number of threshold steps must be even, so that 0.5 is among them."
        )

    def build_policy(
        name: str, condition: Column, threshold: Column, *outcomes: Column
    ) -> Column:
        fields = (
            value.alias(field) for field, value in zip(OUTCOMES, outcomes, strict=True)
        )
        row = F.struct(
            F.lit(name).alias("policy"), threshold.alias("threshold"), *fields
        )
        return F.when(condition, row)

    tn, fp, fn, tp = map(F.col, OUTCOMES)
    threshold = F.col("threshold")
    is_best = F.col("is_best")
    zero = F.lit(0).cast("long")
    policies = F.array(
        build_policy(
            "never_late",
            is_best,
            F.lit(None).cast("double"),
            tn + fp,
            zero,
            fn + tp,
            zero,
        ),
        build_policy("at_50", threshold == 0.5, threshold, tn, fp, fn, tp),
        build_policy("best", is_best, threshold, tn, fp, fn, tp),
    )
    sweep = threshold_sweep(counts, steps, by)
    return classification_metrics(
        sweep.select(*by, F.inline(F.array_compact(policies)))
    )


def calibration(counts: DataFrame, bands: int = 20) -> DataFrame:
    """Compute row count, mean score and positive rate in `bands` equal-width probability bands.

    The last band includes 1. The unpartitioned window processes only one row per band.
    """
    all_bands = counts.sparkSession.range(bands, numPartitions=1).toDF("band")
    banded = counts.withColumn(
        "band", F.least(_threshold_bucket(bands), F.lit(bands - 1))
    )
    band = F.col("band")
    row_count = F.col("positives") + F.col("negatives")
    banded = include_empty_groups(banded, all_bands).withColumn(
        "band", band.cast("int")
    )
    global_window = Window.partitionBy()
    mean_score = safe_ratio(F.sum(F.col("score") * row_count), F.sum(row_count))
    positive_rate = safe_ratio(F.sum("positives"), F.sum(row_count))
    return banded.groupBy(band).agg(
        (band / bands).alias("band_start"),
        ((band + 1) / bands).alias("band_end"),
        F.sum(row_count).alias("scored_rows"),
        F.sum("positives").alias("positives"),
        mean_score.alias("mean_score"),
        positive_rate.alias("positive_rate"),
        (mean_score - positive_rate).alias("gap"),
        F.sum(F.sum(row_count)).over(global_window).alias("total_rows"),
        F.sum(F.sum("positives")).over(global_window).alias("total_positives"),
    )


def curve_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score.

    `tp` and `fp` are cumulative counts of the rows at or above that score. `recall` and `fpr` are
    null if their class is absent.
    """
    totals = running_totals(
        _sum_class_counts(counts, *by, "score"), [F.desc("score")], _CLASSES, by
    )
    points = totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
    return points.withColumns(
        {
            "fpr": safe_ratio("fp", "total_negatives"),
            "recall": safe_ratio("tp", "total_positives"),
            "precision": safe_ratio("tp", F.col("tp") + F.col("fp")),
        }
    )


def roc_auc() -> Column:
    """Aggregate `curve_points` into ROC AUC, the probability that a positive outscores a negative.

    Ties count as 0.5. The result is null unless both classes are present.
    """
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    return safe_ratio(
        concordant_pairs, as_double(F.sum("positives")) * F.sum("negatives")
    )


def average_precision() -> Column:
    """Aggregate `curve_points` into precision weighted by recall increase; 0 without positives."""
    weighted_sum = F.sum(F.col("positives") * F.col("precision"))
    return fill_null(safe_ratio(weighted_sum, F.sum("positives")), 0.0)


def ranking_quality(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute scored_rows, positives, roc_auc and avg_precision per group of `curve_points`."""
    return points.groupBy(*by).agg(
        fill_null(F.sum(F.col("positives") + F.col("negatives")), 0).alias(
            "scored_rows"
        ),
        fill_null(F.sum("positives"), 0).alias("positives"),
        roc_auc().alias("roc_auc"),
        average_precision().alias("avg_precision"),
    )


def quality_at(
    points: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ranking metrics and the confusion matrix at `threshold` per `curve_points` group."""
    ranking_metrics = roc_auc().alias("roc_auc"), average_precision().alias(
        "avg_precision"
    )
    metrics = points.groupBy(*by).agg(
        *ranking_metrics, *_confusion_aggregates(F.col("score") >= threshold)
    )
    return classification_metrics(metrics)
