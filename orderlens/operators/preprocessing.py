"""Feature preprocessing: imputation, scaling, winsorisation and one-hot encoding.

The equivalent MLlib stages use approximate quantiles and the sample standard deviation, and fit one
fold at a time. These use exact quantiles and the population standard deviation. A `fold` column
selects the fitted parameters for each row, so that all folds share the same scans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant
from orderlens.operators.joins import SkewProbe, lookup_join
from orderlens.operators.ordering import with_position
from orderlens.operators.quantiles import column_quantiles, cumulative_quantiles
from orderlens.session import run_in_parallel


@dataclass(frozen=True)
class Scaling:
    """Parameters for imputing nulls with `fill` and then applying `(x - center) / scale`."""

    fill: float
    center: float
    scale: float


@dataclass(frozen=True)
class Levels:
    """The levels of the categorical features in each fold's training data."""

    table: DataFrame
    """`fold`, `feature`, `level` and its one-hot index `slot`, in feature then code point order."""
    fills: Mapping[str, Sequence[str | None]]
    """The most frequent level per feature and fold, used to impute nulls."""
    widths: Sequence[int] = ()
    """The number of one-hot slots in each fold."""


# Scaling per numeric feature and fold; None where the feature has no training values.
Scalings = Mapping[str, Sequence[Scaling | None]]


def fit_scalings(
    df: DataFrame, numeric_cols: Sequence[str], first_fold: Column, num_folds: int
) -> Scalings:
    """Fit the median, mean and standard deviation of each numeric feature per fold.

    A row is training data for its `first_fold` and all later folds. Rows are aggregated once, by
    first fold, and those partial aggregates are then merged.
    """
    agg_exprs = [
        F.expr(
            f"""struct(count(*) AS rows, count({name}) AS known, avg({name}) AS mean,
            var_pop({name}) AS variance, min({name}) AS low, max({name}) AS high)"""
        ).alias(name)
        for name in numeric_cols
    ]
    medians, partial_stats = run_in_parallel(
        df.sparkSession,
        lambda: cumulative_quantiles(df, numeric_cols, [0.5], first_fold, num_folds),
        df.groupBy(first_fold).agg(*agg_exprs).collect,
    )

    def build_scaling(name: str, fold: int) -> Scaling | None:
        (median,), moments = medians[fold][name], [
            row[name] for row in partial_stats if row[0] <= fold
        ]
        return None if median is None else _scaling_after_fill(moments, median)

    return {
        name: [build_scaling(name, fold) for fold in range(num_folds)]
        for name in numeric_cols
    }


def _scaling_after_fill(partial_stats: Sequence[Row], median: float) -> Scaling:
    """Compute a column's mean and standard deviation after median imputation.

    Moments are taken about the median, so imputed values contribute zero.
    """
    row_count = sum(stats.rows for stats in partial_stats)
    non_null_stats = [stats for stats in partial_stats if stats.known]
    if all(stats.low == stats.high == median for stats in non_null_stats):
        return Scaling(median, median, 1.0)
    mean_offset = (
        sum(stats.known * (stats.mean - median) for stats in non_null_stats) / row_count
    )
    sum_of_squares = sum(
        stats.known * (stats.variance + (stats.mean - median) ** 2)
        for stats in non_null_stats
    )
    return Scaling(
        median,
        median + mean_offset,
        math.sqrt(sum_of_squares / row_count - mean_offset**2),
    )


def fit_levels(
    df: DataFrame, features: Sequence[str], first_fold: Column, num_folds: int
) -> Levels:
    """Index categorical levels. A row is training data for its `first_fold` and all later folds."""
    counts_by_fold = F.array(
        *(F.count_if(F.col("first_fold") <= fold) for fold in range(num_folds))
    )
    counts_df = (
        df.select(first_fold.alias("first_fold"), *features)
        .unpivot("first_fold", list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(counts_by_fold.alias("by_fold"))
        .select("feature", "level", F.posexplode("by_fold").alias("fold", "count"))
        .where(F.col("level").isNotNull() & (F.col("count") > 0))
    )
    order_by = [
        "fold",
        F.array_position(F.lit(list(features)), F.col("feature")),
        "level",
    ]
    levels_df = with_position(counts_df, order_by).rows
    most_frequent_level = F.min(F.struct(-F.col("count"), "level"))["level"]
    fill_values = {name: [None] * num_folds for name in features}
    slot_counts = [0] * num_folds
    summary_df = levels_df.groupBy("fold", "feature").agg(
        most_frequent_level, F.count("*")
    )
    for fold, name, fill_value, num_levels in summary_df.collect():
        fill_values[name][fold] = fill_value
        slot_counts[fold] += num_levels
    fold_offsets = constant(
        [sum(slot_counts[:fold]) for fold in range(num_folds)], "array<bigint>"
    )
    slot = (F.col("position") - F.get(fold_offsets, "fold")).cast("int").alias("slot")
    return Levels(
        levels_df.select("fold", "feature", "level", slot), fill_values, slot_counts
    )


def standard_scale(df: DataFrame, scalings: Scalings) -> DataFrame:
    """Impute nulls with the median and standardise. A feature without a scaling becomes null."""
    scaled_cols = {}
    for name, scalings_by_fold in scalings.items():
        records = [scaling and vars(scaling) for scaling in scalings_by_fold]
        fields = "fill: double, center: double, scale: double"
        fold_scaling = F.get(constant(records, f"array<struct<{fields}>>"), "fold")
        scaled_cols[name] = (
            F.coalesce(name, fold_scaling["fill"]) - fold_scaling["center"]
        ) / fold_scaling["scale"]
    return df.withColumns(scaled_cols)


def one_hot(df: DataFrame, levels: Levels, value_col: str = "slot") -> DataFrame:
    """Impute null categories and look up `<feature>_<value_col>`; null for unseen levels."""
    fill_values = {
        name: F.get(constant(fills_by_fold, "array<string>"), "fold")
        for name, fills_by_fold in levels.fills.items()
    }
    df = df.withColumns(
        {name: F.coalesce(name, fill_value) for name, fill_value in fill_values.items()}
    )
    skew_probe = SkewProbe(df, *(["fold", name] for name in fill_values))
    for name in fill_values:
        lookup_df = levels.table.where(F.col("feature") == name).select(
            "fold", "level", value_col
        )
        df = lookup_join(
            df,
            lookup_df.toDF("fold", name, f"{name}_{value_col}"),
            ["fold", name],
            probe=skew_probe,
        )
    return df


def winsor_bounds(
    df: DataFrame, column: str, lower_quantile: float, upper_quantile: float
) -> tuple[float | None, float | None]:
    """Return the exact quantile bounds for winsorising a column; both None for an empty table."""
    return tuple(
        column_quantiles(df, [column], [lower_quantile, upper_quantile])[column]
    )


def fit_robust_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit scalings that centre on the median and divide by the IQR, or by 1 if the IQR is 0."""
    scalings = {}
    for name, quartiles in column_quantiles(df, columns, [0.25, 0.5, 0.75]).items():
        q1, median, q3 = (quartile or 0.0 for quartile in quartiles)
        scalings[name] = Scaling(median, median, q3 - q1 or 1.0)
    return scalings


def robust_scale(column: str, scaling: Scaling) -> Column:
    """Apply a scaling from `fit_robust_scalings` to a column."""
    return (F.col(column) - scaling.center) / scaling.scale
