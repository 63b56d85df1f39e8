"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` collects a group's values in one task, so it is used only when a count shows
that every group is small. Otherwise each target rank is located by histogram refinement: count the
values per bucket, keep the bucket containing the rank, and repeat within it. Only bucket counts are
shuffled, and three or four passes isolate one value among trillions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, constant, is_finite
from orderlens.operators.joins import null_safe_group_key, lookup_join
from orderlens.schema import filter_not_null
from orderlens.session import materialize_summary

MAX_VALUES_PER_TASK = 200_000
_CELLS = 4096
# Buckets per unit of asinh(value), so that the first pass does not need to know the value range.
_FIRST_RESOLUTION = 64
_CELL = ["_group", "low", "high"]


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with `by` and a `quantiles` array in `probabilities` order.

    Groups without a finite value are omitted. `df` is scanned several times, so it should be a
    materialised table or a cheap view of one.
    """
    values_df = df.select(*by, as_double(column).alias("value")).where(
        is_finite("value")
    )
    probabilities = [float(probability) for probability in probabilities]
    extents = materialize_summary(
        values_df.groupBy(*by).agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    if extents.where(F.col("size") > MAX_VALUES_PER_TASK).isEmpty():
        return _collect_group_quantiles(values_df, probabilities, by)

    values_df = values_df.select(null_safe_group_key(by).alias("_group"), "value")
    targets_df = materialize_summary(
        _target_ranks(
            extents.withColumn("_group", null_safe_group_key(by)), probabilities
        )
    )
    while not targets_df.where(F.col("low") < F.col("high")).isEmpty():
        targets_df = materialize_summary(_refine_targets(targets_df, values_df))
    return _interpolate(targets_df).select(
        *(f"_group.{name}" for name in by), "quantiles"
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns, found in shared passes; None without values."""
    return cumulative_quantiles(df, columns, probabilities, F.lit(0), 1)[0]


class _RankTarget(NamedTuple):
    """An order statistic to locate: `rank` among a column's values between `low` and `high`."""

    column: int
    low: float
    high: float
    rank: int


def cumulative_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    first_set: Column,
    num_sets: int,
) -> list[dict[str, list[float | None]]]:
    """Compute `column_quantiles` for cumulative sets of rows.

    A row belongs to its `first_set` and all later sets. Each pass counts a row once, under its
    first set, and the per-set histograms are merged afterwards.
    """
    exploded_values = F.posexplode(F.array(*map(as_double, columns))).alias(
        "column", "value"
    )
    values_df = df.select(first_set.alias("first_set"), exploded_values).where(
        is_finite("value")
    )
    histogram = _count_cells(
        values_df, F.col("column"), F.floor(F.asinh("value") * _FIRST_RESOLUTION)
    )

    positions, targets = {}, {}
    for set_index in range(num_sets):
        for col_index, buckets in histogram[
            histogram["first_set"] <= set_index
        ].groupby("stretch"):
            positions[set_index, col_index] = [
                probability * (buckets["count"].sum() - 1)
                for probability in probabilities
            ]
            for position in positions[set_index, col_index]:
                for target in (math.floor(position), math.ceil(position)):
                    targets[set_index, col_index, target] = _RankTarget(
                        int(col_index), *_find_rank_cell(buckets, target)
                    )

    while value_ranges := sorted(
        {target[:3] for target in targets.values() if target.low < target.high}
    ):
        histogram = _count_cells_in_ranges(values_df, value_ranges, len(columns))
        for key, target in targets.items():
            if target.low < target.high:
                buckets = histogram[
                    histogram["stretch"] == value_ranges.index(target[:3])
                ]
                buckets = buckets[buckets["first_set"] <= key[0]]
                targets[key] = _RankTarget(
                    target.column, *_find_rank_cell(buckets, target.rank)
                )

    quantiles = [
        {name: [None] * len(probabilities) for name in columns} for _ in range(num_sets)
    ]
    for (set_index, col_index), target_positions in positions.items():
        for quantile_index, position in enumerate(target_positions):
            lower, upper = (
                targets[set_index, col_index, round_fn(position)].low
                for round_fn in (math.floor, math.ceil)
            )
            interpolated = float((1 - position % 1) * lower + position % 1 * upper)
            quantiles[set_index][columns[col_index]][quantile_index] = (
                lower if lower == upper else interpolated
            )
    return quantiles


def _count_cells(values_df: DataFrame, stretch: Column, bucket: Column) -> pd.DataFrame:
    agg_exprs = (
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    buckets = values_df.groupBy(
        "first_set", stretch.alias("stretch"), bucket.alias("cell")
    )
    return buckets.agg(*agg_exprs).toArrow().to_pandas()


def _count_cells_in_ranges(
    values_df: DataFrame, value_ranges: Sequence[tuple], columns: int
) -> pd.DataFrame:
    """Compute a histogram for each (column, low, high) value range."""
    ranges_by_column: list[list[dict]] = [[] for _ in range(columns)]
    for range_index, (col_index, low, high) in enumerate(value_ranges):
        ranges_by_column[col_index].append(
            {"stretch": range_index, "low": low, "high": high}
        )
    range_lookup = constant(
        ranges_by_column,
        "array<array<struct<stretch: int, low: double, high: double>>>",
    )
    exploded_df = values_df.select(
        "first_set", "value", F.inline(F.get(range_lookup, "column"))
    )
    in_range_df = exploded_df.where(F.col("value").between(F.col("low"), F.col("high")))
    return _count_cells(
        in_range_df, F.col("stretch"), F.width_bucket("value", "low", "high", _CELLS)
    )


def _find_rank_cell(buckets: pd.DataFrame, rank: int) -> tuple[float, float, int]:
    """Return the bounds of the bucket containing `rank`, and the rank within that bucket."""
    merged_buckets = buckets.groupby("cell").agg(
        {"count": "sum", "low": "min", "high": "max"}
    )
    cumulative_counts = merged_buckets["count"].cumsum().to_numpy()
    index = cumulative_counts.searchsorted(rank, "right")
    count, low, high = merged_buckets.iloc[index].tolist()
    return low, high, rank - int(cumulative_counts[index] - count)


def _collect_group_quantiles(
    values_df: DataFrame, probabilities: list[float], by: Sequence[str]
) -> DataFrame:
    quantiles_df = values_df.groupBy(*by).agg(
        F.percentile("value", probabilities).alias("quantiles")
    )
    return filter_not_null(quantiles_df, "quantiles")


def _target_ranks(extents: DataFrame, probabilities: list[float]) -> DataFrame:
    """Return the one or two ranks that bracket each quantile. `rank` is relative to its bucket."""
    return (
        extents.select(
            *_CELL, "size", F.posexplode(F.lit(probabilities)).alias("slot", "fraction")
        )
        .withColumn("position", F.col("fraction") * (F.col("size") - 1))
        .withColumn(
            "rank", F.explode(F.sequence(F.floor("position"), F.ceil("position")))
        )
        .drop("fraction")
    )


def _refine_targets(targets_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Narrow each unresolved target to the sub-bucket that contains its rank."""
    value = F.col("value")
    is_unresolved = F.col("low") < F.col("high")
    buckets_df = targets_df.where(is_unresolved).select(*_CELL, "size").distinct()
    sub_bucket = F.when(F.col("size") <= MAX_VALUES_PER_TASK, value).otherwise(
        F.width_bucket(value, "low", "high", _CELLS)
    )
    sub_buckets_df = (
        lookup_join(values_df, buckets_df, ["_group"], "inner")
        .where(value.between(F.col("low"), F.col("high")))
        .groupBy(*_CELL, sub_bucket.alias("part"))
        .agg(
            F.count("*").alias("count"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
        .withColumn(
            "end", F.sum("count").over(Window.partitionBy(*_CELL).orderBy("min"))
        )
    )
    start_rank = F.col("end") - F.col("count")
    refined_df = (
        targets_df.join(sub_buckets_df, _CELL)
        .where((start_rank <= F.col("rank")) & (F.col("rank") < F.col("end")))
        .select(
            "_group",
            "slot",
            "position",
            F.col("min").alias("low"),
            F.col("max").alias("high"),
            F.col("count").alias("size"),
            (F.col("rank") - start_rank).alias("rank"),
        )
    )
    return targets_df.where(~is_unresolved).unionByName(refined_df)


def _interpolate(targets_df: DataFrame) -> DataFrame:
    lower = F.min("low")
    upper = F.max("low")
    position = F.col("position")
    interpolated = (F.ceil(position) - position) * lower + (
        position - F.floor(position)
    ) * upper
    sorted_quantiles = F.sort_array(F.collect_list(F.struct("slot", "value")))
    return (
        targets_df.groupBy("_group", "slot", "position")
        .agg(F.when(lower == upper, lower).otherwise(interpolated).alias("value"))
        .groupBy("_group")
        .agg(sorted_quantiles["value"].alias("quantiles"))
    )
