"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, constant, is_finite
from orderlens.session import create_local_df

# One (name, min, max) tuple per measure.
Extents = Sequence[tuple[str, float | None, float | None]]


def _bin_edges(low: float, high: float, bins: int) -> list[float]:
    margin = 0.5 if low == high else 0.0
    return np.linspace(low - margin, high + margin, bins + 1).tolist()


def histogram(
    df: DataFrame,
    measures: Mapping[str, Column],
    bins: int,
    extents: Extents | None = None,
) -> DataFrame:
    """Count each measure's values in `bins` equal-width bins between its minimum and maximum.

    Returns measure, bin, bin_start, bin_end and count, including empty bins. Only the last bin
    includes its upper edge. A constant v spans v - 0.5 to v + 0.5, and a measure without values has
    no rows. All measures share two scans of `df`, or one if `extents` is provided.
    """
    values = (
        df.select(*(as_double(column).alias(name) for name, column in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .where(is_finite("value"))
    )
    if extents is None:
        extents = (
            values.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
        )
    edges_by_measure = {
        measure: _bin_edges(low, high, bins)
        for measure, low, high in extents
        if low is not None
    }
    edges = constant(edges_by_measure, "map<string, array<double>>")[F.col("measure")]

    # Division can put a boundary value one bin off, so correct it against the reported edges.
    value, bin_index = F.col("value"), F.col("bin")
    estimated_bin = (
        F.least(F.width_bucket(value, edges[0], edges[bins], bins), F.lit(bins)) - 1
    )
    corrected_bin = (
        F.when(value < edges[bin_index], bin_index - 1)
        .when((value >= edges[bin_index + 1]) & (bin_index < bins - 1), bin_index + 1)
        .otherwise(bin_index)
    )
    binned = values.withColumn("bin", estimated_bin.cast("int")).select(
        "measure", corrected_bin, F.lit(1)
    )
    empty_bins = create_local_df(
        df.sparkSession,
        [(measure, index, 0) for measure in edges_by_measure for index in range(bins)],
        "measure string, bin int, count int",
    )
    return (
        empty_bins.union(binned)
        .groupBy("measure", "bin")
        .agg(
            edges[bin_index].alias("bin_start"),
            edges[bin_index + 1].alias("bin_end"),
            F.sum("count").alias("count"),
        )
    )
