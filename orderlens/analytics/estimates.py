"""Single-pass approximations using mergeable sketches, for data too large to aggregate exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, fill_null
from orderlens.functions.orders import plausible_lead_time, purchase_month
from orderlens.functions.times import month_label
from orderlens.schema import filter_not_null
from orderlens.session import get_shuffle_partitions

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000


def active_customers(df: DataFrame) -> DataFrame:
    """Estimate distinct monthly orders and monthly, rolling 3-month and cumulative customers.

    The rolling and cumulative counts merge monthly sketches, so their windows hold one row per
    month.
    """
    sketches = df.groupBy(purchase_month()).agg(
        F.hll_sketch_agg("order_id", _HLL_BITS).alias("orders"),
        F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
    )
    month_window = Window.orderBy(F.year("month") * 12 + F.month("month"))
    sketch_columns = {
        "orders": F.col("orders"),
        "customers": F.col("customers"),
        "customers_3m": F.hll_union_agg("customers").over(
            month_window.rangeBetween(-2, 0)
        ),
        "customers_to_date": F.hll_union_agg("customers").over(month_window),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_columns.items()
    ]
    return sketches.select("month", *estimates)


def _quantile_columns(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _RANK_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def lead_time_quantiles(df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 lead time per purchase month and overall (period 'all')."""
    lead_times = df.select(
        purchase_month(), plausible_lead_time().alias("days")
    ).dropna()
    quantiles = lead_times.rollup("month").agg(
        F.count("*").alias("order_rows"),
        *_quantile_columns("days", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
    )
    period = fill_null(month_label("month"), "all").alias("period")
    return quantiles.select(period, "*").drop("month")


def feature_quantiles(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the quantiles for clipping and scaling each feature."""
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        customers.select(*map(as_double, features))
        .unpivot([], list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("customers"), *_quantile_columns("value", probabilities)
        )
    )


def top_products(items: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Return all products with at least `min_share` of units, none below `min_share - tolerance`.

    The frequent-items sketch has an error below 3.5 / max_items_tracked of the total, and is sized
    to keep that under half of `tolerance`. The input is coalesced so that the number of sketches
    in the final merge scales with the cluster size rather than the table size.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = math.ceil(10 / tolerance)
    sketch = F.expr(
        f"approx_top_k(product_id, {top_k}, {max(top_k, max_items_tracked)})"
    )
    return (
        filter_not_null(items, "product_id")
        .coalesce(get_shuffle_partitions(items))
        .agg(sketch.alias("top"), F.count("*").alias("total_units"))
        .select(F.inline("top").alias("product_id", "units"), "total_units")
        .where(F.col("units") >= F.col("total_units") * threshold)
    )
