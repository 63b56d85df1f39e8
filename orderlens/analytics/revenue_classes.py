"""ABC analysis: classification of categories and customers by cumulative revenue share."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, fill_null, safe_ratio
from orderlens.functions.text import clean_text
from orderlens.operators.ordering import running_totals
from orderlens.schema import DEFAULT_CATEGORY, filter_not_null


def revenue() -> Column:
    """Return an aggregate that sums non-negative payments, or is null if there are none."""
    return F.sum(F.when(F.col("payment_value") >= 0, F.col("payment_value")))


def reporting_category() -> Column:
    """Return the trimmed dominant category, falling back to the default if it is missing."""
    return fill_null(clean_text("dominant_category"), DEFAULT_CATEGORY)


def abc_classes(totals: DataFrame, key: str, thresholds: Sequence[float]) -> DataFrame:
    """Rank keys by non-null `gmv` and assign ABC classes by cumulative share.

    A key is 'A' if the cumulative share, including its own, is at most the first threshold, 'B' if
    at most the second, and 'C' otherwise. All keys are 'NA' if the total is 0. Decimal amounts are
    compared with the thresholds exactly.
    """
    amounts = filter_not_null(totals, "gmv").select(key, "gmv", F.lit(1).alias("keys"))
    ranked_df = running_totals(amounts, [F.desc("gmv"), key], ["gmv", "keys"])
    running_gmv = F.col("running_gmv")
    total = F.col("total_gmv")
    within_a, within_b = (
        running_gmv <= total * F.lit(Decimal(str(threshold)))
        for threshold in thresholds
    )
    label = (
        F.when(total <= 0, "NA").when(within_a, "A").when(within_b, "B").otherwise("C")
    )
    return ranked_df.select(
        key,
        F.col("running_keys").alias("gmv_rank"),
        as_double("gmv").alias("gmv"),
        safe_ratio("gmv", total).alias("gmv_share"),
        safe_ratio(running_gmv, total).alias("gmv_share_cum"),
        label.alias("abc_class"),
    )


def category_revenue(valid_df: DataFrame) -> DataFrame:
    """Compute `gmv` per category from valid fact rows, dropping categories with null revenue."""
    category = reporting_category().alias("dominant_category")
    return filter_not_null(
        valid_df.groupBy(category).agg(revenue().alias("gmv")), "gmv"
    )


def abc_categories(valid_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Assign an ABC class to each category in the valid fact rows."""
    return abc_classes(
        category_revenue(valid_df), "dominant_category", thresholds
    ).drop("gmv_rank")


def abc_customers(valid_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Assign a rank and ABC class to each non-null customer ID in the valid fact rows."""
    totals = (
        filter_not_null(valid_df, "customer_id")
        .groupBy("customer_id")
        .agg(revenue().alias("gmv"))
    )
    return abc_classes(totals, "customer_id", thresholds)
