"""Wide tables that combine metrics from several analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.kpis import with_lead_time_quantile
from orderlens.analytics.revenue_classes import abc_classes, reporting_category, revenue
from orderlens.analytics.rfm import RFM_COLUMNS, with_recency
from orderlens.functions.numbers import as_double, fill_null, rate
from orderlens.functions.orders import is_canceled
from orderlens.functions.text import clean_text
from orderlens.functions.times import month_start
from orderlens.schema import DELAY_COL, LEAD_TIME_COL, PURCHASE_TS_COL, filter_not_null
from orderlens.session import materialize


def _with_abc_class(
    totals: DataFrame, key: str, thresholds: Sequence[float]
) -> DataFrame:
    return totals.join(
        abc_classes(totals, key, thresholds).select(key, "abc_class"), key, "left"
    )


def category_scorecard(
    valid_df: DataFrame, thresholds: Sequence[float], quantile: float
) -> DataFrame:
    """Compute ABC class, demand, loyalty and delivery metrics per category from valid fact rows."""
    columns = [
        "order_id",
        "customer_id",
        "order_status",
        "payment_value",
        "on_time",
        LEAD_TIME_COL,
    ]
    valid_df = materialize(
        valid_df.select(reporting_category().alias("category"), *columns)
    )
    totals = valid_df.groupBy("category").agg(
        revenue().alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
        rate(is_canceled()).alias("cancel_rate"),
        rate("on_time").alias("on_time_rate"),
    )
    loyalty = (
        filter_not_null(valid_df, "customer_id")
        .groupBy("category", "customer_id")
        .agg(fill_null(F.min("order_id") < F.max("order_id"), False).alias("repeats"))
        .groupBy("category")
        .agg(F.count("*").alias("customers"), rate("repeats").alias("repeat_share"))
    )
    summary = _with_abc_class(materialize(totals), "category", thresholds).join(
        loyalty, "category", "left"
    )
    return with_lead_time_quantile(summary, valid_df, "category", quantile).select(
        "category",
        as_double("gmv").alias("gmv"),
        "abc_class",
        "orders",
        fill_null("customers", 0).alias("customers"),
        "repeat_share",
        "cancel_rate",
        "on_time_rate",
        "lead_time_p95",
    )


def customer_overview(valid_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute RFM, cohort, ABC class, top category and late orders per non-null customer ID.

    Each order has one category, so rows roll up from order to category to customer in a single
    chain of aggregations, and distinct order counts are additive at each level.
    """
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in ("monetary_value", "gmv")),
        *(F.sum(name).alias(name) for name in ("frequency_orders", "late_orders")),
        *(F.min(name).alias(name) for name in ("first_purchase", "customer_state")),
        F.max("last_purchase").alias("last_purchase"),
    ]
    category = clean_text("dominant_category").alias("category")
    has_order_id = F.isnotnull("order_id")
    orders = valid_df.groupBy("customer_id", category, "order_id").agg(
        F.sum("payment_value").alias("monetary_value"),
        revenue().alias("gmv"),
        has_order_id.cast("long").alias("frequency_orders"),
        (has_order_id & (F.count_if(F.col(DELAY_COL) > 0) > 0))
        .cast("long")
        .alias("late_orders"),
        F.min(PURCHASE_TS_COL).alias("first_purchase"),
        F.min("customer_state").alias("customer_state"),
        F.max(PURCHASE_TS_COL).alias("last_purchase"),
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("frequency_orders"), "category")
    )
    histories = (
        orders.groupBy("customer_id", "category")
        .agg(*rollup_aggs)
        .groupBy("customer_id")
        .agg(*rollup_aggs, F.min(category_sort_key)["category"].alias("top_category"))
    )
    return _with_abc_class(
        with_recency(materialize(histories)), "customer_id", thresholds
    ).select(
        *RFM_COLUMNS,
        month_start("first_purchase").alias("cohort_month"),
        "abc_class",
        "top_category",
        "late_orders",
        "customer_state",
    )
