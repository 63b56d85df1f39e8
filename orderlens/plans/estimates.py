"""Approximate reports with bounded error, for fast exploration of very large datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import estimates, rfm
from orderlens.plans.inputs import fact_view, valid_rows
from orderlens.sources.tables import ORDER_ITEMS, read_table


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and monthly, three-month and all-time active customers within 5%."""
    return estimates.active_customers(
        valid_rows(spark, data_dir, contents=False, addresses=False)
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead times per month and overall, within 0.1% rank error."""
    return estimates.lead_time_quantiles(valid_rows(spark, data_dir, contents=False))


def approx_rfm_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles used to clip and scale RFM features, within 0.1% rank error."""
    customers = rfm.customer_rfm(fact_view(spark, data_dir, contents=False))
    return estimates.feature_quantiles(customers, list(rfm.SCALED))


def approx_top_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return best-selling products with estimated unit counts, to select series to forecast."""
    return estimates.top_products(
        read_table(spark, data_dir, ORDER_ITEMS), min_share, error
    )
