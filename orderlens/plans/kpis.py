"""Demand, logistics and customer KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics import backlog, drilldown, kpis
from orderlens.plans.inputs import valid_rows
from orderlens.schema import DELAY_COL, LEAD_TIME_COL
from orderlens.session import materialize
from orderlens.settings import KpiSettings
from orderlens.sources.tables import ORDERS, read_table

_DEFAULTS = KpiSettings()


def _customer_spend(
    spark: SparkSession, data_dir: str, settings: KpiSettings
) -> kpis.CustomerSpend:
    customer_gmv_df = kpis.gmv_by(
        valid_rows(spark, data_dir, contents=False), "customer_id"
    )
    return kpis.CustomerSpend.of(materialize(customer_gmv_df), settings)


def monthly_order_trend(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return monthly order counts with a moving average and month-over-month growth."""
    valid_df = valid_rows(spark, data_dir, contents=False, addresses=False)
    return kpis.monthly_trend(kpis.monthly_orders(valid_df), settings.trend_months)


def category_pareto(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return the top categories by revenue with their cumulative revenue share."""
    category_gmv_df = materialize(
        kpis.gmv_by(valid_rows(spark, data_dir), "dominant_category")
    )
    return kpis.pareto_curve(category_gmv_df, settings.pareto_categories)


def delivery_histograms(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return histograms of delivery lead time and delay relative to the estimated date."""
    df = materialize(
        valid_rows(spark, data_dir, contents=False).select(LEAD_TIME_COL, DELAY_COL)
    )
    return kpis.delivery_histograms(df, settings.histogram_bins)


def on_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate by purchase month."""
    return kpis.on_time_by_month(valid_rows(spark, data_dir, contents=False))


def orders_per_customer_histogram(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return a histogram of orders per customer, with order counts capped."""
    totals_df = kpis.customer_totals(
        valid_rows(spark, data_dir, contents=False, addresses=False)
    )
    return kpis.orders_per_customer_histogram(totals_df, settings.order_count_cap)


def customer_gmv_histogram(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return a histogram of revenue per customer, capped at the 99th percentile by default."""
    spend = _customer_spend(spark, data_dir, settings)
    return kpis.customer_gmv_histogram(spend, settings.histogram_bins)


def customer_concentration(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Compare revenue from the top customers (20% by default) with revenue from the rest."""
    return kpis.customer_concentration(_customer_spend(spark, data_dir, settings))


def delivery_stats_by_state(
    spark: SparkSession, data_dir: str, settings: KpiSettings = _DEFAULTS
) -> DataFrame:
    """Return logistics KPIs by customer state to show where deliveries are slow or late."""
    valid_df = valid_rows(spark, data_dir, contents=False)
    return kpis.delivery_stats(valid_df, "customer_state", settings.lead_time_quantile)


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of headline KPIs by month, category and state for dashboards."""
    return drilldown.kpi_drilldown(valid_rows(spark, data_dir))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open and overdue orders, with the mean age of open orders."""
    return backlog.daily_backlog(read_table(spark, data_dir, ORDERS))
