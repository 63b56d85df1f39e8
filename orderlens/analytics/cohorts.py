"""Customer retention and revenue by cohort, defined by the month of the first valid order.

Rows are first aggregated to one per customer and month. This bounds each customer's window
partition by the number of months, even for a skewed account with a third of all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, safe_ratio
from orderlens.functions.orders import purchase_month
from orderlens.functions.times import month_index, month_label
from orderlens.schema import DELAY_COL, PURCHASE_TS_COL, filter_not_null


def assign_cohort(customer_months: DataFrame) -> DataFrame:
    """Add each customer's first month as `cohort_month`, and the months since as `period_index`."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = customer_months.withColumn("cohort_month", first_month)
    return cohorts.withColumn("period_index", month_index("cohort_month", "month"))


def _aggregate_cohort_periods(df: DataFrame, max_months: int) -> DataFrame:
    """Compute `customers`, `gmv` and `cohort_size` for each cohort and active period."""
    by_customer_month = filter_not_null(df, "customer_id").groupBy(
        "customer_id", purchase_month()
    )
    return (
        assign_cohort(by_customer_month.agg(F.sum("payment_value").alias("gmv")))
        .where(F.col("period_index") <= max_months)
        .groupBy("cohort_month", "period_index")
        .agg(F.count("*").alias("customers"), F.sum("gmv").alias("gmv"))
        .withColumn("cohort_size", F.first("customers").over(_cohort_window()))
    )


def _cohort_window() -> WindowSpec:
    return Window.partitionBy("cohort_month").orderBy("period_index")


def cohort_retention(df: DataFrame, max_months: int) -> DataFrame:
    """Compute the retention rate per cohort and period. Inactive periods are omitted."""
    periods = _aggregate_cohort_periods(df, max_months).drop("gmv")
    return periods.withColumn("retention_rate", safe_ratio("customers", "cohort_size"))


def cohort_matrix(retention: DataFrame, max_months: int) -> DataFrame:
    """Pivot retention to one row per cohort with columns p0 to p<max_months>, null if inactive."""
    period_cols = [
        F.max(F.when(F.col("period_index") == period, F.col("retention_rate"))).alias(
            f"p{period}"
        )
        for period in range(max_months + 1)
    ]
    label = month_label("cohort_month").alias("cohort_label")
    return retention.groupBy("cohort_month").agg(label, *period_cols)


def cohort_revenue(df: DataFrame, max_months: int) -> DataFrame:
    """Compute each cohort's revenue per period and cumulative revenue per acquired customer."""
    cumulative_gmv = F.sum("gmv").over(_cohort_window())
    return _aggregate_cohort_periods(df, max_months).select(
        "cohort_month",
        "period_index",
        "cohort_size",
        as_double("gmv").alias("gmv"),
        safe_ratio(cumulative_gmv, "cohort_size").alias("cum_gmv_per_customer"),
    )


def _first_delivery_outcome() -> Column:
    delay = F.min("first_order").over(Window.partitionBy("customer_id"))["delay"]
    return F.when(delay > 0, "late").when(delay <= 0, "on_time").otherwise("unknown")


def retention_by_first_delivery(df: DataFrame, max_months: int) -> DataFrame:
    """Compute retention by the first order's delivery outcome: 'late', 'on_time' or 'unknown'.

    Each period's denominator includes only customers with enough tenure to have reached it.
    """
    order_months = (
        filter_not_null(df, "customer_id")
        .groupBy("customer_id", "order_id", purchase_month())
        .agg(F.min(PURCHASE_TS_COL).alias("bought"), F.max(DELAY_COL).alias("delay"))
        .withColumn(
            "delay", F.max("delay").over(Window.partitionBy("customer_id", "order_id"))
        )
    )
    customer_months = order_months.groupBy("customer_id", "month").agg(
        F.min(F.struct("bought", "order_id", "delay")).alias("first_order")
    )
    # This aggregation leaves at most three rows per pair of calendar months.
    activity = (
        assign_cohort(
            customer_months.withColumn("first_delivery", _first_delivery_outcome())
        )
        .groupBy("first_delivery", "month", F.col("period_index").alias("active_in"))
        .agg(F.count("*").alias("active"))
        .withColumn("latest", F.max("month").over(Window.partitionBy()))
    )
    # Explode each cohort's first month over every period it has reached to count eligible customers.
    is_first_period = F.col("active_in") == 0
    period = F.col("period_index")
    max_period = F.when(
        is_first_period, F.least(month_index("month", "latest"), F.lit(max_months))
    )
    periods = F.sequence("active_in", F.coalesce(max_period, "active_in"))
    return (
        activity.withColumn("period_index", F.explode(periods))
        .where(period <= max_months)
        .groupBy("first_delivery", "period_index")
        .agg(
            F.sum(F.when(period == F.col("active_in"), F.col("active"))).alias(
                "customers"
            ),
            F.sum(F.when(is_first_period, F.col("active"))).alias("eligible_customers"),
        )
        .dropna(subset="customers")
        .withColumn("retention_rate", safe_ratio("customers", "eligible_customers"))
    )
