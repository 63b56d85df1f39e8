"""Row filters for the fact table. Different analyses intentionally use different filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.orders import is_canceled, is_delivered
from orderlens.functions.times import timestamp_literal
from orderlens.schema import (
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    filter_not_null,
)


def valid_orders(fact: DataFrame) -> DataFrame:
    """Return rows with a non-null purchase timestamp and payment, including canceled orders.

    All monetary metrics are based on these rows.
    """
    return filter_not_null(fact, PURCHASE_TS_COL, "payment_value")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return delivered rows with non-null purchase, estimated and actual delivery timestamps."""
    return filter_not_null(
        orders, PURCHASE_TS_COL, ESTIMATED_DELIVERY_COL, DELIVERED_TS_COL
    ).where(is_delivered())


def open_orders(orders: DataFrame) -> DataFrame:
    """Return undelivered, non-canceled rows with purchase and estimated delivery timestamps."""
    with_estimate_df = filter_not_null(orders, PURCHASE_TS_COL, ESTIMATED_DELIVERY_COL)
    return with_estimate_df.where(
        F.isnull(DELIVERED_TS_COL) & ~is_delivered() & ~is_canceled()
    )


def latest_purchase(df: DataFrame) -> Column:
    """Return the latest purchase timestamp of a materialized table as a literal; null if empty."""
    (latest_ts,) = df.agg(F.max(PURCHASE_TS_COL).cast("string")).first()
    return timestamp_literal(latest_ts)


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract `days` 24-hour days from a timestamp."""
    return timestamp - F.make_dt_interval(days=F.lit(days))
