"""End-of-day counts of open and overdue orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null, safe_ratio
from orderlens.functions.orders import is_canceled, is_delivered
from orderlens.functions.times import parse_timestamp, timestamp_literal
from orderlens.schema import (
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    filter_not_null,
)
from orderlens.session import materialize_summary

_DELTA_COLUMNS = ("placed_rows", "delivered_rows", "overdue", "purchase_seconds")


def _to_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to decimal epoch seconds, so sums subtract without precision loss."""
    return (parse_timestamp(timestamp) - timestamp_literal("1970-01-01")).cast(
        "decimal(20,6)"
    )


def _daily_deltas(orders: DataFrame) -> DataFrame:
    """Sum backlog deltas by day. An order emits at most three events, however long it is open."""
    is_undelivered = F.isnull(DELIVERED_TS_COL) & ~is_delivered()
    valid_orders = filter_not_null(orders, PURCHASE_TS_COL).where(~is_canceled())
    valid_orders = valid_orders.where(
        is_undelivered | (F.col(DELIVERED_TS_COL) >= F.col(PURCHASE_TS_COL))
    )
    purchase_date, estimated_date, delivery_date = (
        F.to_date(name)
        for name in (PURCHASE_TS_COL, ESTIMATED_DELIVERY_COL, DELIVERED_TS_COL)
    )
    due_date = F.when(
        estimated_date.isNotNull(), F.greatest(purchase_date, estimated_date)
    )
    overdue_from = F.when(delivery_date.isNull() | (due_date < delivery_date), due_date)

    def build_event(day: Column, *deltas: Column | int) -> Column:
        fields = (
            F.lit(delta).alias(name)
            for name, delta in zip(_DELTA_COLUMNS, deltas, strict=True)
        )
        return F.struct(day.alias("day"), *fields)

    events = F.array(
        build_event(purchase_date, 1, 0, 0, _to_seconds(PURCHASE_TS_COL)),
        build_event(overdue_from, 0, 0, 1, 0),
        build_event(
            delivery_date,
            0,
            1,
            -overdue_from.isNotNull().cast("int"),
            -_to_seconds(PURCHASE_TS_COL),
        ),
    )
    events_by_day = filter_not_null(
        valid_orders.select(F.inline(events)), "day"
    ).groupBy("day")
    return events_by_day.agg(*(F.sum(name).alias(name) for name in _DELTA_COLUMNS))


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the backlog for every day from the first purchase to the last purchase or delivery.

    Excludes rows that are canceled, delivered without a timestamp, or delivered before purchase.
    The unpartitioned window is safe because there is only one row per calendar day.
    """
    deltas = materialize_summary(_daily_deltas(orders))
    active_days = deltas.where(F.col("placed_rows") + F.col("delivered_rows") > 0)
    calendar = active_days.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    days = calendar.select(F.explode("days").alias("day")).join(deltas, "day", "left")
    days = days.withColumns({name: fill_null(name, 0) for name in _DELTA_COLUMNS})

    placed, delivered, overdue, purchase_seconds = (
        F.sum(n).over(Window.orderBy("day")) for n in _DELTA_COLUMNS
    )
    total_age_seconds = (placed - delivered) * _to_seconds(
        F.date_add("day", 1)
    ) - purchase_seconds
    return days.select(
        "day",
        "placed_rows",
        "delivered_rows",
        (placed - delivered).alias("open_rows"),
        overdue.alias("overdue_rows"),
        (safe_ratio(total_age_seconds, placed - delivered) / 86400).alias(
            "mean_age_days"
        ),
    )
