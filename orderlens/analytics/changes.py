"""Change data capture (CDC) for orders and incremental updates to derived tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.functions.numbers import fill_null
from orderlens.functions.orders import (
    is_canceled,
    is_delivered,
    is_late,
    purchase_month,
)
from orderlens.operators.joins import KeyFilter, lookup_join
from orderlens.schema import (
    PURCHASE_TS_COL,
    ROW_VERSION_COL,
    ShopTables,
    filter_not_null,
)
from orderlens.session import materialize

# Columns that determine which update is newer, in order of precedence.
_VERSION_COLUMNS = ("updated_at", "update_id")
# Order item columns used to build the fact table.
_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id")
MONTHLY_COUNTS = ("orders", "canceled_orders", "late_orders")


def _stamp() -> Column:
    return F.struct(*_VERSION_COLUMNS)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order from a batch or stream, regardless of arrival order."""
    payload_cols = [
        name for name in updates.columns if name not in ("order_id", *_VERSION_COLUMNS)
    ]
    latest = F.max_by(F.struct(*payload_cols, "update_id", "updated_at"), _stamp())
    return (
        updates.groupBy("order_id")
        .agg(latest.alias("change"))
        .select("order_id", "change.*")
    )


def with_update_stamp(updates: DataFrame) -> DataFrame:
    """Convert updates to order rows by moving `updated_at` and `update_id` into the row version."""
    return updates.withColumn(ROW_VERSION_COL, _stamp()).drop(*_VERSION_COLUMNS)


def filter_pending_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Filter the latest versioned `updates` to those newer than their order's rows in `target`."""
    applied_versions = target.groupBy("order_id").agg(
        F.max(ROW_VERSION_COL).alias("applied")
    )
    is_newer = F.isnull("applied") | (F.col(ROW_VERSION_COL) > F.col("applied"))
    return (
        updates.join(applied_versions, "order_id", "left")
        .where(is_newer)
        .drop("applied")
    )


def filter_changed_orders(df: DataFrame, changed_orders: DataFrame) -> DataFrame:
    """Semi-join `df` to the materialized `changed_orders` on `order_id`."""
    key_filter = KeyFilter(changed_orders, F.xxhash64(F.col("order_id").cast("string")))
    return lookup_join(
        df.where(key_filter.admits()),
        changed_orders.select("order_id"),
        ["order_id"],
        "semi",
    )


def changed_fact_rows(shop: ShopTables, changed_orders: DataFrame) -> DataFrame:
    """Build fact rows for `changed_orders`, aggregating only their items and payments.

    The items are materialized because they are read twice: for skew detection and for aggregation.
    """
    items = shop.order_items.select(
        [n for n in shop.order_items.columns if n in _ITEM_COLUMNS]
    )
    filtered_shop = replace(
        shop,
        orders=changed_orders,
        order_items=materialize(filter_changed_orders(items, changed_orders)),
        payments=filter_changed_orders(shop.payments, changed_orders),
    )
    return build_fact(prepare_shop(filtered_shop))


def monthly_summary(orders: DataFrame) -> DataFrame:
    """Count distinct orders per purchase month: total, canceled and delivered late."""
    return (
        filter_not_null(orders, "order_id", PURCHASE_TS_COL)
        .groupBy(purchase_month(), "order_id")
        .agg(
            F.bool_or(is_canceled()).alias("canceled"),
            F.bool_or(is_delivered() & is_late()).alias("late"),
        )
        .groupBy("month")
        .agg(F.count("*"), F.count_if("canceled"), F.count_if("late"))
        .toDF("month", *MONTHLY_COUNTS)
    )


def initial_summary(orders: DataFrame) -> DataFrame:
    """Return `monthly_summary` in its storage schema, with the baseline counts in `initial`."""
    tracking_cols = {"changed": F.lit(False), "initial": F.struct(*MONTHLY_COUNTS)}
    return monthly_summary(orders).withColumns(tracking_cols)


def restate_summary(
    summary: DataFrame, orders: DataFrame, changed_orders: DataFrame
) -> DataFrame:
    """Incrementally update the stored summary of `orders`, setting `changed` where a count differs.

    The counts are additive across orders, so the changed orders' old rows are subtracted from the
    initial counts and their new rows are added. Unchanged orders are not re-aggregated.
    """
    old_counts = monthly_summary(filter_changed_orders(orders, changed_orders))
    retractions = old_counts.withColumns(
        {name: -F.col(name) for name in MONTHLY_COUNTS}
    )
    deltas = monthly_summary(changed_orders).unionByName(retractions)
    baseline = {
        name: fill_null(F.sum(f"initial.{name}"), 0).alias(name)
        for name in MONTHLY_COUNTS
    }
    updated = [
        (count + fill_null(F.sum(name), 0)).alias(name)
        for name, count in baseline.items()
    ]
    initial = F.struct(*baseline.values())
    return (
        deltas.unionByName(summary.select("month", "initial"), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *updated,
            (F.struct(*updated) != initial).alias("changed"),
            initial.alias("initial"),
        )
    )
