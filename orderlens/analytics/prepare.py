"""Cleaning and optional transformations applied to raw tables before building the fact table."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import hash_category, is_sampled, seeded_hash
from orderlens.functions.numbers import exact_fraction
from orderlens.functions.orders import is_marked_canceled
from orderlens.functions.times import timestamp_literal
from orderlens.operators.joins import lookup_join
from orderlens.operators.ordering import with_position
from orderlens.schema import (
    DEFAULT_STATUS,
    DELIVERED_TS_COL,
    ORDER_TIMESTAMP_COLUMNS,
    ShopTables,
    add_missing_columns,
)
from orderlens.settings import PreparationSettings


def shift_dates(
    orders: DataFrame, target_ts: str, anchor_col: str = DELIVERED_TS_COL
) -> DataFrame:
    """Shift all order timestamps by a fixed offset so the latest `anchor_col` equals `target_ts`.

    The offset is not rounded to days. This is a no-op if `anchor_col` is missing or all null.
    """
    if anchor_col not in orders.columns:
        return orders
    (latest_ts,) = orders.agg(F.max(anchor_col).cast("string")).first()
    if latest_ts is None:
        return orders
    offset = timestamp_literal(target_ts) - timestamp_literal(latest_ts)
    timestamp_cols = [
        name for name in ORDER_TIMESTAMP_COLUMNS if name in orders.columns
    ]
    return orders.withColumns({name: F.col(name) + offset for name in timestamp_cols})


def reassign_sampled_keys(
    orders: DataFrame, rate: float, pool_fraction: float, seed: int
) -> DataFrame:
    """Reassign about `rate` of the orders to customers from a pool and flag them as `reassigned`.

    The pool holds `pool_fraction` of the customers, so its members become repeat buyers. Sampling,
    pool selection and assignment all use ID hashes, so they are deterministic across runs.
    """
    customers = orders.select("customer_id").dropna().distinct()
    hashed_df = customers.withColumn("draw", seeded_hash("customer_id", "pool", seed))
    ranked = with_position(hashed_df, ["draw", "customer_id"])
    if not ranked.total:
        return orders.withColumn("reassigned", F.lit(False))

    pool_size = max(1, math.floor(ranked.total * exact_fraction(pool_fraction)))
    pool = ranked.rows.where(F.col("position") < pool_size).select(
        "position", "customer_id"
    )
    pool_index = seeded_hash("order_id", "pick", seed) % pool_size
    keyed_df = orders.withColumn(
        "_pick", F.when(is_sampled("order_id", "repeat", rate, seed), pool_index)
    )
    return (
        lookup_join(keyed_df, pool.toDF("_pick", "_member"), ["_pick"])
        .withColumn("customer_id", F.coalesce("_member", "customer_id"))
        .withColumn("reassigned", F.isnotnull("_pick"))
        .drop("_pick", "_member")
    )


def clear_canceled_delivery(orders: DataFrame) -> DataFrame:
    """Set the delivery timestamp to null for orders marked as canceled."""
    if DELIVERED_TS_COL not in orders.columns:
        return orders
    return orders.withColumn(
        DELIVERED_TS_COL, F.when(~is_marked_canceled(), F.col(DELIVERED_TS_COL))
    )


def cancel_sampled_orders(orders: DataFrame, rate: float, seed: int) -> DataFrame:
    """Cancel a deterministic sample of about `rate` of the orders and flag them as `sampled`."""
    status = F.when(F.col("sampled"), "canceled").otherwise(F.col("order_status"))
    flagged_df = orders.withColumn(
        "sampled", is_sampled("order_id", "cancel", rate, seed)
    )
    return clear_canceled_delivery(flagged_df.withColumn("order_status", status))


def prepare_shop(
    shop: ShopTables, settings: PreparationSettings = PreparationSettings()
) -> ShopTables:
    """Add defaults for missing columns, apply the enabled transformations and clean the orders.

    Dates are shifted first, so the order that anchors the shift may still be canceled afterwards.
    """
    orders = add_missing_columns(shop.orders, {"order_status": F.lit(DEFAULT_STATUS)})
    columns = orders.columns
    if settings.shift_dates:
        orders = shift_dates(orders, settings.target_date)
    if settings.reassign_customers and "customer_id" in columns:
        rates = (settings.repeat_rate, settings.pool_fraction)
        orders = reassign_sampled_keys(orders, *rates, settings.seed).drop("reassigned")
    if settings.cancel_orders:
        orders = cancel_sampled_orders(
            orders, settings.cancel_rate, settings.seed
        ).drop("sampled")
    else:
        orders = clear_canceled_delivery(orders)

    products = shop.products
    category_col = "product_category_name"
    if products is not None:
        if settings.recode_categories and category_col in products.columns:
            label = hash_category(
                category_col, settings.category_labels, settings.fallback_category
            )
            products = products.withColumn(category_col, label)
        products = add_missing_columns(
            products, {category_col: F.lit(settings.fallback_category)}
        )
    return replace(shop, orders=orders, products=products)
