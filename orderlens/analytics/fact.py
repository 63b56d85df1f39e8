"""Build the order-level fact table used by every analysis.

Items and payments are aggregated to one row per order before joining to avoid fan-out. Key
uniqueness is not enforced: a duplicate order or address duplicates the fact row, and null join keys
never match. `scope` lists extra join key columns, such as the source folder, that namespace IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.numbers import fill_null
from orderlens.functions.text import quoted
from orderlens.functions.times import elapsed
from orderlens.operators.joins import SkewProbe, colocate, fan_out_join, lookup_join
from orderlens.schema import (
    DEFAULT_CATEGORY,
    DELAY_COL,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    FACT_MEASURES,
    GEOGRAPHY_COLUMNS,
    LEAD_TIME_COL,
    PURCHASE_TS_COL,
    ShopTables,
    has_columns,
    filter_not_null,
    add_missing_columns,
)


def _item_count_column(items: DataFrame) -> str:
    return "order_item_id" if "order_item_id" in items.columns else "product_id"


def items_per_order(items: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count non-null `order_item_id` values per order, or `product_id` if the column is missing."""
    return items.groupBy(*scope, "order_id").agg(
        F.count(_item_count_column(items)).alias("items")
    )


def payment_total(payments: DataFrame) -> Column:
    """Return an aggregate expression that sums `payment_value`, defaulting to 0.

    Decimals with a precision of at least 18 keep their input type.
    """
    value_type = payments.schema["payment_value"].dataType
    total = fill_null(F.sum("payment_value"), 0)
    if isinstance(value_type, DecimalType) and value_type.precision >= 18:
        total = total.cast(value_type)
    return total.alias("payment_value")


def payments_per_order(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum payments per order, returning 0 if all of an order's payment values are null."""
    return payments.groupBy(*scope, "order_id").agg(payment_total(payments))


def items_with_category(
    items: DataFrame,
    products: DataFrame,
    scope: Sequence[str] = (),
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Join items to product categories, returning one row per item and `category`.

    `votes` counts the catalogue rows for the product and category, and `listing` numbers each
    product's categories from 1. An item with no category keeps a single row.
    """
    product_keys = [*scope, "product_id"]
    category_window = Window.partitionBy(*product_keys).orderBy("category")
    categories = (
        filter_not_null(products, *product_keys, "product_category_name")
        .groupBy(*product_keys, F.col("product_category_name").alias("category"))
        .agg(F.count("*").alias("votes"))
        .withColumn("listing", F.row_number().over(category_window))
    )
    return lookup_join(items, categories, product_keys, probe=probe)


def order_contents(
    items: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `items` and `dominant_category` per order in a single scan of the items.

    The dominant category has the highest total `votes`. Ties go to the first in code point order.
    """
    order_keys = [*scope, "order_id"]
    is_countable = F.isnotnull(_item_count_column(items)).alias("counts")
    order_items = filter_not_null(items, "order_id").select(
        *order_keys, "product_id", is_countable
    )
    probe = SkewProbe(order_items, order_keys, [*scope, "product_id"])
    per_category = (
        colocate(
            items_with_category(order_items, products, scope, probe), order_keys, probe
        )
        .groupBy(*order_keys, "category")
        .agg(
            F.count_if(F.col("counts") & (fill_null("listing", 1) == 1)).alias("items"),
            F.sum("votes").alias("votes"),
        )
    )
    dominant_category = F.min(F.struct(-fill_null("votes", 0), "category"))["category"]
    return per_category.groupBy(*order_keys).agg(
        F.sum("items").alias("items"), dominant_category.alias("dominant_category")
    )


def attach_geography(
    orders: DataFrame,
    customers: DataFrame,
    scope: Sequence[str] = (),
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Join the available city, state and zip columns, giving one row per order and address."""
    customer_keys = [*scope, "customer_id"]
    geo_columns = [name for name in GEOGRAPHY_COLUMNS if name in customers.columns]
    if not (
        geo_columns
        and has_columns(orders, *customer_keys)
        and has_columns(customers, *customer_keys)
    ):
        return orders
    addresses = customers.select(*customer_keys, *geo_columns)
    return fan_out_join(orders.drop(*geo_columns), addresses, customer_keys, probe)


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Derive lead time, delay and `on_time` if they are missing and their input columns exist.

    A null delay is treated as not on time.
    """
    start_columns = {LEAD_TIME_COL: PURCHASE_TS_COL, DELAY_COL: ESTIMATED_DELIVERY_COL}
    durations = {
        name: elapsed(start, DELIVERED_TS_COL)
        for name, start in start_columns.items()
        if has_columns(orders, start, DELIVERED_TS_COL)
    }
    orders = add_missing_columns(orders, durations)
    if DELAY_COL not in orders.columns:
        return orders
    return add_missing_columns(
        orders, {"on_time": fill_null(F.col(DELAY_COL) <= 0, False)}
    )


def order_rollups(shop: ShopTables, scope: Sequence[str] = ()) -> list[DataFrame]:
    """Build the per-order item and payment aggregates whose required columns are available."""
    items = shop.order_items
    payments = shop.payments
    rollups = []
    if items is not None and has_columns(items, "order_id", _item_count_column(items)):
        if shop.products is not None and "product_id" in items.columns:
            rollups.append(order_contents(items, shop.products, scope))
        else:
            rollups.append(items_per_order(items, scope))
    if payments is not None and has_columns(payments, "order_id", "payment_value"):
        rollups.append(payments_per_order(payments, scope))
    return rollups


def attach_order_rollups(
    orders: DataFrame,
    rollups: Sequence[DataFrame],
    scope: Sequence[str] = (),
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Left join the per-order aggregates to `orders`; unmatched orders get nulls."""
    order_keys = [*scope, "order_id"]
    probe = probe or SkewProbe(orders, order_keys)
    for rollup in rollups:
        replaced_columns = set(rollup.columns) - set(order_keys)
        orders = lookup_join(
            orders.drop(*replaced_columns), rollup, order_keys, probe=probe
        )
    return orders


def build_fact(shop: ShopTables, scope: Sequence[str] = ()) -> DataFrame:
    """Build the fact table from processed tables: all order columns, then the joined columns.

    Tables missing from `shop` are skipped. A table that lacks its required columns yields null
    `items`, a null `payment_value` or the default category.
    """
    fact, probe = shop.orders, SkewProbe(
        shop.orders, [*scope, "order_id"], [*scope, "customer_id"]
    )
    if shop.customers is not None:
        fact = attach_geography(fact, shop.customers, scope, probe)
    # Join the rollups last so the result stays partitioned by order for the distinct counts.
    fact = attach_order_rollups(fact, order_rollups(shop, scope), scope, probe)

    defaults = {}
    if shop.order_items is not None:
        defaults["items"] = F.lit(None).cast("long")
        defaults["dominant_category"] = F.lit(DEFAULT_CATEGORY)
    if shop.payments is not None:
        defaults["payment_value"] = F.lit(None).cast("double")
    fact = add_missing_columns(fact, defaults)
    output_columns = dict.fromkeys([*shop.orders.columns, *FACT_MEASURES])
    return delivery_metrics(
        fact.select(*(quoted(name) for name in output_columns if name in fact.columns))
    )
