"""Data quality checks on the input tables and previews of each optional preparation step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import audit, fact, prepare
from orderlens.functions import hashing
from orderlens.plans.inputs import fact_view
from orderlens.schema import ORDER_COLUMNS
from orderlens.settings import PreparationSettings
from orderlens.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    read_shop,
    read_table,
    read_tables,
)

_DEFAULTS = PreparationSettings()


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphan keys in the five inputs; the fact build allows them."""
    shop = read_shop(spark, data_dir)
    orders = {ORDERS.name: shop.orders}
    items = {ORDER_ITEMS.name: shop.order_items}
    audits = [
        audit.key_audit(
            "order_id", ORDERS.name, orders | items | {PAYMENTS.name: shop.payments}
        ),
        audit.key_audit(
            "customer_id", CUSTOMERS.name, {CUSTOMERS.name: shop.customers} | orders
        ),
        audit.key_audit(
            "product_id", PRODUCTS.name, {PRODUCTS.name: shop.products} | items
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def dataset_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, cancellation rate and repeat customer share on unfiltered orders."""
    return audit.dataset_sanity(
        prepare.prepare_shop(read_shop(spark, data_dir, ["orders"])).orders
    )


def analysis_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows each analysis keeps, and the rows it drops by reason."""
    return audit.analysis_row_counts(fact_view(spark, data_dir))


def order_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and dominant category of every order that has items.

    Includes orders that have not yet been exported to the orders table.
    """
    return fact.order_contents(*read_tables(spark, data_dir, ORDER_ITEMS, PRODUCTS))


def shift_dates(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = _DEFAULTS
) -> DataFrame:
    """Shift all order timestamps so that the latest delivery falls on the target date."""
    orders = read_table(spark, data_dir, ORDERS).select(*ORDER_COLUMNS)
    return prepare.shift_dates(orders, settings.target_date)


def hash_category(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = _DEFAULTS
) -> DataFrame:
    """Hash each product's free-text category to one of the configured labels and return both."""
    column = "product_category_name"
    label = hashing.hash_category(
        column, settings.category_labels, settings.fallback_category
    )
    return read_table(spark, data_dir, PRODUCTS).select(
        "product_id", column, label.alias("category")
    )


def reassign_sampled_keys(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = _DEFAULTS
) -> DataFrame:
    """Reassign sampled orders to a pool of repeat customers, returning old and new customer IDs."""
    original_id = F.col("customer_id").alias("original_customer_id")
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", original_id, "customer_id"
    )
    return prepare.reassign_sampled_keys(
        orders, settings.repeat_rate, settings.pool_fraction, settings.seed
    )


def cancel_sampled_orders(
    spark: SparkSession, data_dir: str, settings: PreparationSettings = _DEFAULTS
) -> DataFrame:
    """Cancel a deterministic sample of orders and null the delivery time of all canceled orders."""
    orders = read_table(spark, data_dir, ORDERS).select(*ORDER_COLUMNS)
    return prepare.cancel_sampled_orders(orders, settings.cancel_rate, settings.seed)
