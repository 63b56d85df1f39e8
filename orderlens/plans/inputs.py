"""Load the fact table for a report, built from the required shop tables or read from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.analytics.selection import valid_orders
from orderlens.sources import files
from orderlens.sources.stored_fact import FACT, read_fact
from orderlens.sources.tables import ORDERS, read_shop


def fact_view(
    spark: SparkSession,
    data_dir: str,
    *,
    contents: bool = True,
    payments: bool = True,
    addresses: bool = True,
) -> DataFrame:
    """Build the fact table from the enabled source tables.

    `contents` adds the item count and dominant category. `addresses` adds the geography columns.
    That join fans out on duplicate customer records, so enable it for sums and row counts.

    If the directory has a stored fact table but no orders table, such as a build's output
    directory, return the stored table instead.
    """
    fact_path = f"{data_dir}/{FACT}.parquet"
    if not files.exists(spark, ORDERS.path(data_dir)) and files.exists(
        spark, fact_path
    ):
        return read_fact(spark, fact_path)
    table_flags = {
        "orders": True,
        "order_items": contents,
        "products": contents,
        "payments": payments,
        "customers": addresses,
    }
    shop = read_shop(
        spark, data_dir, [name for name, enabled in table_flags.items() if enabled]
    )
    return build_fact(prepare_shop(shop))


def valid_rows(
    spark: SparkSession, data_dir: str, *, contents: bool = True, addresses: bool = True
) -> DataFrame:
    """Return the rows of `fact_view` that have a purchase timestamp and a payment."""
    return valid_orders(
        fact_view(spark, data_dir, contents=contents, addresses=addresses)
    )
