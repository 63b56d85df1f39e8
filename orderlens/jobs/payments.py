"""Reconcile payments, the source of all revenue metrics, and publish the exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics.reconciliation import MATCHED, reconcile
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import ORDER_ITEMS, ORDERS, PAYMENTS, read_tables


def payment_reconciliation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each order's payments against the cost of its items.

    Writes the full result to `payment_reconciliation`, mismatched orders to `payment_exceptions`,
    and rows with a null order ID to `items_without_order` and `payments_without_order`.
    """
    orders, items, payments = read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    out = OutputFolder.at(spark, output_dir)
    reconciled = out.store("payment_reconciliation", reconcile(orders, items, payments))
    out.publish(
        {
            "payment_exceptions": reconciled.where(F.col("outcome") != MATCHED),
            "items_without_order": items.where(F.isnull("order_id")),
            "payments_without_order": payments.where(F.isnull("order_id")),
        }
    )
    return reconciled
