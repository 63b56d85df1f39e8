"""Reconciliation of order payments against item charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.schema import conform_schema, filter_not_null

MATCHED = "matched"
_MONEY = "decimal(18,2)"
_CHARGES = ("price", "shipping_charges")


def reconcile(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return row counts, exact totals, `difference` and `outcome` for each order ID in any table.

    Refunds are reported but excluded from the difference. The three tables are unioned and
    aggregated once, which avoids a join and lets partial aggregation handle skewed keys.
    """
    items = conform_schema(items, "order_items", ["order_id", *_CHARGES])
    combined_df = orders.select("order_id", F.lit(True).alias("is_order"))
    for source_df in (
        items.select("order_id", F.lit(True).alias("is_item"), *_CHARGES),
        payments.select("order_id", F.lit(True).alias("is_payment"), "payment_value"),
    ):
        combined_df = combined_df.unionByName(source_df, allowMissingColumns=True)

    def sum_amount(amount: Column | str) -> Column:
        return fill_null(F.sum(amount), 0).cast(_MONEY)

    payment = F.col("payment_value")
    by_order = filter_not_null(combined_df, "order_id").groupBy("order_id")
    totals = by_order.agg(
        *(
            F.count(f"is_{source}").alias(f"{source}_rows")
            for source in ("order", "item", "payment")
        ),
        sum(map(sum_amount, _CHARGES)).cast(_MONEY).alias("billed"),
        sum_amount(F.when(payment > 0, payment)).alias("paid"),
        sum_amount(F.when(payment < 0, -payment)).alias("refunded"),
        sum(map(F.count, [*_CHARGES, payment])).alias("amounts"),
    )
    item_rows, payment_rows, difference = map(
        F.col, ("item_rows", "payment_rows", "difference")
    )
    outcome = (
        F.when(F.col("order_rows") == 0, "unknown_order")
        .when(item_rows == 0, "no_items")
        .when(payment_rows == 0, "no_payment")
        .when(
            F.col("amounts") < len(_CHARGES) * item_rows + payment_rows,
            "amount_missing",
        )
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise(MATCHED)
    )
    totals = totals.withColumn(
        "difference", (F.col("paid") - F.col("billed")).cast(_MONEY)
    )
    return totals.withColumn("outcome", outcome).drop("amounts")
