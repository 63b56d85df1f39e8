"""Data quality metrics and key integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.kpis import SalesTotals
from orderlens.functions.numbers import as_double, fill_null, rate, safe_ratio
from orderlens.functions.orders import is_delivered, is_marked_canceled
from orderlens.operators.joins import lookup_join
from orderlens.schema import (
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    filter_not_null,
    add_missing_columns,
)
from orderlens.session import materialize, create_local_df

# Reasons each analysis drops a fact row, in the order its filters are applied.
DROP_REASONS = {
    "kpi": ("no_purchase_time", "no_payment"),
    "forecast": ("no_purchase_time", "no_category"),
    "delay": ("not_delivered", "no_purchase_time", "no_estimate", "no_delivery_time"),
    "segments": ("no_purchase_time", "no_payment", "no_customer"),
    "baskets": ("no_purchase_time", "no_payment", "no_customer", "no_category"),
    "abc": ("no_purchase_time", "no_payment", "negative_payment"),
}


def dataset_sanity(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute distinct `orders`, row-level `cancel_rate` and customer-level `repeat_share`."""
    orders = add_missing_columns(orders, {"customer_id": F.lit(None).cast("long")})
    per_order = orders.groupBy(*by, "order_id").agg(
        F.count("*").alias("rows"), F.count_if(is_marked_canceled()).alias("canceled")
    )
    has_multiple_orders = fill_null(F.min("order_id") < F.max("order_id"), False)
    per_customer = (
        filter_not_null(orders, "customer_id")
        .groupBy(*by, "customer_id")
        .agg(has_multiple_orders.alias("repeats"))
    )
    return (
        per_order.unionByName(per_customer, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.count("order_id").alias("orders"),
            safe_ratio(F.sum("canceled"), F.sum("rows")).alias("cancel_rate"),
            rate("repeats").alias("repeat_share"),
        )
    )


def order_totals(df: DataFrame, totals: SalesTotals | None = None) -> DataFrame:
    """Return the row count, distinct customer count and GMV, reusing `totals` if provided."""
    row_count = F.count("*")
    customer_count = F.count_distinct("customer_id")
    if totals:
        df = totals.categories
        row_count = fill_null(F.sum("order_rows"), 0)
        customer_count = F.lit(totals.customer_count).cast("long")
    return df.agg(
        row_count.alias("order_rows"),
        customer_count.alias("customers"),
        fill_null(as_double(F.sum("payment_value")), 0.0).alias("gmv"),
    )


def analysis_row_counts(fact: DataFrame) -> DataFrame:
    """Count the fact rows that each analysis keeps and drops, by drop reason."""
    drop_conditions = {
        "no_purchase_time": F.isnull(PURCHASE_TS_COL),
        "no_payment": F.isnull("payment_value"),
        "no_category": F.isnull("dominant_category"),
        "no_estimate": F.isnull(ESTIMATED_DELIVERY_COL),
        "no_delivery_time": F.isnull(DELIVERED_TS_COL),
        "no_customer": F.isnull("customer_id"),
        "not_delivered": ~is_delivered(),
        "negative_payment": F.col("payment_value") < 0,
    }

    def classify(reasons: Sequence[str]) -> Column:
        return F.coalesce(
            *(F.when(F.col(reason), reason) for reason in reasons), F.lit("kept")
        )

    outcomes = [
        classify(reasons).alias(analysis) for analysis, reasons in DROP_REASONS.items()
    ]
    return (
        fact.groupBy(
            *(condition.alias(reason) for reason, condition in drop_conditions.items())
        )
        .count()
        .select("count", *outcomes)
        .unpivot("count", list(DROP_REASONS), "analysis", "outcome")
        .groupBy("analysis", "outcome")
        .agg(F.sum("count").alias("fact_rows"))
    )


def _count_conflicting_keys(df: DataFrame, key: str) -> Column:
    """Count keys with more than one distinct row. Only rows with duplicate keys are compared."""
    duplicate_keys = (
        filter_not_null(df, key)
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(key)
    )
    distinct_counts = (
        lookup_join(df, materialize(duplicate_keys), [key], "semi")
        .distinct()
        .groupBy(key)
        .count()
    )
    return distinct_counts.agg(F.count_if(F.col("count") > 1)).scalar()


def _count_rows_per_key(
    key: str, parent_table: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per key and table in one aggregation, with no join; hot keys combine map-side."""
    tagged_keys = [
        table.select(F.col(key).alias("key"), F.lit(index).alias("source"))
        for index, table in enumerate(tables.values())
    ]
    counts = [
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return (
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy("key")
        .agg(*counts)
        .withColumn("is_orphan", F.col(parent_table) == 0)
        .unpivot(["key", "is_orphan"], list(tables), "table_name", "rows")
    )


def key_audit(
    key: str, parent_table: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned values of `key`, with one row per table.

    `key` is expected to be unique in `parent_table` and is a foreign key in the other tables.
    """
    rows_with_key = F.when(F.isnotnull("key"), F.col("rows")).otherwise(0)
    per_key = _count_rows_per_key(key, parent_table, tables).withColumn(
        "keyed", rows_with_key
    )
    non_null_count = F.col("keyed")
    is_parent = F.col("table_name") == parent_table
    metrics = per_key.groupBy("table_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.col("rows") - non_null_count).alias("null_rows"),
        F.count_if(non_null_count > 0).alias("distinct_keys"),
        F.count_if(non_null_count > 1).alias("repeated_keys"),
        F.max(non_null_count).alias("max_rows_per_key"),
        F.sum(F.when(F.col("is_orphan"), non_null_count)).alias("orphans"),
    )
    table_keys = [(name, key) for name in tables]
    return (
        create_local_df(
            metrics.sparkSession, table_keys, "table_name string, column_name string"
        )
        .join(metrics, "table_name", "left")
        .fillna(0)
        .withColumn(
            "conflicting_keys",
            F.when(is_parent, _count_conflicting_keys(tables[parent_table], key)),
        )
        .withColumn("orphan_rows", F.when(~is_parent, F.col("orphans")))
        .drop("orphans")
    )
